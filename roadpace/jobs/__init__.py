"""Rerunnable batch jobs that take their inputs and output locations as arguments."""
