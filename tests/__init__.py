"""Tests for the roadpace library."""
