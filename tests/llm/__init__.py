"""Tests for the text preparation operators."""
