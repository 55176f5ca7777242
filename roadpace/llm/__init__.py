"""Prepare text for training language models: extract, filter, deduplicate, mix, format and pack it."""
