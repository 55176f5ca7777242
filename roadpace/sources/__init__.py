"""Readers and writers for tables, CSV files, topics and the time-series store."""
