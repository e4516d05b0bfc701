"""Readers and writers for input tables, zip archives, delimited text and stored tables."""
