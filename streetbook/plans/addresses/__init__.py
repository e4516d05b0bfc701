"""Normalization of user-entered addresses and lookups against the postal table."""
