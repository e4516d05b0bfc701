"""Ingest downloaded archives or extracted folders into raw tables and postal rows."""
