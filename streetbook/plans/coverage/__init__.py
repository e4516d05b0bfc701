"""Summaries of a release's place and postal code coverage, and of relationships between places."""
