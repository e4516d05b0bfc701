"""Detect text overlap between documents, or between documents and a benchmark."""
