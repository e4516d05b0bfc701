"""Vectorized word tokenization and batch utilities shared by all operators."""
