"""Byte-pair encoding and decoding."""
