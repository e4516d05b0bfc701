"""Spark jobs that turn raw postal releases into a clean table of Brazilian postal codes (CEP)."""
