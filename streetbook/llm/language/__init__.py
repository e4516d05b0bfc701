"""Language identification and language model scoring."""
