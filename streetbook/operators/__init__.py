"""Generic DataFrame operators, independent of the postal domain."""
