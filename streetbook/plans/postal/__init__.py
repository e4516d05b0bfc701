"""Clean the postal table's inputs, build the table and publish it to consumers."""
