"""I/O for tables, CSV files, topics, versioned outputs and scratch space."""
