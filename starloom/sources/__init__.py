"""I/O for input tables, CSV files, scratch storage and versioned directories."""
