"""I/O for input tables, published datasets, survey layouts and scratch storage."""
