"""I/O for tables, raw CSV exports, published results and scratch storage."""
