"""Data I/O: source tables, result tables and scratch storage."""
