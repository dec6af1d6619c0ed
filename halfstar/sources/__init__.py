"""I/O for typed tables, raw text files, CSV, job outputs and scratch storage."""
