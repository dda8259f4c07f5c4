"""Column-level functions: field parsing, time parsing, JSON and CSV text."""
