"""Readers for input tables, and writers for tables, exports and intermediate results."""
