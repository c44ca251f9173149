"""Readers and writers for tables, CSV files and intermediate results."""
