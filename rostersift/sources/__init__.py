"""Readers and writers for input datasets, CSV files, file-based tables, databases and exports."""
