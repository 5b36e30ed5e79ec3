"""Readers and writers for source tables, files, catalog tables and intermediate results."""
