"""Readers and writers: landed tables, CSV files, file headers."""
