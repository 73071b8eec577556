"""Readers and writers: raw input tables, CSV files and the warehouse store."""
