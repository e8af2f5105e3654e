"""Readers for tables, feeds, CSV files and archives; snapshot storage and sinks."""
