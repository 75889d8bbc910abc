"""Readers for tables, CSV files and streams, and writers for job output."""
