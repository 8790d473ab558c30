"""Readers and writers for tables, streams, files and output directories."""
