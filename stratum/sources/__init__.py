"""Readers: project tables with explicit schemas, delimited text and tagged text files."""
