"""Readers and writers: JSON feed pages, strict CSV files and partitioned tables."""
