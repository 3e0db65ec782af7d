"""Readers and writers for tables, delimited text, binary files, archives and period snapshots."""
