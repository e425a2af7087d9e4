"""Readers and writers for tables, CSV exports, uploaded files and JSON records."""
