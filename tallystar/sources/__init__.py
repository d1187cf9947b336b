"""Readers and writers for typed tables, CSV, JSON, SQL databases and atomically published folders."""
