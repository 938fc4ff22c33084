"""Readers and writers for the stored tables, landed pages and hand labels."""
