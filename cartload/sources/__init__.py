"""Readers and writers for the order service, lake zones, catalog tables and CSV reports."""
