"""Readers and writers for landing folders, CSV files, stored tables and the catalog."""
