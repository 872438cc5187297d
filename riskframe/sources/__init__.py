"""Readers and writers for raw tables, CSV files and incrementally updated tables."""
