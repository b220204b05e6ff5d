"""Readers and writers for raw exports and published datasets."""
