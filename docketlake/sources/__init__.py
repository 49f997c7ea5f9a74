"""Readers and writers for lake files and tables."""
