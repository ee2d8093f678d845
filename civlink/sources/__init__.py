"""Readers and writers for linkage tables."""
