"""Linkage operators: preparation, exact and fuzzy joins, set operations, reports."""
