"""Continuous linkage of probe lines arriving as a stream."""
