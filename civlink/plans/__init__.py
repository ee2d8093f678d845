"""Linkage pipelines and the reports built on them."""
