"""civlink: person record linkage on Apache Spark.

Identifies submitted person records ("probe lines") against a civil registry
with a prioritised rule book: exact-key rules first, then character-bigram
name similarity among people of the same sex born on or near the same date.
Everything is expressed as DataFrame plans so that Catalyst and the cluster do
the work; Python only prepares the bigrams of names and compares pairs of names,
a batch at a time.
"""

__version__ = "0.1.0"
