"""Bigram decompositions of registry full names, the units of the name distance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.functions.similarity import bigrams
from civlink.plans.inputs import LinkageInputs


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = LinkageInputs(spark, data_dir).registry_raw()
    return reg.where(F.length("full_name") >= 2).select("full_name").distinct()


def name_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per position of every distinct registry full name: the bigram starting there."""
    out = _names(spark, data_dir).select("full_name", F.posexplode(bigrams("full_name")).alias("_pos", "bigram"))
    return out.select("full_name", (F.col("_pos") + 1).cast("int").alias("position"), "bigram")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _profile(pieces: Column) -> Column:
    """(bigram, occurrences, norm) of each distinct bigram in a name's list of them."""

    def counted(every: Column) -> Column:
        return F.transform(
            F.array_distinct(every),
            lambda b: F.struct(b.alias("bigram"), F.size(F.filter(every, lambda other: other == b)).cast("long").alias("occurrences")),
        )

    def norm(counts: Column) -> Column:
        squares = F.aggregate(counts, F.lit(0).cast("long"), lambda total, c: total + c["occurrences"] * c["occurrences"])
        return F.sqrt(squares.cast("double"))

    def with_norm(counts: Column) -> Column:
        return _with(norm(counts), lambda n: F.transform(counts, lambda c: F.struct(c["bigram"].alias("bigram"), c["occurrences"].alias("occurrences"), n.alias("norm"))))

    return _with(_with(pieces, counted), with_norm)


def bigram_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct full name and bigram: occurrences, and the name's vector length.

    Counted within each name's row, so a task holds one name's bigrams at a time.
    """
    return _names(spark, data_dir).select("full_name", F.inline(_profile(bigrams("full_name"))))
