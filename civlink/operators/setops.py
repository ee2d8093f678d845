"""Set operations around the linkage: unmatched lines and registry pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civlink.operators.exact import LINE_KEY


def unmatched(lines: DataFrame, matches: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Lines with no match: an anti-join on the line key."""
    return lines.join(matches.select(*keys), list(keys), "left_anti")


def singly_matched_ids(matches: DataFrame, id_col: str = "registry_id", keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Registry ids matched by exactly one distinct line."""
    return (
        matches.select(id_col, *keys)
        .distinct()
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") == 1)
        .select(id_col)
    )


def prune_registry(registry: DataFrame, matches: DataFrame, id_col: str = "national_id") -> DataFrame:
    """Distinct registry rows without people whom exactly one line identified.

    Contested ids (two or more lines) and unmatched ids stay. Identical rows
    collapse to one, as a set difference would.
    """
    gone = singly_matched_ids(matches).withColumnRenamed("registry_id", id_col)
    return registry.distinct().join(gone, [id_col], "left_anti")


def prune_by_key(registry: DataFrame, lines: DataFrame, key: str = "national_id") -> DataFrame:
    """Distinct registry rows, except those hit by exactly one of the given lines on `key`.

    A registry row is hit when its key equals the line's key as raw text (NULL
    never equal). Rows hit by two or more lines, or none, stay.
    """
    reg = registry.distinct()
    hits = (
        lines.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_k"))
        .agg(F.countDistinct(*LINE_KEY).alias("_lines"))
        .where(F.col("_lines") == 1)
        .select("_k")
    )
    return reg.join(hits, reg[key] == hits["_k"], "left_anti")


def sole_pairs(matches: DataFrame) -> DataFrame:
    """(batch_id, line_no, registry_id) of the lines with exactly one pair."""
    found = matches.groupBy("batch_id", "line_no").agg(F.count("*").alias("pairs"), F.min("registry_id").alias("registry_id"))
    return found.where("pairs = 1").drop("pairs")
