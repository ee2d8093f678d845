"""Count reports over linkage matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civlink.operators.exact import LINE_KEY

EXACT_TOTAL = "total deterministico"
FUZZY_TOTAL = "total difuso"
FOUND_TOTAL = "total encontrados"
NOT_FOUND = "No encontrados"


def count_by_rule(matches: DataFrame) -> DataFrame:
    """Pairs and distinct lines per rule; a rule without pairs has no row."""
    return matches.groupBy("rule").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct(*LINE_KEY).alias("lines"),
    )


def linkage_report(
    matches: DataFrame, unmatched_lines: DataFrame, exact_codes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pairs per rule, then exact, fuzzy and all pairs, then lines not found.

    The totals count pairs, so found plus not found can exceed the number of
    lines. Totals are always present, 0 when empty. With `by` (such as
    batch_id), one report per value of those columns that has lines.
    """
    by = list(by)
    per_rule = matches.groupBy(*by, "rule").agg(F.count(F.lit(1)).alias("count"))
    exact = F.col("rule").isin(list(exact_codes))
    pair_totals = matches.groupBy(*by).agg(
        F.count_if(exact).alias("e"), F.count_if(~exact).alias("f"), F.count(F.lit(1)).alias("t")
    )
    missing = unmatched_lines.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    if by:
        keys = matches.select(*by).unionByName(unmatched_lines.select(*by)).distinct()
        totals = keys.join(pair_totals, by, "left").join(missing, by, "left")
    else:
        # Two one-row global aggregates side by side.
        one = F.lit(1).alias("_one")
        totals = pair_totals.select("*", one).join(missing.select("*", one), "_one")
    zero = F.lit(0).cast("long")
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("label"), F.coalesce(F.col(c), zero).cast("long").alias("count"))
            for label, c in ((EXACT_TOTAL, "e"), (FUZZY_TOTAL, "f"), (FOUND_TOTAL, "t"), (NOT_FOUND, "n"))
        ]
    )
    return per_rule.select(*by, F.col("rule").alias("label"), F.col("count").cast("long")).unionByName(
        totals.select(*by, F.inline(rows))
    )
