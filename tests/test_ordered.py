"""Running totals over a global order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from civlink.operators.ordered import running_totals


def test_totals_hold_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000, numPartitions=8).select(F.xxhash64("id").alias("place"), (F.col("id") % 7).alias("n"))
        got = running_totals(rows, "place", ["n"]).orderBy("place").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r["n_before"] for r in got] == [0, *accumulate(r["n"] for r in got)][:-1]
