"""Running totals over a global order without passing all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civlink.session import materialize


def running_totals(df: DataFrame, order_by: str, columns: Sequence[str], suffix: str = "_before") -> DataFrame:
    """Add, for each row, the sums of `columns` over all rows strictly earlier in `order_by`.

    `order_by` must be unique per row. Rows are range-partitioned on it, once and
    for good, as a second run could draw other borders; each partition sums its own rows in order, and the totals of earlier partitions
    (one small row per partition) are added as offsets.
    """
    ranged = materialize(df.repartitionByRange(order_by).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_in_{c}") for c in columns])
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in columns])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in columns])
    out = local.join(F.broadcast(offsets), "_part")
    out = out.select(
        *df.columns, *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"{c}{suffix}") for c in columns]
    )
    return out
