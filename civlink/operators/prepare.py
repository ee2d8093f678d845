"""Preparing registry rows and probe lines for linkage.

Both sides get a filled full name (surnames first) and initials; the birth date
text is kept for exact rules and parsed to a UTC timestamp for fuzzy rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civlink.functions.dates import parse_ymd
from civlink.functions.names import filled_full_name, initials
from civlink.session import materialize

LINE_KEY = ("batch_id", "line_no")


def prepare_registry(registry: DataFrame, fill_names: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Registry rows ready for linkage, repeated rows kept (they count in guards).

    Adds registry_id (the national id), fills a NULL or empty full name from the
    name parts, keeps stored initials and derives them from the full name when
    NULL, and parses birth and death dates. With fill_names=False the stored
    full name and initials are used as they are. Columns named in `extra` are
    carried along at the end.
    """
    cols = set(registry.columns)
    full = F.col("full_name") if "full_name" in cols else F.lit(None).cast("string")
    if fill_names:
        full = filled_full_name(full, "surnames", "given_names")
    stored_ini = F.col("initials") if "initials" in cols else F.lit(None).cast("string")
    ini = F.coalesce(stored_ini, initials(full)) if fill_names else stored_ini
    death = F.col("death_date") if "death_date" in cols else F.lit(None).cast("string")
    return registry.select(
        F.col("national_id").alias("registry_id"),
        "national_id",
        "given_names",
        "surnames",
        full.alias("full_name"),
        "sex",
        "birth_date",
        parse_ymd("birth_date").alias("birth_ts"),
        "mother_id",
        "father_id",
        ini.alias("initials"),
        parse_ymd(death).alias("death_ts"),
        *extra,
    )


def distinct_lines(probe: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no); redelivered copies are identical rows."""
    return probe.dropDuplicates(list(LINE_KEY))


def prepare_probe(probe: DataFrame, fill_names: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct probe lines with filled full name, derived initials, parsed birth date.

    Other fields stay raw: no trimming or case change. Columns named in `extra`
    (such as received_at) are carried along after the line key.
    """
    full = F.col("full_name")
    if fill_names:
        full = filled_full_name(full, "surnames", "given_names")
    return distinct_lines(probe).select(
        "batch_id",
        "line_no",
        *extra,
        "national_id",
        "given_names",
        "surnames",
        full.alias("full_name"),
        "sex",
        "birth_date",
        parse_ymd("birth_date").alias("birth_ts"),
        "mother_id",
        "father_id",
        initials(full).alias("initials"),
    )


def number_rows(df: DataFrame, order_by: list[str], id_col: str = "probe_id") -> DataFrame:
    """Number rows 1..N without gaps in the given order, copies kept distinct.

    Distributed: rows are range-partitioned on the order columns and sorted
    within partitions; each row's number is its position inside its partition
    plus the number of rows in all earlier partitions. Only one count per
    partition reaches a (tiny) window; no row passes through a single task.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ordered = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition in the upper 31 bits and the
    # row's position within the partition in the lower 33 bits.
    ordered = ordered.withColumn("_rank", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    # Read twice (partition sizes, then the rows): materialized so both agree.
    ordered = materialize(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        id_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rank") + 1
    )
    return out.drop("_part", "_pos", "_rank", "_off")


def align_columns(probe: DataFrame, registry: DataFrame, fields: list[str], id_cols: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """The probe's id columns and the requested fields present in both tables, in requested order.

    Column names are matched exactly (case-sensitive).
    """
    shared = [f for f in dict.fromkeys(fields) if f in probe.columns and f in registry.columns]
    return probe.select(*id_cols, *shared)


def parse_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace whichever of the listed date-text columns exist by parsed UTC timestamps."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_ymd(c) for c in present}) if present else df
