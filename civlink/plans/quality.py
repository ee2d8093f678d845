"""Data-quality profiles and clean loading of submitted lines, before linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.functions.dates import parse_ymd
from civlink.operators.prepare import LINE_KEY
from civlink.plans.inputs import LinkageInputs
from civlink.session import stored
from civlink.sources.tables import PROBE_FIELDS, REGISTRY_COLUMNS

PLACEHOLDER_ID = "0000000000"
PLACEHOLDER_DATE = "1900-01-01"
ID_COLUMNS = ("national_id", "mother_id", "father_id")
DATE_COLUMNS = ("birth_date", "death_date")
# '' or only white space (space, tab, newline, carriage return, form feed, vertical tab).
BLANK_PATTERN = r"^\s*$"
# Ten characters 0-9.
ID_PATTERN = r"^[0-9]{10}\z"


def registry_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry column: rows, NULLs, blank values, distinct values, placeholders, unreadable dates.

    All counts come from one pass: plain counts in one aggregate, distinct
    counts from one shuffle of (column, value) pairs.
    """
    reg = LinkageInputs(spark, data_dir).registry_raw()
    cols = [c for c in REGISTRY_COLUMNS if c in reg.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.col(c).rlike(BLANK_PATTERN)).alias(f"{c}__empties"))
        if c in ID_COLUMNS:
            aggs.append(F.count_if(F.col(c) == PLACEHOLDER_ID).alias(f"{c}__placeholder"))
        elif c == "birth_date":
            aggs.append(F.count_if(F.col(c) == PLACEHOLDER_DATE).alias(f"{c}__placeholder"))
        if c in DATE_COLUMNS:
            aggs.append(F.count_if(F.col(c).isNotNull() & parse_ymd(c).isNull()).alias(f"{c}__unreadable"))
    counts = reg.agg(*aggs)
    pairs = reg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("_p"))
    distinct = (
        pairs.select("_p.*").where(F.col("v").isNotNull()).distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    rows = []
    for c in cols:
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").cast("long").alias("rows"),
                F.col(f"{c}__nulls").cast("long").alias("nulls"),
                F.col(f"{c}__empties").cast("long").alias("empties"),
                (F.col(f"{c}__placeholder") if c in ID_COLUMNS or c == "birth_date" else F.lit(None)).cast("long").alias("placeholder"),
                (F.col(f"{c}__unreadable") if c in DATE_COLUMNS else F.lit(None)).cast("long").alias("unreadable"),
            )
        )
    per_col = counts.select(F.inline(F.array(*rows)))
    out = per_col.join(distinct, "column_name", "left")
    return out.select(
        "column_name", "rows", "nulls", "empties",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), "placeholder", "unreadable",
    )


def _lines_with_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LinkageInputs]:
    src = LinkageInputs(spark, data_dir)
    probe = src.probe_raw()
    cols = ["received_at", *PROBE_FIELDS]
    lines = probe.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"), *[F.first(c).alias(c) for c in cols]
    )
    return lines, src


def probe_line_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines): distinct lines of known batches, and the rest."""
    lines, src = _lines_with_deliveries(spark, data_dir)
    batches = src.batches().select("batch_id", "submitter", F.col("received_at").alias("batch_received_at"))
    clean = lines.join(batches, "batch_id").select(
        *LINE_KEY, "submitter", "batch_received_at", "received_at", "deliveries",
        "national_id", "given_names", "surnames", "full_name", "sex", "birth_date",
        parse_ymd("birth_date").alias("birth_ts"), "mother_id", "father_id",
    )
    quarantine = lines.join(batches.select("batch_id"), "batch_id", "left_anti")
    return clean, quarantine


def load_probe_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct lines of known batches with their batch's submitter and arrival, copies counted.

    Written as table `probe_lines`; lines of unknown batches go to table `quarantine`.
    """
    clean, quarantine = probe_line_table(spark, data_dir)
    stored(quarantine, "quarantine", out_dir)
    return stored(clean, "probe_lines", out_dir)


def probe_quality_by_submitter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per submitter and field: lines, NULLs, malformed values, and redelivered lines.

    Written as table `probe_quality`.
    """
    lines, src = _lines_with_deliveries(spark, data_dir)
    lines = lines.join(src.batches().select("batch_id", "submitter"), "batch_id")
    aggs = [F.count(F.lit(1)).alias("lines"), F.count_if(F.col("deliveries") > 1).alias("redelivered")]
    for c in PROBE_FIELDS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in ID_COLUMNS:
            aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(ID_PATTERN)).alias(f"{c}__bad"))
        elif c == "birth_date":
            aggs.append(F.count_if(F.col(c).isNotNull() & parse_ymd(c).isNull()).alias(f"{c}__bad"))
    per = lines.groupBy("submitter").agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(f"{c}__nulls").cast("long").alias("nulls"),
            (F.col(f"{c}__bad") if c in ID_COLUMNS or c == "birth_date" else F.lit(None)).cast("long").alias("malformed"),
        )
        for c in PROBE_FIELDS
    ]
    out = per.select("submitter", F.col("lines").cast("long"), F.col("redelivered").cast("long"), F.inline(F.array(*rows)))
    out = out.select("submitter", "field", "lines", "nulls", "malformed", "redelivered")
    return stored(out, "probe_quality", out_dir)
