"""Outputs of the end-to-end linkage and the reports built on its matches.

Each job takes (spark, data_dir) and returns a DataFrame over the full tables of
that folder. link_records writes the linkage as tables; every report takes the
folder it wrote as `linkage_dir` and then reads them instead of linking again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.operators.exact import LINE_KEY
from civlink.operators.report import count_by_rule as rule_counts
from civlink.operators.report import linkage_report
from civlink.operators.rules import exact_rules, select_rules
from civlink.operators.setops import prune_by_key as key_pruned
from civlink.operators.setops import prune_registry
from civlink.plans.inputs import LinkageInputs
from civlink.plans.linkage import AS_WRITTEN_EXACT, link, link_partial, write_linkage
from civlink.session import checkpoint_dir, output_dir, stored
from civlink.sources.csv_files import read_csv, write_csv
from civlink.sources.tables import PROBE_FIELDS

MATCH_COLUMNS = [*LINE_KEY, "registry_id", "rule", "score"]
UNMATCHED_COLUMNS = [*LINE_KEY, "received_at", *PROBE_FIELDS, "initials"]


@dataclass(frozen=True)
class Linkage:
    """Matched pairs and the distinct lines without any."""

    matches: DataFrame
    unmatched: DataFrame


def linkage(spark: SparkSession, data_dir: str, linkage_dir: str | None = None) -> Linkage:
    """The linkage of the folder's probe lines: read from `linkage_dir` when given, else run."""
    if linkage_dir is not None:
        base = linkage_dir.rstrip("/")
        return Linkage(spark.read.parquet(f"{base}/matches"), spark.read.parquet(f"{base}/unmatched"))
    src = LinkageInputs(spark, data_dir)
    result = link(src.registry_raw(), src.probe_raw(), src.rules())
    return Linkage(result.matches.select(*MATCH_COLUMNS), result.unmatched.select(*UNMATCHED_COLUMNS))


def _new_folder(spark: SparkSession, name: str, out_dir: str | None) -> str | None:
    """`out_dir`, else a new folder under the checkpoint folder, None when there is none."""
    return out_dir or (output_dir(spark, name) if checkpoint_dir(spark) else None)


def _report(src: LinkageInputs, found: Linkage, folder: str | None) -> DataFrame:
    """The count report, written as headered CSV under `folder` when there is one."""
    report = linkage_report(found.matches, found.unmatched, [r.code for r in exact_rules(src.rules())])
    if folder is None:
        return report
    write_csv(report, f"{folder.rstrip('/')}/report", single_file=True)
    return read_csv(src.spark, f"{folder.rstrip('/')}/report", report.schema)


def link_records(spark: SparkSession, data_dir: str, out_dir: str | None = None, prune: bool = False) -> DataFrame:
    """Matched pairs: each line's pairs of its first matching exact, else fuzzy, rule.

    Writes the tables `matches` and `unmatched`, the count report as CSV and, with
    `prune`, the pruned `registry` to `out_dir`, or to a new folder under the
    checkpoint folder.
    """
    folder = _new_folder(spark, "linkage", out_dir)
    src = LinkageInputs(spark, data_dir)
    found = linkage(spark, data_dir)
    written = Linkage(stored(found.matches, "matches", folder), stored(found.unmatched, "unmatched", folder))
    _report(src, written, folder)
    if prune:
        stored(prune_registry(src.registry_raw(), written.matches), "registry", folder)
    return written.matches


def link_records_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linkage as the original program effectively ran it.

    Nine exact rules (no father's-id or registry-initials rules) and no filling
    of empty full names; fuzzy rules unchanged.
    """
    src = LinkageInputs(spark, data_dir)
    rules = src.rules()
    kept = [r for r in rules if not r.is_exact] + list(select_rules(rules, AS_WRITTEN_EXACT))
    result = link(src.registry_raw(), src.probe_raw(), sorted(kept, key=lambda r: r.priority), fill_names=False)
    return result.matches.select(*MATCH_COLUMNS)


def link_unmatched(
    spark: SparkSession, data_dir: str, linkage_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Distinct lines without any pair, with their submitted fields; written as table `unmatched`."""
    return stored(linkage(spark, data_dir, linkage_dir).unmatched, "unmatched", out_dir)


def link_report(
    spark: SparkSession, data_dir: str, linkage_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Pairs per rule, exact/fuzzy/all pair totals and lines not found; written as headered CSV."""
    found = linkage(spark, data_dir, linkage_dir)
    return _report(LinkageInputs(spark, data_dir), found, _new_folder(spark, "linkage-report", out_dir))


def link_pruned_registry(
    spark: SparkSession, data_dir: str, linkage_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Distinct registry rows, without people whom exactly one line identified; written as table `registry`."""
    matches = linkage(spark, data_dir, linkage_dir).matches
    return stored(prune_registry(LinkageInputs(spark, data_dir).registry_raw(), matches), "registry", out_dir)


def count_by_rule(spark: SparkSession, data_dir: str, linkage_dir: str | None = None) -> DataFrame:
    """Pairs and distinct lines per rule of the full linkage."""
    return rule_counts(linkage(spark, data_dir, linkage_dir).matches)


def best_match_per_line(spark: SparkSession, data_dir: str, linkage_dir: str | None = None) -> DataFrame:
    """One registry person per matched line: lowest score, then smallest id.

    A per-line aggregate (min of a struct) rather than a sort of each line's
    pairs, so it combines map-side.
    """
    m = linkage(spark, data_dir, linkage_dir).matches
    # NULL scores (exact rules) sort as equal: order by (score is null, score, id).
    best = F.min(F.struct(F.coalesce("score", F.lit(0.0)).alias("s"), "registry_id", "rule", "score"))
    out = m.groupBy(*LINE_KEY).agg(best.alias("_b"), F.count(F.lit(1)).alias("candidates"))
    return out.select(*LINE_KEY, "_b.registry_id", "_b.rule", "_b.score", "candidates")


def contested_registry_ids(spark: SparkSession, data_dir: str, linkage_dir: str | None = None) -> DataFrame:
    """Registry ids matched by two or more distinct lines, with their rules."""
    m = linkage(spark, data_dir, linkage_dir).matches
    out = m.groupBy("registry_id").agg(
        F.count_distinct(*LINE_KEY).alias("lines"),
        F.array_sort(F.collect_set("rule")).alias("rules"),
    )
    return out.where(F.col("lines") >= 2)


def multi_match_probe_lines(spark: SparkSession, data_dir: str, linkage_dir: str | None = None) -> DataFrame:
    """Lines attached to two or more registry ids."""
    m = linkage(spark, data_dir, linkage_dir).matches
    out = m.groupBy(*LINE_KEY).agg(
        F.first("rule").alias("rule"),
        F.count_distinct("registry_id").alias("candidates"),
        F.min("score").alias("best_score"),
    )
    return out.where(F.col("candidates") >= 2)


def match_rate_by_batch(spark: SparkSession, data_dir: str, linkage_dir: str | None = None) -> DataFrame:
    """Per batch: lines identified exactly, fuzzily or not at all, and pairs."""
    found = linkage(spark, data_dir, linkage_dir)
    per_line = found.matches.groupBy(*LINE_KEY).agg(F.first("rule").alias("rule"), F.count(F.lit(1)).alias("pairs"))
    missing = found.unmatched.select(*LINE_KEY, F.lit(None).cast("string").alias("rule"), F.lit(0).cast("long").alias("pairs"))
    per_batch = per_line.unionByName(missing).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("rule").startswith("D")).alias("exact_lines"),
        F.count_if(F.col("rule").startswith("F")).alias("fuzzy_lines"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pairs"),
    )
    out = LinkageInputs(spark, data_dir).batches().select("batch_id").join(per_batch, "batch_id", "left")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    ex_l = F.coalesce("exact_lines", F.lit(0)).cast("long")
    fz_l = F.coalesce("fuzzy_lines", F.lit(0)).cast("long")
    return out.select(
        "batch_id",
        lines.alias("lines"),
        ex_l.alias("exact_lines"),
        fz_l.alias("fuzzy_lines"),
        (lines - ex_l - fz_l).alias("unmatched_lines"),
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.try_divide((ex_l + fz_l).cast("double"), F.nullif(lines, F.lit(0))).alias("match_rate"),
    )


def match_rate_by_submitter(spark: SparkSession, data_dir: str, linkage_dir: str | None = None) -> DataFrame:
    """Per submitting agency: batches, lines and the share of lines identified."""
    per_batch = match_rate_by_batch(spark, data_dir, linkage_dir)
    src = LinkageInputs(spark, data_dir)
    joined = src.batches().select("batch_id", "submitter").join(per_batch, "batch_id")
    out = joined.groupBy("submitter").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum(F.col("exact_lines") + F.col("fuzzy_lines")).cast("long").alias("matched_lines"),
    )
    return out.withColumn(
        "match_rate", F.try_divide(F.col("matched_lines").cast("double"), F.nullif("lines", F.lit(0)))
    )


def rule_by_field_mask(spark: SparkSession, data_dir: str, linkage_dir: str | None = None) -> DataFrame:
    """Lines per (fields the line carries, rule that identified it)."""
    per_line = linkage(spark, data_dir, linkage_dir).matches.groupBy(*LINE_KEY).agg(F.first("rule").alias("rule"))
    present = F.concat_ws(",", *[F.when(F.col(c).isNotNull(), F.lit(c)) for c in PROBE_FIELDS])
    lines = LinkageInputs(spark, data_dir).probe_raw().dropDuplicates(LINE_KEY)
    out = lines.select(*LINE_KEY, present.alias("fields_present")).join(per_line, LINE_KEY, "left")
    return out.groupBy("fields_present", "rule").agg(F.count(F.lit(1)).alias("lines"))


def prune_by_key(
    spark: SparkSession, data_dir: str, key: str = "national_id", linkage_dir: str | None = None
) -> DataFrame:
    """Distinct registry rows, without those hit on `key` by exactly one unmatched line."""
    missing = linkage(spark, data_dir, linkage_dir).unmatched
    return key_pruned(LinkageInputs(spark, data_dir).registry_raw(), missing, key)


def export_linkage_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write matches, unmatched lines and report as CSV; return the matches read back.

    The folder is `out_dir`, else a new folder under the cluster's checkpoint
    folder.
    """
    src = LinkageInputs(spark, data_dir)
    result = link(src.registry_raw(), src.probe_raw(), src.rules())
    target = out_dir or output_dir(spark, "linkage-csv")
    matches = result.matches.select(*MATCH_COLUMNS)
    result = replace(result, matches=matches)
    paths = write_linkage(result, target)
    return read_csv(spark, paths["matches"], matches.schema)


def link_without_national_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linkage as if lines carried no national id: names, sex, dates and parents' ids only.

    Shows how far identification goes for submitters that cannot send the id;
    rules keyed on national_id do not run.
    """
    src = LinkageInputs(spark, data_dir)
    fields = [f for f in PROBE_FIELDS if f != "national_id"]
    return link_partial(src.registry_raw(), src.probe_raw(), src.rules(), fields).matches.select(*MATCH_COLUMNS)
