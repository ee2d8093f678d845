"""Linkage per submission batch, with the rules each batch's fields allow.

A batch lists the linkage fields it asks to use. Fields it does not list are
treated as absent (NULL) on its lines; full_name is also available when both
name parts are, and initials when full_name is. Each line then uses only the
rules whose columns are all available for its batch. The batch table is
joined to the lines, so every line carries its own rule list and all batches
are linked in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.operators import exact as ex
from civlink.operators import fuzzy as fz
from civlink.operators.exact import LINE_KEY
from civlink.operators.prepare import prepare_probe, prepare_registry
from civlink.operators.report import linkage_report
from civlink.operators.rules import Rule, exact_rules, fuzzy_rules
from civlink.operators.setops import unmatched
from civlink.plans.inputs import LinkageInputs
from civlink.session import materialize, output_dir, stored
from civlink.sources.csv_files import write_csv
from civlink.sources.tables import PROBE_FIELDS

ALLOWED = "_rules"


def _has(arr, c: str):
    return F.array_contains(arr, F.lit(c))


def batch_rule_table(batches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(batch_id, available fields, codes of applicable rules, prune_registry) per batch."""
    listed = F.array_intersect(F.coalesce(F.col("fields"), F.array().cast("array<string>")), F.array(*[F.lit(c) for c in PROBE_FIELDS]))
    with_full = F.when(
        _has(listed, "given_names") & _has(listed, "surnames"), F.array_union(listed, F.array(F.lit("full_name")))
    ).otherwise(listed)
    available = F.when(_has(with_full, "full_name"), F.array_union(with_full, F.array(F.lit("initials")))).otherwise(with_full)
    out = batches.select("batch_id", "prune_registry", available.alias("available"))
    applicable = [
        F.when(F.forall(F.array(*[F.lit(c) for c in r.needed_columns]), lambda x: F.array_contains(F.col("available"), x)), F.lit(r.code))
        for r in rules
    ]
    return out.withColumn(ALLOWED, F.filter(F.array(*applicable), lambda x: x.isNotNull()))


def batch_lines(probe: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct lines of known batches with unavailable fields set to NULL, prepared."""
    joined = probe.join(table.select("batch_id", "available", ALLOWED), "batch_id")
    masked = joined.select(
        *LINE_KEY,
        "received_at",
        *[F.when(F.array_contains("available", F.lit(c)), F.col(c)).alias(c) for c in PROBE_FIELDS],
        ALLOWED,
    )
    return prepare_probe(masked, extra=("received_at", ALLOWED))


def link_batches(registry_raw: DataFrame, probe_raw: DataFrame, batches: DataFrame, rules: Sequence[Rule]):
    """(matches, unmatched lines, prepared lines, batch table) of the per-batch linkage."""
    table = materialize(batch_rule_table(batches, rules))
    lines = materialize(batch_lines(probe_raw, table))
    registry = prepare_registry(registry_raw)
    ex_rules, fz_rules = exact_rules(rules), fuzzy_rules(rules)
    exact = ex.exact_cascade(lines, registry, ex_rules, allowed=ALLOWED)
    matches = exact.select(*LINE_KEY, "registry_id", "rule", F.lit(None).cast("double").alias("score"))
    if fz_rules:
        rest = unmatched(lines, exact)
        codes = [r.code for r in fz_rules]
        rest = rest.where(F.exists(ALLOWED, lambda x: x.isin(codes)))
        pairs = fz.fuzzy_rule_pairs(rest, registry, fz_rules)
        pairs = pairs.join(rest.select(*LINE_KEY, ALLOWED), LINE_KEY).where(F.array_contains(ALLOWED, F.col("rule")))
        fuzzy = ex.keep_first_rule(pairs.drop(ALLOWED))
        matches = matches.unionByName(fuzzy.select(*LINE_KEY, "registry_id", "rule", "score"))
    matches = materialize(matches)
    return matches, unmatched(lines, matches), lines, table


def removed_people(matches: DataFrame, table: DataFrame) -> DataFrame:
    """(batch_id, registry_id): whom each pruning batch removes, as exactly one of its lines found them."""
    asked = table.where("prune_registry").select("batch_id")
    pairs = matches.join(asked, "batch_id", "left_semi").select(*LINE_KEY, "registry_id").distinct()
    return pairs.groupBy("batch_id", "registry_id").agg(F.count("*").alias("lines")).where("lines = 1").drop("lines")


def link_submitted_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Matches of every known batch's lines under the rules its fields allow.

    Writes `matches`, `unmatched` and `report` as CSV with a subfolder per batch, large
    batches by many tasks, and the Parquet table `removed`: whom each batch that asks for
    pruning removes from its registry copy, which pruned_copy() then gives. The folder is
    `out_dir`, else a new one under the checkpoint folder.
    """
    src = LinkageInputs(spark, data_dir)
    rules = src.rules()
    matches, missing, _, table = link_batches(src.registry_raw(), src.probe_raw(), src.batches(), rules)
    missing = missing.drop(ALLOWED)
    base = (out_dir or output_dir(spark, "batch-linkage")).rstrip("/")
    report = linkage_report(matches, missing, [r.code for r in exact_rules(rules)], by=["batch_id"])
    for name, rows in (("matches", matches), ("unmatched", missing), ("report", report)):
        write_csv(rows.hint("rebalance", "batch_id"), f"{base}/{name}", partition_by=["batch_id"])
    stored(removed_people(matches, table), "removed", base)
    return matches


def pruned_copy(registry_raw: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The distinct registry rows without the people that a linked batch removes."""
    removed = registry_raw.sparkSession.read.parquet(f"{out_dir.rstrip('/')}/removed").where(F.col("batch_id") == batch_id)
    gone = removed.select(F.col("registry_id").alias("national_id"))
    return registry_raw.distinct().join(gone, "national_id", "left_anti").select(registry_raw.columns)
