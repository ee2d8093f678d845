"""Per-batch linkage equals the full linkage run separately for each set of batch fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from civlink.operators.rules import applicable_rules
from civlink.plans.batch_linkage import link_submitted_batches
from civlink.plans.inputs import LinkageInputs
from civlink.plans.linkage import link
from civlink.sources.tables import PROBE_FIELDS


def _available(fields):
    have = {f for f in fields or [] if f in PROBE_FIELDS}
    if {"given_names", "surnames"} <= have:
        have.add("full_name")
    if "full_name" in have:
        have.add("initials")
    return frozenset(have)


def test_matches_per_field_set(spark, data_root):
    folder = f"{data_root}/odd"
    src = LinkageInputs(spark, folder)
    groups = {}
    for b in src.batches().collect():
        groups.setdefault(_available(b["fields"]), []).append(b["batch_id"])
    assert len(groups) > 1, "the sample should hold batches with different fields"
    rules = src.rules()
    expected = set()
    for available, ids in groups.items():
        chosen = applicable_rules(rules, available)
        if not chosen:
            continue
        probe = src.probe_raw().where(F.col("batch_id").isin(ids))
        probe = probe.select(
            "batch_id", "line_no", "received_at",
            *[(F.col(c) if c in available else F.lit(None).cast("string")).alias(c) for c in PROBE_FIELDS],
        )
        for r in link(src.registry_raw(), probe, chosen).matches.collect():
            expected.add((r["batch_id"], r["line_no"], r["registry_id"], r["rule"], None if r["score"] is None else round(r["score"], 9)))
    got = {
        (r["batch_id"], r["line_no"], r["registry_id"], r["rule"], None if r["score"] is None else round(r["score"], 9))
        for r in link_submitted_batches(spark, folder).collect()
    }
    assert got == expected
