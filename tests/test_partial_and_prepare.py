"""Column alignment, date parsing of present columns, and linkage of partial tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from civlink.operators.prepare import align_columns, number_rows, parse_dates
from civlink.operators.rules import STANDARD_RULES
from civlink.plans.inputs import LinkageInputs
from civlink.plans.linkage import link, link_partial


def test_align_columns_keeps_shared_fields_in_order(spark):
    probe = spark.createDataFrame([(1, 1, "A", "B", "x")], "batch_id long, line_no long, surnames string, sex string, extra string")
    reg = spark.createDataFrame([("A", "F", "1")], "surnames string, sex string, national_id string")
    out = align_columns(probe, reg, ["sex", "national_id", "surnames", "extra", "unknown"])
    assert out.columns == ["batch_id", "line_no", "sex", "surnames"]


def test_parse_dates_only_present_columns(spark):
    df = spark.createDataFrame([("1990-1-5", "x")], "birth_date string, other string")
    out = parse_dates(df, ["birth_date", "death_date"])
    assert out.schema["birth_date"].dataType.typeName() == "timestamp"
    assert out.columns == ["birth_date", "other"]


def test_number_rows_is_gapless_and_keeps_copies(spark):
    rows = [(i % 7, i % 3) for i in range(500)] + [(1, 1)] * 5
    df = spark.createDataFrame(rows, "a long, b long").repartition(6)
    out = number_rows(df, ["a", "b"]).collect()
    ids = sorted(r["probe_id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r["probe_id"])
    assert [(r["a"], r["b"]) for r in ordered] == sorted(rows)


def test_partial_table_uses_only_applicable_rules(spark, data_root):
    folder = f"{data_root}/sf0.001"
    src = LinkageInputs(spark, folder)
    probe = src.probe_raw().drop("national_id", "full_name")
    got = link_partial(src.registry_raw(), probe, STANDARD_RULES).matches
    used = {r["rule"] for r in got.select("rule").distinct().collect()}
    assert not used & {"D01", "D02", "D03", "D06"}
    masked = src.probe_raw().withColumn("national_id", F.lit(None).cast("string")).withColumn("full_name", F.lit(None).cast("string"))
    rules = [r for r in STANDARD_RULES if "national_id" not in r.key_columns]
    want = link(src.registry_raw(), masked, rules).matches
    assert sorted(got.collect()) == sorted(want.collect())


def test_linkage_without_national_id(spark, data_root):
    from civlink.plans.link_outputs import link_without_national_id

    folder = f"{data_root}/sf0.001"
    src = LinkageInputs(spark, folder)
    got = link_without_national_id(spark, folder)
    masked = src.probe_raw().withColumn("national_id", F.lit(None).cast("string"))
    rules = [r for r in src.rules() if "national_id" not in r.key_columns]
    want = link(src.registry_raw(), masked, rules).matches
    assert sorted(got.collect()) == sorted(want.collect())
