"""Linking folders from a stored registry index."""

from __future__ import annotations

from pyspark.sql import functions as F

from civlink.operators.exact import rule_pairs
from civlink.operators.rules import exact_rules
from civlink.plans import registry_index
from civlink.plans.inputs import LinkageInputs
from civlink.plans.link_outputs import linkage


def _rows(df):
    return sorted((tuple(r) for r in df.withColumn("score", F.round("score", 6)).collect()), key=repr)


def test_folders_from_a_stored_index_equal_the_full_linkage(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    src = LinkageInputs(spark, folder)
    found = registry_index.link_registry_index(spark, folder, str(tmp_path))
    full = linkage(spark, folder)
    known = src.batches().select("batch_id", F.regexp_extract("file_name", "^(.*)/", 1).alias("folder"))
    assert _rows(found) == _rows(full.matches.join(known, "batch_id").select(found.columns))
    missing = spark.read.parquet(f"{tmp_path}/linked/unmatched").select("batch_id", "line_no")
    assert _rows(missing.withColumn("score", F.lit(0))) == _rows(
        full.unmatched.join(known, "batch_id", "left_semi").select("batch_id", "line_no", F.lit(0).alias("score"))
    )

    # One folder alone, from the index only, with a batch whose file lies in no folder.
    name = found.groupBy("folder").count().orderBy(F.desc("count")).first()["folder"]
    batches = src.batches().withColumn("file_name", F.regexp_replace("file_name", f"^{name}/", ""))
    alone, _ = registry_index.link_folders(spark, f"{tmp_path}/index", src.probe_raw(), batches, f"{tmp_path}/alone", [""])
    assert _rows(alone.drop("folder")) == _rows(found.where(F.col("folder") == name).drop("folder"))


def test_keys_are_read_without_a_shuffle(spark, data_root, tmp_path):
    src = LinkageInputs(spark, f"{data_root}/sf0.001")
    registry_index.write_index(src.registry_raw(), src.table("match_rules").coalesce(1), str(tmp_path))
    index, rules = registry_index.open_index(spark, str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = rule_pairs(src.lines(), None, exact_rules(rules), registry_side=index.exact_keys)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        keys_side = plan[plan.index("SortMergeJoin") :].split("FileScan")[-1]
        assert "Bucketed: true" in keys_side
        assert plan.count("Exchange hashpartitioning(rule") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
