"""Per-rule and per-stage linkage outputs over the tables of a data folder.

Each function takes (spark, data_dir) and returns a DataFrame; nothing is
collected. Rules D01-D14 and F01/F02 can be run on their own (no cascade), or
as the exact and fuzzy stages of the cascade.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.operators import exact as ex
from civlink.operators import fuzzy as fz
from civlink.operators.approximate import approximate_rule_pairs
from civlink.operators.rules import STANDARD_RULES, exact_rules, fuzzy_rules, standard_rule
from civlink.operators.setops import unmatched
from civlink.plans.inputs import LinkageInputs
from civlink.session import stored

LINE_KEY = ex.LINE_KEY


def _lines(src: LinkageInputs) -> DataFrame:
    """The folder's prepared lines, stored, as the exact rules read them more than once."""
    return stored(src.lines(), "lines")


def exact_rule_pairs(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    """Pairs of one exact rule on its own: (batch_id, line_no, registry_id, rule)."""
    src = LinkageInputs(spark, data_dir)
    pairs = ex.rule_pairs(_lines(src), src.registry(), [standard_rule(code)])
    return pairs.select(*LINE_KEY, "registry_id", "rule")


def rule_d01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal national_id, given_names and surnames."""
    return exact_rule_pairs(spark, data_dir, "D01")


def rule_d02(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal national_id and full_name."""
    return exact_rule_pairs(spark, data_dir, "D02")


def rule_d03(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal national_id, sex and birth_date."""
    return exact_rule_pairs(spark, data_dir, "D03")


def rule_d04(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal given_names, surnames, sex and birth_date."""
    return exact_rule_pairs(spark, data_dir, "D04")


def rule_d05(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal full_name, sex and birth_date."""
    return exact_rule_pairs(spark, data_dir, "D05")


def rule_d06(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal national_id, initials and sex."""
    return exact_rule_pairs(spark, data_dir, "D06")


def rule_d07(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal mother_id, birth_date and sex; registry keys held by one row only."""
    return exact_rule_pairs(spark, data_dir, "D07")


def rule_d08(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal father_id, birth_date and sex; registry keys held by one row only."""
    return exact_rule_pairs(spark, data_dir, "D08")


def rule_d09(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal mother_id, given_names and surnames."""
    return exact_rule_pairs(spark, data_dir, "D09")


def rule_d10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal mother_id and full_name."""
    return exact_rule_pairs(spark, data_dir, "D10")


def rule_d11(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal father_id, given_names and surnames."""
    return exact_rule_pairs(spark, data_dir, "D11")


def rule_d12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal father_id and full_name."""
    return exact_rule_pairs(spark, data_dir, "D12")


def rule_d13(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal mother_id, initials and sex; registry keys held by one row only."""
    return exact_rule_pairs(spark, data_dir, "D13")


def rule_d14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal father_id, initials and sex; registry keys held by one row only."""
    return exact_rule_pairs(spark, data_dir, "D14")


def exact_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line takes all pairs of its first matching exact rule of the rule book."""
    src = LinkageInputs(spark, data_dir)
    pairs = ex.exact_cascade(_lines(src), src.registry(), exact_rules(src.rules()))
    return pairs.select(*LINE_KEY, "registry_id", "rule")


def unmatched_after_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with no exact pair: the input of the fuzzy stage."""
    src = LinkageInputs(spark, data_dir)
    lines = _lines(src)
    pairs = ex.exact_cascade(lines, src.registry(), exact_rules(src.rules()))
    return unmatched(lines.select(*LINE_KEY), pairs)


def _fuzzy_input(src: LinkageInputs) -> tuple[DataFrame, DataFrame, tuple]:
    lines, registry, rules = _lines(src), src.registry(), src.rules()
    pairs = ex.exact_cascade(lines, registry, exact_rules(rules))
    return unmatched(lines, pairs), registry, rules


def fuzzy_rule_output(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    """Passing pairs of one fuzzy rule on the lines without exact pairs."""
    src = LinkageInputs(spark, data_dir)
    rest, registry, rules = _fuzzy_input(src)
    rule = [r for r in fuzzy_rules(rules) if r.code == code]
    return fz.fuzzy_rule_pairs(rest, registry, rule)


def rule_f01(spark: SparkSession, data_dir: str) -> DataFrame:
    """F01 alone: similar names, same sex and birth instant."""
    return fuzzy_rule_output(spark, data_dir, "F01").select(*LINE_KEY, "registry_id", "rule", "score")


def rule_f02(spark: SparkSession, data_dir: str) -> DataFrame:
    """F02 alone: similar names, same sex, births less than 30 days apart."""
    return fuzzy_rule_output(spark, data_dir, "F02").select(*LINE_KEY, "registry_id", "rule", "score", "day_gap")


def fuzzy_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without exact pairs take F01's pairs when they have any, else F02's."""
    src = LinkageInputs(spark, data_dir)
    rest, registry, rules = _fuzzy_input(src)
    return fz.fuzzy_cascade(rest, registry, fuzzy_rules(rules)).select(
        *LINE_KEY, "registry_id", "rule", "score"
    )


def guard_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that a guarded rule refused because several registry rows share the key.

    For each guarded rule: the line's key value, counted over all registry rows
    (a map-side-combined aggregate), is held by two or more rows.
    """
    src = LinkageInputs(spark, data_dir)
    lines, registry = src.lines(), src.registry()
    guarded = [r for r in exact_rules(src.rules()) if r.guarded]
    counts = (
        ex.explode_keys(registry, ["registry_id"], guarded)
        .groupBy("rule", "key_hash", "key")
        .agg(F.count(F.lit(1)).alias("registry_rows"))
        .where(F.col("registry_rows") >= 2)
    )
    probe = ex.explode_keys(lines, LINE_KEY, guarded).select(*LINE_KEY, "rule", "key_hash", "key").distinct()
    out = probe.join(counts, ["rule", "key_hash", "key"])
    return out.select("rule", *LINE_KEY, "registry_rows")


def ambiguous_registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values of guarded rules held by two or more registry rows."""
    src = LinkageInputs(spark, data_dir)
    guarded = [r for r in exact_rules(src.rules()) if r.guarded]
    return (
        ex.repeated_keys(src.registry(), guarded)
        .groupBy("rule", "key_hash", "key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
        .select("rule", F.col("key").alias("key_values"), "rows")
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines matched by both rules of every pair of exact rules (no cascade).

    Each line's set of matching rules is built once (one aggregate keyed by
    line), and every pair of rules in that set is counted; the complete grid
    of rule pairs, zeros included, is a 105-row frame.
    """
    src = LinkageInputs(spark, data_dir)
    rules = exact_rules(STANDARD_RULES)
    pairs = ex.rule_pairs(_lines(src), src.registry(), rules)
    per_line = pairs.groupBy(*LINE_KEY).agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    both = per_line.select(F.explode("rules").alias("rule_a"), "rules").select(
        "rule_a", F.explode(F.filter("rules", lambda b: b >= F.col("rule_a"))).alias("rule_b")
    )
    counts = both.groupBy("rule_a", "rule_b").agg(F.count(F.lit(1)).alias("lines"))
    codes = [r.code for r in rules]
    grid = spark.createDataFrame(list(combinations_with_replacement(sorted(codes), 2)), "rule_a string, rule_b string")
    return grid.join(counts, ["rule_a", "rule_b"], "left").select(
        "rule_a", "rule_b", F.coalesce("lines", F.lit(0)).cast("long").alias("lines")
    )


def exact_match_on_keys(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[str, ...] = ("national_id", "birth_date"),
    guarded: bool = False,
) -> DataFrame:
    """Ad hoc exact linkage on 1 to 5 chosen key columns, optionally guarded."""
    src = LinkageInputs(spark, data_dir)
    return ex.match_on_keys(_lines(src), src.registry(), list(keys), guarded=guarded)


def fuzzy_block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows, fuzzy-stage lines and candidate pairs of every (sex, birth instant) block."""
    src = LinkageInputs(spark, data_dir)
    lines, registry = _lines(src), src.registry()
    pairs = ex.exact_cascade(lines, registry, exact_rules(src.rules()))
    rest = unmatched(lines, pairs)
    block = ["sex", "birth_ts"]
    usable = F.col("sex").isNotNull() & F.col("birth_ts").isNotNull()
    reg = registry.where(usable).groupBy(*block).agg(F.count(F.lit(1)).alias("registry_rows"))
    probe = rest.where(usable).groupBy(*block).agg(F.count(F.lit(1)).alias("probe_lines"))
    return reg.join(probe, block).select(
        *block, "registry_rows", "probe_lines", (F.col("registry_rows") * F.col("probe_lines")).alias("candidate_pairs")
    )


def approx_block_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, largest and p50/p90/p99 sizes of the (sex, birth instant) blocks.

    Block sizes come from one aggregate; the quantiles from Spark's
    approximate percentile sketch (relative rank error 1/10000).
    """
    reg = LinkageInputs(spark, data_dir).registry()
    sizes = (
        reg.where(F.col("sex").isNotNull() & F.col("birth_ts").isNotNull())
        .groupBy("sex", "birth_ts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    out = sizes.agg(F.count(F.lit(1)).alias("blocks"), q.alias("q"), F.max("n").alias("max_rows"))
    return out.select(
        "blocks",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        F.col("max_rows").cast("long"),
    )


def approx_distinct_people_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct ids per birth year (HyperLogLog++, 1% relative error)."""
    reg = LinkageInputs(spark, data_dir).registry()
    return reg.groupBy(F.year("birth_ts").alias("birth_year")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("national_id", 0.01).alias("people")
    )


def fuzzy_match_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """A faster F02: only people whose full names share a bucket of min-hashes are compared.

    Every returned row is a row of F02; a few of F02's rows may be missing.
    """
    src = LinkageInputs(spark, data_dir)
    rest, registry, rules = _fuzzy_input(src)
    rule = next(r for r in fuzzy_rules(rules) if r.code == "F02")
    return approximate_rule_pairs(rest, registry, rule)
