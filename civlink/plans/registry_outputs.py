"""Registry self-linkage: likely repeated enrolments and their clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.operators.exact import repeated_keys
from civlink.operators.graph import connected_components
from civlink.operators.rules import standard_rule
from civlink.plans.inputs import LinkageInputs
from civlink.session import stored

# Registry rows agreeing on the keys of these exact rules are linked.
SELF_LINK_RULES = ("D04", "D05")


def _keyed_ids(registry: DataFrame) -> DataFrame:
    """Distinct (rule, key, id) of the self-link rules; most keys held by one row are left out."""
    keys = repeated_keys(registry, [standard_rule(code) for code in SELF_LINK_RULES])
    return keys.select("rule", "key", F.col("registry_id").alias("id")).distinct()


def registry_self_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different ids whose names, sex and birth date agree exactly (D04 or D05 keys).

    Copies collapse to one (rule, key, id) row before the self-join, so a key
    held by many copies of one person yields no pairs.
    """
    ids = _keyed_ids(LinkageInputs(spark, data_dir).registry())
    a, b = ids.alias("a"), ids.alias("b")
    pairs = a.join(b, (F.col("a.rule") == F.col("b.rule")) & (F.col("a.key") == F.col("b.key"))).where(
        F.col("a.id") < F.col("b.id")
    )
    return pairs.groupBy(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).agg(
        F.array_sort(F.collect_set(F.col("a.rule"))).alias("via")
    )


def registry_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the self-link graph: smallest id and size per id.

    The graph has the same components as the self-link pairs, but each key
    group is joined as a star to its smallest id rather than as all pairs, so a
    key shared by very many ids adds edges in proportion to its ids.
    """
    ids = stored(_keyed_ids(LinkageInputs(spark, data_dir).registry()), "shared-keys")
    heads = ids.groupBy("rule", "key").agg(F.min("id").alias("head"))
    edges = ids.join(heads, ["rule", "key"]).where(F.col("id") != F.col("head")).select(
        F.col("head").alias("src"), F.col("id").alias("dst")
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("national_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
