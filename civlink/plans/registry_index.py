"""A registry prepared once, stored, and linked against from then on.

The index holds the registry's side of every rule: the usable keys of the exact rules, and
the comparable names for the fuzzy ones. The keys, which are the larger
part, are bucketed by the columns they are joined on, so a linkage reads them in place and
shuffles only its own lines. Linking from an index never reads the registry.

Bucketed files need a table definition to be read as such. Opening an index adds one to
the session's catalog, under a name made from the index folder; the files stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.operators import exact as ex
from civlink.operators import fuzzy as fz
from civlink.operators.exact import LINE_KEY
from civlink.operators.prepare import prepare_registry
from civlink.operators.rules import Rule, exact_rules, fuzzy_rules, load_rules
from civlink.plans.inputs import LinkageInputs
from civlink.plans.link_outputs import MATCH_COLUMNS, UNMATCHED_COLUMNS
from civlink.plans.linkage import RegistryIndex, link
from civlink.session import output_dir, stored

KEY = ("rule", "key_hash", "key_check")
KEY_SCHEMA = "rule string, key_hash bigint, key_check bigint, registry_id string"


def _table_name(folder: str) -> str:
    return f"registry_keys_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def _key_table(spark: SparkSession, folder: str, buckets: int) -> str:
    """Define the bucketed table of exact keys at `folder`/keys, unless the session has it."""
    name, columns, path = _table_name(folder), ", ".join(KEY), folder.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({KEY_SCHEMA}) USING parquet "
        f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets} BUCKETS LOCATION '{path}/keys'"
    )
    return name


def write_index(registry_raw: DataFrame, rule_book: DataFrame, folder: str, buckets: int | None = None) -> None:
    """Prepare the registry for the rules of a rule book and store it in `folder`, which must be new.

    `buckets` defaults to the session's number of shuffle partitions; linkages with that
    setting read the keys without a shuffle.
    """
    spark, folder = registry_raw.sparkSession, folder.rstrip("/")
    rules = load_rules(rule_book)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    registry = stored(prepare_registry(registry_raw), "prepared-registry")
    if exact_rules(rules):
        keys = ex.registry_keys(registry, exact_rules(rules))
        name = _key_table(spark, folder, buckets)
        keys.repartition(buckets, *KEY).sortWithinPartitions(*KEY).write.insertInto(name)
    for i, group in enumerate(fz.groups(fuzzy_rules(rules))):
        stored(fz.prepare_registry_side(registry, *fz.side_key(group)), f"names-{i}", folder)
    stored(rule_book.coalesce(1), "rules", folder)
    # Written last: an index without it is not finished.
    stored(spark.createDataFrame([(buckets,)], "buckets int"), "index", folder)


def open_index(spark: SparkSession, folder: str) -> tuple[RegistryIndex, tuple[Rule, ...]]:
    """A stored index and the rules it was made for; the driver reads its rule book only."""
    folder = folder.rstrip("/")
    buckets = spark.read.parquet(f"{folder}/index").first()["buckets"]
    rules = load_rules(spark.read.parquet(f"{folder}/rules"))
    keys = spark.table(_key_table(spark, folder, buckets)) if exact_rules(rules) else None
    sides = {}
    for i, group in enumerate(fz.groups(fuzzy_rules(rules))):
        sides[fz.side_key(group)] = spark.read.parquet(f"{folder}/names-{i}")
    return RegistryIndex(registry=None, exact_keys=keys, fuzzy_sides=sides), rules


def folder_lines(probe: DataFrame, batches: DataFrame) -> DataFrame:
    """The distinct lines of known batches with `folder`, the part of the batch's file name before its last slash."""
    folder = F.regexp_extract("file_name", r"(?s)^(.*)/[^/]*\z", 1).alias("folder")
    return probe.dropDuplicates(LINE_KEY).join(batches.select("batch_id", folder), "batch_id")


def _write_by_folder(rows: DataFrame, path: str) -> DataFrame:
    """Write rows with a partition per folder, large ones by many tasks, and read them back.

    A partition is named by a hash, as folder names can be empty or too long for a path.
    """
    keyed = rows.withColumn("folder_key", F.sha2("folder", 256)).hint("rebalance", "folder_key")
    keyed.write.partitionBy("folder_key").parquet(path)
    return rows.sparkSession.read.schema(keyed.schema).parquet(path).drop("folder_key")


def link_folders(
    spark: SparkSession, index_dir: str, probe: DataFrame, batches: DataFrame, out_dir: str, folders: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Link the lines of all folders, or of those named, from a stored index.

    Writes `matches` and `unmatched`, each with a partition per folder, to `out_dir`, and
    returns both. A line's pairs depend on the line and the index only, so folders can be
    linked together, alone or again with the same result.
    """
    index, rules = open_index(spark, index_dir)
    lines = folder_lines(probe, batches)
    if folders is not None:
        lines = lines.where(F.col("folder").isin(list(folders)))
    lines = stored(lines, "folder-lines")
    found = link(None, lines.drop("folder"), rules, index=index)
    named = lines.select("folder", *LINE_KEY)
    base = out_dir.rstrip("/")
    matches = found.matches.join(named, LINE_KEY).select("folder", *MATCH_COLUMNS)
    missing = found.unmatched.join(named, LINE_KEY).select("folder", *UNMATCHED_COLUMNS)
    return _write_by_folder(matches, f"{base}/matches"), _write_by_folder(missing, f"{base}/unmatched")


def link_registry_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The matches of every submitted folder, linked against a registry that is prepared once.

    Writes the index, then the matches and unmatched lines per folder, to `out_dir` or to a
    new folder under the checkpoint folder.
    """
    base = (out_dir or output_dir(spark, "registry-index")).rstrip("/")
    src = LinkageInputs(spark, data_dir)
    write_index(src.registry_raw(), src.table("match_rules").coalesce(1), f"{base}/index")
    return link_folders(spark, f"{base}/index", src.probe_raw(), src.batches(), f"{base}/linked")[0]
