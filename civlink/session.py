"""Session helpers: where to cut lineage and where jobs may write."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# While it is on, Spark deletes the shuffle files of a query as soon as the query has ended.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, or None when none is configured.

    Uses the SparkContext's checkpoint directory; when that is unset but the
    session names one in spark.checkpoint.dir, that folder is adopted.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get())
    named = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if named:
        sc.setCheckpointDir(named)
        current = sc._jsc.sc().getCheckpointDir()
        return str(current.get()) if current.isDefined() else named
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a reused intermediate result.

    Writes a reliable checkpoint to the cluster's checkpoint folder, which
    survives the loss of executors. Without a checkpoint folder the result is
    persisted (memory, then disk) with its lineage kept, so lost blocks are
    recomputed.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for a job's written tables.

    Under `base` when given, else under the cluster's checkpoint folder.
    """
    root = base or checkpoint_dir(spark)
    if root is None:
        raise ValueError("no output folder: pass one or configure spark.checkpoint.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Compute a result once, write it as a Parquet table and read it back.

    The table is `<folder>/<name>`, which must not exist yet, or else a new folder
    under the cluster's shared checkpoint folder, so it survives the loss of executors
    and is read column by column. Without either folder the result is persisted.
    Once the table is written, the files shuffled for it are deleted, so a chain of such
    steps takes the disk of its largest step, not of all together.
    """
    spark = df.sparkSession
    if folder is None and checkpoint_dir(spark) is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = output_dir(spark, name) if folder is None else f"{folder.rstrip('/')}/{name}"
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
