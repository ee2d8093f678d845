"""Structured Streaming linkage of arriving probe lines against a static registry.

Linking a line depends only on the line and the registry, so every
micro-batch is linked on its own with the batch definitions. Each micro-batch
(foreachBatch) writes, under the output folder and keyed by its epoch id:

- `lines/epoch=N`: the new distinct lines it linked, with received_at and the
  line's rule (NULL when unmatched);
- `matches/epoch=N`: their pairs.

Spark's state store remembers which lines have arrived, so a copy delivered again,
however late, is linked once, and no micro-batch reads what earlier ones wrote. The
state holds one key per line, on the executors' disks (RocksDB) and in the stream's
checkpoint. That checkpoint also records finished epochs: a restart re-runs at most the
unfinished epoch, with the state from before it, and overwrites that epoch's folders, so
nothing is repeated or lost. No watermark is used; late lines are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from civlink.operators.exact import LINE_KEY
from civlink.operators.rules import Rule
from civlink.plans.linkage import index_registry, link
from civlink.session import materialize

LINES_SCHEMA = "batch_id bigint, line_no bigint, received_at timestamp, rule string, epoch bigint"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MATCH_SCHEMA = "batch_id bigint, line_no bigint, registry_id string, rule string, score double, epoch bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream that keeps its state in RocksDB; the session's own setting stays as it was.

    A stream takes its settings when it starts, or from its checkpoint when it resumes.
    """
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKS_DB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def link_stream(
    lines_stream: DataFrame,
    registry_raw: DataFrame,
    rules: Sequence[Rule],
    out_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start linking a stream of probe rows; returns the StreamingQuery.

    With available_now the query processes what is there and stops; else it
    runs until stopped, one micro-batch per trigger.
    """
    out = out_dir.rstrip("/")
    # The registry side of every rule is built once and shared by all micro-batches.
    index = index_registry(registry_raw, rules)

    def link_epoch(batch: DataFrame, epoch_id: int) -> None:
        fresh = materialize(batch)
        result = link(registry_raw, fresh, rules, index=index)
        per_line = result.matches.groupBy(*LINE_KEY).agg(F.first("rule").alias("rule"))
        lines = fresh.select(*LINE_KEY, "received_at").join(per_line, list(LINE_KEY), "left")
        _write(lines, f"{out}/lines/epoch={epoch_id}")
        _write(result.matches, f"{out}/matches/epoch={epoch_id}")

    new_lines = lines_stream.dropDuplicates(list(LINE_KEY))
    writer = new_lines.writeStream.foreachBatch(link_epoch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, lines_stream.sparkSession)


def stream_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All pairs linked so far by a stream writing to out_dir."""
    return _read(spark, f"{out_dir.rstrip('/')}/matches", MATCH_SCHEMA).drop("epoch")


def stream_counts_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct lines per (UTC day of arrival, rule) linked so far; rule NULL for unmatched."""
    lines = _read(spark, f"{out_dir.rstrip('/')}/lines", LINES_SCHEMA)
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86400)).cast("int"))
    return lines.groupBy(day.alias("received_day"), "rule").agg(F.count(F.lit(1)).alias("lines"))
