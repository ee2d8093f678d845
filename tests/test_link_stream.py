"""The streaming linkage: late copies, stops and restarts give the batch linkage's result."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from civlink.plans.inputs import LinkageInputs
from civlink.plans.link_outputs import link_records
from civlink.session import checkpoint_dir
from civlink.streaming import link_stream as streaming

PAIR = ["batch_id", "line_no", "registry_id", "rule"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*PAIR).collect())


@pytest.fixture
def arriving(spark, data_root):
    """A function that lands a part of the lines, and one that runs the stream on what has landed."""
    folder = f"{data_root}/sf0.001"
    src = LinkageInputs(spark, folder)
    base = f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex}"
    lines = src.probe_raw()

    def land(part):
        lines.where(part).coalesce(1).write.mode("append").parquet(f"{base}/landing")

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
        query = streaming.link_stream(stream, src.registry_raw(), src.rules(), f"{base}/out", f"{base}/checkpoint")
        query.awaitTermination()
        return query

    return folder, f"{base}/out", land, run


def test_late_copies_and_a_stop_between_the_writes(spark, arriving, monkeypatch):
    folder, out, land, run = arriving
    setting = spark.conf.get(streaming.STATE_STORE_CONF)
    land("line_no % 2 = 0")
    run()
    land("line_no % 4 < 2")
    write = streaming._write

    def stop_before_matches(df, path):
        if "/matches/" in path:
            raise RuntimeError("stopped between the writes")
        write(df, path)

    monkeypatch.setattr(streaming, "_write", stop_before_matches)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(streaming, "_write", write)
    # Every line once more: those of the first runs are late copies.
    land("true")
    query = run()
    found = streaming.stream_matches(spark, out)
    assert _rows(found) == _rows(link_records(spark, folder))
    lines = LinkageInputs(spark, folder).probe_raw().select("batch_id", "line_no").distinct().count()
    counts = streaming.stream_counts_by_day(spark, out)
    assert counts.agg(F.sum("lines")).first()[0] == lines
    # The state store holds each line's key once; the session's own setting is untouched.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == lines
    assert spark.conf.get(streaming.STATE_STORE_CONF) == setting
