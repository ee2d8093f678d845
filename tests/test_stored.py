"""Stored results leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from civlink.session import CLEANUP_CONF, stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in found if name.startswith("shuffle_") and name.endswith(".data")}


def test_shuffle_files_go_once_the_table_is_written(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP_CONF)
    table = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).agg(F.sum("id").alias("n")), "sums")
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == 10 and spark.conf.get(CLEANUP_CONF) == setting
