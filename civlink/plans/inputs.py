"""The linkage tables of one data folder, read and prepared on demand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civlink.operators.prepare import prepare_probe, prepare_registry
from civlink.operators.rules import Rule, load_rules
from civlink.sources import tables as tb


@dataclass
class LinkageInputs:
    """Registry, probe, batches, rule book and reviews stored under `data_dir`."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, name)

    def registry_raw(self) -> DataFrame:
        return self.table(tb.REGISTRY)

    def probe_raw(self) -> DataFrame:
        return self.table(tb.PROBE)

    def batches(self) -> DataFrame:
        return self.table(tb.BATCHES)

    def reviews(self) -> DataFrame:
        return self.table(tb.REVIEWS)

    def rules(self) -> tuple[Rule, ...]:
        return load_rules(self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{tb.RULES}.parquet"))

    def registry(self, fill_names: bool = True) -> DataFrame:
        return prepare_registry(self.registry_raw(), fill_names=fill_names)

    def lines(self, fill_names: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
        return prepare_probe(self.probe_raw(), fill_names=fill_names, extra=extra)
