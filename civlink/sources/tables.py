"""Loading the linkage tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRY = "civil_registry"
PROBE = "probe_records"
BATCHES = "probe_batches"
RULES = "match_rules"
REVIEWS = "clerical_reviews"

# Person columns, in the order the registry stores them.
REGISTRY_COLUMNS = (
    "national_id",
    "given_names",
    "surnames",
    "full_name",
    "sex",
    "birth_date",
    "mother_id",
    "father_id",
    "initials",
    "death_date",
    "birth_place",
    "remarks",
)

# Linkage fields a probe line may carry, in submission order.
PROBE_FIELDS = (
    "national_id",
    "given_names",
    "surnames",
    "full_name",
    "sex",
    "birth_date",
    "mother_id",
    "father_id",
)


# A table of fewer file splits and bytes than this is dealt anew to as many partitions.
SMALL_TABLE_SPLITS = 16
SMALL_TABLE_BYTES = 16 << 20


def _stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the Parquet files under `path`, without reading them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as `<data_dir>/<name>.parquet`, dealt out when small.

    Stored as one row group, a small table would otherwise run its per-row work (key
    explosion, name profiles) in a single task. Larger tables are read as they are
    stored: dealing them out would write several times their size to disk.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    few = df.rdd.getNumPartitions() < SMALL_TABLE_SPLITS
    return df.repartition(SMALL_TABLE_SPLITS) if few and _stored_bytes(spark, path) < SMALL_TABLE_BYTES else df


def read_records(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV of person records with every column as a string.

    Empty fields become NULL; spaces inside fields are kept as delivered. Files
    with line breaks inside quoted fields need multi_line, which reads each file
    in one task.
    """
    reader = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .option("multiLine", multi_line)
        .option("escape", '"')
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
