"""The corpus jobs: each applies one operator to a whole table of `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civlink.llm import (
    byte_bpe,
    filter_audit,
    fingerprints,
    html_text,
    language,
    lexical_search,
    mixing,
    near_dedup,
    quality,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from civlink.session import stored

# Which sites page_verdicts admits: (host, start of the path, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    found = near_dedup.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones.

    A hash of the id holds a quarter out, on which the predictions can be judged.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).drop("text")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.grade(docs, toxicity.train(docs, labels)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, in training order.

    position is the moment at which a document is first read; those never read come last.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    # The texts are read once; the mix goes over their sizes several times.
    mixed = mixing.mix(stored(docs, "sizes")).withColumn("position", F.get("passes", F.lit(0))["position"])
    return mixed.orderBy(F.asc_nulls_last("position"), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "position", "passes"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like good text, learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    return quality.judge(docs, quality.train(docs, labels)).drop("text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell a half-edited text from another one."""
    return fingerprints.compare_edited(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as tokens and back, summed up by digests that other encoders can be held against."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, byte_bpe.read_table(), check=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages the site rules admit, and by which rule."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.judge(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether that exceeds a context of 512."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_prefixes(docs, token_counts.read_tokenizer())
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes at each step of every order, per language."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = filter_audit.audit(docs, _table(spark, data_dir, "labels").select("doc_id", "quality", "toxic"))
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return found.select("part", "filter_order", "step", *counts)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in the token files, with a checksum of the ids read back."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    blocks = token_files.write_tokens(docs, token_counts.read_tokenizer())
    return token_files.read_documents(blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find where its text may come from."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
