"""The corpus jobs on a small folder: what they compute besides their operators."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from civlink.llm import jobs
from civlink.llm.token_counts import counter, read_tokenizer

TEXTS = ["Die Katze schläft.", "the cat sleeps <|endoftext|>", None, "", "word " * 600, "el gato duerme\tya"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("jobs"))
    docs = [(i, text, ["de", "en", None, "es", "en", "es"][i], f"s{i % 2}") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{base}/documents.parquet")
    return base


def test_held_out_documents(spark, folder):
    found = {r["doc_id"]: r["held_out"] for r in jobs.document_languages(spark, folder).collect()}
    assert found == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(TEXTS))}


def test_token_counts_and_sizes(spark, folder):
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.document_token_counts(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        n_tokens = int(sum(b if b < 128 else b - 256 for b in counter(read_tokenizer()).steps(text or "")))
        assert found[i] == (len((text or "").encode()), n_tokens, n_tokens > 512)


def test_source_mix_lists_documents_in_training_order(spark, folder):
    found = jobs.source_mix(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in found} == {i: len((text or "").split()) for i, text in enumerate(TEXTS)}
    read = [r["position"] for r in found if r["position"] is not None]
    assert read == sorted(read) and all(r["position"] is None for r in found[len(read) :])
