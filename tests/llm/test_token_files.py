"""Token files: the ids read back against the tokenizer library's own."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from civlink.llm import jobs, token_files
from civlink.llm.token_counts import read_tokenizer

PIECES = ["a", "the", "ing", " ", "  ", "\n", "\t", "'s", "'", "é", "日本", "\x1c", "\x85", " ", "　", "1", "!", "##", ".'", "_", "×", "о", "😀", "\x00"]


def _library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_parts_between_spaces_encode_like_whole_texts():
    rng, library = random.Random(8), _library()
    encoder = token_files.TextEncoder(read_tokenizer())
    texts = ["".join(rng.choices(PIECES + ["<|endoftext|>"] * (i % 2), k=rng.randrange(25))) for i in range(6000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == _ids(library, text)[:-1], text


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 5000, np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids)) == ids).all()


def test_documents_come_back_in_order(spark):
    rng, library = random.Random(9), _library()
    docs = [(i, "".join(rng.choices(PIECES, k=rng.randrange(30)))) for i in rng.sample(range(10_000), 300)]
    docs += [(20_000, None), (20_001, ""), (20_002, "long text " * 3000), (None, "no id"), (docs[0][0], docs[0][1])]
    table = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, start int").repartition(5)
    blocks = token_files.write_tokens(table, read_tokenizer(), ids_per_block=512)
    assert blocks.agg({"n_ids": "max"}).first()[0] == 512

    expected, stream = [], []
    for doc_id, text in sorted(docs, key=lambda doc: -1 if doc[0] is None else doc[0]):
        ids = _ids(library, text)
        expected.append((doc_id, len(stream), len(ids), ids))
        stream += ids
    found = token_files.read_documents(blocks).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found] == expected
    for start, count in ((0, 10), (500, 1000), (len(stream) - 3, 10), (len(stream), 5)):
        assert token_files.read_span(blocks, start, count).tolist() == stream[start : start + count]


def test_empty_table(spark):
    blocks = token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer())
    assert token_files.read_documents(blocks).count() == 0


def test_index_of_a_table(spark, tmp_path):
    texts = ["One text.", None, "Another one"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    encoded = [np.array(_ids(_library(), text), "<u4").tobytes() for text in texts]
    found = jobs.token_file_index(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["ids_crc32"]) for r in found] == [(len(ids) // 4, zlib.crc32(ids)) for ids in encoded]
