"""Token ids in files: fixed-size blocks, split into byte planes and compressed.

The documents are encoded in ascending doc_id order into one long stream of ids, each
document ending with a special id. The stream is cut into blocks of a fixed number of ids.
Within a block the first bytes of all ids come first, then all second bytes, and so on;
such planes hold like with like, and zstandard makes them much smaller than whole ids. The
upper planes are mostly zeros and vanish.

The files are Parquet tables of blocks. Besides its planes, a block lists the documents it
holds and where they begin, which is the index: it is read without touching any plane.
Each task encodes one range of doc_ids and begins a new block, so only the last block of
a task is short. `start` and the blocks' places count from the start of that range;
read_documents and read_span turn them into places in the whole stream.

Defined results: NULL counts as the empty text, of which only the end id remains; NULL ids
come first; rows with the same doc_id are all written, in the order of a hash of their texts;
other columns are ignored; a text of any length is spread over as many blocks as it needs;
an empty table gives no blocks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civlink.session import stored

IDS_PER_BLOCK = 1 << 16
END_ID = 0
LEVEL = 1
MOST_REMEMBERED = 1_500_000
# Texts that are encoded together, which bounds the working memory.
TEXTS_AT_ONCE = 256

BLOCKS = (
    "part int, start long, n_ids int, planes array<binary>, doc_ids array<long>, doc_starts array<long>, doc_sizes array<long>"
)
# Stands for a missing doc_id, as pandas has no whole numbers besides NULL.
NO_ID = -(1 << 63)
_ID = np.dtype("<u4")
# Parts of a text that never share a token with their neighbours: a word of Latin letters or a run of
# signs, with the space before it; a line break; else all up to the next space that a word follows.
_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:-@\[-`{-~"
_PART = re.compile(
    rf" ?[{_LETTERS}]++(?=[\s{_SIGNS}]|\Z)| ?[{_SIGNS}]++(?=[\s{_LETTERS}]|\Z)|\n(?=\S)|.+?(?= \S|\Z)", re.DOTALL
)


class TextEncoder:
    """Encodes texts with a tokenizer file's content; remembers the ids of parts of texts."""

    def __init__(self, tokenizer: str) -> None:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > MOST_REMEMBERED:
            self.known.clear()
        # A special token joins no part, but white space around it does not count as followed by a word.
        parts = [[text] if self.special.search(text) else _PART.findall(text) for text in texts]
        together = list(chain.from_iterable(parts))
        found = list(map(self.known.get, together))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = list({together[i] for i in missing})
        self.known.update(zip(new, self._encode(new)))
        for i in missing:
            found[i] = self.known[together[i]]
        ids = iter(found)
        for own in parts:
            yield b"".join(islice(ids, len(own)))


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> TextEncoder:
    """One per process."""
    return TextEncoder(tokenizer)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block, lowest bytes first."""
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    return [compress(plane.tobytes()) for plane in ids.astype(_ID).view(np.uint8).reshape(-1, _ID.itemsize).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block."""
    decompress = zstandard.ZstdDecompressor().decompress
    return np.column_stack([np.frombuffer(decompress(plane), np.uint8) for plane in planes]).view(_ID).ravel()


def _encoded(batches: Iterator[pd.DataFrame], encoder: TextEncoder) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.iloc[start : start + TEXTS_AT_ONCE]
            yield from zip(part["doc_id"], encoder.encode([text or "" for text in part["text"]]))


def _blocks(tokenizer: str, end_id: int, ids_per_block: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, end = TaskContext.get().partitionId(), np.array([end_id], _ID).tobytes()
        start, reached, waiting, docs = 0, 0, bytearray(), []

        def block(size: int) -> pd.DataFrame:
            ids = np.frombuffer(bytes(waiting[: size * _ID.itemsize]), _ID)
            row = (part, start, size, to_planes(ids), *map(list, zip(*docs)))
            return pd.DataFrame([row], columns=["part", "start", "n_ids", "planes", "doc_ids", "doc_starts", "doc_sizes"])

        for doc_id, text_ids in _encoded(batches, encoder(tokenizer)):
            ids = text_ids + end
            docs.append((doc_id, reached, len(ids) // _ID.itemsize))
            reached += len(ids) // _ID.itemsize
            waiting += ids
            while reached - start >= ids_per_block:
                yield block(ids_per_block)
                start += ids_per_block
                del waiting[: ids_per_block * _ID.itemsize]
                docs = [doc for doc in docs if doc[1] + doc[2] > start]
        if reached > start:
            yield block(reached - start)

    return pack


def write_tokens(
    docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = END_ID, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Encode rows (doc_id, text) into the table `tokens` of blocks, read back from its files.

    The table is written to `folder`, or to a new folder under the checkpoint folder.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.mapInPandas(_blocks(tokenizer, end_id, ids_per_block), BLOCKS), "tokens", folder)


def with_offsets(blocks: DataFrame) -> DataFrame:
    """Add offset, the ids in all earlier parts, from one total per part."""
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.join(totals.select("part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("offset")), "part")


def _pieces(whole: bool):
    """The ids of each document in a block: of those that lie in it whole, or of the others."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                doc_ids, starts, sizes = (np.array(c, np.int64) for c in (block.doc_ids, block.doc_starts, block.doc_sizes))
                first, last = np.maximum(starts, block.start), np.minimum(starts + sizes, block.start + block.n_ids)
                chosen = np.flatnonzero((last - first == sizes) == whole)
                if len(chosen):
                    ids = from_planes(block.planes)
                    found = {
                        "doc_id": doc_ids[chosen],
                        "start": block.offset + starts[chosen],
                        "n_tokens": sizes[chosen],
                        "at": first[chosen],
                        "ids": [ids[first[i] - block.start : last[i] - block.start].tobytes() for i in chosen],
                    }
                    yield pd.DataFrame(found)

    return unpack


def read_documents(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's place in the stream and its ids, end id included.

    ids are little-endian 32-bit numbers. Only documents that reach over the border of a
    block are put together by a shuffle.
    """
    schema = "doc_id long, start long, n_tokens long, at long, ids binary"
    placed = with_offsets(blocks)
    whole, cut = (placed.mapInPandas(_pieces(kind), schema) for kind in (True, False))
    joined = F.expr("listagg(ids) WITHIN GROUP (ORDER BY at)").alias("ids")
    found = whole.drop("at").unionByName(cut.groupBy("doc_id", "start", "n_tokens").agg(joined))
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def read_span(blocks: DataFrame, start: int, count: int) -> np.ndarray:
    """The `count` ids of the stream from position `start` on, from the blocks that hold them."""
    first = F.col("offset") + F.col("start")
    held = with_offsets(blocks).where((first < start + count) & (first + F.col("n_ids") > start))
    rows = held.select(first.alias("first"), "planes").orderBy("first").collect()
    if not rows:
        return np.empty(0, _ID)
    return np.concatenate([from_planes(row["planes"]) for row in rows])[start - rows[0]["first"] :][:count]
