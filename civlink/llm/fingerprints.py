"""Document fingerprints by consistent weighted sampling of words.

A text is a bag of words, each weighted by how often it occurs. Every sample of the
fingerprint picks one word together with a quantised weight, in such a way that two
texts pick the same with a chance equal to their generalised Jaccard similarity: the
shared weight divided by the joint weight. The share of equal samples of two
fingerprints therefore estimates the similarity of the texts.

The random numbers of a word (two gamma variates and one uniform per sample) follow
from its hash, so fingerprints of different jobs and machines can be compared.

Defined results: NULL counts as the empty text; a text without words has the empty
fingerprint, which is like itself (1) and unlike any other (0).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civlink.llm.words import mix, word_hashes

SAMPLES = 64
# Texts are fingerprinted together, up to this many characters at a time, as they share most words.
BATCH_CHARS = 3_000_000
ROWS_PER_PART = 5_000
MOST_PARTS = 10_000

_SEEDS = mix(np.arange(1, 3 * SAMPLES + 1, dtype=np.uint64)).reshape(3, 1, SAMPLES)
_ROWS_AT_ONCE = 256


def _halves(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two uniform variates in (0, 1) from each 64-bit hash."""
    scale = np.float32(2**-32)
    parts = (hashed >> np.uint64(32)), (hashed & np.uint64(0xFFFFFFFF))
    return tuple(np.clip(part.astype(np.float32) * scale, np.float32(1e-9), np.float32(0.9999999)) for part in parts)


def _draws(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each weighted word, SAMPLES numbers: the draw in the high, what it stands for in the low half."""
    out = np.empty((len(words), SAMPLES), np.uint64)
    for start in range(0, len(words), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        word, weight = words[rows, None], np.log(weights[rows, None].astype(np.float32))
        u1, u2 = _halves(mix(word ^ _SEEDS[0]))
        u3, u4 = _halves(mix(word ^ _SEEDS[1]))
        identity = mix(word ^ _SEEDS[2])
        shift = _halves(identity)[0]
        step = -np.log(u1 * u2)
        level = np.floor(weight / step + shift)
        draw = np.log(-np.log(u3 * u4)) - step * (level - shift + 1)
        bits = draw.view(np.uint32)
        ordered = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        chosen = (identity + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        out[rows] = (ordered << np.uint64(32)) | chosen
    return out


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The fingerprint of each text: SAMPLES 16-bit numbers, or none for a text without words."""
    bags = []
    for text in texts:
        words = np.sort(word_hashes(text.encode()))
        starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.empty(0, np.int64)
        bags.append((words[starts], np.diff(starts, append=len(words))))
    words, weights = (np.concatenate([bag[i] for bag in bags]) for i in (0, 1))
    _, first, place = np.unique(mix(words + mix(weights.astype(np.uint64))), return_index=True, return_inverse=True)
    draws = _draws(words[first], weights[first])
    out, start = [], 0
    for bag, _ in bags:
        rows = place[start : start + len(bag)]
        out.append(draws[rows].min(axis=0).astype(np.uint16) if len(rows) else np.empty(0, np.uint16))
        start += len(bag)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return float((a == b).mean())


def _swap_second_half(text: str, other: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _compare(ids: list, texts: list[str]) -> pd.DataFrame:
    """Rows for all texts but the last, which is only the neighbour of the one before."""
    edited = [_swap_second_half(text, after) for text, after in zip(texts, texts[1:])]
    prints = fingerprints(texts + edited)
    own, after, changed = prints[: len(ids)], prints[1 : len(texts)], prints[len(texts) :]
    return pd.DataFrame(
        {
            "doc_id": pd.array(ids, "Int64"),
            "n_chars": [len(text) for text in texts[:-1]],
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": [p.astype(">u2").tobytes().hex() for p in own],
            "edited_fingerprint": [p.astype(">u2").tobytes().hex() for p in changed],
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
            "near_next": [likeness(a, b) for a, b in zip(own, after)],
        }
    )


def _compare_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come by falling doc_id; the first guest row is the neighbour of the last own row."""
    ids, texts, chars, first = [], [], 0, None
    for batch in batches:
        for doc_id, text, guest in zip(batch["doc_id"].array, batch["text"], batch["guest"]):
            text = text or ""
            first = text if first is None else first
            texts.append(text)
            if guest:
                if ids:
                    yield _compare(ids, texts)
                return
            chars += len(text)
            if chars > BATCH_CHARS and ids:
                yield _compare(ids, texts)
                ids, texts, chars = [], [text], len(text)
            ids.append(doc_id)
    if ids:
        yield _compare(ids, [*texts, first])


def compare_edited(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise a half-edited text, for each row (doc_id, text).

    The edited text is the document with its second half replaced by the start of the
    next document in falling order of doc_id; the first follows the last. Returns the
    fingerprints of both and their likeness (near_edited), and the likeness to the next
    document (near_next). Rows without an id come last; rows with equal ids go by a
    hash of their text.

    Texts are shuffled once, into ranges of ids. The document with a range's highest id
    also goes to the range above as its last row's neighbour.
    """
    docs = docs.select("doc_id", "text")
    parts = max(1, min(MOST_PARTS, docs.count() // ROWS_PER_PART))
    found = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 10 * MOST_PARTS)).first()[0]
    highest = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("array<struct<part int, guest boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        part = np.where(known, np.searchsorted(highest, ids.fillna(0).to_numpy(np.int64)), 0)
        tops = known & np.isin(ids.fillna(0).to_numpy(np.int64), highest)
        above = (part + 1) % max(1, len(highest))
        return pd.Series([[(p, False), (a, True)] if top else [(p, False)] for p, a, top in zip(part, above, tops)])

    dealt = docs.select("doc_id", "text", F.explode(places("doc_id")).alias("place")).select("doc_id", "text", "place.*")
    dealt = dealt.repartitionById(max(1, len(highest)), F.col("part"))
    ordered = dealt.sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    return ordered.mapInPandas(_compare_in_order, f"{schema}, near_edited double, near_next double")
