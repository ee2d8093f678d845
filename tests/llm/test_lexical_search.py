"""Ranked lexical search against a plain scoring of every document."""

from __future__ import annotations

import math
import random

import pytest

from civlink.llm import lexical_search
from civlink.llm.lexical_search import search, term_counts


def _brute_force(docs, items, top):
    counts = [(doc_id, term_counts(text)) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 100 - 75 + 75 * c.total() * n // total
            score = 0
            for term, uses in term_counts(text).items():
                df = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += uses * weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            if score:
                scored.append((-score, -1 if doc_id is None else doc_id, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return found


def _table(spark, rows, key):
    return spark.createDataFrame([(*row, "clash") for row in rows], f"{key} long, text string, term string")


def _key(row):
    return tuple(-1 if value is None else value for value in row)


def test_same_ranking_as_scoring_every_document(spark, monkeypatch):
    # Few documents a slice and items a bundle, so that several of each take part.
    monkeypatch.setattr(lexical_search, "DOCS_PER_SLICE", 60)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_BUNDLE", 4)
    monkeypatch.setattr(lexical_search, "OWNER_SHARES", (0.02, 0.2))
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(4000)] + ["Über", "über", "ÜBER", "x-ray", "THE", "the"] * 20
    docs = [(i, rng.choice(" \n,_").join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)] + [(None, docs[9][1]), (5, docs[5][1]), (400, None), (401, ""), (402, "?! _"), (403, "the " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 15)))) for i in range(12)]
    items += [(20, docs[7][1]), (21, None), (22, "nowhere"), (23, "the the The")]
    found = search(_table(spark, docs, "doc_id"), _table(spark, [*items, items[0]], "item_id"), top=7).collect()
    assert sorted(map(tuple, found), key=_key) == sorted(_brute_force(docs, items, 7), key=_key)


@pytest.mark.parametrize("empty", ["docs", "items"])
def test_empty_tables(spark, empty):
    docs, items = _table(spark, [(1, "a b")], "doc_id"), _table(spark, [(1, "a")], "item_id")
    found = search(docs.where("false"), items) if empty == "docs" else search(docs, items.where("false"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.count() == 0
