"""Learned text judgements: held-out accuracy on invented texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from civlink.llm import quality

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "eit", "ber"], "cc": ["ção", "nho", "lha", "que"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(words))


def _walk(trees, x):
    """One row's score, node by node."""
    total = trees.base
    for features, thresholds, leaves in zip(trees.features, trees.thresholds, trees.leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if x[features[node]] > thresholds[node] else 1)
        total += leaves[node - len(features)]
    return total


def test_flat_trees_score_like_a_walk_through_them():
    rng = np.random.default_rng(6)
    x = rng.random((500, len(quality.STATISTICS)))
    trees = quality.fit_trees(x, (x[:, 1] > 0.4).astype(float), np.array(list(quality.STATISTICS.values())))
    assert np.allclose(trees.score(x), [_walk(trees, row) for row in x])


def _counts(text):
    """The same statistics, word by word."""
    words = text.split() if text else []
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines, repeated = set(), 0
    for line in (text or "").split("\n"):
        repeated += bool(line.strip()) and line in lines
        lines.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_text_statistics():
    rng = random.Random(3)
    pieces = ["a", "b", "é日", " ", "\n", "\t", "\n\n", "x#|", "A", "same line\n"]
    texts = [None, "", " \n", *("".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(400))]
    assert [quality.count(text)[0] for text in texts] == [_counts(text) for text in texts]


def test_quality_trees_are_monotonic_and_accurate(spark):
    rng = np.random.default_rng(4)
    x = rng.random((3000, len(quality.STATISTICS)))
    signs = np.array(list(quality.STATISTICS.values()))
    good = ((x[:, 2] < 0.5) & (x[:, 0] > 0.2)) ^ (rng.random(3000) < 0.05)
    trees = quality.fit_trees(x[:2000], good[:2000].astype(float), signs)
    assert ((trees.score(x[2000:]) > 0) == good[2000:]).mean() > 0.9
    for f in np.flatnonzero(signs):
        moved = np.repeat(x[:50], 20, axis=0)
        moved[:, f] = np.tile(np.linspace(0, 1, 20), 50)
        assert (np.diff(trees.score(moved).reshape(50, 20), axis=1) * signs[f] >= -1e-9).all()


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, 1), ("", 0), ("word " * 60, 1), (" ".join(map(str, range(60))), 1)], "text string, quality int")
    found = quality.judge(docs, quality.train(docs.where("quality = 1"))).collect()
    assert [(r["base_failed"], r["kept"]) for r in found] == [(True, False)] * 3 + [(False, True)]
