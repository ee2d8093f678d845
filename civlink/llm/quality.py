"""Document quality from statistics of the text, judged by gradient-boosted trees.

Two plain rules come first: a text that is too short or mostly repeats itself fails.
The trees judge the rest. They are trained on labelled documents, with the direction
of some statistics fixed: more symbols or more repetition never improves a text's
score, whatever the sample suggests. Fitted trees are flat arrays of split features
and thresholds, so a batch of documents walks down all trees with array look-ups.

Defined results: a NULL text counts as one without words and fails the plain rules;
without labels of both kinds the trees accept everything. Columns named like the results
are replaced, others kept; texts of any length are read whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civlink.llm.samples import labelled_texts
from civlink.llm.words import shingle_hashes, word_hashes

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WIDTH = 3
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
# Distinct labelled texts of each kind that training reads at most.
SAMPLE_PER_LABEL = 10_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics the trees see, and how each may move the score: -1 never up, 0 freely.
STATISTICS = {
    "words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": 0,
    "digit_share": 0,
    "exclamation_share": -1,
    "words_per_line": 0,
}
TREES, DEPTH, BINS = 80, 3, 64
LEARNING_RATE, RIDGE, LEAST_GAIN = 0.15, 1.0, 1e-3


def count(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The COUNTS and the STATISTICS of one text."""
    raw = (text or "").encode()
    words = word_hashes(raw)
    by_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = int(by_byte.sum() - by_byte[0x80:0xC0].sum() - by_byte[list(SPACES)].sum())
    symbols = int(by_byte[list(SYMBOLS)].sum())
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    repeated_lines = len(lines) - len(set(lines))
    covered = np.zeros(len(words), bool)
    if len(words) >= REPEAT_WIDTH:
        windows = shingle_hashes(words, REPEAT_WIDTH)
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        repeated = np.zeros(len(windows), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        for i in range(REPEAT_WIDTH):
            covered[i : i + len(windows)] |= repeated
    n, n_chars, n_lines = max(1, len(words)), max(1, chars), max(1, len(lines))
    repeated_words = int(covered.sum())
    return (len(words), chars, symbols, repeated_lines, repeated_words), (
        np.log1p(len(words)),
        chars / n,
        symbols / n_chars,
        repeated_lines / n_lines,
        repeated_words / n,
        by_byte[0x41:0x5B].sum() / n_chars,
        by_byte[0x30:0x3A].sum() / n_chars,
        by_byte[0x21] / n_chars,
        n / n_lines,
    )


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, node i above nodes 2i+1 and 2i+2; one row per tree."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of good quality, one per row of statistics."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return total


def _grow(binned: np.ndarray, edges: list[np.ndarray], pull: np.ndarray, weight: np.ndarray, signs: np.ndarray):
    """One tree against the loss's slope `pull` and curvature `weight`, level by level.

    A split on a signed statistic must order its sides' values, and their midpoint
    bounds everything below, which keeps the whole tree monotonic.
    """
    inner = 2**DEPTH - 1
    features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(binned), np.int64)
    for level in range(DEPTH):
        first, width = 2**level - 1, 2**level
        best = np.full(width, LEAST_GAIN)
        middle = np.zeros(width)
        for f, sign in enumerate(signs):
            cell = (node - first) * BINS + binned[:, f]
            left_pull = np.bincount(cell, pull, width * BINS).reshape(width, BINS).cumsum(axis=1)
            left_weight = np.bincount(cell, weight, width * BINS).reshape(width, BINS).cumsum(axis=1)
            right_pull, right_weight = left_pull[:, -1:] - left_pull, left_weight[:, -1:] - left_weight
            bounds = low[first : first + width, None], high[first : first + width, None]
            left = np.clip(-left_pull / (left_weight + RIDGE), *bounds)
            right = np.clip(-right_pull / (right_weight + RIDGE), *bounds)
            gain = left_pull**2 / (left_weight + RIDGE) + right_pull**2 / (right_weight + RIDGE)
            gain -= left_pull[:, -1:] ** 2 / (left_weight[:, -1:] + RIDGE)
            gain[:, len(edges[f]) :] = -np.inf
            gain[(sign * (right - left) < 0) | (np.minimum(left_weight, right_weight) < 1)] = -np.inf
            cut = gain.argmax(axis=1)
            at = np.arange(width)
            for i in np.flatnonzero(gain[at, cut] > best):
                best[i], middle[i] = gain[i, cut[i]], (left[i, cut[i]] + right[i, cut[i]]) / 2
                features[first + i], thresholds[first + i] = f, edges[f][cut[i]]
        for i in range(first, first + width):
            sign = signs[features[i]] if np.isfinite(thresholds[i]) else 0
            for child in (2 * i + 1, 2 * i + 2):
                low[child], high[child] = low[i], high[i]
            if sign:
                upper, lower = (2 * i + 2, 2 * i + 1) if sign > 0 else (2 * i + 1, 2 * i + 2)
                low[upper] = high[lower] = middle[i - first]
        cuts = np.array([np.searchsorted(edges[f], t) for f, t in zip(features, thresholds)])
        node = 2 * node + 1 + (binned[np.arange(len(binned)), features[node]] > cuts[node])
    pulls, weights = (np.bincount(node - inner, v, inner + 1) for v in (pull, weight))
    return features, thresholds, LEARNING_RATE * np.clip(-pulls / (weights + RIDGE), low[inner:], high[inner:]), node - inner


def fit_trees(x: np.ndarray, good: np.ndarray, signs: np.ndarray) -> Trees:
    """Boosted trees for the chance that `good` is 1, monotonic where signs is not 0."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    base = float(np.log(good.mean() / (1 - good.mean())))
    score, grown = np.full(len(x), base), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        *tree, leaf = _grow(binned, edges, chance - good, chance * (1 - chance), signs)
        grown.append(tree)
        score += tree[2][leaf]
    return Trees(base, *map(np.array, zip(*grown)))


def train(labelled: DataFrame, labels: DataFrame | None = None) -> Trees:
    """Fit the trees to rows (text, quality) with quality 1 or 0, or to (doc_id, text) and labels (doc_id, quality).

    Reads at most SAMPLE_PER_LABEL distinct texts of each kind; the driver receives their statistics only.
    """

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([count(text)[1] for text in texts], dtype=object)

    sample = labelled_texts(labelled, "quality", SAMPLE_PER_LABEL, labels)
    rows = sample.select("quality", statistics("text").alias("x")).collect()
    good = np.array([r["quality"] for r in rows], float)
    if len(set(good)) < 2:
        return Trees(np.inf, *np.empty((3, 0, 0)))
    return fit_trees(np.array([r["x"] for r in rows]), good, np.array(list(STATISTICS.values())))


def judge(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Add the COUNTS, base_failed (the plain rules), quality_score and kept."""
    found = (*COUNTS, "base_failed", "quality_score", "kept")

    @F.pandas_udf(f"{', '.join(f'{c} long' for c in COUNTS)}, quality_score double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        measured = [count(text) for text in texts]
        out = pd.DataFrame([counts for counts, _ in measured], columns=list(COUNTS))
        out["quality_score"] = 1 / (1 + np.exp(-trees.score(np.array([s for _, s in measured]))))
        return out

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    kept = [name for name in docs.columns if name not in found]
    measured = docs.select(*kept, measure(text).alias("_found")).select(*kept, "_found.*").withColumn("base_failed", failed)
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= 0.5)).select(*kept, *found)
