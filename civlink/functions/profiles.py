"""Per-name helpers of the fuzzy similarity join: prefixes and pair distances.

For a cosine threshold t, order bigrams globally (rarest first) and take, for
each name, the shortest leading run of its bigrams such that the remaining
bigrams' share of the vector length is below t. Two names whose cosine reaches
t must share a bigram inside both prefixes: if their first common bigram lay
outside one prefix, the cosine would be bounded by that prefix's remaining
length, which is below t. Joining on prefix bigrams therefore finds every pair
that can pass, while rare bigrams keep the candidate sets small.

A name's prefix is computed by an Arrow-batched pandas UDF, once per name on
the map side. The exact distances of the candidate pairs that survive the join
are computed by a second pandas UDF. Both are short helpers; the blocking,
joining, skew splitting and choice of pairs are Spark joins and aggregates.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# At most this many of the most frequent bigrams get an explicit frequency rank;
# all rarer ones are ordered before them by their code. This bounds what the
# driver collects and ships to tasks.
MAX_RANKED_BIGRAMS = 1 << 16
_KNOWN_BASE = 1 << 43
_CODE_SHIFT = 1 << 21

# The per-name helpers below travel to the Python workers with the UDF, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTANCES_TYPE = T.StructType(
    [
        T.StructField("given_dist", T.DoubleType()),
        T.StructField("surname_dist", T.DoubleType()),
        T.StructField("full_dist", T.DoubleType()),
    ]
)


# Every overlapping two-character piece, by a zero-width lookahead match at each
# position. Used only to count bigram frequencies: a piece it splits differently
# (characters outside the Basic Multilingual Plane) merely stays unranked.
_PIECES = r"(?s)(?=(..))"


def bigram_order(names: DataFrame, columns: list[str], limit: int = MAX_RANKED_BIGRAMS) -> dict[int, int]:
    """Rank of the most frequent bigram codes over the given name columns.

    Frequencies count names holding the bigram, from one native
    map-side-combined aggregate; only the `limit` most frequent bigrams reach
    the driver. Rank grows with frequency (rarest first). The order only
    steers efficiency: any order gives the same pairs.
    """
    empty = F.array().cast("array<string>")
    pieces = [F.coalesce(F.regexp_extract_all(F.col(c), F.lit(_PIECES), 1), empty) for c in columns]
    every = F.array_distinct(F.concat(*pieces))
    counts = names.select(F.explode(every).alias("bigram")).groupBy("bigram").count()
    top = counts.orderBy(F.desc("count"), F.asc("bigram")).limit(limit).collect()
    ranked = sorted((r["count"], ord(r["bigram"][0]) * _CODE_SHIFT + ord(r["bigram"][1])) for r in top if len(r["bigram"]) == 2)
    return {code: _KNOWN_BASE + i for i, (_, code) in enumerate(ranked)}


def _rank(code: int, order: Mapping[int, int]) -> int:
    r = order.get(code)
    return code if r is None else r


def _prefix(name: str | None, order: Mapping[int, int], t: float) -> list[int] | None:
    """Leading bigram ranks of a name whose remaining share of the length is below t."""
    if name is None or len(name) < 2:
        return None
    counts = Counter(ord(a) * _CODE_SHIFT + ord(b) for a, b in zip(name, name[1:]))
    ranked = sorted((_rank(c, order), n) for c, n in counts.items())
    sq = sum(n * n for _, n in ranked)
    # Keep bigrams while the rest (this one included) is at least t of the length.
    limit = t * t * sq
    rest = sq
    out = []
    for k, n in ranked:
        if rest < limit:
            break
        out.append(k)
        rest -= n * n
    return out


PREFIXES_TYPE = T.StructType(
    [
        T.StructField("full", T.ArrayType(T.LongType())),
        T.StructField("given", T.ArrayType(T.LongType())),
    ]
)


def prefixes_udf(order: Mapping[int, int], t_full: float, t_given: float):
    """A pandas UDF giving (full-name prefix, given-name prefix) in one pass over the rows."""
    frozen = dict(order)
    tf, tg = float(t_full), float(t_given)

    @F.pandas_udf(PREFIXES_TYPE)
    def name_prefixes(full: pd.Series, given: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "full": [_prefix(n, frozen, tf) for n in full],
                "given": [_prefix(n, frozen, tg) for n in given],
            }
        )

    return name_prefixes


def _bigram_table(names: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bigram counts of several names as one sorted table.

    Returns the keys (place of the name, code of the bigram), their counts, where each
    name's keys start (one more at the end), and the squared length of each name's vector.
    """
    texts = [name if name is not None and len(name) > 1 else "" for name in names]
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    inside = owner[1:] == owner[:-1]
    _, codes = np.unique((chars[:-1] * _CODE_SHIFT + chars[1:])[inside], return_inverse=True)
    keys, counts = np.unique(owner[:-1][inside] << 32 | codes, return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    return keys, counts, starts, np.bincount(keys >> 32, counts * counts, len(texts))


def _distances(a: pd.Series, b: pd.Series) -> np.ndarray:
    """1 - cosine of the bigram count vectors of two columns; 1.0 when a side has none."""
    places, names = pd.factorize(pd.concat([a, b], ignore_index=True), use_na_sentinel=False)
    left, right = places[: len(a)], places[len(a) :]
    asked, back = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
    left, right = asked >> 32, asked & 0xFFFFFFFF
    keys, counts, starts, squares = _bigram_table([name if isinstance(name, str) else None for name in names])
    if not len(keys):
        return np.ones(len(a))
    # Look up each bigram of the left name in the right one.
    sizes = (starts[1:] - starts[:-1])[left]
    pair = np.repeat(np.arange(len(asked)), sizes)
    entry = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[left][pair]
    wanted = right[pair] << 32 | keys[entry] & 0xFFFFFFFF
    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    dots = np.bincount(pair, np.where(keys[found] == wanted, counts[entry] * counts[found], 0), len(asked))
    both = (squares[left] > 0) & (squares[right] > 0)
    lengths = np.where(both, squares[left], 1), np.where(both, squares[right], 1)
    return np.where(both, 1.0 - dots / np.sqrt(lengths[0]) / np.sqrt(lengths[1]), 1.0)[back]


@F.pandas_udf(DISTANCES_TYPE)
def name_distances(
    p_given: pd.Series, p_sur: pd.Series, p_full: pd.Series, r_given: pd.Series, r_sur: pd.Series, r_full: pd.Series
) -> pd.DataFrame:
    """Bigram cosine distances of given names, surnames and full names of pairs.

    Exactly the distance of civlink.functions.similarity, for each distinct pair of
    names in the batch once.
    """
    columns = (p_given, r_given), (p_sur, r_sur), (p_full, r_full)
    return pd.DataFrame(dict(zip(DISTANCES_TYPE.names, (_distances(a, b) for a, b in columns))))


# Bigrams are folded into so many places, and so many rows of a side are compared at a time.
FOLDED = 256
ROWS_AT_ONCE = 512
# Pairs that may be near are held until there are so many, and then measured together.
MEASURED_AT_ONCE = 200_000


def _folded(names: pd.Series) -> np.ndarray:
    """Bigram vectors of length 1 of a list of names, folded into FOLDED places.

    Folding adds up counts, so the product of two folded vectors is the cosine or more.
    """
    texts = [name if isinstance(name, str) and len(name) > 1 else "" for name in names]
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    inside = owner[1:] == owner[:-1]
    keys = np.sort((owner[:-1] << 42 | chars[:-1] << 21 | chars[1:])[inside])
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts, keys = np.diff(starts, append=len(keys)), keys[starts]
    owner = keys >> 42
    lengths = np.sqrt(np.bincount(owner, counts * counts, len(texts)))
    place = ((keys >> 21 & 0x1FFFFF) * 37 + (keys & 0x1FFFFF)) % FOLDED
    folded = np.bincount(owner * FOLDED + place, counts / lengths[owner], len(texts) * FOLDED)
    return folded.astype(np.float32).reshape(-1, FOLDED)


def _folded_rows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The folded full names, and the folded given names and surnames next to each other."""
    return _folded(rows["_full"]), np.hstack([_folded(rows["_given"]), _folded(rows["_sur"])])


def near_names(p: pd.DataFrame, r: pd.DataFrame, max_score: float, band: int) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Places in p and r of the pairs that can score below max_score, and their exact distances.

    Both have the columns _given, _sur, _full and _at, microseconds; pairs are less than
    `band` seconds apart, or at the same instant when it is 0. Both sides are gone through
    in the order of their instants, so that only rows near in time meet; their names are
    compared by products of small matrices.
    """
    least = 1.0 - max_score - 1e-4
    # In whole seconds, less than a band apart is at most a band less one apart.
    unit, reach = (1_000_000, band - 1) if band else (1, 0)
    p_order, r_order = (np.argsort(side["_at"].to_numpy(), kind="stable") for side in (p, r))
    p_at, r_at = (side["_at"].to_numpy()[order] // unit for side, order in ((p, p_order), (r, r_order)))
    p, r = p.iloc[p_order], r.iloc[r_order]
    blocks = [_folded_rows(p.iloc[first : first + ROWS_AT_ONCE]) for first in range(0, len(p), ROWS_AT_ONCE)]
    found, waiting, held = [], [], 0

    def measure() -> None:
        i, j = map(np.concatenate, zip(*waiting))
        names = [(p[c].iloc[i], r[c].iloc[j]) for c in ("_given", "_sur", "_full")]
        d = pd.DataFrame(dict(zip(DISTANCES_TYPE.names, (_distances(a, b) for a, b in names))))
        ok = (np.minimum(d["full_dist"], (d["given_dist"] + d["surname_dist"]) / 2) < max_score).to_numpy()
        found.append((p_order[i[ok]], r_order[j[ok]], d[ok]))
        waiting.clear()

    for start in range(0, len(r), ROWS_AT_ONCE):
        at = r_at[start : start + ROWS_AT_ONCE]
        low, high = np.searchsorted(p_at, at[0] - reach), np.searchsorted(p_at, at[-1] + reach, "right")
        if low == high:
            continue
        r_full, r_parts = _folded_rows(r.iloc[start : start + ROWS_AT_ONCE])
        for block in range(low // ROWS_AT_ONCE, (high - 1) // ROWS_AT_ONCE + 1):
            first = block * ROWS_AT_ONCE
            some = slice(max(low - first, 0), high - first)
            p_full, p_parts = (side[some] for side in blocks[block])
            near = (p_full @ r_full.T > least) | (p_parts @ r_parts.T > 2 * least)
            i, j = np.divmod(np.flatnonzero(near), len(at))
            i, j = i + first + some.start, j + start
            close = np.abs(p_at[i] - r_at[j]) <= reach
            waiting.append((i[close], j[close]))
            held += np.count_nonzero(close)
            if held >= MEASURED_AT_ONCE:
                measure()
                held = 0
    if held:
        measure()
    if not found:
        return np.zeros(0, int), np.zeros(0, int), pd.DataFrame(columns=DISTANCES_TYPE.names, dtype=float)
    i, j, d = zip(*found)
    return np.concatenate(i), np.concatenate(j), pd.concat(d, ignore_index=True)
