"""Character-bigram cosine distance and related set similarity.

A name is represented by the list of its overlapping two-character pieces,
spaces included, with no trimming or case folding. The distance of two names is
one minus the cosine of their bigram count vectors. The dot product of two count
vectors equals the number of equal pairs across the two bigram lists, so no map
is needed; a vector's squared length is its dot product with itself. Names under
two characters, or NULL, have no bigrams and are at distance 1 from everything.

All functions return native Spark expressions (higher-order functions), so the
scoring stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bigrams(s: Column | str) -> Column:
    """Overlapping two-character pieces of s; NULL when s is NULL or shorter than 2."""
    s = _col(s)
    n = F.length(s)
    return F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(s, i, F.lit(2))),
    )


# A bigram coded as one long: first code point times 2^21 plus the second
# (code points are below 2^21).
_CODE_SHIFT = 1 << 21


def bigram_codes(s: Column | str) -> Column:
    """Bigrams of s as longs; NULL when s is NULL or shorter than 2 characters."""
    s = _col(s)
    n = F.length(s)
    return F.when(
        n >= 2,
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.ascii(F.substring(s, i, F.lit(1))).cast("long") * F.lit(_CODE_SHIFT)
            + F.ascii(F.substring(s, i + 1, F.lit(1))).cast("long"),
        ),
    )


def bigram_profile(s: Column | str) -> Column:
    """struct(keys, counts, norm): distinct bigram codes, their counts, vector length.

    Computed once per name, so that comparing two names costs one hash
    intersection of their distinct bigrams plus a lookup per shared bigram.
    NULL when the name has no bigrams.
    """
    codes = bigram_codes(s)
    keys = F.array_distinct(codes)
    counts = F.transform(keys, lambda k: F.size(F.filter(codes, lambda c: c == k)).cast("long"))
    norm = F.sqrt(F.aggregate(counts, F.lit(0).cast("long"), lambda acc, c: acc + c * c).cast("double"))
    return F.when(codes.isNotNull(), F.struct(keys.alias("keys"), counts.alias("counts"), norm.alias("norm")))


def bigram_dot(a: Column, b: Column) -> Column:
    """Dot product of the count vectors of two bigram lists."""
    return F.aggregate(
        a,
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.size(F.filter(b, lambda y: y == x)).cast("long"),
    )


def bigram_norm(a: Column) -> Column:
    """Length of the count vector of a bigram list."""
    return F.sqrt(bigram_dot(a, a).cast("double"))


def cosine_distance(a: Column, a_norm: Column, b: Column, b_norm: Column) -> Column:
    """1 - cosine of two bigram count vectors; 1.0 when either side has none."""
    dist = F.lit(1.0) - bigram_dot(a, b).cast("double") / a_norm / b_norm
    return F.coalesce(F.when(a.isNotNull() & b.isNotNull(), dist), F.lit(1.0))


def name_distance(a: Column | str, b: Column | str) -> Column:
    """Bigram cosine distance of two name strings (convenience form)."""
    ba, bb = bigrams(a), bigrams(b)
    return cosine_distance(ba, bigram_norm(ba), bb, bigram_norm(bb))


def name_score(given_dist: Column, surname_dist: Column, full_dist: Column) -> Column:
    """Fuzzy score, lower is better: the full-name distance or the mean of the parts."""
    return F.least(full_dist, (given_dist + surname_dist) / F.lit(2.0))


def passes(score: Column, max_score: float | Column) -> Column:
    """A pair passes when its score rounded half-up to 6 places is below max_score."""
    limit = max_score if isinstance(max_score, Column) else F.lit(float(max_score))
    return F.round(score, 6) < limit


def char_set_cosine(a: Column | str, b: Column | str) -> Column:
    """Shared distinct characters over sqrt(n_a * n_b); NULL when a side is NULL or ''."""
    a, b = _col(a), _col(b)
    ca = F.array_distinct(F.split(F.nullif(a, F.lit("")), ""))
    cb = F.array_distinct(F.split(F.nullif(b, F.lit("")), ""))
    shared = F.size(F.array_intersect(ca, cb)).cast("double")
    return shared / F.sqrt((F.size(ca) * F.size(cb)).cast("double"))
