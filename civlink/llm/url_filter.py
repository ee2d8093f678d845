"""Rules for web addresses, found by a blocked Bloom filter and confirmed by a join.

A rule names a host and the start of a path. It holds for the host and everything below
it, where the path begins with the rule's; the longest rule that fits decides. Every
address therefore has a handful of keys under which a fitting rule could be listed: each
tail of its host with each start of its path that is as long as some rule's. A blocked
Bloom filter of the listed keys, where all bits of a key lie in one 64-bit word, passes
few keys that are not listed. What passes goes to an exact join with the list, which
removes the rest. Lists may thus be far larger than a task's memory.

Defined results: an address that is NULL or lacks `://` has an empty host and path and
fits no rule; addresses without a rule are allowed; of a rule listed as both, block wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
BITS_PER_KEY = 16
BITS_SET = 4
# The filter is sent to every task; beyond this size it passes more keys to the join instead.
MOST_FILTER_BYTES = 64 << 20

HOST_PATTERN = r"(?s)^.*?://([^/?#]*)"
PATH_PATTERN = r"(?s)^.*?://[^/?#]*([^?#]*)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of an address."""
    host, path = (F.coalesce(F.regexp_extract(url, pattern, 1), F.lit("")) for pattern in (HOST_PATTERN, PATH_PATTERN))
    return lower_ascii(host), path


def _marks(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each 64-bit hash, and the bits that it sets there."""
    hashes = hashes.view(np.uint64)
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << (hashes >> np.uint64(40 + 6 * i) & np.uint64(63))
    return (hashes & np.uint64(n_blocks - 1)).view(np.int64), bits.view(np.int64)


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the column `key`, one 64-bit word per block.

    The blocks are put together by Spark; the driver receives the finished filter,
    which is MOST_FILTER_BYTES at most.
    """
    wanted = min(MOST_FILTER_BYTES // 8, max(1, keys.count() * BITS_PER_KEY // 64))
    n_blocks = 1 << (wanted - 1).bit_length()

    @F.pandas_udf("block long, bits long")
    def marks(hashes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("block", "bits"), _marks(hashes.to_numpy(), n_blocks))))

    blocks = keys.select(marks(F.xxhash64("key")).alias("m")).groupBy("m.block").agg(F.bit_or("m.bits").alias("bits"))
    words = np.zeros(n_blocks, np.int64)
    for row in blocks.toLocalIterator():
        words[row["block"]] = row["bits"]
    return words


def _possible_keys(host: Column, path: Column, most_labels: int, path_lengths: list[int]) -> Column:
    """Every key under which a rule for the address could be listed."""
    labels = F.split(host, r"\.")
    first = F.greatest(F.lit(1), F.size(labels) - most_labels + 1)
    tails = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_distinct(F.transform(F.array(*map(F.lit, path_lengths)), lambda n: F.substring(path, F.lit(1), n)))
    return F.flatten(F.transform(tails, lambda tail: F.transform(starts, lambda start: F.concat(tail, start))))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule (host and path of the rule that decides, else NULL) and verdict.

    `rules` has the columns host, path and verdict (allow or block).
    """
    found = ("host", "path", "rule", "verdict")
    order = F.struct(F.char_length(F.concat("host", "path")), F.char_length("host"), F.col("verdict"))
    listed = rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").withColumn("order", order)
    listed = listed.groupBy(F.concat("host", "path").alias("key")).agg(F.max("order").alias("order"))
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))), F.collect_set(F.char_length("path"))).first()
    kept = [name for name in pages.columns if name not in found]
    host, path = split_url(url)
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    if not shape[1]:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(DEFAULT_VERDICT).alias("verdict"))
    words = bloom_filter(listed)

    @F.pandas_udf("array<boolean>")
    def passes(hashes: pd.Series) -> pd.Series:
        block, bits = _marks(np.concatenate(hashes.to_numpy()), len(words))
        passed = words[block] & bits == bits
        return pd.Series(np.split(passed, np.cumsum(hashes.map(len))[:-1]))

    keys = _possible_keys(F.col("host"), F.col("path"), shape[0], sorted(shape[1]))
    addresses = split.where("host != ''").select(F.col(url).alias("_url"), "host", "path").distinct().select("_url", keys.alias("keys"))
    passed = addresses.withColumn("passed", passes(F.transform("keys", lambda key: F.xxhash64(key))))
    possible = passed.select("_url", F.explode(F.arrays_zip("keys", "passed")).alias("p")).where("p.passed")
    fitting = possible.select("_url", F.col("p.keys").alias("key")).join(listed, "key")
    decided = fitting.groupBy("_url").agg(F.max(F.struct("order", "key")).alias("best"))
    return split.join(decided, F.col(url) == F.col("_url"), "left").select(
        *kept,
        "host",
        "path",
        F.col("best.key").alias("rule"),
        F.coalesce("best.order.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )
