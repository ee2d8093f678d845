"""Exact-key linkage: every exact rule as one keyed join.

Each side is exploded to one row per (rule, key value), where the key value is
the array of the rule's key columns. Rows whose key holds a NULL are dropped,
since NULL never equals anything. The registry side is reduced before the
shuffle: unguarded rules keep each distinct (rule, key, registry_id) once, and
guarded rules keep only key values held by exactly one registry row. Both are
plain aggregations, so Spark combines them map-side; a hot key such as a
placeholder parent id or a group of copied rows costs one partial aggregate per
task, not one oversized group.

All rules then meet in a single equi-join instead of one join per rule. Keys travel as
two numbers, a hash and a second one drawn from the MD5 digests of their parts, 128 bits
together, since the texts of all keys take several times the space of the tables.

Most registry keys occur in no line. Before anything of the registry is shuffled, its
keys are looked up in a broadcast bitmap of the lines' key hashes, and those that no
line can have are dropped. The bitmap has a fixed largest size: with very many lines it
lets more keys through, which the join then refuses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civlink.operators.rules import Rule
from civlink.session import stored

LINE_KEY = ["batch_id", "line_no"]

# Bits of the bitmap per line, which has a handful of keys, and at most (64 MB).
BITS_PER_LINE = 128
MAX_BITS = 1 << 29
# The bitmap is dealt out as rows of so many 64-bit words.
_WORDS = 64


def _key_entries(rules: Sequence[Rule], with_priority: bool) -> Column:
    """One struct per rule with its key array; NULL where a key column is NULL."""
    entries = []
    for r in rules:
        fields = [F.lit(r.code).alias("rule")]
        if with_priority:
            fields.append(F.lit(r.priority).alias("priority"))
        fields.append(F.array(*[F.col(c).cast("string") for c in r.key_columns]).alias("key"))
        complete = F.lit(True)
        for c in r.key_columns:
            complete = complete & F.col(c).isNotNull()
        entries.append(F.when(complete, F.struct(*fields)))
    return F.array(*entries)


def explode_keys(df: DataFrame, id_cols: Sequence[str], rules: Sequence[Rule], with_priority: bool = False) -> DataFrame:
    """One row per (id, rule) with the rule's key array, NULL-holding keys dropped."""
    if not rules:
        raise ValueError("explode_keys needs at least one rule")
    out = df.select(*id_cols, F.explode(_key_entries(rules, with_priority)).alias("_k")).where(F.col("_k").isNotNull())
    return out.select(*id_cols, "_k.*").withColumn("key_hash", F.xxhash64("rule", "key"))


def _compact(keys: DataFrame, *columns: str) -> DataFrame:
    """The named columns and (key_hash, key_check), which stand for the rule and its key."""
    return keys.select(*columns, "key_hash", F.xxhash64("rule", F.transform("key", F.md5)).alias("key_check"))


def _place(bits: int) -> tuple[Column, Column, Column]:
    """Where the bitmap of `bits` bits keeps a key_hash: row, word in the row, and its two bits in the word."""
    word = F.shiftright("key_hash", 12).bitwiseAND(F.lit(bits // 64 - 1))
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("key_hash", n).bitwiseAND(F.lit(63)).cast("int")) for n in (0, 6)]
    return F.shiftright(word, 6), word.bitwiseAND(F.lit(_WORDS - 1)).cast("int"), bit[0].bitwiseOR(bit[1])


def key_bitmap(keys: DataFrame, lines: int) -> tuple[int, DataFrame]:
    """(bits, rows of the bitmap) of the key hashes of so many lines."""
    bits = min(MAX_BITS, max(1 << 16, 1 << (BITS_PER_LINE * lines).bit_length()))
    row, word, mask = _place(bits)
    # Within a row of the bitmap only the lowest 18 bits of a hash count.
    places = keys.select(row.alias("_part"), F.col("key_hash").bitwiseAND(F.lit((1 << 18) - 1)).alias("key_hash"))
    placed = places.repartition("_part").select("_part", word.alias("_at"), mask.alias("_mask"))
    words = [F.coalesce(F.bit_or(F.when(F.col("_at") == i, F.col("_mask"))), F.lit(0)) for i in range(_WORDS)]
    return bits, stored(placed.groupBy("_part").agg(F.array(*words).alias("_words")), "key-bitmap")


def in_bitmap(keys: DataFrame, bitmap: tuple[int, DataFrame] | None) -> DataFrame:
    """The keys whose bits are set; all keys without a bitmap."""
    if bitmap is None:
        return keys
    row, word, mask = _place(bitmap[0])
    held = F.get("_words", word).bitwiseAND(mask) == mask
    return keys.join(F.broadcast(bitmap[1]), (row == F.col("_part")) & held, "left_semi")


def repeated_keys(registry: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(registry_id, rule, key, key_hash) of every key held by two or more registry rows, and of few others.

    Rows are counted by the hash of their keys alone; the keys of the others never
    leave their task.
    """
    keys = explode_keys(registry, ["registry_id"], rules)
    repeated = keys.groupBy("key_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("key_hash")
    repeated = stored(repeated, "repeated-keys")
    return in_bitmap(keys, key_bitmap(repeated, repeated.count()))


def registry_keys(registry: DataFrame, rules: Sequence[Rule], bitmap: tuple[int, DataFrame] | None = None) -> DataFrame:
    """(rule, key_hash, key_check, registry_id) usable by each rule, one row per id.

    Guarded rules keep only key values occurring in exactly one registry row,
    repeated rows counting, so twins and copies are refused. With the `bitmap` of
    some lines' keys, most keys that none of these lines has are left out.
    """
    return usable_keys(held_keys(registry, rules, bitmap), rules)


def held_keys(registry: DataFrame, rules: Sequence[Rule], bitmap: tuple[int, DataFrame] | None = None) -> DataFrame:
    """(rule, registry_id, key_hash, key_check) of every key of every registry row, less what the `bitmap` leaves out."""
    return _compact(in_bitmap(explode_keys(registry, ["registry_id"], rules), bitmap), "rule", "registry_id")


def usable_keys(keys: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The registry_keys among the held_keys of all registry rows."""
    # One pass for both kinds: a guarded key is one group, a plain one has a group per id.
    plain = ~F.col("rule").isin([r.code for r in rules if r.guarded])
    found = keys.groupBy("rule", "key_hash", "key_check", F.when(plain, F.col("registry_id")).alias("_id"))
    held = found.agg(F.count(F.lit(1)).alias("_rows"), F.min("registry_id").alias("registry_id"))
    return held.where(plain | (F.col("_rows") == 1)).select("rule", "key_hash", "key_check", "registry_id")


def rule_pairs(
    lines: DataFrame,
    registry: DataFrame,
    rules: Sequence[Rule],
    allowed: str | None = None,
    registry_side: DataFrame | None = None,
) -> DataFrame:
    """All pairs of every given exact rule, without priority between rules.

    Returns (batch_id, line_no, registry_id, rule, priority), one row per
    (line, rule, registry_id). Lines and registry rows are prepared tables; the lines are
    read twice, for the bitmap and for the join, and should be stored.
    With `allowed`, the name of an array<string> column of the lines, a line
    only uses the rules whose codes it lists. `registry_side`, when given, is
    registry_keys(registry, rules) computed earlier (and reused).
    """
    ids = LINE_KEY if allowed is None else [*LINE_KEY, allowed]
    probe = explode_keys(lines, ids, rules)
    if allowed is not None:
        probe = probe.where(F.array_contains(allowed, F.col("rule")))
    if registry_side is None:
        registry_side = registry_keys(registry, rules, key_bitmap(probe, lines.count()))
    found = _compact(probe, *LINE_KEY, "rule").join(registry_side, ["rule", "key_hash", "key_check"])
    priorities = F.create_map(*[F.lit(x) for r in rules for x in (r.code, r.priority)])
    return found.select(*LINE_KEY, "registry_id", "rule", priorities[F.col("rule")].alias("priority"))


def keep_first_rule(pairs: DataFrame, keys: Sequence[str] = LINE_KEY, priority: str = "priority") -> DataFrame:
    """Keep, for each line, all pairs of its lowest-priority rule (ties kept).

    The lowest priority per line is a map-side-combined aggregate; the pairs then
    stream through a join against one row per line, so a line with very many
    pairs never has to be buffered as one group.
    """
    best = pairs.groupBy(*keys).agg(F.min(priority).alias("_best"))
    return pairs.join(best, list(keys)).where(F.col(priority) == F.col("_best")).drop("_best")


def exact_cascade(
    lines: DataFrame,
    registry: DataFrame,
    rules: Sequence[Rule],
    allowed: str | None = None,
    registry_side: DataFrame | None = None,
) -> DataFrame:
    """Each line takes all pairs of the first exact rule, by priority, that matches it.

    Matching by a rule depends only on the line and the registry (registry rows
    are never used up), so "match, remove, repeat" equals "match every rule and
    keep each line's lowest priority". The join runs once: its pairs are stored, as
    they are read for the lowest priorities and again for the pairs that have them.
    """
    return keep_first_rule(stored(rule_pairs(lines, registry, rules, allowed, registry_side), "exact-pairs"))


def keep_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs exactly once; every copy of a repeated key is dropped."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    return df.join(counts, list(keys), "left_semi")


def match_on_keys(
    lines: DataFrame, registry: DataFrame, keys: Sequence[str], guarded: bool = False
) -> DataFrame:
    """Ad hoc exact linkage on a caller-chosen list of 1 to 5 key columns."""
    if not 1 <= len(keys) <= 5:
        raise ValueError("choose 1 to 5 key columns")
    rule = Rule(code="adhoc", priority=1, kind="exact", key_columns=tuple(keys), guarded=guarded)
    return rule_pairs(lines, registry, [rule]).select(*LINE_KEY, "registry_id")
