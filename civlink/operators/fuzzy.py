"""Fuzzy linkage: name similarity among people of the same block and birth band.

Candidates are pairs equal on the rules' block columns (sex) whose birth
timestamps lie less than the band width apart (band 0: the same instant).

Range join. Births are cut into cells half a year wide. A registry row sits in its
own cell; a probe line near the border of two cells, less than a band away, is repeated
into both. An equi-join on (block, cell) followed by the exact gap test finds every
candidate exactly once.

Comparison. Every row is shuffled once, to its cell, where a task goes through both
sides in the order of their births and compares the names of those near in time by
multiplying their bigram vectors as matrices. Only passing pairs leave the task. The
work grows with lines times people per band, the shuffled data with the rows.

Hot blocks. Placeholder birth dates and skewed populations make some (block,
bucket) cells huge. Each cell's registry and probe counts (two map-side-combined
aggregates) decide how many ways to split it: the registry rows of a cell are
spread over `nr` slices and its probe lines over `np` slices by a hash of the
row, and every registry slice meets every probe slice. Each pair is still
compared exactly once, nothing is dropped, and no task compares more than about
`pairs_per_task` pairs at a time.

Exact pruning. A pair passes only if its score is below the threshold; with a
threshold of at most 0.5 that needs full names of 2+ characters on both sides
or both name parts of 2+ characters on both sides, so rows that can never pass
are left out before the join.

candidate_pairs finds the same pairs by joining on rare shared bigrams, for callers
whose registry ids are not plain values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civlink.functions.profiles import bigram_order, name_distances, near_names, prefixes_udf
from civlink.functions.similarity import name_score, passes
from civlink.operators.exact import LINE_KEY, keep_first_rule
from civlink.operators.rules import Rule
from civlink.session import stored

SECONDS_PER_DAY = 86400
# Equal instants share a bucket of any width; this one keeps the number of cells moderate.
INSTANT_BUCKET_DAYS = 10
DEFAULT_PAIRS_PER_TASK = 500_000_000
# Of pairs that a join lists one by one.
LISTED_PAIRS_PER_TASK = 20_000_000
# A list of up to so many cells (a few MB) is broadcast; a longer one is shuffled.
MAX_BROADCAST_CELLS = 50_000


def _name_roles(rule: Rule) -> tuple[str, str, str]:
    """(given names, surnames, full name) columns of a fuzzy rule."""
    if len(rule.name_columns) != 3:
        raise ValueError(f"fuzzy rule {rule.code} needs three name columns")
    g, s, f = rule.name_columns
    return g, s, f


# Cosine bounds a passing pair must exceed. score < max_score needs either the
# full-name cosine above 1 - max_score, or the mean of the given-name and
# surname cosines above it, and then each of them above 1 - 2 * max_score.
# A small margin keeps the bound safe against rounding of the score.
_MARGIN = 1e-9


def _bounds(max_score: float) -> tuple[float, float]:
    return 1.0 - max_score - _MARGIN, 1.0 - 2.0 * max_score - _MARGIN


def _profiled(
    df: DataFrame,
    id_cols: Sequence[str],
    block: Sequence[str],
    names: Sequence[str],
    order: dict[int, int],
    max_score: float,
    dedupe: bool,
) -> DataFrame:
    """Rows with a usable block and birth instant, their names and name prefixes.

    With dedupe, identical rows collapse first (map-side), so a group of copied
    registry rows is compared once. Rows that can pass neither bound (no full
    name and no given-name and surname pair of 2+ characters) are left out.
    """
    g, s, f = names
    t_full, t_part = _bounds(max_score)
    out = df.select(
        *id_cols,
        *block,
        "birth_ts",
        F.col(g).alias("_given"),
        F.col(s).alias("_sur"),
        F.col(f).alias("_full"),
    )
    if dedupe:
        out = out.dropDuplicates()
    cond = F.col("birth_ts").isNotNull()
    for c in block:
        cond = cond & F.col(c).isNotNull()
    usable = (F.length("_full") >= 2) | ((F.length("_given") >= 2) & (F.length("_sur") >= 2))
    out = out.where(cond & usable)
    out = out.select("*", prefixes_udf(order, t_full, t_part)(F.col("_full"), F.col("_given")).alias("_pre"))
    return out.select(
        *[c for c in out.columns if c != "_pre"],
        F.col("_pre.full").alias("_pre_full"),
        F.col("_pre.given").alias("_pre_given"),
    )


def _split_counts(rn: Column, pn: Column, pairs_per_task: int) -> tuple[Column, Column]:
    """Slices (registry, probe) for a cell of rn x pn candidate pairs; one each while they fit a task."""
    np_ = F.least(pn, F.ceil(pn / F.lit(float(pairs_per_task) ** 0.5)))
    nr = F.least(rn, F.ceil(rn * F.ceil(pn / np_) / F.lit(float(pairs_per_task))))
    fits = rn.cast("double") * pn <= F.lit(float(pairs_per_task))
    return F.when(fits, 1).otherwise(nr).cast("int"), F.when(fits, 1).otherwise(np_).cast("int")


def _with_bucket(df: DataFrame, band_days: int, probe_side: bool) -> DataFrame:
    if band_days > 0:
        b = F.floor(F.unix_seconds("birth_ts") / F.lit(band_days * SECONDS_PER_DAY))
        return df.withColumn("_bucket", F.explode(F.array(b - 1, b, b + 1)) if probe_side else b)
    return df.withColumn("_bucket", F.floor(F.unix_seconds("birth_ts") / F.lit(INSTANT_BUCKET_DAYS * SECONDS_PER_DAY)))


def _shared_prefix_pairs(
    p: DataFrame, r: DataFrame, cell: Sequence[str], profile: str, close: Column, pairs_per_task: int, ids: Sequence[str] = LINE_KEY
) -> DataFrame:
    """(ids, _row): pairs of one cell that share a prefix bigram of `profile` and are `close`; `ids` name a row of p.

    Both sides become one narrow row per prefix bigram, holding ids and birth times
    only, and are joined on (cell, bigram). A pair appears once per shared bigram.
    Cells of more than `pairs_per_task` pairs are split into slices.
    """
    key = [*cell, "_tok"]
    pt = p.select(*cell, *ids, F.col("birth_ts").alias("p_birth_ts"), F.explode(profile).alias("_tok"))
    rt = r.select(*cell, "_row", F.col("birth_ts").alias("r_birth_ts"), F.explode(profile).alias("_tok"))
    rc = rt.groupBy(*key).agg(F.count(F.lit(1)).alias("_rn"))
    pc = pt.groupBy(*key).agg(F.count(F.lit(1)).alias("_pn"))
    nr, np_ = _split_counts(F.col("_rn"), F.col("_pn"), pairs_per_task)
    cells = rc.join(pc, key).select(*key, nr.alias("_nr"), np_.alias("_np"))
    # Nearly all cells fit a task, so the list of those to split is short as a rule.
    split = stored(cells.where("_nr > 1 OR _np > 1"), "split-cells")
    split = F.broadcast(split) if split.count() <= MAX_BROADCAST_CELLS else split
    none = F.array(F.lit(0))
    rt = rt.join(split, key, "left").select(
        *rt.columns,
        F.coalesce(F.pmod(F.xxhash64("_row"), F.col("_nr")), F.lit(0)).alias("_rs"),
        F.explode(F.coalesce(F.sequence(F.lit(0), F.col("_np") - 1), none)).alias("_ps"),
    )
    pt = pt.join(split, key, "left").select(
        *pt.columns,
        F.coalesce(F.pmod(F.xxhash64(*ids), F.col("_np")), F.lit(0)).alias("_ps"),
        F.explode(F.coalesce(F.sequence(F.lit(0), F.col("_nr") - 1), none)).alias("_rs"),
    )
    return pt.join(rt, [*key, "_rs", "_ps"]).where(close).select(*ids, "_row")


# A task holds at most about so many rows of a side at once.
ROWS_PER_SLICE = 50_000
# Names are compared in cells of births this many days wide, or two bands when that is more.
CELL_DAYS = 180


def _with_cell(df: DataFrame, band_days: int, reach: bool) -> DataFrame:
    """Rows with the _bucket of their birth; with `reach`, in each that holds instants less than a band away."""
    width, at = max(CELL_DAYS, 2 * band_days) * SECONDS_PER_DAY, F.unix_seconds("birth_ts")
    if not reach or not band_days:
        return df.withColumn("_bucket", F.floor(at / F.lit(width)))
    ends = [F.floor((at + F.lit(days * SECONDS_PER_DAY)) / F.lit(width)) for days in (-band_days, band_days)]
    return df.withColumn("_bucket", F.explode(F.array_distinct(F.array(*ends))))


def _comparable(df: DataFrame, ids: Sequence[str], block: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Rows that a fuzzy rule can pair, with their block, names and birth instant in microseconds."""
    g, s, f = names
    usable = (F.length(f) >= 2) | ((F.length(g) >= 2) & (F.length(s) >= 2))
    named = [F.col(g).alias("_given"), F.col(s).alias("_sur"), F.col(f).alias("_full")]
    rows = df.where(usable).dropna(subset=[*block, "birth_ts"])
    return rows.select(*ids, *block, "birth_ts", F.unix_micros("birth_ts").alias("_at"), *named)


def _sliced(p: DataFrame, r: DataFrame, cell: Sequence[str], pairs_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with _rs and _ps, so that equal (cell, _rs, _ps) meet each pair of a cell once, in slices that fit a task."""
    rc = r.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rn"))
    pc = p.groupBy(*cell).agg(F.count(F.lit(1)).alias("_pn"))
    nr, np_ = _split_counts(F.col("_rn"), F.col("_pn"), pairs_per_task)
    nr = F.greatest(nr, F.ceil(F.col("_rn") / F.lit(ROWS_PER_SLICE)).cast("int"))
    np_ = F.greatest(np_, F.ceil(F.col("_pn") / F.lit(ROWS_PER_SLICE)).cast("int"))
    # One row per block and month or so: cells without lines are not compared at all.
    cells = stored(rc.join(pc, list(cell)).select(*cell, nr.alias("_nr"), np_.alias("_np")), "cells")
    cells = F.broadcast(cells) if cells.count() <= MAX_BROADCAST_CELLS else cells

    def dealt(rows: DataFrame, own: str, parts: str, other: str, others: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(*rows.columns), F.col(parts)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other)
        return rows.join(cells, list(cell)).select(*rows.columns, mine, every)

    return dealt(p, "_ps", "_np", "_rs", "_nr"), dealt(r, "_rs", "_nr", "_ps", "_np")


def _short(rows: DataFrame) -> DataFrame:
    """Rows whose full name is NULL where it is the surnames and given names, and empty where there is none."""
    joined = F.concat("_sur", F.lit(" "), "_given")
    return rows.withColumn("_full", F.when(F.col("_full").eqNullSafe(joined) & joined.isNotNull(), None).otherwise(F.coalesce("_full", F.lit(""))))


def _near_rows(
    p: DataFrame, r: DataFrame, ids: Sequence[str], other: str, block: Sequence[str], band_days: int, max_score: float, pairs_per_task: int
) -> DataFrame:
    """(ids, other, p_birth_ts, r_birth_ts, the three distances) of all pairs that can score below max_score.

    p and r are comparable rows; `ids` name a row of p, `other` one of r. Each row is shuffled
    to its cell, where the names of both sides are compared as matrices.
    """
    p, r = _with_cell(p, band_days, True), _with_cell(r, band_days, False)
    seconds, columns = band_days * SECONDS_PER_DAY, list(ids)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.drop_duplicates([other, "_at", "_given", "_sur", "_full"])
        left, right = (
            side.assign(_full=[f"{s} {g}" if f is None else f for g, s, f in zip(side["_given"], side["_sur"], side["_full"])])
            for side in (left, right)
        )
        i, j, distances = near_names(left, right, max_score, seconds)
        found = left[columns].iloc[i].reset_index(drop=True)
        found[other], found["_p"], found["_r"] = (side[c].to_numpy()[k] for side, c, k in ((right, other, j), (left, "_at", i), (right, "_at", j)))
        return pd.concat([found, distances.reset_index(drop=True)], axis=1)

    key = [*block, "_bucket", "_rs", "_ps"]
    left, right = _sliced(_short(p.drop("birth_ts")), _short(r.drop("birth_ts")), key[:-2], pairs_per_task)
    # New columns, as both sides can come from one table.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    types = [f"{c} {p.schema[c].dataType.simpleString()}" for c in ids] + [f"{other} {r.schema[other].dataType.simpleString()}"]
    schema = ", ".join([*types, "_p long", "_r long", "given_dist double", "surname_dist double", "full_dist double"])
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, schema)
    births = [F.timestamp_micros("_p").alias("p_birth_ts"), F.timestamp_micros("_r").alias("r_birth_ts")]
    return found.select(*ids, other, *births, "given_dist", "surname_dist", "full_dist")


def prepare_registry_side(
    registry: DataFrame, block: Sequence[str], names: Sequence[str], band_days: int, max_score: float
) -> DataFrame:
    """The registry half of the similarity join: its comparable rows.

    Depends on the registry only, so it can be stored once and reused for many
    sets of lines (micro-batches, submission batches).
    """
    if not 0.0 < max_score <= 0.5:
        raise ValueError("fuzzy matching needs 0 < max_score <= 0.5")
    return _comparable(registry, ["registry_id"], block, names)


def similar_rows(
    rows: DataFrame, id_column: str, rules: Sequence[Rule], pairs_per_task: int = DEFAULT_PAIRS_PER_TASK
) -> DataFrame:
    """(a, b): rows of one table that a fuzzy rule would pair with each other, a below b.

    `rules` share block and name columns, and `id_column` is unique. The join is that
    of candidate_pairs with the table on both sides; each pair is compared from its
    smaller id only.
    """
    block, names, band, top = side_key(rules)
    r = stored(_comparable(rows, [id_column], block, names).withColumnRenamed(id_column, "_row"), "comparable-rows")
    scored = _near_rows(r.withColumnRenamed("_row", "_id"), r, ["_id"], "_row", block, band, top, pairs_per_task).where("_id < _row")
    apart = F.abs(F.unix_seconds("p_birth_ts") - F.unix_seconds("r_birth_ts"))
    score = name_score(F.col("given_dist"), F.col("surname_dist"), F.col("full_dist"))
    accepted = F.lit(False)
    for rule in rules:
        days = int(rule.band_days or 0)
        near = apart < F.lit(days * SECONDS_PER_DAY) if days else F.col("p_birth_ts") == F.col("r_birth_ts")
        accepted = accepted | (near & passes(score, float(rule.max_score)))
    return scored.where(accepted).select(F.col("_id").alias("a"), F.col("_row").alias("b"))


def side_key(rules: Sequence[Rule]) -> tuple:
    """What a registry side depends on, for a group of fuzzy rules sharing one join."""
    names = _name_roles(rules[0])
    band = max(int(r.band_days or 0) for r in rules)
    top = max(float(r.max_score) for r in rules)
    return (rules[0].block_columns, names, band, top)


def candidate_pairs(
    lines: DataFrame,
    registry: DataFrame,
    block: Sequence[str],
    names: Sequence[str],
    band_days: int,
    max_score: float,
    pairs_per_task: int = LISTED_PAIRS_PER_TASK,
) -> DataFrame:
    """Probe x registry pairs that can score below max_score, each once.

    Equal on `block`, born less than band_days apart (0: the same instant),
    and sharing a prefix bigram of the full names or of the given names. No
    pair whose score passes is missed (see the module notes). Returns the line
    key, registry_id, gap in days and both sides' names and birth times (prefixed p_, r_).
    """
    if not 0.0 < max_score <= 0.5:
        raise ValueError("prefix-filtered fuzzy matching needs 0 < max_score <= 0.5")
    order = bigram_order(registry, list(dict.fromkeys(names)))
    r = _with_bucket(_profiled(registry, ["registry_id"], block, names, order, max_score, dedupe=True), band_days, False)
    r = stored(r.select("*", F.xxhash64("registry_id", *block, "birth_ts", "_given", "_sur", "_full").alias("_row")), "named-people")
    p = stored(_profiled(lines, LINE_KEY, block, names, order, max_score, dedupe=False), "named-lines")
    cell = [*block, "_bucket"]
    if band_days > 0:
        apart = F.abs(F.unix_seconds("p_birth_ts") - F.unix_seconds("r_birth_ts"))
        close = apart < F.lit(band_days * SECONDS_PER_DAY)
    else:
        close = F.col("p_birth_ts") == F.col("r_birth_ts")
    bucketed = _with_bucket(p, band_days, True)
    parts = [_shared_prefix_pairs(bucketed, r, cell, profile, close, pairs_per_task) for profile in ("_pre_full", "_pre_given")]
    pairs = reduce(DataFrame.unionByName, parts).distinct()
    names_of = ["birth_ts", "_given", "_sur", "_full"]
    pairs = pairs.join(p.select(*LINE_KEY, *[F.col(c).alias(f"p_{c}") for c in names_of]), LINE_KEY)
    pairs = pairs.join(r.select("_row", "registry_id", *[F.col(c).alias(f"r_{c}") for c in names_of]), "_row")
    gap = F.abs(F.unix_seconds("p_birth_ts") - F.unix_seconds("r_birth_ts")) / F.lit(float(SECONDS_PER_DAY))
    return pairs.drop("_row").withColumn("day_gap", gap)


def scored_pairs(pairs: DataFrame) -> DataFrame:
    """Add given_dist, surname_dist, full_dist and score to candidate pairs."""
    d = name_distances("p__given", "p__sur", "p__full", "r__given", "r__sur", "r__full")
    scored = pairs.select(*LINE_KEY, "registry_id", "day_gap", "p_birth_ts", "r_birth_ts", d.alias("_d"))
    return scored.select(
        *LINE_KEY,
        "registry_id",
        "day_gap",
        "p_birth_ts",
        "r_birth_ts",
        "_d.given_dist",
        "_d.surname_dist",
        "_d.full_dist",
        name_score(F.col("_d.given_dist"), F.col("_d.surname_dist"), F.col("_d.full_dist")).alias("score"),
    )


def groups(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Fuzzy rules sharing block and name columns share one candidate join."""
    groups: dict[tuple, list[Rule]] = {}
    for r in rules:
        groups.setdefault((r.block_columns, r.name_columns), []).append(r)
    return list(groups.values())


def fuzzy_rule_pairs(
    lines: DataFrame,
    registry: DataFrame,
    rules: Sequence[Rule],
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    registry_sides: dict | None = None,
) -> DataFrame:
    """Passing pairs of every given fuzzy rule, each rule on its own.

    `registry_sides` maps side_key(group) to a prepare_registry_side result to reuse.

    One row per (line, registry_id, rule) with the rule's priority, the lowest
    score over that id's qualifying rows, and the day gap of a row reaching
    that score (smallest gap on ties).
    """
    outs = []
    for group in groups(rules):
        names = _name_roles(group[0])
        band = max(int(r.band_days or 0) for r in group)
        top = max(float(r.max_score) for r in group)
        side = (registry_sides or {}).get(side_key(group))
        block = group[0].block_columns
        if side is None:
            side = prepare_registry_side(registry, block, names, band, top)
        p = stored(_comparable(lines, LINE_KEY, block, names), "comparable-lines")
        near = _near_rows(p, side, LINE_KEY, "registry_id", block, band, top, pairs_per_task)
        score = name_score(F.col("given_dist"), F.col("surname_dist"), F.col("full_dist"))
        gap = F.abs(F.unix_seconds("p_birth_ts") - F.unix_seconds("r_birth_ts")) / F.lit(float(SECONDS_PER_DAY))
        scored = near.withColumns({"score": score, "day_gap": gap})
        # Pairs are shuffled once, by line: for the best row of each person, and for a line's first rule.
        scored = scored.where(passes(F.col("score"), top)).drop("given_dist", "surname_dist", "full_dist").repartition(*LINE_KEY)
        aggs = []
        for r in group:
            if int(r.band_days or 0) > 0:
                in_band = F.col("day_gap") < F.lit(float(r.band_days))
            else:
                in_band = F.col("p_birth_ts") == F.col("r_birth_ts")
            ok = in_band & passes(F.col("score"), float(r.max_score))
            aggs.append(F.min(F.when(ok, F.struct("score", "day_gap"))).alias(f"_best_{r.code}"))
        best = scored.groupBy(*LINE_KEY, "registry_id").agg(*aggs)
        per_rule = F.array(
            *[
                F.struct(
                    F.lit(r.code).alias("rule"),
                    F.lit(r.priority).alias("priority"),
                    F.col(f"_best_{r.code}.score").alias("score"),
                    F.col(f"_best_{r.code}.day_gap").alias("day_gap"),
                )
                for r in group
            ]
        )
        rows = best.select(*LINE_KEY, "registry_id", F.explode(per_rule).alias("_r")).where(
            F.col("_r.score").isNotNull()
        )
        outs.append(rows.select(*LINE_KEY, "registry_id", "_r.rule", "_r.priority", "_r.score", "_r.day_gap"))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def fuzzy_cascade(
    lines: DataFrame,
    registry: DataFrame,
    rules: Sequence[Rule],
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    registry_sides: dict | None = None,
) -> DataFrame:
    """Each line takes the pairs of its first fuzzy rule, by priority, that passes.

    No choice among several registry ids: all passing pairs of that rule are
    kept, so both twins can match.
    """
    return keep_first_rule(fuzzy_rule_pairs(lines, registry, rules, pairs_per_task, registry_sides=registry_sides))


def rescore_pairs(keys: DataFrame, lines: DataFrame, registry: DataFrame, rule: Rule) -> DataFrame:
    """Exact rule output for given (line, registry_id) keys, over all rows of each id.

    Joins the keys back to their line and to every registry row holding the id,
    applies the rule's block, band and threshold, and keeps the lowest score
    (smallest gap on ties). Used to make an approximate candidate search return
    exactly the rows the full rule would give for the keys it found.
    """
    g, s, f = _name_roles(rule)
    block = rule.block_columns
    p = lines.select(*LINE_KEY, *[F.col(c).alias(f"p_{c}") for c in block], F.col("birth_ts").alias("p_birth_ts"),
                     F.col(g).alias("pg"), F.col(s).alias("ps"), F.col(f).alias("pf"))
    r = registry.select("registry_id", *[F.col(c).alias(f"r_{c}") for c in block], F.col("birth_ts").alias("r_birth_ts"),
                        F.col(g).alias("rg"), F.col(s).alias("rs"), F.col(f).alias("rf"))
    pairs = keys.select(*LINE_KEY, "registry_id").distinct().join(p, LINE_KEY).join(r, "registry_id")
    for c in block:
        pairs = pairs.where(F.col(f"p_{c}") == F.col(f"r_{c}"))
    gap = F.abs(F.unix_seconds("p_birth_ts") - F.unix_seconds("r_birth_ts")) / F.lit(float(SECONDS_PER_DAY))
    pairs = pairs.withColumn("day_gap", gap)
    if int(rule.band_days or 0) > 0:
        pairs = pairs.where(F.col("day_gap") < F.lit(float(rule.band_days)))
    else:
        pairs = pairs.where(F.col("p_birth_ts") == F.col("r_birth_ts"))
    d = name_distances("pg", "ps", "pf", "rg", "rs", "rf")
    scored = pairs.select(*LINE_KEY, "registry_id", "day_gap", d.alias("_d")).select(
        *LINE_KEY, "registry_id", "day_gap",
        name_score(F.col("_d.given_dist"), F.col("_d.surname_dist"), F.col("_d.full_dist")).alias("score"),
    )
    best = scored.where(passes(F.col("score"), float(rule.max_score))).groupBy(*LINE_KEY, "registry_id").agg(
        F.min(F.struct("score", "day_gap")).alias("_b")
    )
    return best.select(*LINE_KEY, "registry_id", F.lit(rule.code).alias("rule"), "_b.score", "_b.day_gap")
