"""Bigram distances against a brute-force definition, and the prefix join's completeness."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civlink.functions.similarity import char_set_cosine, name_distance, name_score, passes
from civlink.operators import fuzzy
from civlink.operators.fuzzy import fuzzy_rule_pairs
from civlink.operators.rules import standard_rule


def brute_distance(a, b):
    if a is None or b is None or len(a) < 2 or len(b) < 2:
        return 1.0
    ca = Counter(a[i : i + 2] for i in range(len(a) - 1))
    cb = Counter(b[i : i + 2] for i in range(len(b) - 1))
    dot = sum(n * cb[k] for k, n in ca.items())
    return 1.0 - dot / math.sqrt(sum(n * n for n in ca.values())) / math.sqrt(sum(n * n for n in cb.values()))


def test_native_distance_matches_definition(spark):
    pairs = [
        ("ANA", "ANA"),
        ("ANA", "ANAH"),
        ("AAAA", "AA"),
        ("PEÑA", "PENA"),
        ("A", "A"),
        ("", "AB"),
        (None, "AB"),
        ("DE LA TORRE", "DELA TORRE"),
        ("  ", "  "),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(name_distance("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        assert abs(g - brute_distance(a, b)) < 1e-12, (a, b)


def test_score_and_strict_threshold(spark):
    df = spark.createDataFrame([(0.3, 0.1, 0.25), (0.2, 0.2, 0.9), (1.0, 1.0, 0.19999949), (0.1, 0.3, 0.5)], "g double, s double, f double")
    out = df.select(name_score(F.col("g"), F.col("s"), F.col("f")).alias("x"))
    out = out.select("x", passes(F.col("x"), 0.2).alias("ok")).collect()
    assert [round(r["x"], 8) for r in out] == [0.2, 0.2, 0.19999949, 0.2]
    assert [r["ok"] for r in out] == [False, False, True, False]


def test_char_set_cosine(spark):
    df = spark.createDataFrame([("ABBA", "BAD"), ("", "A"), (None, "A")], "a string, b string")
    got = [r[0] for r in df.select(char_set_cosine("a", "b")).collect()]
    assert abs(got[0] - 2 / math.sqrt(2 * 3)) < 1e-12
    assert got[1] is None and got[2] is None


def _mutate(rng, s):
    i = rng.randrange(len(s))
    op = rng.choice("drsh")
    if op == "d":
        return s[:i] + s[i + 1 :]
    if op == "r":
        return s[:i] + rng.choice("AEIOUNRSTL") + s[i + 1 :]
    if op == "s" and i + 1 < len(s):
        return s[:i] + s[i + 1] + s[i] + s[i + 2 :]
    return s + "H"


@pytest.mark.parametrize("pairs_per_task, ansi, broadcast_cells", [(20_000_000, "true", 50_000), (20, "false", 50_000), (20, "true", 0)])
def test_prefix_join_finds_every_passing_pair(spark, monkeypatch, pairs_per_task, ansi, broadcast_cells):
    """The prefix-filtered join returns exactly the pairs a full comparison accepts.

    Also when most cells are split into slices, when their list is too long to be
    broadcast, and when ANSI mode is off.
    """
    monkeypatch.setattr(fuzzy, "MAX_BROADCAST_CELLS", broadcast_cells)
    rng = random.Random(7)
    givens = ["ANA", "ANA MARIA", "JOSE", "JOSE LUIS", "MARIA", "LUIS", "EVA", "PEDRO PABLO", "SOFÍA", "ÑUSTA"]
    surnames = ["PEREZ LOPEZ", "LOPEZ PEREZ", "DE LA TORRE RUIZ", "RUIZ", "PAZ", "OÑA PAZ", "TORRES"]
    registry, lines = [], []
    for i in range(300):
        g, s = rng.choice(givens), rng.choice(surnames)
        sex = rng.choice(["F", "M"])
        bd = f"19{rng.randrange(80, 82)}-0{rng.randrange(1, 4)}-1{rng.randrange(0, 10)}"
        registry.append((f"{i:010d}", g, s, f"{s} {g}", sex, bd))
    for j in range(150):
        rid, g, s, f, sex, bd = rng.choice(registry)
        g2 = _mutate(rng, g) if rng.random() < 0.6 else g
        s2 = _mutate(rng, s) if rng.random() < 0.4 else None
        f2 = rng.choice([f"{s2 or s} {g2}", None, f"{g2} {s2 or s}"])
        lines.append((1, j + 1, g2, s2, f2, sex, bd))
    reg = spark.createDataFrame(registry, "registry_id string, given_names string, surnames string, full_name string, sex string, birth_date string")
    reg = reg.withColumn("birth_ts", F.to_timestamp("birth_date"))
    ln = spark.createDataFrame(lines, "batch_id long, line_no long, given_names string, surnames string, full_name string, sex string, birth_date string")
    ln = ln.withColumn("birth_ts", F.to_timestamp("birth_date"))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        pairs = fuzzy_rule_pairs(ln, reg, [standard_rule("F01"), standard_rule("F02")], pairs_per_task).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    got = {(r["line_no"], r["registry_id"], r["rule"], round(r["score"], 9)) for r in pairs}
    expected = set()
    for _, line_no, g, s, f, sex, bd in lines:
        for rid, rg, rs, rf, rsex, rbd in registry:
            if sex != rsex:
                continue
            gap = abs((dt_parse(bd) - dt_parse(rbd)).days)
            score = min(brute_distance(f, rf), (brute_distance(g, rg) + brute_distance(s, rs)) / 2)
            if round(score, 6) >= 0.2:
                continue
            for code, ok in (("F01", gap == 0), ("F02", gap < 30)):
                if ok:
                    expected.add((line_no, rid, code, round(score, 9)))
    assert expected, "the sample must contain passing pairs"
    assert got == expected


def dt_parse(s):
    import datetime as dt

    return dt.date.fromisoformat(s)
