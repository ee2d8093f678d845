"""What the linkage keeps small: registry keys before the join, name comparisons, bigram counts."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from civlink.functions import profiles
from civlink.operators import exact
from civlink.operators.exact import LINE_KEY, explode_keys, key_bitmap, registry_keys, repeated_keys, rule_pairs
from civlink.operators.rules import Rule
from civlink.plans import rule_outputs
from civlink.sources import tables

RULES = [Rule("A", 1, "exact", ("national_id",)), Rule("B", 2, "exact", ("mother_id",), guarded=True)]
PERSON = "registry_id string, national_id string, mother_id string"


def test_keys_that_no_line_has_are_dropped_before_the_join(spark):
    people = [(f"{i}", f"{i}", f"m{i // 2 if i < 100 else i}") for i in range(5_000)]
    registry = spark.createDataFrame(people, PERSON)
    lines = spark.createDataFrame([(1, 1, "7", "m3"), (1, 2, None, "m200"), (1, 3, "x", None)], "batch_id long, line_no long, national_id string, mother_id string")
    kept = registry_keys(registry, RULES, key_bitmap(explode_keys(lines, LINE_KEY, RULES), 3))
    assert {("A", "7"), ("B", "200")} <= {(r["rule"], r["registry_id"]) for r in kept.collect()}
    assert kept.count() < 100 < registry_keys(registry, RULES).count()
    # m3 is the mother of two people, which the guarded rule refuses.
    pairs = rule_pairs(lines, registry, RULES).select("line_no", "registry_id", "rule").collect()
    assert sorted(map(tuple, pairs)) == [(1, "7", "A"), (2, "200", "B")]


def test_key_texts_are_not_shuffled(spark):
    registry = spark.createDataFrame([("7", "7", "m3")], PERSON)
    lines = spark.createDataFrame([(1, 1, "7", "m3")], "batch_id long, line_no long, national_id string, mother_id string")
    keys = registry_keys(registry, RULES)
    assert "array" not in {kind.partition("<")[0] for _, kind in keys.dtypes}
    pairs = rule_pairs(lines, registry, RULES, registry_side=keys)
    assert sorted((r["rule"], r["priority"], r["registry_id"]) for r in pairs.collect()) == [("A", 1, "7"), ("B", 2, "7")]


def test_only_small_tables_are_dealt_out(spark, tmp_path, monkeypatch):
    spark.range(1000).coalesce(1).write.parquet(f"{tmp_path}/t.parquet")
    assert tables.read_table(spark, str(tmp_path), "t").rdd.getNumPartitions() == tables.SMALL_TABLE_SPLITS
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 100)
    assert tables.read_table(spark, str(tmp_path), "t").rdd.getNumPartitions() == 1


def test_lines_are_prepared_once(spark, data_root):
    left = rule_outputs.unmatched_after_exact(spark, f"{data_root}/sf0.001")
    assert not [f for f in left.inputFiles() if "probe_records" in f]


def test_keys_of_single_rows_are_not_grouped(spark):
    registry = spark.createDataFrame([(f"{i}", f"{i}", f"m{max(i, 3)}") for i in range(5_000)], PERSON)
    kept = repeated_keys(registry, RULES)
    assert {("B", f"{i}") for i in range(4)} <= {(r["rule"], r["registry_id"]) for r in kept.collect()}
    assert kept.count() < 100


def test_names_compared_in_blocks_lose_no_pair(monkeypatch):
    """Also with more different bigrams than the folded vectors have places."""
    monkeypatch.setattr(profiles, "ROWS_AT_ONCE", 7)
    rng = random.Random(3)
    words = ["".join(chr(rng.randrange(65, 400)) for _ in range(rng.randrange(0, 9))) for _ in range(30)]

    def side(n):
        rows = [(rng.choice(words), rng.choice([*words, None]), rng.randrange(5) * 86_400_000_000) for _ in range(n)]
        return pd.DataFrame([(g, s, None if s is None else f"{s} {g}", at) for g, s, at in rows], columns=["_given", "_sur", "_full", "_at"])

    p, r = side(60), side(90)
    i, j, found = profiles.near_names(p, r, 0.4, 2 * 86_400)
    left, right = (x.ravel() for x in np.meshgrid(range(60), range(90), indexing="ij"))
    given, sur, full = (profiles._distances(p[c].iloc[left], r[c].iloc[right]) for c in ("_given", "_sur", "_full"))
    near = np.abs(p["_at"].to_numpy()[left] - r["_at"].to_numpy()[right]) < 2 * 86_400_000_000
    expected = near & (np.minimum(full, (given + sur) / 2) < 0.4)
    assert expected.sum() > 50
    assert sorted(zip(i, j)) == list(zip(left[expected], right[expected]))
    assert len(found) == len(i)


def test_bigrams_are_counted_within_the_row(spark, tmp_path, capsys):
    from civlink.plans.name_outputs import bigram_profiles

    spark.createDataFrame([("AAAB",), ("AAAB",), ("Ñ",), (None,)], "full_name string").write.parquet(f"{tmp_path}/civil_registry.parquet")
    out = bigram_profiles(spark, str(tmp_path))
    assert sorted(map(tuple, out.collect())) == [("AAAB", "AA", 2, 5**0.5), ("AAAB", "AB", 1, 5**0.5)]
    out.explain()
    assert "Window" not in capsys.readouterr().out


def test_names_are_compared_only_near_in_time(monkeypatch):
    folded = []
    monkeypatch.setattr(profiles, "ROWS_AT_ONCE", 10)
    monkeypatch.setattr(profiles, "_folded", lambda names, fold=getattr(profiles, "_folded", None): folded.append(len(names)) or fold(names), raising=False)
    day = 86_400_000_000
    people = pd.DataFrame({"_given": "ANA", "_sur": "PAZ", "_full": "PAZ ANA", "_at": [i * day for i in range(1_000)]})
    line = people.iloc[[500]].reset_index(drop=True)
    i, j, _ = profiles.near_names(line, people, 0.2, 3 * 86_400)
    assert sorted(zip(i, j)) == [(0, n) for n in range(498, 503)]
    assert 0 < sum(folded) < 100


def test_lines_meet_people_across_the_border_of_a_cell(spark):
    from civlink.operators.fuzzy import CELL_DAYS, fuzzy_rule_pairs
    from civlink.operators.rules import standard_rule

    def rows(ids, days):
        made = [(*row, "ANA", "PAZ", "PAZ ANA", "F", day * 86_400) for row, day in zip(ids, days)]
        names = ["given_names", "surnames", "full_name", "sex", "at"]
        return spark.createDataFrame(made, [*(LINE_KEY if len(ids[0]) == 2 else ["registry_id"]), *names]).selectExpr("*", "timestamp_seconds(at) birth_ts")

    days = [CELL_DAYS + d for d in (-40, -29, -1, 0, 1, 29, 30, 40)]
    lines, people = rows([(1, n) for n in range(8)], days), rows([(f"{n}",) for n in range(8)], days)
    found = fuzzy_rule_pairs(lines, people, [standard_rule("F02")]).select("line_no", "registry_id").collect()
    expected = {(a, f"{b}") for a in range(8) for b in range(8) if abs(days[a] - days[b]) < 30}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
