"""Jobs whose result is learned, estimated, approximate or a graph, checked by brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from civlink.plans import registry_outputs, rule_outputs
from tests.test_graph import union_find


def test_duplicate_clusters_match_union_find(spark, data_root):
    folder = f"{data_root}/odd"
    links = registry_outputs.registry_self_link(spark, folder).toPandas()
    want = union_find(list(zip(links["id_a"], links["id_b"])))
    got = registry_outputs.registry_duplicate_clusters(spark, folder).toPandas()
    assert dict(zip(got["national_id"], got["cluster_id"])) == want
    sizes = pd.Series(want).value_counts()
    assert all(sizes[c] == n for c, n in zip(got["cluster_id"], got["cluster_size"]))


def test_block_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = f"{data_root}/odd"
    reg = rule_outputs.LinkageInputs(spark, folder).registry().toPandas()
    reg = reg[reg["sex"].notna() & reg["birth_ts"].notna()]
    sizes = np.sort(reg.groupby(["sex", "birth_ts"]).size().to_numpy())
    got = rule_outputs.approx_block_size_quantiles(spark, folder).first()
    n = len(sizes)
    assert got["blocks"] == n and got["max_rows"] == sizes[-1]
    for q, v in ((0.5, got["p50"]), (0.9, got["p90"]), (0.99, got["p99"])):
        lo, hi = max(0, math.floor((q - 0.01) * n) - 1), min(n - 1, math.ceil((q + 0.01) * n))
        assert sizes[lo] <= v <= sizes[hi], q


def test_distinct_people_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    reg = rule_outputs.LinkageInputs(spark, folder).registry().toPandas()
    reg["birth_year"] = reg["birth_ts"].dt.year
    exact = reg.groupby("birth_year", dropna=False).agg(rows=("national_id", "size"), people=("national_id", "nunique"))
    got = rule_outputs.approx_distinct_people_by_birth_year(spark, folder).toPandas()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        key = row["birth_year"] if pd.notna(row["birth_year"]) else np.nan
        e = exact.loc[exact.index.isna()] if pd.isna(key) else exact.loc[[key]]
        assert int(e["rows"].iloc[0]) == row["rows"]
        assert abs(row["people"] - e["people"].iloc[0]) <= 0.05 * e["people"].iloc[0]


def test_approximate_f02_is_an_exact_subset(spark, data_root):
    folder = f"{data_root}/odd"
    full = rule_outputs.rule_f02(spark, folder).toPandas()
    approx = rule_outputs.fuzzy_match_approx(spark, folder).toPandas()
    key = ["batch_id", "line_no", "registry_id"]
    merged = approx.merge(full, on=key, how="left", suffixes=("", "_f"))
    assert merged["rule_f"].notna().all()
    assert (merged["rule"] == merged["rule_f"]).all()
    assert np.allclose(merged["score"], merged["score_f"]) and np.allclose(merged["day_gap"], merged["day_gap_f"])
    assert len(approx) >= 0.95 * len(full)
    close = full[full["score"] < 0.1]
    assert len(close.merge(approx[key], on=key)) >= 0.95 * len(close)
