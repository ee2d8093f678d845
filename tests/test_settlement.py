"""Jobs that follow a linkage, against plain Python over the same stored matches."""

from __future__ import annotations

import pytest

from civlink.plans import link_outputs
from civlink.plans.inputs import LinkageInputs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def linkage_dir(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("linkage") / "run")
    link_outputs.link_records(spark, folder, out, prune=True)
    return out


@pytest.fixture(scope="module")
def matches(spark, linkage_dir):
    return {(r.batch_id, r.line_no, r.registry_id): r for r in spark.read.parquet(f"{linkage_dir}/matches").collect()}


@pytest.fixture(scope="module")
def verdicts(spark, folder):
    latest = {}
    for r in sorted(LinkageInputs(spark, folder).reviews().collect(), key=lambda r: (r.reviewed_at, r.review_id)):
        latest[r.batch_id, r.line_no, r.national_id] = r.verdict
    return {pair: verdict for pair, verdict in latest.items() if verdict != "unsure"}


@pytest.fixture(scope="module")
def lines(spark, folder):
    return {(r.batch_id, r.line_no): r for r in LinkageInputs(spark, folder).lines().collect()}


def test_written_tables_cover_every_line_once(spark, folder, linkage_dir, matches, lines):
    matched = {pair[:2] for pair in matches}
    missing = [(r.batch_id, r.line_no) for r in spark.read.parquet(f"{linkage_dir}/unmatched").collect()]
    assert len(missing) == len(set(missing)) and not matched & set(missing)
    assert matched | set(missing) == set(lines)
    report = {r["label"]: int(r["count"]) for r in spark.read.option("header", True).csv(f"{linkage_dir}/report").collect()}
    assert report["total encontrados"] == len(matches) and report["No encontrados"] == len(missing)
    again = link_outputs.link_pruned_registry(spark, folder, linkage_dir)
    assert spark.read.parquet(f"{linkage_dir}/registry").exceptAll(again).isEmpty()
