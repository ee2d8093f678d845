"""CSV folders read back exactly: spaces, empty strings, NULLs, quotes, newlines, doubles."""

from __future__ import annotations

import tempfile

import pytest

from civlink.plans.linkage import run_linkage
from civlink.sources.tables import PROBE_FIELDS, REGISTRY_COLUMNS


def test_linkage_reads_line_breaks_inside_fields(spark):
    # Made-up people.
    people = [
        ("A1", "Ana", '"Ruiz\nSoto"', '"Ruiz\nSoto Ana"', "F", "1980-02-03", "M1", "P1"),
        ("B2", "Luis", "Vega", "Vega Luis", "M", "1975-06-07", "M2", "P2"),
    ]
    folder = tempfile.mkdtemp(prefix="csv-")
    registry = [",".join(REGISTRY_COLUMNS), *(",".join([*person, "", "", '"North\nside"', ""]) for person in people)]
    probe = [",".join(["batch_id", "line_no", *PROBE_FIELDS]), *(",".join(["1", str(i), *person]) for i, person in enumerate(people))]
    for name, lines in (("registry", registry), ("probe", probe)):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write("\n".join(lines) + "\n")
    result = run_linkage(spark, f"{folder}/registry.csv", f"{folder}/probe.csv", f"{folder}/out", multi_line=True)
    assert {(r["line_no"], r["registry_id"]) for r in result.matches.collect()} == {(0, "A1"), (1, "B2")}
    assert result.unmatched.count() == 0
