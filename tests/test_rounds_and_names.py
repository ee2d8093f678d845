"""What a round of the family linkage looks up, and how names travel to their comparison."""

from __future__ import annotations

from civlink.operators.exact import explode_keys
from civlink.operators.fuzzy import _short
from civlink.operators.rules import EXACT, Rule

RULES = [Rule("M", 1, EXACT, ("mother_id", "sex")), Rule("F", 2, EXACT, ("father_id", "sex")), Rule("B", 3, EXACT, ("mother_id", "father_id"))]


def test_full_names_made_of_their_parts_are_not_sent(spark):
    names = [("ANA", "PAZ", "PAZ ANA"), ("ANA", "PAZ", "ANA PAZ"), ("ANA", "PAZ", None), (None, "PAZ", None), (None, None, "PAZ ANA")]
    rows = _short(spark.createDataFrame(names, "_given string, _sur string, _full string"))
    assert [row._full for row in rows.collect()] == [None, "ANA PAZ", "", "", "PAZ ANA"]
