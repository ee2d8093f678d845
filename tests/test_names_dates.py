"""Name preparation and date parsing on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civlink.functions.dates import day_gap, parse_ymd, readable_ymd
from civlink.functions.names import filled_full_name, initials, joined_name, username
from civlink.plans.quality import ID_PATTERN

UTC = dt.timezone.utc


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_joined_and_filled_names(spark):
    rows = [
        ("PEÑA  RUIZ", "ANA", None),
        (None, "ANA", None),
        (None, None, None),
        ("DE LA TORRE", "JOSÉ", ""),
        ("X", "Y", "SUPPLIED NAME"),
        (" ", None, None),
    ]
    schema = "surnames string, given_names string, full_name string"
    assert _one(spark, rows, schema, joined_name("surnames", "given_names")) == [
        "PEÑA  RUIZ ANA",
        "ANA",
        "",
        "DE LA TORRE JOSÉ",
        "X Y",
        " ",
    ]
    assert _one(spark, rows, schema, filled_full_name("full_name", "surnames", "given_names")) == [
        "PEÑA  RUIZ ANA",
        "ANA",
        None,
        "DE LA TORRE JOSÉ",
        "SUPPLIED NAME",
        " ",
    ]


def test_initials_follow_words_and_unicode(spark):
    rows = [("peña ruiz ñandú",), ("  DE LA  TORRE ",), ("",), (None,), ("   ",), ("\tana maría",)]
    got = _one(spark, rows, "s string", initials("s"))
    assert got == ["PRÑ", "DLT", None, None, "", "AM"]


def test_username_keeps_accents_and_spaces(spark):
    rows = [("PEÑA  RUIZ ANA",), (" X",)]
    assert _one(spark, rows, "s string", username("s")) == ["peña__ruiz_ana", "_x"]


def test_parse_ymd_accepts_only_year_month_day(spark):
    rows = [
        ("1990-01-05",),
        ("1990-1-5",),
        ("5/1/1990",),
        (" 1990-01-05",),
        ("1990-13-01",),
        ("1990-04-31",),
        ("1900-01-01",),
        ("1990-01-05 10:30",),
        (None,),
    ]
    got = _one(spark, rows, "s string", parse_ymd("s"))
    midnight = dt.datetime(1990, 1, 5, tzinfo=UTC)
    assert [g.replace(tzinfo=UTC) if g else None for g in got] == [
        midnight,
        midnight,
        None,
        None,
        None,
        None,
        dt.datetime(1900, 1, 1, tzinfo=UTC),
        midnight,
        None,
    ]
    assert _one(spark, rows, "s string", readable_ymd("s")) == [True, True, False, False, False, False, True, True, None]


def test_parse_ymd_ignores_a_valid_time(spark):
    times = ["", " 23:59:59.123456", "T7:05Z", "T10:30:00+05:30", " 10:30 UTC", " 24:00", " 10:60", "\n", " ", " noon"]
    got = _one(spark, [(f"1990-1-5{time}",) for time in times], "s string", parse_ymd("s"))
    assert [g is not None for g in got] == [True] * 5 + [False] * 5
    assert {g.replace(tzinfo=UTC) for g in got if g} == {dt.datetime(1990, 1, 5, tzinfo=UTC)}


def test_day_gap_is_symmetric_and_fractional(spark):
    df = spark.createDataFrame([("1990-01-01 00:00", "1990-01-31 12:00")], "a string, b string")
    a, b = F.to_timestamp("a"), F.to_timestamp("b")
    got = df.select(day_gap(a, b).alias("x"), day_gap(b, a).alias("y")).first()
    assert got["x"] == got["y"] == 30.5
    assert df.select(day_gap(a, F.lit(None).cast("timestamp"))).first()[0] is None


def test_an_id_with_a_line_break_is_malformed(spark):
    ids = spark.createDataFrame([("0123456789",), ("0123456789\n",), ("012345678",), ("01234567890",)], "id string")
    assert [r[0] for r in ids.select(F.col("id").rlike(ID_PATTERN)).collect()] == [True, False, False, False]
