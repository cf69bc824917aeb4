"""Text-to-value rules, identical with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberline.functions.parsing import acq_hour, first_number, parse_iso_date, parse_number
from emberline.operators.cleaning import TEXT_FIELDS, clean_detections
from emberline.sources.sql import sql_over_views

NUMBERS = [
    ("7.5", 7.5),
    (" 0.95 ", 0.95),
    ("-9999", -9999.0),
    ("1e3", 1000.0),
    ("", None),
    ("  ", None),
    ("NaN", None),
    ("Infinity", None),
    ("1e400", None),
    ("34,5", None),
    ("12..5", None),
    (",4.5", None),
    ("-", None),
    ("bad", None),
    ("null", None),
    ("1.5d", None),
    ("2F", None),
    ("0x1p3", None),
    ("\x011", None),
    ("1 2", None),
    ("1-2", None),
    ("1e", None),
    (".", None),
    ("\t+.5E-1\n", 0.05),
    ("7.", 7.0),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
        got = [r.v for r in df.select(parse_number("t").alias("v")).collect()]
        assert got == [v for _, v in NUMBERS]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_first_number(spark):
    df = spark.createDataFrame([("7.5,2",), ("7.5",), (",2",), ("34,5",), ('"1.5,2"',), (None,)], "t string")
    assert [r.v for r in df.select(first_number("t").alias("v")).collect()] == [7.5, 7.5, None, 34.0, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_iso_date(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["2016-01-05", "2016-1-5", "2016-02-30", "2020-13-01", "2016-01-05 10:00", "n/a", "2016/01/05", "05-01-2016", None]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r.v for r in df.select(parse_iso_date("t").alias("v")).collect()]
        assert got == [dt.date(2016, 1, 5)] + [None] * 8
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_acq_hour(spark):
    texts = ["0157", "142", "2359", "2400", "1260", "12", "ab12", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(acq_hour("t").alias("v")).collect()] == [1, 1, 23, None, None, None, None, None]


def test_box_of_a_bound_outline_is_worked_out_once(spark, capsys):
    corners = [(-122.4, 36.1), (-122.6, 37.2), (-120.9, 36.6)]
    outline = F.array(F.array(*[F.named_struct(F.lit("x"), F.lit(x), F.lit("y"), F.lit(y)) for x, y in corners]))
    points = spark.createDataFrame([(-122.0, 36.6), (-122.0, 37.3), (-120.8, 36.6), (-122.4, 36.1), (None, 36.6)], "x double, y double")
    found = sql_over_views(spark, "SELECT * FROM points WHERE contains_point(:outline, make_point(x, y))", {"points": points}, {"outline": outline})
    assert found.collect() == [(-122.0, 36.6)]
    found.explain()
    plan = capsys.readouterr().out
    assert "<= -120.9" in plan and "array_max" not in plan


def test_dates_and_numbers_at_the_edge_of_their_patterns(spark):
    row = spark.range(1).select(
        *[parse_iso_date(F.lit(x)) for x in ("2019-02-28\n", " 2019-02-28", "2019-02-30")],
        *[parse_number(F.lit(x)).cast("string") for x in ("\x0b-0.\n", "1e400", "1d", "NaN", "1 2", ".5E1")],
    )
    assert list(row.first()) == [None, None, None, "-0.0", None, None, None, None, "5.0"]


def test_filters_do_not_read_coordinates_again(spark):
    raw = spark.createDataFrame([("1.5", "2")], ", ".join(f"{c} string" for c in ("x", "y"))).selectExpr("1L as line_id", "*", *(f"'1' as {c}" for c in TEXT_FIELDS[2:]))
    located = clean_detections(raw).where("x is not null and abs(y) < 90")
    assert [(r.x, r.y) for r in located.collect()] == [(1.5, 2.0)]
    plan = located._jdf.queryExecution().optimizedPlan().toString()
    assert not any("RLIKE" in line for line in plan.splitlines() if "Filter" in line)
