"""Column functions: rounding, dates, trimming, labels and file-name accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from readlens.config import WHITESPACE
from readlens.functions import (
    click_rate,
    parse_event_time,
    round1,
    scrub,
    ws_trim,
)
from readlens.functions.dates import date_class


def test_click_rate_matches_python_round(spark):
    pairs = [(1, 16), (1, 2000), (3, 2000), (3, 2), (1, 0), (0, 5), (2, 7), (616, 1240)]
    pairs += [(c, o) for c in range(0, 60) for o in range(1, 90)]
    df = spark.createDataFrame(pairs, "c long, o long")
    got = {(r["c"], r["o"]): r["r"] for r in df.select("c", "o", click_rate(F.col("c"), F.col("o")).alias("r")).collect()}
    for c, o in pairs:
        want = round(c / o * 100, 1) if o else 0.0
        assert got[(c, o)] == want, (c, o)
    assert got[(1, 16)] == 6.2 and got[(1, 2000)] == 0.1 and got[(3, 2)] == 150.0 and got[(1, 0)] == 0.0


def test_round1_on_ties(spark):
    xs = [0.25, 0.35, 2.675, 1.005, 0.05, 0.15, 12.25, 99.95]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round1(F.col("x"))).collect()]
    assert got == [round(x, 1) for x in xs]


def test_parse_event_time_forms(spark):
    cases = {
        "2024-01-05 09:00:00": dt.datetime(2024, 1, 5, 9, 0),
        "2024-01-05T09:00:00": dt.datetime(2024, 1, 5, 9, 0),
        "2024-01-05 09:00:00.250": dt.datetime(2024, 1, 5, 9, 0, 0, 250000),
        "2024-01-05": dt.datetime(2024, 1, 5),
        "01/05/2024 09:30": dt.datetime(2024, 1, 5, 9, 30),
        "01/05/2024 09:30:15": dt.datetime(2024, 1, 5, 9, 30, 15),
        "01/05/2024": dt.datetime(2024, 1, 5),
        "2024-02-30 00:00:00": None,
        "45296": None,
        "13/05/2024 09:30": None,
        " 2024-01-05": None,
        "2024/01/05 09:00": None,
        "not a date": None,
        "2024-01-05 25:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_event_time("s").alias("t")).collect()}
    assert got == cases


def test_parse_event_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string")
        assert df.select(parse_event_time("s")).first()[0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_date_class(spark):
    df = spark.createDataFrame([("2024-01-05",), ("01/05/2024 10:00",), ("31/01/2024 10:00",), (None,)], "s string")
    assert [r[0] for r in df.select(date_class("s")).collect()] == ["iso", "month_first", "unparseable", "null"]


def test_trim_equals_python_strip(spark):
    ends = ["", *WHITESPACE, " \t", "\u3000 ", "x", "~", "\x7f", "é", "杨", "\u200b"]
    cells = [a + middle + b for a in ends for middle in ("", "a b", "杨\u2003丽") for b in ends]
    got = spark.createDataFrame([(c,) for c in cells], "s string").select("s", ws_trim("s").alias("t")).collect()
    assert [r["t"] for r in got] == [r["s"].strip() for r in got]


def test_trim_and_scrub(spark):
    values = ["\tAnn ", "  none ", "NONE", " NA ", "nan", "　x ", "None"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r[0], r[1]) for r in df.select(ws_trim("s"), scrub("s")).collect()]
    assert got == [
        ("Ann", "Ann"),
        ("none", None),
        ("NONE", "NONE"),
        ("NA", "NA"),
        ("nan", None),
        ("x", "x"),
        ("None", None),
    ]


def test_dates_before_a_line_break_are_no_dates(spark):
    texts = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("01/05/2024 10:00\n",)], "d string")
    assert [r[0] for r in texts.select(date_class("d")).collect()] == ["iso", "unparseable", "unparseable"]
