"""Text parsing rules of the typed load."""

from __future__ import annotations

import datetime as dt

import pytest

from headcount.functions.parsing import parse_decimal, parse_us_date, parse_whole_number

D = dt.date

DATES = [
    ("7/5/2011", D(2011, 7, 5)),
    ("07/05/2011", D(2011, 7, 5)),
    ("12/31/2012", D(2012, 12, 31)),
    ("2/29/2020", D(2020, 2, 29)),
    ("2/29/2000", D(2000, 2, 29)),
    ("2/29/2019", None),
    ("2/29/1900", None),
    ("2/30/2019", None),
    ("4/31/2020", None),
    ("13/1/2020", None),
    ("0/1/2020", None),
    ("1/0/2020", None),
    ("00/00/0000", None),
    ("1/1/0000", None),
    ("2019-03-05", None),
    ("7/5/11", None),
    ("007/5/2011", None),
    (" 7/5/2011", None),
    ("unknown", None),
    ("TBD", None),
    ("", None),
    (" ", None),
    (None, None),
]

PAY = [
    ("20.25", 20.25),
    ("20", 20.0),
    ("20.125", 20.125),
    (" 20.25", 20.25),
    ("20.25 ", 20.25),
    ("$20.25", None),
    ("1,20.25", None),
    ("n/a", None),
    ("", None),
    (" ", None),
    (None, None),
    ("1e3", None),
    (".5", 0.5),
]

WHOLE = [
    ("04196", 4196),
    (" 42 ", 42),
    ("+7", 7),
    ("-3", -3),
    ("1.5", None),
    ("n/a", None),
    ("", None),
    ("99999999999", None),
    (None, None),
]


@pytest.mark.parametrize(
    "parser,cases",
    [(parse_us_date, DATES), (parse_decimal, PAY), (parse_whole_number, WHOLE)],
    ids=["date", "decimal", "whole_number"],
)
def test_parsers(spark, parser, cases):
    df = spark.createDataFrame([(text,) for text, _ in cases], "text string")
    got = [r[0] for r in df.select(parser("text")).collect()]
    assert got == [want for _, want in cases]


def test_parsers_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "text string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append([r[0] for r in df.select(parse_us_date("text")).collect()])
        assert results[0] == results[1] == [want for _, want in DATES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
