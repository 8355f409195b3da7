"""The parsers against a plain-Python statement of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headcount.functions.parsing import parse_decimal, parse_us_date, parse_whole_number


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    month, day, year = (int(p) for p in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def expected_decimal(text):
    if text is None or not re.fullmatch(r" *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *", text):
        return None
    return float(text.strip(" "))


def expected_whole(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip(" "))
    return value if -(2**31) <= value < 2**31 else None


digits = st.text("0123456789", min_size=0, max_size=5)
date_like = st.builds(
    lambda m, d, y, sep: f"{m}{sep}{d}{sep}{y}", digits, digits, digits, st.sampled_from("/-")
)
number_like = st.builds(
    lambda pad, sign, a, dot, b, tail: f"{pad}{sign}{a}{dot}{b}{tail}",
    st.sampled_from(["", " ", "  "]),
    st.sampled_from(["", "+", "-", "$"]),
    digits,
    st.sampled_from(["", ".", ","]),
    digits,
    st.sampled_from(["", " ", "x"]),
)
noise = st.text(max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(date_like, noise, st.none()), min_size=1, max_size=40))
def test_dates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(parse_us_date("text")).collect()]
    assert got == [expected_date(t) for t in texts]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(number_like, noise, st.none()), min_size=1, max_size=40))
def test_numbers_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(parse_decimal("text"), parse_whole_number("text")).collect()
    assert [r[0] for r in rows] == [expected_decimal(t) for t in texts]
    assert [r[1] for r in rows] == [expected_whole(t) for t in texts]
