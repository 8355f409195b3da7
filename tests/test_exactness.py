"""Means, shares and labels at exact ties, and streamed tables under unusual settings."""

from itertools import permutations

import pytest

from headcount import jobs
from headcount.functions.columns import pct_text
from headcount.functions.parsing import parse_decimal, parse_us_date, parse_whole_number
from headcount.operators.stats import range_stats, share_of_total


def test_mean_does_not_depend_on_row_order(spark):
    for pays in permutations([54.12, 52.31, 35.26, 39.45]):
        rows = spark.createDataFrame([(p,) for p in pays], "pay double").coalesce(1)
        assert range_stats(rows, [], "pay", mean_scale=2).first().avg_pay == 45.28


def test_mean_keeps_values_that_no_decimal_holds(spark):
    rows = spark.createDataFrame([(1e30,), (3e30,), (None,)], "pay double")
    assert range_stats(rows, [], "pay").first().avg_pay == pytest.approx(2e30)


def test_share_at_a_tie_and_without_exponent(spark):
    counts = spark.createDataFrame([("a", 23), ("b", 137)], "reason string, n long")
    assert share_of_total(counts, "n").where("reason = 'a'").first().pct == 14.38
    rare = spark.createDataFrame([(0.0005,), (12.5,)], "pct double").select(pct_text("pct")).collect()
    assert [r[0] for r in rare] == ["0.0005 Pct", "12.5 Pct"]


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_values_with_a_line_break_are_null(spark, end):
    row = spark.createDataFrame([(f"7/5/2011{end}", f"42{end}", f"20.5{end}")], "d string, n string, p string")
    assert row.select(parse_us_date("d"), parse_whole_number("n"), parse_decimal("p")).first() == (None,) * 3


def test_streams_are_complete_without_success_markers_and_in_a_new_folder(spark, sf001, scratch):
    marker, folder = "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "spark.headcount.tables.dir"
    conf, before = spark.sparkContext._jsc.hadoopConfiguration(), spark.conf.get(folder)
    conf.set(marker.removeprefix("spark.hadoop."), "false")
    try:
        for tables in ("one", "two"):
            spark.conf.set(folder, f"{scratch}/unmarked/{tables}")
            assert jobs.roster_merge_stream(spark, sf001).count() == jobs.roster_as_of(
                spark, sf001, as_of="9999-01-01 00:00:00").count()
            assert jobs.streaming_pay_by_gender(spark, sf001).count() > 0
    finally:
        conf.unset(marker.removeprefix("spark.hadoop."))
        spark.conf.set(folder, before)
