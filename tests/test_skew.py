"""Correctness when one key or one group of copies holds a large share of the rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headcount import jobs
from headcount.operators.duplicates import conflicting_records, exact_duplicates
from headcount.plans import reports
from headcount.sources.typed import type_employees

COPIES = 30_000
VERSIONS = 2_000


@pytest.fixture(scope="module")
def skewed(spark, odd_dir):
    """The odd rows, one active row copied 30,000 times, and one employee with 2,000 versions.

    The extra rows are derived from a real row; the changed pay values are made up for the
    test.
    """
    raw = jobs.raw_employees(spark, odd_dir)
    hot = raw.where(F.col("status") == "Active").orderBy("employee_number", "exported_at").limit(1)
    copies = hot.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(COPIES)))).select(*raw.columns)
    base = dt.datetime(2025, 3, 1)
    versions = (
        hot.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(VERSIONS - 1))))
        .withColumn("employee_number", F.lit(9_999_999_999).cast("bigint"))
        .withColumn("exported_at", F.lit(base).cast("timestamp_ntz") + F.make_interval(days=F.col("_i").cast("int")))
        .withColumn("pay_rate", (F.floor(F.col("_i") / 3) + 10).cast("string"))
        .select(*raw.columns)
    )
    return raw.unionByName(copies).unionByName(versions).repartition(8).cache()


def test_exact_duplicates_counts_the_hot_group(skewed):
    got = exact_duplicates(skewed)
    extra = got.select(F.sum(F.col("copies") - 1)).collect()[0][0]
    assert skewed.count() - extra == skewed.distinct().count()
    assert got.agg(F.max("copies")).collect()[0][0] >= COPIES


def test_history_does_not_depend_on_bucket_width(skewed):
    from headcount.operators.history import version_history
    from headcount.schemas import EMPLOYEE_PAYLOAD_COLUMNS

    hot = skewed.where(F.col("employee_number") == 9_999_999_999)
    narrow = version_history(hot, EMPLOYEE_PAYLOAD_COLUMNS, bucket_days=1)
    medium = version_history(hot, EMPLOYEE_PAYLOAD_COLUMNS, bucket_days=7)
    whole = version_history(hot, EMPLOYEE_PAYLOAD_COLUMNS, bucket_days=100_000)
    by_key = version_history(hot, EMPLOYEE_PAYLOAD_COLUMNS)
    for other in (medium, whole, by_key):
        assert narrow.exceptAll(other).count() == 0 and other.exceptAll(narrow).count() == 0


def test_seniority_sort_keeps_every_copy_in_order(skewed):
    ranked = reports.active_by_seniority(type_employees(skewed))
    dates = [r.employed_since for r in ranked.collect()]
    assert len(dates) == type_employees(skewed).where(F.col("status") == "Active").count()
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
