"""Tenure quantiles: every value lies within the sketch's rank error of the exact quantile."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from headcount import jobs
from headcount.operators.latest import latest_per_key
from headcount.plans import reports
from headcount.sources.typed import type_employees


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.department: r for r in jobs.tenure_distribution(spark, data_dir).collect()}

    raw = jobs.raw_employees(spark, data_dir)
    as_of = raw.select(F.to_date(F.max("exported_at"))).collect()[0][0]
    roster = type_employees(latest_per_key(raw)).toPandas()
    roster = roster[(roster.status == "Active") & roster.hire_date.notna()]
    years = roster.hire_date.map(lambda d: (as_of - d).days / 365)
    roster = roster.assign(years=years)[years >= 0]

    groups = roster.groupby("department", dropna=False)
    assert len(got) == groups.ngroups
    for department, group in groups:
        key = None if isinstance(department, float) and math.isnan(department) else department
        row = got[key]
        values = np.sort(group.years.to_numpy())
        n = len(values)
        assert row.active_employees == n
        for name, q in reports.TENURE_QUANTILES:
            value = row[name]
            lo = np.searchsorted(values, value, side="left")
            hi = np.searchsorted(values, value, side="right")
            target = q * n
            # The returned value occupies ranks [lo, hi); allow the sketch's rank error.
            slack = n / 10_000 + 1
            assert lo - slack <= target <= hi + slack, (key, name, value, lo, hi, target)
