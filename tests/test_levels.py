"""Protected totals, changes of level and missing employees, against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from headcount.operators.shifts import change_points, level_shifts
from headcount.schemas import RAW_EMPLOYEES
from headcount.streaming.absences import start_absence_reports
from headcount.streaming.sources import employee_stream
from tests.fixtures import raw_employee_rows

K = 5


def test_the_best_split_is_found():
    rng = np.random.default_rng(7)

    def score(values, ends, strictness):
        parts = [values[a:b] for a, b in zip(ends, ends[1:])]
        fit = sum(p.sum() * np.log(max(p.sum(), 1) / len(p)) for p in parts)
        return fit - strictness * np.log(len(values)) * (len(parts) - 1)

    for _ in range(30):
        values = np.r_[rng.poisson(rng.uniform(0, 9), 6), rng.poisson(rng.uniform(0, 9), 7)]
        splits = [
            [0, *middle, 13]
            for n in range(4)
            for middle in combinations(range(1, 13), n)
            if min(np.diff([0, *middle, 13])) >= 3
        ]
        best = max(score(values, ends, 1.0) for ends in splits)
        found = [0, *change_points(values, 3, 1.0), 13]
        assert abs(score(values, found, 1.0) - best) < 1e-9


def test_shifts_by_source(spark):
    """Ten hires a month for a year, then two; the other source never changes."""
    months = [dt.date(2024 + i // 12, 1 + i % 12, 15) for i in range(24)]
    rows = [("Fair", day) for i, day in enumerate(months) for _ in range(10 if i < 12 else 2)]
    rows += [("Web", day) for day in months for _ in range(4)] + [("Web", dt.date(2026, 1, 2))] * 50
    events = spark.createDataFrame(rows, "source string, day date")
    got = level_shifts(events, "source", "day", F.lit(dt.date(2026, 1, 20)))
    assert list(map(tuple, got.collect())) == [("Fair", dt.date(2025, 1, 1), 10.0, 2.0)]


def test_absences_are_reported_once(spark, tmp_path):
    """1 is exported until May and 2 to the end; 3 left before; 4 comes back after a gap."""
    start = dt.datetime(2025, 1, 1)
    fields = ("employee_number", "exported_at", "status")
    seen = {1: [0, 60, 120], 2: range(0, 700, 60), 3: [0], 4: [0, 300, 420, 540, 660]}
    rows = [(n, start + dt.timedelta(d), "Resigned" if n == 3 else "Active") for n in seen for d in seen[n]]
    for part, (low, high) in enumerate([(0, 200), (200, 500), (500, 900)]):
        own = [r for r in rows if low <= (r[1] - start).days < high]
        raw = spark.createDataFrame(raw_employee_rows(own, fields), RAW_EMPLOYEES)
        raw.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        table = f"{tmp_path}/table"
        start_absence_reports(
            employee_stream(spark, f"{tmp_path}/in"), table, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    got = sorted((r.employee_number, (r.last_exported - start).days) for r in spark.read.parquet(table).collect())
    assert got == [(1, 120), (4, 0)]
