"""The organisation's reach and the risk of leaving, on small inputs worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from headcount import jobs
from headcount.operators.regression import fit_least_squares, fit_logistic


END = dt.date(2026, 12, 31)


def staff(spark, rows):
    schema = (
        "employee_number long, status string, department string, source string, "
        "hire_date date, termination_date date"
    )
    return spark.createDataFrame(rows, schema)


def made_staff():
    rng = random.Random(3)
    rows = []
    for i in range(600):
        hired = END - dt.timedelta(rng.randint(-30, 4000))
        department, source = rng.choice(["Ops", "ops", None, "IT"]), rng.choice(["Fair", "Web", None])
        leaves = rng.random() < 0.25 + 0.3 * (department == "IT")
        left = END - dt.timedelta(rng.randint(-40, 500)) if leaves else None
        rows.append((i, "Resigned" if left else "Active", department, source, hired, left))
    return rows + [(900, "Active", "New", "Fair", END, None), (901, "Active", "IT", None, None, None)]


def test_mean_fitted_chance_is_the_share_that_left(spark, sf01):
    """The law that a fitted intercept gives, over everyone the model learned from."""
    roster, as_of = jobs._typed_roster(
        spark, sf01, "status", "department", "source", "hire_date", "termination_date"
    )
    start = F.date_sub(as_of, 365)
    cases = roster.where(
        (F.col("hire_date") <= start) & (F.col("termination_date").isNull() | (F.col("termination_date") > start))
    ).select(
        "department",
        "source",
        (F.datediff(start, "hire_date") / 365).alias("tenure"),
        F.coalesce(F.col("termination_date") <= as_of, F.lit(False)).cast("int").alias("left"),
    )
    model = fit_logistic(cases, "left", ["tenure"], ["department", "source"], 0.005)
    fitted = model.add_to(cases, "odds").select(F.avg(1 / (1 + F.exp(-F.col("odds")))), F.avg("left"))
    mean, share = fitted.first()
    assert mean == pytest.approx(share, abs=1e-9) and 0 < share < 1


def test_least_squares_equals_a_plain_solution(spark):
    rng = np.random.default_rng(6)
    rows = [
        (float(rng.integers(0, 2)), float(rng.normal(5, 2)), str(rng.integers(0, 4)), str(rng.integers(0, 3)))
        for _ in range(200)
    ]
    rows = [(a, b, c, d, 20 - 2 * a + 0.5 * b + int(c) + rng.normal()) for a, b, c, d in rows]
    cases = spark.createDataFrame(rows, "a double, b double, c string, d string, y double")
    fit = fit_least_squares(cases, "y", ["a", "b"], ["c", "d"])
    x = np.array([[1, a, b, *[c == str(i) for i in range(1, 4)], *[d == str(i) for i in (1, 2)]] for a, b, c, d, _ in rows], float)
    y = np.array([row[4] for row in rows])
    want, rest, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rest[0] / (len(y) - x.shape[1]))
    assert fit.model.numbers["a"] == pytest.approx(want[1]) and fit.model.numbers["b"] == pytest.approx(want[2])
    assert fit.errors["a"] == pytest.approx(errors[1]) and fit.errors["b"] == pytest.approx(errors[2])
    assert fit.cases == 200
    assert fit_least_squares(cases.limit(0), "y", ["a"], ["c"]) is None
