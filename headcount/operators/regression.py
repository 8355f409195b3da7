"""Regression on numbers and categories whose data never leaves the cluster.

A category such as the department has a coefficient for each of its values, null included. Cases that
agree in all categories differ only in their numbers, so Spark sums products of those numbers
for each combination of values, and the equations are built from the sums. Besides the sums, the driver
only holds the model: a coefficient for each number and each value of a category.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.sources.writers import written

#: The largest gradient of a fitted model, and the rounds after which fitting gives up.
_FLAT, _ROUNDS = 1e-10, 100


@dataclass
class Model:
    """A fitted sum: intercept + coefficient x number + ... + coefficient of each category's value."""

    intercept: float
    numbers: dict[str, float]
    categories: dict[str, dict[str | None, float]]

    def add_to(self, df: DataFrame, name: str) -> DataFrame:
        """Add the sum for each row as a column; category values unknown to the model count 0."""
        total = F.lit(self.intercept)
        for number, coefficient in self.numbers.items():
            total = total + F.col(number) * F.lit(coefficient)
        columns = [F.col(c) for c in df.columns]
        for i, (category, values) in enumerate(self.categories.items()):
            table = _table(df.sparkSession, list(values.items()), f"_v{i} string, _c{i} double")
            df = df.join(F.broadcast(table), F.col(category).eqNullSafe(F.col(f"_v{i}")), "left")
            total = total + F.coalesce(f"_c{i}", F.lit(0.0))
        return df.select(*columns, total.alias(name))


def _table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


class _Layout:
    """Where the coefficients of a model stand: intercept, numbers, then values of each category."""

    def __init__(self, combinations: list, numbers: Sequence[str], categories: Sequence[str]):
        self.numbers, self.categories = numbers, categories
        self.values: list[dict] = []
        self.size = 1 + len(numbers)
        places = [np.empty(0, np.int64)] * len(categories)
        for i in range(len(categories)):
            values = {c[i]: None for c in combinations}
            self.values.append({value: self.size + j for j, value in enumerate(values)})
            places[i] = np.array([self.values[i][c[i]] for c in combinations], np.int64)
            self.size += len(values)
        #: Places of each combination's own coefficients.
        self.places = places

    def vector(self, sums: np.ndarray) -> np.ndarray:
        """Add up sums (per combination: of the ones, then of each number) by coefficient."""
        vector = np.zeros(self.size)
        vector[: sums.shape[1]] = sums.sum(0)
        for places in self.places:
            np.add.at(vector, places, sums[:, 0])
        return vector

    def matrix(self, sums: np.ndarray) -> np.ndarray:
        """The same for sums of products of any two of the ones and the numbers."""
        width = sums.shape[1]
        matrix = np.zeros((self.size, self.size))
        matrix[:width, :width] = sums.sum(0)
        for places in self.places:
            for i in range(width):
                np.add.at(matrix, (places, i), sums[:, 0, i])
                np.add.at(matrix, (i, places), sums[:, 0, i])
            for others in self.places:
                np.add.at(matrix, (places, others), sums[:, 0, 0])
        return matrix

    def offsets(self, beta: np.ndarray) -> np.ndarray:
        """Intercept and category coefficients of each combination, added up."""
        return beta[0] + sum(beta[places] for places in self.places)

    def model(self, beta: np.ndarray) -> Model:
        found = beta.tolist()
        return Model(
            found[0],
            dict(zip(self.numbers, found[1:])),
            {
                category: {value: found[place] for value, place in values.items()}
                for category, values in zip(self.categories, self.values)
            },
        )


def _products(numbers: Sequence[str], weight: Column) -> list[Column]:
    """Weighted sums of all products of two of the ones and the numbers."""
    factors = [F.lit(1.0), *[F.col(n) for n in numbers]]
    return [F.sum(weight * a * b) for i, a in enumerate(factors) for b in factors[i:]]


def _square(sums: np.ndarray, width: int) -> np.ndarray:
    """Sums of products, from one row a combination to one matrix a combination."""
    square = np.zeros((len(sums), width, width))
    upper = np.triu_indices(width)
    square[:, upper[0], upper[1]] = sums
    square[:, upper[1], upper[0]] = sums
    return square


def fit_logistic(
    cases: DataFrame, outcome: str, numbers: Sequence[str], categories: Sequence[str], penalty: float
) -> Model | float | None:
    """The model of log-odds with the least mean log loss + penalty x sum of squared coefficients.

    `cases` has an outcome of 0 or 1, numbers without nulls and categories as text. The intercept is
    not penalised. Newton's method: each round sums gradient and curvature in one Spark aggregate over
    equal cases counted together, and a step that makes the loss worse is halved. Returns the
    outcome itself if all cases have the same, and None without cases.
    """
    spark = cases.sparkSession
    numbers, categories = list(numbers), list(categories)
    equal = written(
        cases.groupBy(*categories, *numbers).agg(
            F.count("*").cast("double").alias("_n"), F.sum(F.col(outcome).cast("double")).alias("_ones")
        ),
        "cases",
    )
    found = equal.groupBy(*categories).agg(F.sum("_n"), F.sum("_ones")).collect()
    total, ones = (sum(row[len(categories) + i] for row in found) for i in (0, 1))
    if ones in (0, total):
        return ones / total if total else None
    layout = _Layout(found, numbers, categories)
    own = ", ".join(f"_g{i} string" for i in range(len(categories)))
    shrink = np.r_[0.0, np.full(layout.size - 1, 2 * penalty)]
    width = 1 + len(numbers)

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature at some coefficients."""
        offsets = layout.offsets(beta).tolist()
        rows = [(i, *c[: len(categories)], offsets[i]) for i, c in enumerate(found)]
        table = _table(spark, rows, f"_i long, {own + ', ' if own else ''}_offset double")
        same = F.lit(True)
        for i, category in enumerate(categories):
            same = same & F.col(category).eqNullSafe(F.col(f"_g{i}"))
        odds = F.col("_offset") + sum(F.col(n) * F.lit(float(b)) for n, b in zip(numbers, beta[1:]))
        chance = 1 / (1 + F.exp(-F.col("_odds")))
        # log(1 + exp(odds)) without overflow.
        loss = F.greatest("_odds", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_odds")))
        missed = F.col("_n") * F.col("_p") - F.col("_ones")
        parts = [
            F.sum(F.col("_n") * loss - F.col("_ones") * F.col("_odds")),
            *[F.sum(missed * x) for x in (F.lit(1.0), *[F.col(n) for n in numbers])],
            *_products(numbers, F.col("_n") * F.col("_p") * (1 - F.col("_p"))),
        ]
        by_group = (
            equal.join(F.broadcast(table), same)
            .withColumn("_odds", odds)
            .withColumn("_p", chance)
            .groupBy("_i")
            .agg(*[part.alias(f"_s{i}") for i, part in enumerate(parts)])
            .orderBy("_i")
            .collect()
        )
        table = np.array([row[1:] for row in by_group], np.float64) / total
        gradient = layout.vector(table[:, 1 : 1 + width]) + shrink * beta
        curvature = layout.matrix(_square(table[:, 1 + width :], width)) + np.diag(shrink)
        return table[:, 0].sum() + (shrink * beta**2).sum() / 2, gradient, curvature

    beta = np.zeros(layout.size)
    beta[0] = np.log(ones / (total - ones))
    loss, gradient, curvature = sums(beta)
    for _ in range(_ROUNDS):
        if np.abs(gradient).max() < _FLAT:
            return layout.model(beta)
        step = np.linalg.solve(curvature, gradient)
        while True:
            tried = sums(beta - step)
            if tried[0] <= loss + 1e-13 or np.abs(step).max() < 1e-12:
                break
            step = step / 2
        beta, (loss, gradient, curvature) = beta - step, tried
    raise ArithmeticError("the model did not settle")


@dataclass
class LeastSquares:
    """A fitted model, the standard errors of its numbers, and how many cases it rests on."""

    model: Model
    errors: dict[str, float | None]
    cases: int


def fit_least_squares(
    cases: DataFrame, outcome: str, numbers: Sequence[str], categories: Sequence[str]
) -> LeastSquares | None:
    """The model with the least sum of squared errors, from one Spark aggregate.

    `cases` has an outcome and numbers without nulls, and categories as text. Coefficients that the
    data leave open, as of values that always occur together, are the smallest possible. A standard
    error is None where its number does not vary apart from all else. Returns None without cases.
    """
    numbers, categories = list(numbers), list(categories)
    columns = [*numbers, outcome]
    products = _products(columns, F.lit(1.0))
    found = (
        cases.groupBy(*categories)
        .agg(*[part.alias(f"_s{i}") for i, part in enumerate(products)])
        .collect()
    )
    if not found:
        return None
    layout = _Layout(found, numbers, categories)
    width = 1 + len(columns)
    sums = _square(np.array([row[len(categories) :] for row in found], np.float64), width)
    left = layout.matrix(sums[:, :-1, :-1])
    right = layout.vector(sums[:, :-1, -1])
    # In units of each coefficient's own spread, so that small and large numbers are solved alike.
    scale = 1 / np.sqrt(np.maximum(np.diag(left), 1e-300))
    inverse = np.linalg.pinv(left * np.outer(scale, scale), rcond=1e-11, hermitian=True)
    inverse *= np.outer(scale, scale)
    beta = inverse @ right
    count = int(round(sums[:, 0, 0].sum()))
    free = count - int(round(np.trace(inverse @ left)))
    rest = max(sums[:, -1, -1].sum() - beta @ right, 0.0)
    fixed = np.abs(np.diag(inverse @ left)[1 : 1 + len(numbers)] - 1) < 1e-6
    spread = [
        float(np.sqrt(rest / free * inverse[i, i])) if free > 0 and fixed[i - 1] else None
        for i in range(1, 1 + len(numbers))
    ]
    return LeastSquares(layout.model(beta), dict(zip(numbers, spread)), count)
