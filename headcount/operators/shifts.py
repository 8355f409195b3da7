"""Finding when the level of a monthly count changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def change_points(counts: np.ndarray, shortest: int, strictness: float) -> list[int]:
    """Positions where a new level begins: the split of a series with the best score.

    Counts of a level vary as by chance around its mean (Poisson). A split scores the log likelihood
    of all levels, less `strictness` x the log of the length for each change. The best one is found
    exactly, from the best splits of all shorter series.
    """
    size = len(counts)
    sums = np.r_[0, np.cumsum(counts, dtype=np.float64)]
    best, start = np.full(size + 1, -np.inf), np.zeros(size + 1, np.int64)
    best[0] = 0.0
    price = strictness * np.log(max(size, 2))
    for end in range(shortest, size + 1):
        begin = np.arange(0, end - shortest + 1)
        total = sums[end] - sums[begin]
        fit = total * np.log(np.maximum(total, 1) / (end - begin))
        score = best[begin] + fit - price * (begin > 0)
        start[end] = score.argmax()
        best[end] = score[start[end]]
    found, at = [], size
    while at > 0 and start[at] > 0:
        at = int(start[at])
        found.append(at)
    return found[::-1]


def level_shifts(
    events: DataFrame, key: str, day: str, until: Column, shortest: int = 3, strictness: float = 2.0
) -> DataFrame:
    """Months in which the number of events of a key changed for good: key, month, before, after.

    `before` and `after` are the mean monthly counts up to the shift and from it on, each as far as
    the next one. Months run from a key's first event to the one before `until`, empty ones included.
    Levels last `shortest` months at least. Spark counts by month first, so a task holds a row for each
    month of a key, however many events there are.
    """
    month = F.trunc(day, "month")
    counts = (
        events.where(F.col(day) < F.trunc(until, "month"))
        .groupBy(key, month.alias("month"))
        .agg(F.count("*").alias("n"))
        .withColumn("last", F.add_months(F.trunc(until, "month"), -1))
    )
    kind = events.schema[key].dataType.simpleString()

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        months = pd.date_range(rows["month"].min(), rows["last"].max(), freq="MS")
        series = pd.Series(rows["n"].to_numpy(), pd.to_datetime(rows["month"])).reindex(months, fill_value=0)
        values = series.to_numpy()
        ends = [0, *change_points(values, shortest, strictness), len(values)]
        means = [values[a:b].mean() for a, b in zip(ends, ends[1:])]
        return pd.DataFrame(
            {
                key: pd.Series([rows[key].iloc[0]] * (len(means) - 1), dtype=object),
                "month": pd.Series([months[i].date() for i in ends[1:-1]], dtype=object),
                "before": means[:-1],
                "after": means[1:],
            }
        )

    return counts.groupBy(key).applyInPandas(shifts, f"`{key}` {kind}, month date, before double, after double")
