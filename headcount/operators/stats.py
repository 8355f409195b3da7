"""Grouped statistics, shares, calendar pivots, top-k and category spreads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.columns import value_if_key_null
from headcount.schemas import MONTHS


def exact_mean(value: Column | str) -> Column:
    """Mean of the non-null values of a group, the same in whatever order Spark adds them.

    Values are added as decimals. If one of them does not fit a decimal exactly, the group falls
    back to adding doubles, so that no value is lost.
    """
    value = F.col(value) if isinstance(value, str) else value
    exact = value.try_cast("decimal(28,10)")
    misfit = value.isNotNull() & ~F.coalesce(exact.cast("double") == value, F.lit(False))
    total = F.try_sum(exact).cast("double")
    return F.when(
        (F.count_if(misfit) == 0) & total.isNotNull(), total / F.count(value)
    ).otherwise(F.avg(value))


def range_stats(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column | str,
    prefix: str = "",
    suffix: str = "_pay",
    mean_scale: int | None = None,
    count_values: str | None = None,
    count_rows: str | None = None,
    others: Sequence[Column] = (),
) -> DataFrame:
    """Minimum, mean and maximum of a value per group; nulls are skipped.

    `mean_scale` rounds the mean half to even at that many decimals. `count_values` and
    `count_rows` name optional counts of non-null values and of all rows, and `others` are further
    aggregates of the same groups.
    """
    value = F.col(value) if isinstance(value, str) else value
    mean = exact_mean(value)
    if mean_scale is not None:
        mean = F.bround(mean, mean_scale)
    aggs = [
        F.min(value).alias(f"{prefix}min{suffix}"),
        mean.alias(f"{prefix}avg{suffix}"),
        F.max(value).alias(f"{prefix}max{suffix}"),
    ]
    if count_values:
        aggs.append(F.count(value).alias(count_values))
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(count_rows))
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(*aggs, *others)


def share_of_total(
    counts: DataFrame,
    count_col: str,
    pct_col: str = "pct",
    scale: int | None = 2,
) -> DataFrame:
    """Each group's count as a percentage of all groups' counts: count / total x 100.

    The total is a scalar subquery over the same counts: Spark runs it once, reusing the
    aggregate's shuffle, and inlines it, so no group is moved or collected to compute it.
    """
    total = counts.select(F.sum(count_col)).scalar()
    # Multiplied first: 23 of 160 is then exactly 14.375, which rounds as a tie.
    pct = F.col(count_col) * F.lit(100) / total
    if scale is not None:
        pct = F.bround(pct, scale)
    return counts.withColumn(pct_col, pct)


def month_pivot(
    df: DataFrame,
    date_col: str,
    year_name: str = "year",
    month_names: Sequence[str] = MONTHS,
) -> DataFrame:
    """Row counts per calendar year and month as a year-by-month table.

    All twelve month columns are always present (the months are given to the pivot rather
    than discovered by an extra scan); empty cells are 0. Rows without a date are left out.
    """
    month = "_month"
    dated = df.where(F.col(date_col).isNotNull()).select(
        F.year(date_col).alias(year_name), F.month(date_col).alias(month)
    )
    pivoted = dated.groupBy(year_name).pivot(month, list(range(1, 13))).count()
    labels = {str(i + 1): name for i, name in enumerate(month_names)}
    return pivoted.withColumnsRenamed(labels).fillna(0, subset=list(month_names))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The k first rows by the given order (planned as a per-partition top-k and a merge)."""
    return df.orderBy(*order).limit(k)


def spread_by_category(
    df: DataFrame, key: str, categories: Sequence[str], value: Column | str
) -> DataFrame:
    """Add one column per listed category, holding the value only where the key is null.

    For category c the key tested is `nullif(key, c)`: the value lands in column c on rows of
    that category (and on rows with no category at all); other rows hold 0, and a null value
    stays null.
    """
    value = F.col(value) if isinstance(value, str) else value
    return df.withColumns(
        {c: value_if_key_null(F.nullif(F.col(key), F.lit(c)), value) for c in categories}
    )
