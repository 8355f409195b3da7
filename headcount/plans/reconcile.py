"""Reconciliation of keys between the employee export and the reference sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_cost_coverage(employees: DataFrame, costs: DataFrame) -> DataFrame:
    """Per source name in either table: employee rows, cost rows and summed stored spend.

    Both sides are aggregated to one row per source before the full outer join, so the join
    sees source names only, never employee rows.
    """
    hires = (
        employees.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    spend = costs.groupBy("source").agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.sum(F.col("total_cost").cast("bigint")).alias("total_cost"),
    )
    return hires.join(spend, "source", "full_outer").select(
        "source",
        F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce("cost_rows", F.lit(0)).cast("bigint").alias("cost_rows"),
        "total_cost",
    )


def grid_positions_unfilled(grid: DataFrame, employees: DataFrame) -> DataFrame:
    """Grid rows whose position no employee row holds (exact, case-sensitive match).

    Employee positions are reduced to distinct values map-side before the anti-join, so the
    join compares a few hundred names rather than every employee row.
    """
    held = employees.select("position").where(F.col("position").isNotNull()).distinct()
    return grid.join(held, "position", "left_anti")
