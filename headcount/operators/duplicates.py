"""Repeated and conflicting export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(
    df: DataFrame, key: str = "employee_number", order: str = "exported_at"
) -> DataFrame:
    """Groups of identical rows with more than one copy, and their copy counts.

    Rows equal in key and stamp are identical, so the group is identified by those two
    columns and only they are read and shuffled (after a map-side partial count).
    """
    return (
        df.groupBy(key, order)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conflicting_records(
    df: DataFrame, key: str = "employee_number", order: str = "exported_at"
) -> DataFrame:
    """Keys carried by two or more distinct rows, with their first and last stamps.

    Distinct rows of a key are its distinct stamps. Stamps are de-duplicated per key first
    (copies collapse map-side), then counted per key.
    """
    stamps = df.select(key, order).distinct()
    return (
        stamps.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(order).alias("first_export"),
            F.max(order).alias("last_export"),
        )
        .where(F.col("versions") > 1)
    )
