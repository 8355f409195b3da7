"""Version history (slowly changing rows) of a keyed export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(order: str, bucket_days: int) -> Column:
    """Consecutive periods of `bucket_days` days, numbered from 1970-01-01 (no time zone)."""
    days = F.datediff(F.to_date(F.col(order)), F.lit("1970-01-01").cast("date"))
    return F.floor(days / F.lit(bucket_days)).cast("bigint")


def version_history(
    df: DataFrame,
    payload: Sequence[str],
    key: str = "employee_number",
    order: str = "exported_at",
    bucket_days: int | None = None,
) -> DataFrame:
    """One row per version: a run of consecutive rows of a key with unchanged payload.

    Copies are collapsed first with a partial aggregate, so repeats never reach a window. Each
    distinct row is compared with the previous one of its key (nulls compare equal); a version
    starts at the first row and wherever the payload changes. `valid_from` is the version's
    first stamp and `valid_to` the next version's first stamp (null for the last).

    By default the comparison runs in windows partitioned by key: one scan and two shuffles
    (the copy-collapsing aggregate, then the window). With `bucket_days`, the windows are
    partitioned by key and a time bucket instead, so one key with a very long history is
    spread over many tasks; rows at bucket boundaries take their neighbour from a per-(key,
    bucket) summary. That costs extra passes over the distinct rows, so it is worth it only
    when single keys hold very many distinct versions.
    """
    payload = list(payload)
    rows = df.groupBy(key, order).agg(F.max(F.struct(*payload)).alias("_row"))
    if bucket_days is None:
        return _history_by_key(rows, payload, key, order)
    return _history_by_bucket(rows, payload, key, order, bucket_days)


def _history_by_key(rows: DataFrame, payload: list[str], key: str, order: str) -> DataFrame:
    by_key = Window.partitionBy(key).orderBy(order)
    starts = (
        rows.withColumn("_prev", F.lag("_row").over(by_key))
        .where(~F.col("_row").eqNullSafe(F.col("_prev")))
        .select(key, order, "_row")
    )
    return starts.select(
        key,
        *[F.col(f"_row.{c}").alias(c) for c in payload],
        F.col(order).alias("valid_from"),
        F.lead(order).over(by_key).alias("valid_to"),
    )


def _history_by_bucket(
    rows: DataFrame, payload: list[str], key: str, order: str, bucket_days: int
) -> DataFrame:
    bucket = "_bucket"
    rows = rows.withColumn(bucket, time_bucket(order, bucket_days))
    in_bucket = Window.partitionBy(key, bucket).orderBy(order)
    across_buckets = Window.partitionBy(key).orderBy(bucket)

    # Previous row: within the bucket, else the last row of the previous non-empty bucket.
    rows = rows.withColumn("_prev", F.lag("_row").over(in_bucket))
    carry_in = (
        rows.groupBy(key, bucket)
        .agg(F.max(F.struct(F.col(order), F.col("_row"))).alias("_last"))
        .select(key, bucket, F.lag("_last._row").over(across_buckets).alias("_carry"))
    )
    previous = F.when(F.col("_prev").isNull(), F.col("_carry")).otherwise(F.col("_prev"))
    starts = (
        rows.join(carry_in, [key, bucket], "left")
        .where(~F.col("_row").eqNullSafe(previous))
        .select(key, bucket, order, "_row")
    )

    # Next version's start: within the bucket, else the first start of the next bucket that
    # has one.
    starts = starts.withColumn("_next", F.lead(order).over(in_bucket))
    carry_out = (
        starts.groupBy(key, bucket)
        .agg(F.min(order).alias("_first"))
        .select(key, bucket, F.lead("_first").over(across_buckets).alias("_next_bucket"))
    )
    versions = starts.join(carry_out, [key, bucket], "left")
    return versions.select(
        key,
        *[F.col(f"_row.{c}").alias(c) for c in payload],
        F.col(order).alias("valid_from"),
        F.coalesce("_next", "_next_bucket").alias("valid_to"),
    )
