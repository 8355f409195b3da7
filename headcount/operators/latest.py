"""Latest row per key, as a decomposable aggregate.

`max(struct(order, ...))` picks the row with the greatest order value. It is computed with a
partial aggregate on each input partition before the shuffle, so any number of repeated rows
of one key (late re-exports, exact copies) collapses to one row per partition first: a hot key
never floods one task, and row order or batch split cannot change the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment(value: object) -> Column:
    """A wall-clock moment as a timestamp without time zone, independent of session settings.

    Accepts a Column, a datetime/date, or text such as '2026-01-01 00:00:00'.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "employee_number",
    order: str = "exported_at",
    upto: object | None = None,
) -> DataFrame:
    """Per key, the row with the greatest `order` value (at or before `upto` when given).

    Rows that tie on key and order must be identical; the result keeps the input's columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if upto is not None:
        df = df.where(F.col(order) <= moment(upto))
    others = [c for c in df.columns if c not in keys and c != order]
    latest = df.groupBy(*keys).agg(F.max(F.struct(order, *others)).alias("_latest"))
    return latest.select(
        *[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    )


def latest_pair_per_key(
    df: DataFrame,
    first: object,
    second: object,
    key: str = "employee_number",
    order: str = "exported_at",
) -> DataFrame:
    """Per key, the latest row at or before `first` and at or before `second`, in one pass.

    Returns the key and two struct columns, `at_first` and `at_second` (null where the key has
    no row by that moment). Rows after the later moment are filtered at the scan.
    """
    first, second = moment(first), moment(second)
    others = [c for c in df.columns if c not in (key, order)]
    row = F.struct(order, *others)

    def upto(limit: Column) -> Column:
        return F.max(F.when(F.col(order) <= limit, row))

    return (
        df.where(F.col(order) <= F.greatest(first, second))
        .groupBy(key)
        .agg(upto(first).alias("at_first"), upto(second).alias("at_second"))
    )
