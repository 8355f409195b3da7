"""Joining rows with what was known at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(moments: DataFrame, records: DataFrame, key: str, time: str) -> DataFrame:
    """For each distinct key and time of `moments`, the record of that key last made by then.

    `records` has the key, the time at which each record was made, and more columns; `moments` has the
    key and a time of the same type. Of records made at the same time, the one with the greatest values
    counts. Returns key, time and `record`, a struct of the other columns: null where there is none.
    Null keys and times find nothing.

    Moments are made distinct before they are sorted, so a key that a third of all rows have brings no
    more rows to its task than there are different times.
    """
    others = [c for c in records.columns if c not in (key, time)]
    known = (
        records.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key, time)
        .agg(F.max(F.struct(*others)).alias("record"))
        .withColumn("asked", F.lit(False))
    )
    asked = (
        moments.select(key, time)
        .distinct()
        .withColumns({"record": F.lit(None).cast(known.schema["record"].dataType), "asked": F.lit(True)})
    )
    # At equal times, the record comes before the question.
    so_far = Window.partitionBy(key).orderBy(time, "asked")
    last: Column = F.last("record", ignorenulls=True).over(so_far)
    return known.unionByName(asked).withColumn("record", last).where("asked").drop("asked")
