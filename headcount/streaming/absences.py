"""Noticing employees whom the exports no longer hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headcount.schemas import ACTIVE_STATUS
from headcount.streaming.sources import with_trigger


def absences(
    rows: DataFrame, absent: str = "180 days", late: str = "30 days", status: str = ACTIVE_STATUS
) -> DataFrame:
    """Employees absent from exports for a set time though last exported as active.

    Spark keeps one open session for each employee, which every export of them prolongs. It ends when
    exports have gone on for `absent` without them, and `late` more for exports that arrive late; rows that
    come even later are not seen. Someone who comes back and goes missing again is reported again.
    Returns employee_number, last_exported, missing_since (the end of the set time).
    """
    time = F.col("exported_at").cast("timestamp")
    return (
        rows.select("employee_number", "status", time.alias("seen"))
        .withWatermark("seen", late)
        .groupBy("employee_number", F.session_window("seen", absent).alias("session"))
        .agg(F.max(F.struct("seen", "status")).alias("last"))
        .where(F.col("last.status") == F.lit(status))
        .select(
            "employee_number",
            F.col("last.seen").cast("timestamp_ntz").alias("last_exported"),
            F.col("session.end").cast("timestamp_ntz").alias("missing_since"),
        )
    )


def start_absence_reports(
    rows: DataFrame, table_dir: str, checkpoint_dir: str, processing_time: str | None = None
) -> StreamingQuery:
    """Add absences to a Parquet table as soon as they are certain, each once."""
    writer = (
        absences(rows)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    return with_trigger(writer, processing_time).start(table_dir)
