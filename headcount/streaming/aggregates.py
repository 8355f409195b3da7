"""Reports kept up to date as export rows stream in.

Each report is a streaming aggregation whose running state (counts, sums, extremes) lives in
Spark's checkpointed state store: restarting resumes from the last committed batch, so no row
is lost or counted twice. After each batch the complete result is written as a new committed
version of the result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headcount.functions.columns import gender, pct_label
from headcount.functions.parsing import parse_decimal, parse_us_date
from headcount.operators.stats import exact_mean, share_of_total
from headcount.schemas import MONTHS, NOT_AN_EXIT
from headcount.sources.snapshots import write_snapshot
from headcount.streaming.sources import with_trigger


def hires_by_month_stream(rows: DataFrame) -> DataFrame:
    """Running hire counts per year with one count column per calendar month."""
    hire = parse_us_date("hire_date")
    dated = rows.select(hire.alias("_hire")).where(F.col("_hire").isNotNull())
    month = F.month("_hire")
    return dated.groupBy(F.year("_hire").alias("hire_year")).agg(
        *[
            F.count(F.when(month == i + 1, F.lit(1))).alias(name)
            for i, name in enumerate(MONTHS)
        ]
    )


def pay_by_gender_stream(rows: DataFrame) -> DataFrame:
    """Running pay minimum, mean (half-even, 2 decimals) and maximum per lower-cased sex."""
    pay = parse_decimal("pay_rate")
    return rows.groupBy(gender("sex").alias("gender")).agg(
        F.min(pay).alias("min_pay"),
        F.bround(exact_mean(pay), 2).alias("avg_pay"),
        F.max(pay).alias("max_pay"),
    )


def exit_counts_stream(rows: DataFrame) -> DataFrame:
    """Running exit counts per exit reason."""
    reason = F.col("exit_reason")
    return (
        rows.where(reason.isNotNull() & ~reason.isin(*NOT_AN_EXIT))
        .groupBy("exit_reason")
        .agg(F.count(F.lit(1)).alias("exits"))
    )


def exit_shares(counts: DataFrame) -> DataFrame:
    """Shares of all exits, computed over a complete set of running counts."""
    shares = share_of_total(counts, "exits", "pct", scale=2)
    return shares.withColumn("pct_label", pct_label("pct"))


def start_result_table(
    aggregate: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain a streaming aggregate as a versioned result table (complete output).

    `finish` turns the complete running result into the published shape (for example shares
    of a total, which change for every group whenever any group changes).
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        write_snapshot(result, table_dir, batch_id + 1)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return with_trigger(writer, processing_time).start()
