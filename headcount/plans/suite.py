"""The report suite: load the inputs once, run every report, write each to its own folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from headcount.plans.reports import MEASURES, SUITE
from headcount.sources.writers import write_table, written

SUITE_RESULT = T.StructType(
    [T.StructField("report", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


T_ = TypeVar("T_")


def run_concurrently(tasks: Sequence[Callable[[], T_]], max_parallel: int = 4) -> list[T_]:
    """Run independent Spark actions from several threads; results in task order.

    Spark schedules jobs submitted from different threads side by side, so small jobs (one
    report each) keep the cluster busy instead of queueing behind each other.
    """
    if max_parallel <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        return list(pool.map(lambda task: task(), tasks))


def run_report_suite(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    out_dir: str,
    max_parallel: int = 4,
) -> DataFrame:
    """Run the eleven reports over the given typed inputs; return (report, rows written).

    Each report is written with overwrite to `<out_dir>/<report>`, so a rerun or a restart
    after a stop replaces each folder whole. Ordered reports are written in their order (the
    part files follow the sort's range partitions). Row counts are read back from the written
    files' metadata, so they describe exactly what was written.

    Aggregates that several reports start from are written first, so the employees are read once
    for all of these reports.
    """

    def measure(aggregate):
        return lambda: written(aggregate(inputs["employees"]), aggregate.__name__)

    measured = run_concurrently([measure(aggregate) for aggregate, _ in MEASURES], max_parallel)
    known = {name: df for (_, names), df in zip(MEASURES, measured) for name in names}

    def task(name, report, needs):
        def run():
            path = f"{out_dir.rstrip('/')}/{name}"
            given = {"measures": known[name]} if name in known else {}
            return name, write_table(report(*[inputs[n] for n in needs], **given), path).count()

        return run

    counts = run_concurrently([task(*item) for item in SUITE], max_parallel)
    return spark.createDataFrame(counts, SUITE_RESULT)
