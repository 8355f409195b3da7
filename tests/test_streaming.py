"""Streaming jobs: results after several batches, a stop and restart, and a replayed batch."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headcount import jobs
from headcount.plans import reports
from headcount.sources import snapshots
from headcount.streaming import aggregates, ingest
from headcount.streaming.sources import employee_stream
from tests.compare import rows_match

PARTS = 6


@pytest.fixture(scope="module")
def export_files(spark, odd_dir, scratch):
    """The odd data set cut into export files in shuffled order (late rows arrive late)."""
    table = pq.read_table(os.path.join(odd_dir, "employees.parquet"))
    order = np.random.default_rng(7).permutation(table.num_rows)
    table = table.take(pa.array(order))
    folder = tempfile.mkdtemp(prefix="exports-", dir=scratch)
    paths = []
    for i, chunk in enumerate(np.array_split(np.arange(table.num_rows), PARTS)):
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(table.take(pa.array(chunk)), path)
        paths.append(path)
    return paths


def stage(files, upto: int, scratch) -> str:
    """A landing folder holding the first `upto` export files (hard links, no copies)."""
    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    for path in files[:upto]:
        os.link(path, os.path.join(folder, os.path.basename(path)))
    return folder


def add_files(folder, files):
    for path in files:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch, as if the job stopped after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_twice(spark, files, scratch, start):
    folder = stage(files, 2, scratch)
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    start(employee_stream(spark, folder, max_files_per_trigger=1), table, checkpoint).awaitTermination()
    add_files(folder, files)
    drop_last_commit(checkpoint)
    start(employee_stream(spark, folder, max_files_per_trigger=2), table, checkpoint).awaitTermination()
    return table


def test_ingest_is_exactly_once(spark, export_files, odd_dir, scratch):
    table = run_twice(spark, export_files, scratch, ingest.start_employee_ingest)
    got = spark.read.parquet(table)
    want = jobs.typed_employees(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize(
    "aggregate,finish,report",
    [
        (aggregates.hires_by_month_stream, None, reports.hires_by_month),
        (aggregates.pay_by_gender_stream, None, reports.pay_by_gender),
        (aggregates.exit_counts_stream, aggregates.exit_shares, reports.exit_reason_share),
    ],
    ids=["hires_by_month", "pay_by_gender", "exit_reason_share"],
)
def test_streaming_reports_equal_batch_reports(
    spark, export_files, odd_dir, scratch, aggregate, finish, report
):
    def start(rows, table, checkpoint):
        return aggregates.start_result_table(aggregate(rows), table, checkpoint, finish)

    table = run_twice(spark, export_files, scratch, start)
    got = snapshots.read_snapshot(spark, table)
    want = report(jobs.typed_employees(spark, odd_dir))
    assert got.columns == want.columns
    ok, why = rows_match(got.collect(), want.collect())
    assert ok, why


class FailOnce:
    """Wraps a micro-batch handler; the third call writes its output and then fails."""

    def __init__(self, handler):
        self.handler, self.calls = handler, 0

    def __call__(self, batch, batch_id):
        self.calls += 1
        self.handler(batch, batch_id)
        if self.calls == 3:
            raise RuntimeError("stopped after writing, before the batch committed")


def test_stream_jobs_accept_a_folder_of_part_files(spark, export_files, odd_dir, scratch):
    data = tempfile.mkdtemp(prefix="data-", dir=scratch)
    os.makedirs(os.path.join(data, "employees.parquet"))
    for path in export_files:
        os.link(path, os.path.join(data, "employees.parquet", os.path.basename(path)))
    got = jobs.incremental_employee_ingest(spark, data)
    want = jobs.typed_employees(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_compaction_job_keeps_the_streamed_roster(spark, sf001):
    streamed = jobs.roster_merge_stream(spark, sf001)
    compacted = jobs.compact_streamed_roster(spark, sf001)
    assert compacted.exceptAll(streamed).count() == 0 and streamed.exceptAll(compacted).count() == 0
    again = jobs.roster_merge_stream(spark, sf001)
    assert again.exceptAll(streamed).count() == 0 and streamed.exceptAll(again).count() == 0
