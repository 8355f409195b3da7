"""Keep the current roster up to date from a stream of export rows (upsert by employee).

The roster is the state of a streaming aggregation keyed by employee number: per employee,
`max(struct(exported_at, ...))`, held in Spark's checkpointed state store. A late row (older
stamp) or an exact repeat leaves the state unchanged, and each micro-batch touches only the
employees in it, so a batch costs work in proportion to the batch, not to the roster.

Each batch's updated roster rows are appended to a change table, one folder per batch id (a
batch replayed after a failure rewrites its own folder). The roster table is read as the
latest row per employee over a compacted snapshot plus the changes after it; `compact_roster`
writes a new snapshot whenever reads should get cheaper.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headcount.operators.latest import latest_per_key
from headcount.schemas import RAW_EMPLOYEE_COLUMNS
from headcount.sources import snapshots
from headcount.streaming.sources import with_trigger

KEY = "employee_number"
ORDER = "exported_at"
_BATCH_PREFIX = "batch="


def _changes_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/changes"


def _snapshot_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/snapshot"


def roster_state(rows: DataFrame) -> DataFrame:
    """Streaming latest row per employee (the roster as streaming state)."""
    others = [c for c in RAW_EMPLOYEE_COLUMNS if c not in (KEY, ORDER)]
    latest = rows.groupBy(KEY).agg(F.max(F.struct(ORDER, *others)).alias("_latest"))
    return latest.select(
        *[F.col(c) if c == KEY else F.col(f"_latest.{c}").alias(c) for c in RAW_EMPLOYEE_COLUMNS]
    )


def merge_into_roster(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that appends the batch's updated roster rows to the change table."""

    def append(updated: DataFrame, batch_id: int) -> None:
        path = f"{_changes_dir(table_dir)}/{_BATCH_PREFIX}{batch_id:012d}"
        snapshots.write_committed(updated, path)

    return append


def start_roster_merge(
    rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the roster merge over a stream of raw rows."""
    writer = (
        roster_state(rows)
        .writeStream.outputMode("update")
        .foreachBatch(merge_into_roster(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return with_trigger(writer, processing_time).start()


def _committed_batches(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    fs, root, jvm = snapshots.hadoop_fs(spark, _changes_dir(table_dir))
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        number = name[len(_BATCH_PREFIX):]
        if status.isDirectory() and name.startswith(_BATCH_PREFIX) and number.isdigit():
            if snapshots.is_committed(fs, status.getPath(), jvm):
                out.append((int(number), status.getPath().toString()))
    return sorted(out)


def read_roster(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The roster: latest row per employee over the last snapshot and the later changes."""
    snapshot_version = snapshots.latest_version(spark, _snapshot_dir(table_dir))
    parts = []
    if snapshot_version is not None:
        parts.append(snapshots.version_path(_snapshot_dir(table_dir), snapshot_version))
    # A snapshot numbered n holds every change of batches below n.
    floor = snapshot_version if snapshot_version is not None else 0
    parts += [path for batch, path in _committed_batches(spark, table_dir) if batch >= floor]
    if not parts:
        return None
    return latest_per_key(spark.read.parquet(*parts).select(*RAW_EMPLOYEE_COLUMNS))


def compact_roster(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Write the current roster as a snapshot so later reads skip the older changes."""
    batches = _committed_batches(spark, table_dir)
    roster = read_roster(spark, table_dir)
    if roster is None or not batches:
        return roster
    version = batches[-1][0] + 1
    path = snapshots.write_snapshot(roster, _snapshot_dir(table_dir), version)
    return spark.read.parquet(path)
