"""Incremental, exactly-once load of raw export rows into the typed employees table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headcount.sources import snapshots
from headcount.sources.readers import read_employee_files
from headcount.sources.typed import type_employees, typed_employee_columns
from headcount.streaming.sources import with_trigger


def start_employee_ingest(
    rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append typed rows to a Parquet table as raw rows arrive.

    The file sink records each committed batch in the table's own log, and the checkpoint
    records source progress, so a stop at any point followed by a restart neither loses nor
    duplicates a row. Readers of the table see committed batches only.
    """
    typed = rows.select(*typed_employee_columns())
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    return with_trigger(writer, processing_time).start(table_dir)


def start_delimited_ingest(
    spark: SparkSession,
    folder: str,
    table_dir: str,
    checkpoint_dir: str,
    sep: str = ";",
    files_per_batch: int = 32,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Add delimited export files to a table of typed rows as they land in a folder.

    Every file has a header and may order its columns in its own way, which Spark's CSV stream
    cannot follow. So the stream carries the files' paths only, and each batch reads its files by
    their headers. A file without a needed column stops the stream with MissingColumnsError. Each
    batch is one version of the table, and a batch that is repeated after a stop replaces its own.
    Read the table with `snapshots.read_versions`.
    """

    def add(batch: DataFrame, number: int) -> None:
        files = [row.path for row in batch.collect()]  # at most files_per_batch paths
        if files:
            rows = type_employees(read_employee_files(batch.sparkSession, files, sep))
            snapshots.write_snapshot(rows, table_dir, number)

    paths = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
        .select("path")
    )
    writer = paths.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, processing_time).start()
