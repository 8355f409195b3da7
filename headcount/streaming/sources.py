"""Streaming sources of raw export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from headcount.schemas import RAW_EMPLOYEE_COLUMNS, RAW_EMPLOYEES
from headcount.sources.readers import bind_columns
from headcount.sources.snapshots import hadoop_fs


def employee_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw employee rows from Parquet export files as they land in a folder.

    The schema is declared, not inferred, so a new file can never change it. Files already
    processed are remembered in the query's checkpoint and never read twice. Spark reads a column
    that a file lacks as null, so the files present at the start are checked first: a missing
    column raises MissingColumnsError. For delimited files see `start_delimited_ingest`.
    """
    fs, pattern, _ = hadoop_fs(spark, f"{folder.rstrip('/')}/{file_glob}")
    if fs.globStatus(pattern):
        present = spark.read.option("pathGlobFilter", file_glob).parquet(folder)
        bind_columns(present, RAW_EMPLOYEE_COLUMNS)
    reader = spark.readStream.schema(RAW_EMPLOYEES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def with_trigger(
    writer: DataStreamWriter, processing_time: str | None = None
) -> DataStreamWriter:
    """Run continuously on a processing-time trigger, or drain what is available and stop."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)
