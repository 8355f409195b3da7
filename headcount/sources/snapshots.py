"""Versioned snapshots for tables that are upserted rather than appended.

A snapshot table is a folder of complete versions, `v=<n>/`, each written by one Spark job.
A version counts once a marker file, written after its job has ended, says that it is complete. A
reader never sees a half-written upsert, whatever markers Spark's own committer is set to leave, and
a replayed write of version n replaces only version n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="
_COMMITTED = "_COMMITTED"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop filesystem holding `path`, the path object, and the JVM view (for listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_committed(df: DataFrame, path: str) -> None:
    """Write a folder of rows, replacing it, and then mark it as complete."""
    df.write.mode("overwrite").parquet(path)
    fs, folder, jvm = hadoop_fs(df.sparkSession, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, _COMMITTED), True).close()


def is_committed(fs, folder, jvm) -> bool:
    """Whether a folder is complete (tables written before the marker existed have Spark's)."""
    names = (_COMMITTED, "_SUCCESS")
    return any(fs.exists(jvm.org.apache.hadoop.fs.Path(folder, name)) for name in names)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers whose write has committed, ascending."""
    fs, root, jvm = hadoop_fs(spark, table_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if is_committed(fs, status.getPath(), jvm):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:012d}"


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The newest committed version (older than `before` when given), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    return versions[-1] if versions else None


def read_snapshot(
    spark: SparkSession, table_dir: str, before: int | None = None
) -> DataFrame | None:
    """The newest committed version as a DataFrame, or None when there is none."""
    version = latest_version(spark, table_dir, before)
    return None if version is None else spark.read.parquet(version_path(table_dir, version))


def read_versions(spark: SparkSession, table_dir: str, after: int = -1) -> DataFrame | None:
    """The rows of all committed versions newer than `after` together, or None without any.

    For tables whose versions each hold only the rows that were new.
    """
    paths = [version_path(table_dir, v) for v in committed_versions(spark, table_dir) if v > after]
    return spark.read.parquet(*paths) if paths else None


def write_snapshot(df: DataFrame, table_dir: str, version: int) -> str:
    """Write a complete version; rewriting the same version number replaces it whole."""
    path = version_path(table_dir, version)
    write_committed(df, path)
    return path
