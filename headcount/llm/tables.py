"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import gc
import time
import uuid
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.sources.locations import scratch_root
from headcount.sources.snapshots import hadoop_fs

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
#: carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Folders of the tables that this process has staged.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table of its own under the checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only its running tasks, and the steps before are not repeated.
    """
    path = f"{scratch_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables made by `staged` that nothing will read any more."""
    for table in tables:
        folder = _folders.pop(table)
        fs, path, _ = hadoop_fs(table.sparkSession, folder)
        fs.delete(path, True)


#: Functions whose last result this worker keeps.
_kept: list = []


def kept_between_tasks(function):
    """Have a worker keep the last result of a function for later tasks, until `release_kept`."""
    kept = lru_cache(maxsize=1)(function)
    _kept.append(kept)
    return kept


def release_kept() -> None:
    """Free what earlier steps left in this worker. Steps that need much memory begin with it."""
    for function in _kept:
        function.cache_clear()


def word_count(text) -> F.Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def passage(text: str, chars: int) -> F.Column:
    """At most `chars` characters of a text, from a place anywhere in it that its hash chooses."""
    places = F.greatest(F.length(text) - F.lit(chars), F.lit(0)) + F.lit(1)
    start = F.pmod(F.xxhash64(text), places).cast("int") + F.lit(1)
    return F.substring(text, start, F.lit(chars))


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps that are over and no longer referred to.

    It does so when the driver's JVM collects garbage, which may not happen for half an hour. Call
    this between steps that each shuffle about as much as the whole input.
    """
    for _ in range(2):  # Python's references to the JVM's objects go a moment after the first
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
