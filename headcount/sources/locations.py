"""Where jobs write their tables, checkpoints and stream progress.

Nothing here names a machine-local folder: output goes under `spark.headcount.tables.dir` when set,
else under Spark's warehouse folder; intermediate tables that cut lineage go under the
session's checkpoint folder (`spark.checkpoint.dir`); stream progress goes under
`spark.sql.streaming.checkpointLocation` when set, else beside the tables. On a cluster all
of them point at shared storage.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

TABLES_DIR_CONF = "spark.headcount.tables.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def tables_root(spark: SparkSession) -> str:
    """Root folder for typed tables and report outputs."""
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "headcount")
    return root


def scratch_root(spark: SparkSession) -> str:
    """Root for intermediate tables that cut lineage: the session's checkpoint folder.

    Uses the folder the cluster names in `spark.checkpoint.dir` (or the one set on the
    SparkContext). Without one, a local session gets a `_scratch` folder beside the tables; on a
    cluster that folder might exist on one machine only, so this fails.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
    return _join(root, "headcount") if root else _join(tables_root(spark), "_scratch")


def scratch_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one intermediate table of one input dataset."""
    return _join(scratch_root(spark), dataset_slot(data_dir), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """Root folder for streaming progress (offsets, commits and state)."""
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    return root if root else _join(tables_root(spark), "_checkpoints")


def dataset_slot(data_dir: str) -> str:
    """A stable name for an input folder, so outputs of different inputs never mix."""
    normalized = data_dir.rstrip("/")
    if "://" not in normalized:
        normalized = os.path.abspath(normalized)
    digest = hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:12]
    base = normalized.rsplit("/", 1)[-1] or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one output of one input dataset."""
    return _join(tables_root(spark), dataset_slot(data_dir), *parts)


def stream_checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Checkpoint folder of one streaming job over one input dataset into one tables folder.

    Progress belongs to the table it was written to: with another tables folder, the stream starts
    anew instead of taking rows as written that the new table does not have.
    """
    tables = dataset_slot(tables_root(spark))
    return _join(checkpoint_root(spark), dataset_slot(data_dir), tables, name)
