"""Where jobs write: one stable folder per input data set, under the configured root."""

from __future__ import annotations

from headcount.sources import locations


def test_slot_is_stable_and_distinct_per_input():
    a = locations.dataset_slot("/data/hr/2026-01")
    assert a == locations.dataset_slot("/data/hr/2026-01/")
    assert a != locations.dataset_slot("/data/hr/2026-02")
    assert a.startswith("2026-01-")
    assert locations.dataset_slot("s3a://bucket/hr") != locations.dataset_slot("s3a://bucket/hr2")


def test_output_under_configured_root_else_warehouse(spark):
    previous = spark.conf.get(locations.TABLES_DIR_CONF, None)
    try:
        spark.conf.set(locations.TABLES_DIR_CONF, "/shared/tables")
        out = locations.output_dir(spark, "/data/hr", "typed", "employees")
        assert out.startswith("/shared/tables/") and out.endswith("/typed/employees")
        spark.conf.unset(locations.TABLES_DIR_CONF)
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        assert locations.tables_root(spark) == f"{warehouse}/headcount"
    finally:
        if previous is not None:
            spark.conf.set(locations.TABLES_DIR_CONF, previous)


def test_intermediate_tables_go_to_the_checkpoint_folder(spark):
    checkpoint = spark.sparkContext.getCheckpointDir()
    path = locations.scratch_dir(spark, "/data/hr", "suite", "inputs")
    assert checkpoint and path.startswith(checkpoint.rstrip("/") + "/headcount/")
