"""Where jobs put published datasets and checkpoints."""

from __future__ import annotations

from cartlens.session import OUTPUT_DIR_KEY, checkpoint_root, output_root


def test_output_root_prefers_the_explicit_setting(spark, tmp_path):
    spark.conf.unset(OUTPUT_DIR_KEY)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    assert output_root(spark) == f"{warehouse}/cartlens"
    spark.conf.set(OUTPUT_DIR_KEY, f"{tmp_path}/out/")
    try:
        assert output_root(spark) == f"{tmp_path}/out"
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)


def test_checkpoint_root_reads_the_session(spark, tmp_path):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    spark.conf.set("spark.sql.streaming.checkpointLocation", f"{tmp_path}/streams")
    try:
        assert checkpoint_root(spark) == f"{tmp_path}/streams"
    finally:
        spark.conf.unset("spark.sql.streaming.checkpointLocation")
