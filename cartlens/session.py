"""Session settings and where jobs keep their outputs.

Locations come from the session so the same code runs on a laptop and on a
cluster: published datasets go under ``spark.cartlens.outputDir`` (default:
``<spark.sql.warehouse.dir>/cartlens``), and streaming progress goes under
``spark.sql.streaming.checkpointLocation`` or ``spark.checkpoint.dir``. On a
cluster these must name shared storage. Without any of them, everything goes
below the warehouse folder, which is local unless the session names another.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.cartlens.outputDir"


def _strip(path: str) -> str:
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for published datasets."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return _strip(explicit)
    return _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/cartlens"


def checkpoint_root(spark: SparkSession) -> str:
    """Root folder for streaming checkpoints and lineage cuts."""
    for key in ("spark.sql.streaming.checkpointLocation", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return _strip(value)
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) have no such setting.
        value = None
    if value:
        return _strip(value)
    return output_root(spark) + "/_checkpoints"


# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# runtime sizes (a side that turns out small is broadcast, skewed partitions
# are split) and coalesces small shuffle partitions; RocksDB keeps large
# streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "cartlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
