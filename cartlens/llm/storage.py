"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import checkpoint_root


# Tells the rows of a table apart, whatever its columns hold.
ROW_KEY = "row key of this run"


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own for one intermediate result, under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/cartlens-llm/{label}-{uuid.uuid4().hex}"


# Rows that Parquet gathers before it writes them out; a task that reads them holds as many at once.
LARGE_ROWS = {"parquet.block.row.count.limit": 4}


def settle(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Write `df` as a table and read it back.

    Later jobs start from the table, so they repeat no earlier work and a
    lost executor costs only its own tasks. With `large_rows`, rows may have
    several MB each: tasks then hold few of them at a time.
    """
    path = new_folder(df.sparkSession, label)
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame) -> DataFrame:
    """`df` with a column ROW_KEY that is different in every row and stays the same when read again."""
    return settle(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")
