"""Reading landed and stored tables.

Landed data is text. Columns are bound by name, never by position, so a file
with reordered columns reads the same; a missing required column fails the
read with the names of the absent columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns the job needs."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.table = table
        self.missing = tuple(missing)
        super().__init__(f"{table} is missing required columns: {', '.join(self.missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a data folder holding one `<name>.parquet` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; a missing path raises."""
    return spark.read.parquet(table_path(data_dir, name))


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def bind_columns(df: DataFrame, table: str, required: Iterable[str], extra: Iterable[str] = ()) -> DataFrame:
    """Select `required` (and any `extra` that exist) by name, as text.

    Raises MissingColumnsError if a required column is absent. Columns that
    are not asked for are dropped here, so they never reach a typed table.
    """
    required = tuple(required)
    absent = missing_columns(df, required)
    if absent:
        raise MissingColumnsError(table, absent)
    cols = [F.col(c).cast("string").alias(c) for c in required]
    types = dict(df.dtypes)
    for c in extra:
        if c in types:
            cols.append(F.col(c))
    return df.select(cols)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed event log with its six data columns and landing metadata."""
    df = read_table(spark, data_dir, schemas.EVENTS)
    return bind_columns(df, schemas.EVENTS, schemas.RAW_EVENT_COLUMNS, schemas.LANDING_COLUMNS)


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed order export with its five data columns."""
    df = read_table(spark, data_dir, schemas.ORDERS)
    return bind_columns(df, schemas.ORDERS, schemas.RAW_ORDER_COLUMNS)


def landed_text(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str]) -> DataFrame:
    """Those of `columns` that a landed table has, as text; for checks that report what is absent."""
    df = read_table(spark, data_dir, name)
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns if c in df.columns])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header as text columns named by the header.

    Nothing is inferred and no token is turned into NULL here: missing-value
    tokens are recognised later, column by column, by the typing rules.
    Quotes inside quoted fields are doubled, as spreadsheets write them.
    Files read together must have their columns in one order; the read fails
    on a file whose header differs, rather than mix up its columns.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def raw_events_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landed events CSV, bound by name; landing columns are kept when present."""
    df = read_csv_text(spark, path)
    if "received_at" in df.columns:
        df = df.withColumn("received_at", F.col("received_at").try_cast(T.TimestampNTZType()))
    return bind_columns(df, schemas.EVENTS, schemas.RAW_EVENT_COLUMNS, schemas.LANDING_COLUMNS)


def raw_orders_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landed orders CSV, bound by name."""
    return bind_columns(read_csv_text(spark, path), schemas.ORDERS, schemas.RAW_ORDER_COLUMNS)
