"""Cutting documents into shards of limited size by extendible hashing.

A directory over the first bits of a document's hash points to buckets. It
starts with one bucket; a bucket over the limit is split on its next bit, the
others stay as they are. All splits of one range of depths are found
together, from the bytes under each hash prefix.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.storage import ROW_KEY, settle, with_row_keys
from cartlens.sources.tables import read_table

SHARD_BYTES = 8_000_000
HASH_BITS = 62
# Bits below the expected depth that one round looks at.
SPARE_BITS = 4


def _prefix(bits: int | Column) -> Column:
    """The first `bits` bits of the hash as a number."""
    return F.call_function("shiftright", F.col("hash"), F.lit(HASH_BITS) - bits)


def assign(rows: DataFrame, limit: int) -> DataFrame:
    """Add `depth` and `prefix` of its bucket to each row of (hash, bytes, ...).

    A bucket whose rows all have the same hash is not split further, so only
    a single document over the limit, or repeated ones, can make a bucket
    larger than the limit.
    """
    done, base = [], 0
    while True:
        size = rows.agg(F.sum("bytes")).first()[0] or 0
        top = min(HASH_BITS, base + SPARE_BITS + (ceil(log2(size / limit)) if base == 0 and size > limit else 0))
        cells = rows.groupBy(_prefix(top).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("first"), F.max("hash").alias("last")
        )
        cells = cells.withColumn("depth", F.explode(F.sequence(F.lit(base), F.lit(top))))
        cells = cells.withColumn("prefix", F.expr(f"shiftright(cell, {top} - depth)"))
        buckets = cells.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.min("first").alias("first"), F.max("last").alias("last"))
        # Two siblings make up their parent, which must have been split for them to exist.
        siblings = Window.partitionBy("depth", F.expr("shiftright(prefix, 1)"))
        parent_splits = (F.sum("bytes").over(siblings) > limit) & (F.min("first").over(siblings) < F.max("last").over(siblings))
        buckets = buckets.withColumn("exists", (F.col("depth") == base) | parent_splits)
        splits = (F.col("bytes") > limit) & (F.col("first") < F.col("last"))
        buckets = settle(buckets.where(F.col("exists") & (~splits | (F.col("depth") == top))).withColumn("splits", splits), "shard-buckets")
        directory = buckets.select(
            "depth", "prefix", "splits",
            F.explode(F.expr(f"sequence(shiftleft(prefix, {top} - depth), shiftleft(prefix + 1, {top} - depth) - 1)")).alias("cell"),
        )
        placed = rows.withColumn("cell", _prefix(top)).join(directory, "cell").drop("cell")
        done.append(placed.where(~F.col("splits")).drop("splits"))
        if top == HASH_BITS or not buckets.where("splits").take(1):
            break
        rows, base = settle(placed.where("splits").drop("depth", "prefix", "splits"), "shard-rest"), top
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def shard(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Shard of each document: `docs` (doc_id, text) to doc_id, shard, n_bytes.

    A shard is named by the hash bits that its documents share, so it keeps
    its name as long as it is not split. Null texts have 0 bytes. Rows with
    the same id and text always share a shard.
    """
    return _sharded(docs, "doc_id", limit)


def _sharded(docs: DataFrame, key: str, limit: int) -> DataFrame:
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    number = F.expr(f"shiftrightunsigned(xxhash64(doc_id, text), {64 - HASH_BITS})")
    rows = settle(docs.select(key, size.alias("bytes"), number.alias("hash")), "shard-sizes")
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return assign(rows, limit).select(key, F.concat(F.lit("shard-"), bits).alias("shard"), F.col("bytes").alias("n_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write documents as Parquet with one folder for each shard."""
    with_shards(docs, limit).repartition("shard").write.partitionBy("shard").parquet(path)


def with_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """`docs` with the column `shard`; a column that is already called so is replaced.

    Rows count singly, even if their doc_id is repeated or null.
    """
    rows = with_row_keys(docs.drop("shard"))
    return rows.join(_sharded(rows, ROW_KEY, limit).drop("n_bytes").hint("merge"), ROW_KEY).drop(ROW_KEY)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return shard(read_table(spark, data_dir, "documents"))
