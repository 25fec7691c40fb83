"""Preparing a training corpus: from raw documents to shards.

Each stage is written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm.decontamination import drop_contaminated
from cartlens.llm.mixing import keep_mixture
from cartlens.llm.near_duplicates import keep_one_of_each
from cartlens.llm.sharding import with_shards
from cartlens.llm.storage import settle
from cartlens.llm.toxicity import drop_toxic
from cartlens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones finds toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain much benchmark text."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that bring domains, languages and sources to their target weights."""
    return keep_mixture(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return with_shards(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
