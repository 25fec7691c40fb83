"""Finding few rows of a large table by digests of them, without a shuffle of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The marks of so many bits choose a word of 64 marks; all of them take at most 50 MB in each executor.
WORD_BITS = 20


def rows_with_digests(rows: DataFrame, digest: str, wanted: DataFrame) -> DataFrame:
    """The `rows` whose `digest` (bigint) is in `wanted`, which has that column too, and few others.

    A digest is one mark in a table of fixed size that every task gets, so
    rows that share a mark with a wanted one stay as well. The more digests
    are wanted, the more rows stay for nothing, but none is lost.
    """
    word, mark = F.shiftrightunsigned(digest, 64 - WORD_BITS), F.col(digest).bitwiseAND(F.lit(63)).cast("int")
    marks = wanted.groupBy(word.alias("digest word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), mark)).alias("digest marks"))
    marked = (word == F.col("digest word")) & (F.getbit("digest marks", mark) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi")
