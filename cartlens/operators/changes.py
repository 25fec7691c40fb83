"""Which rows differ between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.digests import rows_with_digests

BUCKETS = 65_536


def _with_bucket(rows: DataFrame) -> DataFrame:
    # NULLs do not change a hash, so it also takes which columns are NULL.
    digest = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return rows.select("*", digest.alias("row digest")).withColumn("row bucket", F.pmod("row digest", F.lit(BUCKETS)))


def bucket_digests(rows: DataFrame) -> DataFrame:
    """Number of rows and a digest of them for each bucket. Keep it with a version to compare it without reading its rows."""
    total = F.sum(F.col("row digest").cast("decimal(20,0)"))
    return _with_bucket(rows).groupBy("row bucket").agg(F.count(F.lit(1)).alias("n"), total.alias("digest"))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that `before` and `after` hold a different number of times, with rows_before and rows_after.

    Both have the same columns; NULL equals NULL. Rows are dealt into buckets,
    and only those of buckets whose digests differ are looked at. Of these,
    rows are grouped and compared if the versions hold their own digest a
    different number of times.
    """
    columns = before.columns
    old, new = bucket_digests(before), bucket_digests(after)
    same = old.join(new, ["row bucket", "n", "digest"]).select("row bucket")
    side = lambda rows, n: _with_bucket(rows).withColumn("side", F.lit(n))
    both = side(before, 0).unionByName(side(after.select(*columns), 1)).join(F.broadcast(same), "row bucket", "left_anti")
    numbers = [F.count_if(F.col("side") == n).alias(name) for n, name in enumerate(("rows_before", "rows_after"))]
    changed = both.groupBy("row digest").agg(*numbers).where("rows_before != rows_after")
    return rows_with_digests(both, "row digest", changed).groupBy(*columns).agg(*numbers).where("rows_before != rows_after")
