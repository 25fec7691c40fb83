"""Exact top-k search by inner product, in three phases with one threshold.

Vectors lie in blocks of bounded size, each around a pivot. Their components
are cut into slices, and each slice gives every query a list of partial
scores. The sum of the slices is the score.

1. The most promising blocks of each query, as many as the square root of
   their number, take the head of every local list and sum those vectors'
   scores. The k-th best of these sums is a cutoff that the true top k cannot
   lie below.
2. The cutoff goes to the blocks that can hold a score as high, judged by the
   distance of their vectors from the pivot; the others are skipped. A vector
   that reaches the cutoff in total reaches its even share in at least one
   slice, so only entries at or above that share are collected.
3. The sums of the collected entries settle the ranks.

With b blocks and no structure in the vectors, each phase returns about
k * sqrt(b) scores for a query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.storage import settle
from cartlens.sources.tables import read_table

SLICES = 2
MOST_PIVOTS = 256
VECTORS_A_BLOCK = 8192
QUERIES_A_BLOCK = 4096
QUERIES_AT_ONCE = 256


def scaled_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
    offsets = rows.offsets.to_numpy()
    values = rows.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _sorted_block(table: pa.Table, key: str, vector: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, their vectors, and the rows they came from."""
    ids = table[key].to_numpy()
    rows = np.argsort(ids)
    return ids[rows], _matrix(table[vector])[rows], rows


def _of_one_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(m.shape[1] for m in matrices)
    return [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]


class Blocks:
    """Where vectors lie: pivots, how far their vectors are from them, and how many blocks each fills."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots.astype(np.float64)
        self.reach = np.zeros(len(pivots))
        self.sizes = np.ones(len(pivots), int)

    def measure(self, placed: DataFrame) -> None:
        """Take reach and size from vectors with `pivot` and `distance`; at most MOST_PIVOTS rows arrive here."""
        for pivot, reach, rows in placed.groupBy("pivot").agg(F.max("distance"), F.count("*")).collect():
            self.reach[pivot] = reach
            self.sizes[pivot] = ceil(rows / VECTORS_A_BLOCK)

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to each vector its nearest pivot and the distance from it."""
        for batch in batches:
            vectors, pivots = _of_one_width(_matrix(pa.chunked_array([batch["vector"]])).astype(np.float64), self.pivots)
            nearest = np.argmin((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1)
            distances = np.linalg.norm(vectors - pivots[nearest], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(nearest, pa.int32()), pa.array(distances)],
                ["id", "vector", "pivot", "distance"],
            )

    def _products(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of the pivots for each query, and the lengths of both."""
        queries, pivots = _of_one_width(
            _matrix(pa.chunked_array([batch["query_vector"]])).astype(np.float64), self.pivots
        )
        return queries @ pivots.T, np.linalg.norm(queries, axis=1), np.linalg.norm(pivots, axis=1)

    def promising(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to each query the blocks to begin with: those of the pivots with the highest scores."""
        ends = np.cumsum(self.sizes)
        wanted = isqrt(int(ends[-1]) - 1) + 1
        for batch in batches:
            best = np.argsort(-self._products(batch)[0], axis=1, kind="stable")[:, :wanted]
            first = [np.concatenate([np.arange(ends[p] - self.sizes[p], ends[p]) for p in row])[:wanted] for row in best]
            yield _with_blocks(batch, first)

    def possible(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to each query the blocks that can hold a score as high as its cutoff."""
        for batch in batches:
            scores, query_lengths, pivot_lengths = self._products(batch)
            highest = scores + query_lengths[:, None] * self.reach
            # Room for the rounding of floating-point sums.
            highest += 1 + 1e-9 * query_lengths[:, None] * (pivot_lengths + self.reach)
            cutoffs = batch["cutoff"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)
            reached = np.repeat(highest >= cutoffs[:, None], self.sizes, axis=1)
            yield _with_blocks(batch, [np.flatnonzero(row) for row in reached])


def _with_blocks(batch: pa.RecordBatch, blocks: list[np.ndarray]) -> pa.RecordBatch:
    column = pa.array(blocks, pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "blocks"])


def _partial_scores(queries: np.ndarray, vectors: np.ndarray):
    """For each chunk of queries: its place and the partial scores of each slice, exact."""
    queries, vectors = _of_one_width(queries, vectors)
    width = queries.shape[1]
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * width
    # Floating-point products are fast, and exact as long as every sum fits the mantissa.
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    slices = [np.ascontiguousarray(vectors[:, a:b].T) for a, b in zip(cuts, cuts[1:])]
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        chunk = queries[at : at + QUERIES_AT_ONCE]
        yield at, [chunk[:, a:b] @ s for (a, b), s in zip(zip(cuts, cuts[1:]), slices)]


def _best_sums(k: int):
    def of_block(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out_ids, out_scores = [], []
        if vectors.num_rows and queries.num_rows:
            ids, matrix, _ = _sorted_block(vectors, "id", "vector")
            query_ids, query_matrix, _ = _sorted_block(queries, "query_id", "query_vector")
            for at, parts in _partial_scores(query_matrix, matrix):
                head = min(k + 1, len(ids))  # one more, as the query itself may be among them
                heads = [np.argpartition(p, len(ids) - head, axis=1)[:, len(ids) - head :] for p in parts]
                for row, query in enumerate(query_ids[at : at + QUERIES_AT_ONCE]):
                    seen = np.unique(np.concatenate([h[row] for h in heads]))
                    seen = seen[ids[seen] != query]
                    sums = np.sort(sum(p[row, seen].astype(np.int64) for p in parts))[::-1][:k]
                    out_ids.append(np.full(len(sums), query))
                    out_scores.append(sums)
        joined = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
        return pa.table({"query_id": pa.array(joined(out_ids), pa.int64()), "score": pa.array(joined(out_scores), pa.int64())})

    return of_block


def _entries_at_cutoff(k: int):
    def of_block(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if vectors.num_rows and queries.num_rows:
            ids, matrix, _ = _sorted_block(vectors, "id", "vector")
            query_ids, query_matrix, rows = _sorted_block(queries, "query_id", "query_vector")
            cutoffs = queries["cutoff"].to_pylist()
            cutoffs = [cutoffs[r] for r in rows]
            for at, parts in _partial_scores(query_matrix, matrix):
                for row, query in enumerate(query_ids[at : at + QUERIES_AT_ONCE]):
                    cutoff = cutoffs[at + row]
                    if cutoff is None:
                        found = np.arange(len(ids))
                    else:
                        reached = parts[0][row] * SLICES >= cutoff
                        for p in parts[1:]:
                            reached |= p[row] * SLICES >= cutoff
                        found = np.flatnonzero(reached)
                    sums = sum(p[row, found].astype(np.int64) for p in parts)
                    keep = ids[found] != query
                    if cutoff is not None:
                        keep &= sums >= cutoff
                    found, sums = found[keep], sums[keep]
                    order = np.lexsort((found, -sums))[:k]  # ids are in order, so places break ties as ids do
                    for column, values in zip(out, (np.full(len(order), query), ids[found[order]], sums[order])):
                        column.append(values)
        names = ("query_id", "vec_id", "score")
        return pa.table({n: pa.array(np.concatenate(c) if c else [], pa.int64()) for n, c in zip(names, out)})

    return of_block


def _one_row_an_id(table: DataFrame) -> DataFrame:
    return table.select("id", "vector").dropna().groupBy("id").agg(F.min("vector").alias("vector"))


def placed_vectors(vectors: DataFrame) -> tuple[DataFrame, Blocks]:
    """The vectors with the `block` that each lies in, and where the blocks are."""
    vectors = settle(_one_row_an_id(vectors), "vectors")
    pivots = min(MOST_PIVOTS, ceil(vectors.count() / VECTORS_A_BLOCK))
    # Any choice gives right results; a hash spreads the pivots like the vectors.
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").toArrow()
    blocks = Blocks(_matrix(chosen["vector"]) if chosen.num_rows else np.zeros((1, 0)))
    placed = settle(
        vectors.mapInArrow(blocks.place, "id long, vector array<long>, pivot int, distance double"), "placed-vectors"
    )
    blocks.measure(placed)
    sizes = F.get(F.lit(blocks.sizes.tolist()), F.col("pivot"))
    first = F.get(F.lit((np.cumsum(blocks.sizes) - blocks.sizes).tolist()), F.col("pivot"))
    return placed.select("id", "vector", (first + F.pmod(F.xxhash64("id"), sizes)).cast("long").alias("block")), blocks


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    `vectors` and `queries` have `id` (long) and `vector` (list of long).
    Rows with a null id or vector take no part, a vector is no candidate for
    the query of its own id, and of rows that share an id the one with the
    smallest vector counts. Ties go to the smaller id. Returns query_id, rank
    (from 1), vec_id, score.
    """
    vectors, blocks = placed_vectors(vectors)
    queries = _one_row_an_id(queries).select(F.col("id").alias("query_id"), F.col("vector").alias("query_vector"))
    parts = ceil(queries.count() / QUERIES_A_BLOCK) or 1

    def met(visits: DataFrame):
        """Each part of the queries with each block that one of them visits."""
        visits = visits.withColumns(
            {"block": F.explode("blocks"), "part": F.pmod(F.xxhash64("query_id"), F.lit(parts))}
        ).drop("blocks")
        meetings = visits.select(F.col("block").alias("visited"), F.col("part").alias("visitors")).distinct()
        visited = vectors.join(meetings, F.col("block") == F.col("visited"))
        return visited.groupBy("visited", "visitors").cogroup(visits.groupBy("block", "part"))

    asked = "query_id long, query_vector array<long>"
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = settle(
        met(queries.mapInArrow(blocks.promising, f"{asked}, blocks array<long>"))
        .applyInArrow(_best_sums(k), "query_id long, score long")
        .withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= k)
        .groupBy("query_id")
        .agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff")),
        "cutoffs",
    )
    informed = queries.join(cutoffs, "query_id", "left")
    found = met(informed.mapInArrow(blocks.possible, f"{asked}, cutoff long, blocks array<long>")).applyInArrow(
        _entries_at_cutoff(k), "query_id long, vec_id long, score long"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings nearest to each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled_components(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors, vectors.where(F.col("id") % 20 == 0), 20)
