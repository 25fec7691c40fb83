"""Ranked lexical search: the best documents for each of many queries.

Documents are indexed in segments that each fit into a task. A segment holds,
for every term, the documents with the term in compressed blocks, and for each
block what bounds the score that it can add. Within a segment, documents are
numbered by length, so those of a block are about equally long and its bound
is close.

A search looks at one segment after the other and keeps the best documents of
each query so far. What the last of them scores is the threshold:

1. Terms are ordered by the most they can add anywhere in the segment. The
   weakest ones that cannot reach the threshold together are not essential;
   only documents with another term are candidates.
2. For the terms that are not essential, the bound of the one block that may
   hold a candidate often shows that the candidate falls short. Only blocks
   that are still needed then are decompressed.

Tasks search their segments on their own; their lists are merged at the end.
Terms are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.storage import settle
from cartlens.llm.words import word_hashes
from cartlens.sources.tables import read_table

TOP = 50
# Documents of one segment, by number and by bytes of text. One document may exceed the latter.
SEGMENT_DOCS, SEGMENT_BYTES = 1 << 15, 8_000_000
BLOCK = 128
# Query text that is searched for in one pass over the index, to bound what each task holds.
QUERY_BYTES = 1_000_000

SEGMENT = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, sizes array<long>, "
    "last_docs array<int>, most array<long>, shortest array<long>, ends array<long>, packed binary"
)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of 0 and more in seven bits a byte, and where each ends. A byte below 128 is a number's last."""
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.int64)
    while (more := values >> (7 * sizes).astype(np.uint64) > 0).any():
        sizes += more
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for place in range(int(sizes.max(initial=0))):
        there = sizes > place
        last = sizes[there] == place + 1
        bits = (values[there] >> np.uint64(7 * place)).astype(np.uint8) & 127
        out[(ends - sizes)[there] + place] = bits | np.where(last, 0, 128).astype(np.uint8)
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    last = data < 128
    starts = np.flatnonzero(np.concatenate(([True], last[:-1])))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def build_segment(doc_ids: list[int], texts: list[bytes]) -> dict:
    """Index documents; those without terms are left out.

    For each term, in order: its hash (`terms`) and number of documents
    (`sizes`). For each block of up to BLOCK of them: its last document, the
    most occurrences in one document, the fewest terms of a document, and where
    its bytes in `packed` end. A block holds the gaps between its documents,
    then the numbers of occurrences.
    """
    hashes, lengths = word_hashes(texts)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    number = np.zeros(len(texts), np.int64)
    number[order] = np.arange(len(order))
    terms, term = np.unique(hashes, return_inverse=True)
    entries, times = np.unique(term << 32 | np.repeat(number, lengths), return_counts=True)
    docs, sizes = entries & 0xFFFFFFFF, np.bincount(entries >> 32, minlength=len(terms))
    lengths = lengths[order]

    blocks = -(-sizes // BLOCK)
    first = np.repeat(np.cumsum(sizes) - sizes, blocks) + BLOCK * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    counts = np.diff(np.append(first, len(docs)))
    gaps = np.diff(docs, prepend=0)
    gaps[first] = docs[first]
    # In each block, the gaps come before the numbers of occurrences.
    place = np.arange(len(docs)) + np.repeat(first, counts)
    numbers = np.empty(2 * len(docs), np.int64)
    numbers[place], numbers[place + np.repeat(counts, counts)] = gaps, times
    packed, ends = pack(numbers)
    at = lambda operation, values: operation.reduceat(values, first) if len(first) else np.empty(0, np.int64)
    return {
        "doc_ids": np.array(doc_ids, np.int64)[order],
        "lengths": lengths,
        "terms": terms.view(np.int64),
        "sizes": sizes,
        "last_docs": docs[first + counts - 1].astype(np.int32),
        "most": at(np.maximum, times),
        "shortest": at(np.minimum, lengths[docs]),
        "ends": ends[2 * (first + counts) - 1],
        "packed": packed.tobytes(),
    }


def build_index(docs: DataFrame) -> DataFrame:
    """Index `docs` (doc_id, text): one row for each segment. Documents without terms or id are left out."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if ids and (len(ids) == SEGMENT_DOCS or size + len(text) > SEGMENT_BYTES):
                    yield pd.DataFrame([build_segment(ids, texts)])
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if ids:
            yield pd.DataFrame([build_segment(ids, texts)])

    usable = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    usable = usable.select("doc_id", F.col("text").cast("binary").alias("text"))
    return settle(usable.mapInPandas(segments, SEGMENT), "search-index", large_rows=True)


class Corpus(NamedTuple):
    """Documents that have terms, and their terms with repeats."""

    documents: int
    terms: int


def gain(corpus: Corpus, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term with weight 1 adds to the score of documents of some length that have it some times."""
    slack = 50 + 50 * lengths * corpus.documents // corpus.terms
    return 1_000_000_000 * times // (1000 * times + 20 * slack)


def weight(corpus: Corpus, having: int) -> int:
    """Weight of a term that `having` documents have."""
    return floor(1000 * log((2 * corpus.documents + 2) / (2 * having + 1)))


class Segment:
    """One row of the index, ready for searches. `blocks_read` counts the blocks decompressed."""

    def __init__(self, row: NamedTuple, corpus: Corpus):
        self.row, self.corpus, self.blocks_read = row, corpus, 0
        self.packed = np.frombuffer(row.packed, np.uint8)
        self.terms = np.asarray(row.terms)
        # Terms were put in order as unsigned numbers.
        self.in_order = self.terms.view(np.uint64)
        blocks = np.cumsum(-(-np.asarray(row.sizes) // BLOCK))
        self.blocks = np.concatenate(([0], blocks))
        self.block_gain = gain(corpus, np.asarray(row.most), np.asarray(row.shortest))

    def blocks_of(self, term: int) -> slice:
        """The blocks of a term, none if no document has it."""
        at = int(np.searchsorted(self.in_order, np.int64(term).astype(np.uint64)))
        if at == len(self.terms) or self.terms[at] != term:
            return slice(0, 0)
        return slice(int(self.blocks[at]), int(self.blocks[at + 1]))

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, and what a term with weight 1 adds to their scores."""
        self.blocks_read += 1
        start = self.row.ends[block - 1] if block else 0
        numbers = unpack(self.packed[start : self.row.ends[block]])
        docs, times = np.cumsum(numbers[: len(numbers) // 2]), numbers[len(numbers) // 2 :]
        return docs, gain(self.corpus, times, np.asarray(self.row.lengths)[docs])

    def candidates(self, query: dict[int, int], threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least `threshold` (1 or more) for the weighted terms of `query`, and their scores."""
        lists = [(int(self.block_gain[b].max()) * w, w, b) for t, w in query.items() if (b := self.blocks_of(t)).stop and w]
        lists.sort(key=lambda entry: entry[0])
        # What the weaker terms can add together, for each number of them.
        reach = np.concatenate(([0], np.cumsum([bound for bound, _, _ in lists]))).astype(np.int64)
        weak = int(np.searchsorted(reach[1:], threshold))
        scores = np.zeros(len(self.row.doc_ids), np.int64)
        for _, w, blocks in lists[weak:]:
            for block in range(blocks.start, blocks.stop):
                docs, gains = self.read(block)
                scores[docs] += w * gains
        alive = np.flatnonzero(scores)
        for n in reversed(range(weak)):
            _, w, blocks = lists[n]
            at = np.searchsorted(np.asarray(self.row.last_docs)[blocks], alive) + blocks.start
            bound = np.where(at < blocks.stop, self.block_gain[np.minimum(at, blocks.stop - 1)], 0) * w
            enough = scores[alive] + bound + reach[n] >= threshold
            alive, at = alive[enough], at[enough]
            for block in np.unique(at[at < blocks.stop]):
                docs, gains = self.read(block)
                scores[docs] += w * gains
        alive = alive[scores[alive] >= threshold]
        return alive, scores[alive]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_index(index: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The `k` best documents of `index` for each of `queries` (query, text): query, rank, doc_id, score.

    Each term of a query counts once. Documents that score 0 are left out;
    equal scores are ranked by ascending doc_id. A query with a null or empty
    text, or without terms, finds nothing. Repeated rows of documents and of
    queries count each.
    """
    spark = index.sparkSession
    totals = index.select(F.size("doc_ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("terms"))
    corpus = Corpus(*(int(x or 0) for x in totals.agg(F.sum("n"), F.sum("terms")).first()))
    asked = queries.select(F.monotonically_increasing_id().alias("row"), "query", F.col("text").cast("binary").alias("text"))
    asked = settle(asked.where("length(text) > 0"), "search-queries")
    passes = ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_BYTES) or 1
    found = None
    for n in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == n).select("row", "text").collect()
        part = _search_pass(spark, index, corpus, {r["row"]: np.unique(word_hashes([r["text"]])[0]).view(np.int64) for r in rows}, k)
        found = part if found is None else found.unionByName(part)
    by_score = Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.join(asked.select("row", "query"), "row").select("query", "rank", "doc_id", "score")


def _search_pass(spark: SparkSession, index: DataFrame, corpus: Corpus, queries: dict[int, np.ndarray], k: int) -> DataFrame:
    terms = np.unique(np.concatenate([np.empty(0, np.int64), *queries.values()]))
    shared_terms = spark.sparkContext.broadcast(terms)

    def having(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found, sizes in zip(batch["terms"], batch["sizes"]):
                asked = np.isin(found, shared_terms.value)
                yield pd.DataFrame({"term": found[asked], "n": sizes[asked]})

    counts = index.select("terms", "sizes").mapInPandas(having, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weights = {r["term"]: weight(corpus, r["n"]) for r in counts.collect()}
    weighted = {row: {t: weights[t] for t in of_row.tolist() if t in weights} for row, of_row in queries.items()}
    shared = spark.sparkContext.broadcast(weighted)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = {row: (np.empty(0, np.int64), np.empty(0, np.int64)) for row in shared.value}
        for batch in batches:
            for row in batch.itertuples(index=False):
                segment, doc_ids = Segment(row, corpus), np.asarray(row.doc_ids)
                for query, of_query in shared.value.items():
                    ids, scores = top[query]
                    docs, new = segment.candidates(of_query, int(scores[-1]) if len(scores) == k else 1)
                    if len(docs):
                        top[query] = best(np.append(ids, doc_ids[docs]), np.append(scores, new), k)
        for query, (ids, scores) in top.items():
            yield pd.DataFrame({"row": query, "doc_id": ids, "score": scores})

    return index.mapInPandas(search, "row long, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, by the words that they share."""
    index = build_index(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark").select(F.col("item_id").alias("query"), "text")
    return search_index(index, items).withColumnRenamed("query", "item_id")
