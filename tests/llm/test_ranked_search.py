"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlens.llm import ranked_search
from cartlens.llm.words import word_hashes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    bags = [(i, Counter(terms(t))) for i, t, *_ in docs if i is not None and terms(t)]
    n_docs, total = len(bags), sum(sum(b.values()) for _, b in bags)
    having = Counter(t for _, b in bags for t in b)
    out = []
    for query, text, *_ in queries:
        scores = []
        for i, bag in bags:
            slack = 100 - 50 + 50 * sum(bag.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * slack))
                for t in set(terms(text)) & bag.keys()
            )
            scores += [(-score, i)] * (score > 0)
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list]:
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "naïve", "漢字", "ß"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda size: rng.choice(" ,-_").join(rng.choices(vocabulary, weights, k=size))
    docs = [(i, text(rng.choice([1, 5, 40, 300])), 1) for i in range(1500)]
    docs += [(2000 + i, docs[3][1].upper(), 1) for i in range(40)] + [(5, "w1 w2", 1), (None, "w1", 1), (3000, None, 1), (3001, "", 1), (3002, "?!", 1)]
    docs.append((3003, "w0 " * 50_000 + "w7", 1))
    queries = [(f"q{i}", text(12), 2) for i in range(20)] + [("q0", "W1 w1 w299", 2), (None, "w5", 2), ("none", None, 2), ("empty", "", 2), ("new", "neverseen", 2)]
    return docs, queries


def test_search_equals_scoring_every_document(spark, corpus, monkeypatch):
    docs, queries = corpus
    table = spark.createDataFrame(docs, "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame(queries, "query string, text string, score int")
    for segment, size in ((10_000, 1_000_000), (60, 200)):
        monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", segment)
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", size)
        found = ranked_search.search_index(ranked_search.build_index(table), asked, 10)
        assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, queries, 10)


def test_tasks_read_few_segments_at_a_time(spark, corpus, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", 20)
    index = ranked_search.build_index(spark.createDataFrame(corpus[0], "doc_id long, text string, rank int").coalesce(1))
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    groups = [f.row_group(n).num_rows for f in files for n in range(f.num_row_groups)]
    assert sum(groups) == index.count() > 50 and max(groups) <= 4


def test_bounds_spare_blocks(corpus):
    docs = [(i, t.encode()) for i, t, *_ in corpus[0] if t]
    index = ranked_search.build_segment([i for i, _ in docs if i is not None], [t for i, t in docs if i is not None])
    row = type("Row", (), index)
    segment = ranked_search.Segment(row, ranked_search.Corpus(len(index["doc_ids"]), int(index["lengths"].sum())))
    query = {int(t): w for t, w in zip(word_hashes([b"w0 w1 w2 w250"])[0].view(np.int64), (10, 20, 30, 5000))}
    docs, scores = segment.candidates(query, 1)
    every = segment.blocks_read
    cutoff = int(np.sort(scores)[-3])
    few, best = segment.candidates(query, cutoff)
    assert set(few) == set(docs[scores >= cutoff]) and sorted(best) == sorted(scores[scores >= cutoff])
    assert segment.blocks_read - every < every / 2


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**40, 5])
    packed, ends = ranked_search.pack(numbers)
    assert ranked_search.unpack(packed).tolist() == numbers.tolist() and ends[-1] == len(packed)


def test_empty_tables(spark, corpus):
    table = spark.createDataFrame(corpus[0][:3], "doc_id long, text string, rank int")
    asked = spark.createDataFrame(corpus[1][:3], "query string, text string, score int")
    assert ranked_search.search_index(ranked_search.build_index(table.limit(0)), asked).count() == 0
    assert ranked_search.search_index(ranked_search.build_index(table), asked.limit(0)).count() == 0
