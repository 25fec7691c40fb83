"""Finding benchmark texts inside training documents.

A test string is a window of consecutive words of a benchmark item. All test
strings of one length are searched together by block shifts: a table tells,
for the last two words of the current position, how far the search may jump
because no test string can end earlier. Only where the jump is zero are the
test strings that end in these two words compared word by word. Most of a
clean document is jumped over.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.storage import settle
from cartlens.llm.words import words
from cartlens.sources.tables import read_table

WINDOW_WORDS = 13

# Benchmark text that one search holds in every task. A larger benchmark is
# searched for in several passes, each with a share of the items.
# Each byte takes up to about 100 bytes in the search.
BYTES_A_SEARCH = 1_000_000

FOUND = "n_words long, spans array<array<long>>, items array<string>"


def build_search(items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS) -> list[dict]:
    """Shift tables and buckets of the test strings, one pair for each length.

    An item of fewer words than `window`, but not none, is one test string.
    Test strings that several items share are held once.
    """
    owners: dict[int, dict[tuple[bytes, ...], set]] = {}
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for at in range(len(found) - size + 1 if size else 0):
            owners.setdefault(size, {}).setdefault(tuple(found[at : at + size]), set()).add(item)
    searches = []
    for size, strings in sorted(owners.items()):
        block = min(2, size)
        shift: dict[tuple[bytes, ...], int] = {}
        bucket: dict[tuple[bytes, ...], list] = {}
        for string, of_items in strings.items():
            for end in range(block, size + 1):
                key = string[end - block : end]
                shift[key] = min(shift.get(key, size), size - end)
            bucket.setdefault(string[-block:], []).append((list(string), [i for i in of_items if i is not None]))
        searches.append({"size": size, "block": block, "shift": shift, "bucket": bucket})
    return searches


def occurrences(search: dict, text: list[bytes]) -> Iterator[tuple[int, list]]:
    """Start and items of every test string in `text`, from left to right."""
    size, block, shift, bucket = search["size"], search["block"], search["shift"], search["bucket"]
    furthest = size - block + 1
    end = size
    while end <= len(text):
        key = (text[end - 2], text[end - 1]) if block == 2 else (text[end - 1],)
        jump = shift.get(key, furthest)
        if jump:
            end += jump
            continue
        here = text[end - size : end]
        for string, items in bucket[key]:
            if string == here:
                yield end - size, items
        end += 1


def find_items(searches: list[dict], text: bytes, spans: list, items: list) -> tuple[int, list, list]:
    """Number of words, word spans covered by test strings (joined), and items found.

    `spans` and `items` are what earlier searches found in the same text.
    """
    found_words = words(text)
    spans, items = [tuple(s) for s in spans], set(items)
    for search in searches:
        for start, owners in occurrences(search, found_words):
            spans.append((start, start + search["size"]))
            items.update(owners)
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return len(found_words), joined, sorted(items)


def _finder(spark: SparkSession, items: list[tuple[str | None, bytes]]):
    shared = spark.sparkContext.broadcast(build_search(items))

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = [
            find_items(shared.value, t or b"", () if s is None else s, () if i is None else i)
            for t, s, i in zip(texts, before["spans"], before["items"])
        ]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return find


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", hits: str = "hits") -> DataFrame:
    """`docs` with a column `hits`: n_words, spans and items of the benchmark in it.

    `spans` are the stretches of words that occurring test strings cover, as
    [start, end); `items` are their item ids as sorted text. Null texts have
    no words; items with a null id count for spans only. A column that is
    already called like `hits` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    items = items.where(F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = ceil(size / BYTES_A_SEARCH) or 1
    out = docs.withColumn(hits, F.lit(None).cast(f"struct<{FOUND.replace(' ', ':', 1).replace(', spans ', ',spans:').replace(', items ', ',items:')}>"))
    for n in range(passes):
        share = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).collect()
        out = out.withColumn(hits, _finder(spark, [tuple(r) for r in share])(F.col(text).cast("binary"), F.col(hits)))
        if n + 1 < passes:
            out = settle(out, "benchmark-hits")
    return out


def n_hit_words(hits: str = "hits"):
    """Number of words that the spans in column `hits` cover."""
    return F.aggregate(F.col(hits)["spans"], F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def is_contaminated(hits: str = "hits", one_in: int = 20):
    """Whether at least one word, and one word in `one_in`, is covered."""
    return (n_hit_words(hits) > 0) & (n_hit_words(hits) * one_in >= F.col(hits)["n_words"])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in every document: counts, a digest of the item ids, and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit_words().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    hits = "benchmark hits"
    return with_benchmark_hits(docs, benchmark, hits=hits).where(~is_contaminated(hits)).select(docs.columns)
