"""Operators over whole tables, against brute force, round trips and stated properties."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import pytest
from pyspark.sql import functions as F

from cartlens.llm import chat_format, mixing, sharding, vector_search, warc


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_A_BLOCK", 40)
    monkeypatch.setattr(vector_search, "QUERIES_A_BLOCK", 7)
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) / 4 for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(60)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")]), (304, []), (305, [0.5]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = table.select(F.col("vec_id").alias("id"), vector_search.scaled_components(F.col("embedding"), 64).alias("vector"))
    found = vector_search.top_k(vectors, vectors.where("id % 10 = 0"), 8).collect()
    usable = {i: [int(64 * x // 1) for x in v] for i, v in rows if i is not None and i not in (300, 301, 302, 303)}
    expected = set()
    for q in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:8], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0), 8).count() == 0
    assert vector_search.top_k(vectors.where("id < 3"), vectors.where("id = 0"), 8).count() == 2


def test_top_k_skips_blocks_below_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_A_BLOCK", 50)
    rng = random.Random(4)
    # Eight groups, each around a direction of its own; one holds a third of all vectors.
    sizes = [400] + [110] * 7
    groups = [g for g, size in enumerate(sizes) for _ in range(size)]
    usable = {i: [90 * (d == g) + rng.randint(-3, 3) for d in range(8)] for i, g in enumerate(groups)}
    rows = [*usable.items(), (5, [10**6] * 8), (None, [1]), (7000, None)]  # of two rows with id 5, the smaller vector counts
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")

    def counted(self, batches, possible=vector_search.Blocks.possible):
        for batch in possible(self, batches):
            yield batch.slice(0, 0) if batch["blocks"].value_lengths().to_numpy().max() > sum(self.sizes) // 2 else batch

    # Queries that would visit over half of all blocks get no answer here, so a full answer shows that none did.
    monkeypatch.setattr(vector_search.Blocks, "possible", counted)
    found = vector_search.top_k(vectors, vectors.where("id % 20 = 0"), 5).collect()
    expected = set()
    for q in range(0, len(groups), 20):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_conversations_survive_formatting(spark):
    # Turns made up for the test: marks, escapes and empty texts.
    marks = ["<|turn|>assistant<|says|>x<|end|>", "\\", "<\\|end|>", "<", "|>", "a\nb", "", None, "漢字 \U0001f600" * 40]
    rng = random.Random(2)
    rows = [(1, 0, "system", "Be kind <|end|>"), (2, 0, None, None), (2, 0, None, None), (3, None, "user\n", "hi"), (None, 1, "user", "lost")]
    rows += [(1, n, ("user", "assistant")[n % 2], rng.choice(marks)) for n in range(1, 60)]
    table = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, window int")
    windows = chat_format.windows(table, max_tokens=100, history_tokens=20)
    back = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    for conv, row in back.items():
        turns = sorted(((t if t is not None else -1), r or "", x or "") for c, t, r, x in rows if c == conv)
        trained = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(trained)
        assert row.turns_sha256 == sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256(trained.encode()).hexdigest()
    assert all(len(r.formatted.encode()) <= 400 or r.formatted.count("<|turn|>") == 1 for r in windows.collect())
    later = windows.where("conv_id = 1 AND window > 0").collect()
    assert later and all(r.formatted.startswith("<|again|>system<|says|>Be kind <\\|end|>") for r in later)
    assert chat_format.read_back(chat_format.windows(table.limit(0))).count() == 0


def test_archives_read_back_whole(spark, tmp_path):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/ b\r\n", long), (9, None, long), (5, "http://c", long), (2, "u", "short"), (3, "u", "short"), (4, "u", None), (6, "u", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    found = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    fields = {int(r.fields["warc-record-id"][10:-1]): r for r in found}
    assert len(found) == len(rows) == len(fields)
    for page, _, html in rows:
        record, payload = fields[page], (html or "").encode()
        assert warc._hex(record.fields["warc-payload-digest"]) == sha1(payload).hexdigest()
        if html == long and page != 9:
            assert record.fields["warc-type"] == "revisit" and record.fields["warc-refers-to"] == "<urn:page:9>"
            assert record.block.endswith(b"\r\n\r\n")
        else:
            assert record.fields["warc-type"] == "response" and record.block.endswith(b"\r\n\r\n" + payload)


def test_large_and_missing_page_ids_survive_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    long, ids = "x" * 2000, [2**60 + 1, 2**60 + 3, 5, None, 2**60 + 3]
    rows = [(i, "u", long if i != 5 else "short", 1) for i in ids] + [(i, "u", f"page {i}", 1) for i in range(100, 140)]
    folder = f"{tmp_path}/data"
    spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int").coalesce(1).write.parquet(f"{folder}/pages.parquet")
    found = [(r.page_id, r.record_type, r.refers_to) for r in warc.archived_pages(spark, folder).collect()]
    largest = 2**60 + 3
    expected = [(2**60 + 1, "revisit", largest), (None, "revisit", largest), (5, "response", None)] + [(largest, "response", None)] * 2
    assert sorted(found, key=str) == sorted(expected + [(i, "response", None) for i in range(100, 140)], key=str)
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{tmp_path}/archives")
    sizes = [len(r.content) for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{tmp_path}/archives").collect()]
    assert len(sizes) > 5 and max(sizes) < 1500


def test_damaged_archives_are_refused():
    good = warc.record("1", "http://a", b"payload", None)
    assert [warc.parse(m)[0]["warc-type"] for m in warc.members(good + b"\0" + good)] == ["response"] * 2
    with pytest.raises(ValueError, match="within a record"):
        list(warc.members(good[:-9]))
    plain = next(warc.members(good))
    with pytest.raises(ValueError, match="digest"):
        warc.parse(plain.replace(b"payload", b"paylaod"))
    with pytest.raises(ValueError, match="framed"):
        warc.parse(plain[:-3])
    with pytest.raises(zlib.error):
        list(warc.members(b"no archive"))


def fill(budget, children):
    """Share `budget` among (weight, capacity) in small steps."""
    granted = [0.0] * len(children)
    while budget > 1e-9 and any(g < c for g, (_, c) in zip(granted, children)):
        free = [i for i, (_, c) in enumerate(children) if granted[i] < c]
        weight = sum(children[i][0] for i in free)
        step = min(budget, *((children[i][1] - granted[i]) * weight / children[i][0] for i in free))
        for i in free:
            granted[i] = min(children[i][1], granted[i] + step * children[i][0] / weight + 1e-12)
        budget -= step
    return granted


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "en", "s", 10.0), ("a", "en", "t", 500.0), ("a", "de", "s", 5.0), ("b", "en", "s", 900.0), ("c", "fr", "s", 900.0)]
    table = spark.createDataFrame(leaves, "domain string, language string, source string, capacity double")
    weights = {"domain": {"a": 0.5, "b": 0.5}, "language": {"en": 0.5, "de": 0.5}, "source": {"other": 1.0}}
    found = {tuple(r)[:3]: r.granted for r in mixing.leaf_budgets(table, 800.0, weights).collect()}
    assert {k: round(v, 3) for k, v in found.items()} == {("a", "en", "s"): 10, ("a", "en", "t"): 385 + 0, ("a", "de", "s"): 5, ("b", "en", "s"): 400}
    rng = random.Random(4)
    # Tokens below a share of 0 are no room: the budget goes to the sibling.
    leaves = [("a", "en", "s", 100.0), ("a", "xx", "s", 900.0), ("b", "en", "s", 900.0)]
    table = spark.createDataFrame(leaves, "domain string, language string, source string, capacity double")
    assert {r.domain: round(r.granted) for r in mixing.leaf_budgets(table, 800.0, weights).collect()} == {"a": 100, "b": 700}
    for _ in range(5):
        children = [(rng.randint(1, 5), float(rng.randint(1, 100))) for _ in range(6)]
        rows = spark.createDataFrame([(str(i), float(w), c, 150.0) for i, (w, c) in enumerate(children)], "domain string, weight double, capacity double, budget double")
        shared = {r.domain: r.granted for r in mixing.share_budget(rows, []).collect()}
        assert [shared[str(i)] for i in range(6)] == pytest.approx(fill(150.0, children), abs=1e-6)


def test_mixture_meets_each_source_budget(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 150), rng.choice(["en", "de", None]), rng.choice(["s", "t"]), 1) for i in range(900)]
    rows += [(1000, None, "en", "s", 1), (1001, "", "en", "s", 1), (1002, "w", None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int")
    weights = {"domain": {"other": 1.0}, "language": {"en": 0.8, "de": 0.2}, "source": {"other": 1.0}}
    total = sum(len((r[1] or "").split()) for r in rows)
    taken = defaultdict(int)
    chosen = mixing.mix(docs, weights, 0.5, max_epochs=2).collect()
    for r in chosen:
        taken[r.language] += r.n_tokens * r.copies
    assert len({r.doc_id for r in chosen}) == len(chosen)
    assert taken["en"] == pytest.approx(0.4 * total, abs=300) and taken["de"] == pytest.approx(0.1 * total, abs=300)
    assert set(taken) == {"en", "de"} and {r.copies for r in chosen if r.language == "en"} <= {1, 2}
    assert mixing.keep_mixture(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_rows_without_an_id_of_their_own_are_chosen_and_placed_singly(spark):
    rows = [(None if i % 3 else 7, f"{i} " + "w " * 40, "en", "s", "old") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard string")
    kept = mixing.keep_mixture(docs).collect()
    assert len(kept) == len({r.text for r in kept}) and 0.3 * 300 < len(kept) <= 0.81 * 300
    placed = sharding.with_shards(docs, 2000)
    assert sorted(r.text for r in placed.collect()) == sorted(r[1] for r in rows)
    assert placed.groupBy("shard").agg(F.sum(F.length("text")).alias("n")).where("n > 2000").count() == 0


def test_shards_stay_below_their_limit(spark):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randint(0, 400), "y") for i in range(1500)] + [(None, None, "y"), (2000, "z" * 9000, "y")] + [(3000, "q" * 1500, "y")] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.shard(docs, 5000).collect()
    sizes, members = Counter(), defaultdict(set)
    for r in found:
        sizes[r.shard] += r.n_bytes
        members[r.shard].add(r.doc_id)
    assert len(found) == len(rows)
    assert {frozenset(members[s]) for s, n in sizes.items() if n > 5000} == {frozenset({2000}), frozenset({3000})}
    names = sorted(s.removeprefix("shard-") for s in sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:])), "no shard lies within another"
    # Only oversized buckets were split: two shards that differ in the last bit do not fit together.
    assert all(sizes[f"shard-{n}"] + sizes.get(f"shard-{n[:-1]}{1 - int(n[-1])}", 10**9) > 5000 for n in names)
    assert sharding.shard(docs.limit(0), 5000).count() == 0
    assert sharding.with_shards(docs, 5000).count() == len(rows)
