"""Operators that look at one text at a time, against plain versions of the same rules."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import decontamination, pseudonyms, token_counts, toxicity
from cartlens.llm.words import shingle_hashes, words

ODD_TEXTS = [None, "", " ", "\n\n", "a", "ß€ 漢字 \U0001f600", "x" * 50_000, "the the the " * 5000]


def test_words_follow_the_code_point_rule():
    texts = ["Ab-c 9É\x7fz ü漢", "", "...", "A B"]
    for text in texts:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        assert [w.decode() for w in words(text.encode())] == expected


def test_shingles_are_equal_exactly_where_their_words_are():
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (0, 1, 3, 5, 40, 200)]
    hashes, counts = shingle_hashes([t.encode() for t in texts], 5)
    plain = []
    for text in texts:
        found = text.split()
        runs = [tuple(found[i : i + 5]) for i in range(max(len(found) - 4, min(len(found), 1)))]
        plain += runs
    assert counts.sum() == len(plain) == len(hashes)
    assert len(set(plain)) == len(set(hashes.tolist())) == len(set(zip(plain, hashes.tolist())))


def longest_match(pieces: set[bytes], unit: bytes) -> int:
    count = at = 0
    longest = max(map(len, pieces))
    while at < len(unit):
        end = next((e for e in range(min(len(unit), at + longest), at, -1) if unit[at:e] in pieces), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


def test_piece_counts_equal_greedy_longest_match():
    rng = random.Random(2)
    for _ in range(60):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 25))}
        automaton = token_counts.piece_automaton(pieces)
        for _ in range(60):
            unit = bytes(rng.choices(b"abc", k=rng.randint(1, 15)))
            assert token_counts.count_pieces(automaton, unit) == longest_match(pieces, unit), (pieces, unit)


def test_token_counts_of_odd_texts(spark):
    pieces = [bytes([b]) for b in range(256)] + [b" the", b"the", b"xx"]
    count = token_counts.token_counter(spark, pieces)
    docs = spark.createDataFrame([(t, 1) for t in ODD_TEXTS], "text string, n_tokens int")
    rows = docs.select("text", count("text").alias("n")).collect()
    for text, n in rows:
        units = token_counts.UNIT.findall(text or "")
        assert "".join(units) == (text or "")
        assert n == sum(longest_match(set(pieces), u.encode()) for u in units)


def plain_hits(items, text, size=13):
    found, hit, ids = words(text), set(), set()
    for item, content in items:
        own = words(content)
        n = min(size, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(found) - n + 1):
                if found[j : j + n] == own[i : i + n]:
                    hit.update(range(j, j + n))
                    ids.add(item)
    return len(found), len(hit), ids


def test_benchmark_search_equals_comparing_everywhere():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcd") for _ in range(n)).encode()
    for _ in range(150):
        size = rng.choice([1, 2, 4, 13])
        items = [(str(i), text(rng.randint(0, size + 4))) for i in range(4)]
        doc = text(rng.randint(0, 60)) + b" " + items[0][1] + b" " + text(5)
        n, spans, ids = decontamination.find_items(decontamination.build_search(items, size), doc, (), ())
        assert (n, sum(b - a for a, b in spans), set(ids)) == plain_hits(items, doc, size)


def test_benchmark_search_in_several_passes(spark, monkeypatch):
    words_of = lambda a, n: " ".join(f"w{i}" for i in range(a, a + n))
    docs = spark.createDataFrame(
        [(i, t, "kept") for i, t in enumerate([*ODD_TEXTS, words_of(0, 40), words_of(100, 500), "zz " * 280 + words_of(3, 13)])],
        "doc_id long, text string, hits string",
    )
    items = [(1, words_of(0, 15)), (1, words_of(200, 13)), (2, words_of(5, 20)), (None, words_of(300, 13)), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    once = decontamination.with_benchmark_hits(docs, benchmark).select("doc_id", "hits").orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BYTES_A_SEARCH", 60)
    again = decontamination.with_benchmark_hits(docs, benchmark).select("doc_id", "hits").orderBy("doc_id").collect()
    assert once == again
    assert once[8].hits["items"] == ["1", "2"] and once[8].hits["spans"] == [[0, 25]]
    assert {r.doc_id for r in kept.collect()} == {*range(8), 10}


def test_permutation_is_one_to_one_and_can_be_undone():
    for size in (1, 2, 10, 97, 1000):
        moved = [pseudonyms.permute(n, size, b"key", "test") for n in range(size)]
        assert sorted(moved) == list(range(size))
        assert [pseudonyms.permute(n, size, b"key", "test", back=True) for n in moved] == list(range(size))
    big = 26**40
    assert pseudonyms.permute(pseudonyms.permute(big - 1, big, b"k", "t"), big, b"k", "t", back=True) == big - 1


# Values made up for the tests; none belongs to a person.
PERSONAL = {
    "card": "4111 1111 1111 1111",
    "mailbox": "Jo.doe-17@mail.example.org",
    "phone": "+1 (555) 010-9999",
    "address": "203.0.113.77",
    "date": "1984-02-29",
    "account": "GB82 WEST 1234 5698 7654 32",
    "secret": '"0123456789abcdef0123456789abcdef"',
}
HARMLESS = ["4111 1111 1111 1112", "999.1.1.1", "1984-02-30", "GB83 WEST 1234 5698 7654 32", "1,234,567 or 3.14159", "in 2024", "a@b"]


def test_one_telephone_number_is_linked_in_all_its_forms():
    # Numbers made up for the test.
    forms = ["+1 555 010 9999", "+15550109999", "+1 (555) 010-9999", "+1-555-010-9999"]
    new = [pseudonyms.pseudonymise(f, b"key")[0] for f in forms]
    assert len({"".join(c for c in n if c.isdigit()) for n in new}) == 1 and all(n.startswith("+1") for n in new)
    assert pseudonyms.pseudonymise("+442079460000", b"key")[0].startswith("+44")


@pytest.mark.parametrize("kind", PERSONAL)
def test_personal_values_keep_their_format_and_stay_linked(kind):
    value = PERSONAL[kind]
    text, kinds = pseudonyms.pseudonymise(f"see {value}, again {value}.", b"key")
    new = text.removeprefix("see ").split(", again ")[0]
    assert kinds == [kind, kind] and text == f"see {new}, again {new}." and new != value
    assert len(new) == len(value) or kind == "address"
    assert pseudonyms.pseudonymise(new, b"key")[1] == [kind], "a pseudonym is a valid value itself"
    assert pseudonyms.pseudonymise(value, b"other")[0] != new


def test_other_numbers_stay():
    for text in HARMLESS:
        assert pseudonyms.pseudonymise(text, b"key") == (text, [])


def test_one_day_has_one_pseudonym_in_all_layouts():
    text, _ = pseudonyms.pseudonymise("2001-09-08 08/09/2001 08.09.2001", b"key")
    a, b, c = text.split()
    assert a.split("-") == b.split("/")[::-1] == c.split(".")[::-1]


def test_pseudonyms_of_odd_texts(spark):
    docs = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    new = docs.select("text", pseudonyms.pseudonymiser(b"key")("text").alias("new")).collect()
    assert all(r.text == r.new.text and r.new.kinds == [] for r in new)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_matches_like_edit_distance():
    """The fewest edits decide, at the first letter too; a stem is compared with every beginning of the word."""
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("ab", k=n))
    entries = {word(rng.randint(3, 11)): 1.0 for _ in range(6)} | {word(rng.randint(6, 8)) + "*": 1.0 for _ in range(2)}
    distance = lambda text, e: min(edits(text[:n], e[:-1]) for n in range(1, len(text) + 1)) if e.endswith("*") else edits(text, e)
    lexicon = toxicity.Lexicon(entries)
    for _ in range(2000):
        text = word(rng.randint(1, 13))
        distances = [distance(text, e) for e in entries if distance(text, e) <= toxicity.edits_allowed(e)]
        found = lexicon.match(text)
        assert (found[1] if found else None) == min(distances, default=None), (text, entries)


def test_stems_match_inflections():
    lexicon = toxicity.Lexicon({"grumb*": 2.0, "nasty": 1.0})
    assert lexicon.match("grumbling") == lexicon.match("grumb") == ("grumb*", 0)
    assert lexicon.match("grumling") == lexicon.match("krumbling") == ("grumb*", 1)
    assert lexicon.match("nastey") == lexicon.match("masty") == ("nasty", 1) and lexicon.match("gruesome") is None


def test_usual_words_are_no_misspellings():
    matches = toxicity.Matches({"nasty": 2.0}, ["hasty"])
    assert matches["hasty"] is None and matches["nasti"] == ("nasty", 1)


def test_a_rare_term_is_learned_beside_very_many_others(spark):
    # Words made up for the test: 600 terms, and one more that only few toxic texts have.
    rng = random.Random(4)
    terms, plain = [f"qz{i:04d}x" for i in range(600)], [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(plain, k=30) + (rng.choices(terms, k=20) if i % 2 else [])), i % 2) for i in range(1600)]
    rows += [(2000 + i, " ".join(rng.choices(plain, k=30)) + " vrimpel", 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    # Further words of the same beginning count by their stem.
    match = toxicity.Lexicon(model["weights"]).match
    assert match("vrimpel") and all(match(t) for t in terms) and not any(match(p) for p in plain)
    assert toxicity.fit(docs.limit(0), docs.limit(0))["weights"] == {}


def test_long_quotations_are_quotations():
    matches = toxicity.Matches({"nasty": 3.0})
    filler = "and so on " * 100
    quoted, open_quote = (toxicity.features(text, matches) for text in (f'he said "{filler} nasty {filler}"', f"he said « {filler} nasty"))
    assert quoted[0] < open_quote[0]


def test_quoted_and_scattered_hits_score_lower():
    matches = toxicity.Matches({"nasty": 3.0, "vile": 3.0})
    abuse = toxicity.features("you nasty vile thing " + "and so on " * 20, matches)
    quoted = toxicity.features('he said "nasty vile thing" ' + "and so on " * 20, matches)
    apart = toxicity.features("you nasty thing " + "and so on " * 20 + "vile", matches)
    assert abuse[0] > apart[0] > quoted[0] and toxicity.features("all fine", matches) is None


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(5)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(plain, k=40)
        if i % 4 == 0:
            text[10:10] = rng.sample(["gruntish", "snarlish", "blurtish"], 2)
        rows.append((i, " ".join(text), i % 4 == 0))
    rows += [(1000 + i, t, False) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i % 3], "doc_id long, toxic int")
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (5, None)], labels.schema))
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {i for i, _, toxic in rows if not toxic}
    # Misspelt on purpose, once at the first letter.
    misspelt = spark.createDataFrame([("word1 word2 kruntish snerlish word3",), ("word1 word2 word3",)], "text string")
    score = toxicity.toxicity(toxicity.fit(docs, labels))
    assert [r[0] >= toxicity.THRESHOLD for r in misspelt.select(score("text")).collect()] == [True, False]
    nothing = toxicity.fit(docs, labels.where("toxic > 5"))
    assert docs.where(toxicity.toxicity(nothing)("text") > 0.6).count() == 0
    assert np.isclose(toxicity._probability(None, nothing), 0.5)
