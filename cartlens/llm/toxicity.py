"""Scoring texts for toxicity with a learned lexicon that forgives misspelling.

The lexicon holds words and word stems that set toxic documents apart. All of
its entries form one trie, and a word is matched against all of them at once
by the product of that trie with Levenshtein automata: a state is the set of
trie nodes that the letters so far can have reached, each with the fewest
edits. States are built when a text first needs them.

What a hit counts for depends on its surroundings. Hits in quotation marks
count little, and the hits within a window of words add up, so that abuse
scores higher than a single or quoted mention. A logistic regression turns
the window scores of a text into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.storage import settle
from cartlens.sources.tables import read_table

# Labelled rows that the model learns from, chosen by hash; all of them if there are fewer.
TRAINING_ROWS = 30_000
# An entry is surely at least so much more frequent in toxic texts than in clean ones (as a logarithm).
SURE_WEIGHT = 2
STEM_LETTERS = range(4, 9)
MIN_DOCUMENTS = 3

WORD = re.compile(r"\w+")
QUOTED = re.compile(r'"[^"\n]+"|“[^“”\n]+”|«[^«»\n]+»|„[^„“”\n]+[“”]')
WINDOW_WORDS = 12
QUOTED_SHARE = 0.25
MISSPELT_SHARE = 0.5
THRESHOLD = 0.3

# Words whose match a task remembers before it starts afresh.
REMEMBERED = 300_000


def edits_allowed(entry: str) -> int:
    """Typing errors forgiven in a word or a stem (which ends in *); none in short ones."""
    letters = len(entry.rstrip("*"))
    return 0 if letters < 5 else 1 if letters < 9 else 2


class Lexicon:
    """Matches words against all entries at once."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.children: list[dict[str, int]] = [{}]
        self.entry: list[str | None] = [None]
        self.most_edits = [0]
        for word in weights:
            node, allowed = 0, edits_allowed(word)
            self.most_edits[0] = max(self.most_edits[0], allowed)
            for letter in [*word.rstrip("*"), *("*" if word.endswith("*") else "")]:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.entry.append(None)
                    self.most_edits.append(0)
                node = self.children[node][letter]
                self.most_edits[node] = max(self.most_edits[node], allowed)
            self.entry[node] = word
        # Of each state met so far: its nodes with edits, the states after it, and what a word ending or passing here matches.
        self.states: list[dict[int, int]] = []
        self.after: list[dict[str, int]] = []
        self.ends: list[tuple[str, int] | None] = []
        self.stems: list[tuple[str, int] | None] = []
        self.known: dict[tuple, int] = {}
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state with these nodes, and those that missing letters lead on to; -1 if empty."""
        queue = list(nodes.items())
        while queue:
            node, edits = queue.pop()
            if edits >= self.most_edits[node]:
                continue
            for letter, child in self.children[node].items():
                if letter != "*" and edits < self.most_edits[child] and edits + 1 < nodes.get(child, 99):
                    nodes[child] = edits + 1
                    queue.append((child, edits + 1))
        if not nodes:
            return -1
        key = tuple(sorted(nodes.items()))
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(nodes)
            self.after.append({})
            ends = [(e, self.entry[n]) for n, e in nodes.items() if self.entry[n] and e <= edits_allowed(self.entry[n])]
            self.ends.append(min(ends)[::-1] if ends else None)
            stems = [(e, self.entry[self.children[n]["*"]]) for n, e in nodes.items() if "*" in self.children[n]]
            stems = [(e, stem) for e, stem in stems if e <= edits_allowed(stem)]
            self.stems.append(min(stems)[::-1] if stems else None)
        return self.known[key]

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        most = self.most_edits
        for node, edits in self.states[state].items():
            children = self.children[node]
            if letter in children and letter != "*":
                child = children[letter]
                nodes[child] = min(edits, nodes.get(child, 99))
            edits += 1
            if edits > most[node]:
                continue  # no entry below this node forgives another edit
            nodes[node] = min(edits, nodes.get(node, 99))
            for known, child in children.items():
                if known != "*" and edits <= most[child] and edits < nodes.get(child, 99):
                    nodes[child] = edits
        number = self.after[state][letter] = self._state(nodes)
        return number

    def match(self, word: str) -> tuple[str, int] | None:
        """The entry that `word` is, or is a misspelling or an inflection of, and the number of edits."""
        state, stem = self.start, None
        for letter in word:
            state = self.after[state].get(letter) if letter in self.after[state] else self._step(state, letter)
            if state < 0:
                return stem
            here = self.stems[state]
            stem = here if here and (not stem or here[1] <= stem[1]) else stem
        end = self.ends[state]
        return end if end and (not stem or end[1] <= stem[1]) else stem


class Matches(dict):
    """Matches of the words met so far; a new word is matched when it is asked for.

    `usual` words are words of their own, not misspellings of an entry.
    """

    def __init__(self, weights: dict[str, float], usual: Iterable[str] = ()):
        self.lexicon, self.usual = Lexicon(weights), frozenset(usual)

    def __missing__(self, word: str) -> tuple[str, int] | None:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.lexicon.match(word)
        found = self[word] = None if found and found[1] and word in self.usual else found
        return found


def features(text: str, matches: Matches) -> tuple[float, float, float] | None:
    """Highest window score, score of the different entries found, and hits per 100 words; None without hits."""
    folded = text.lower()
    found = WORD.findall(folded)
    hits = {word: match for word in set(found) if (match := matches[word])}
    if not hits:
        return None
    places = [place for place, word in enumerate(found) if word in hits]
    in_quotes = np.zeros(len(places), bool)
    # Lower-casing can change a text's length, so quotations are looked for in the same text.
    quoted = np.array([m.span() for m in QUOTED.finditer(folded)]).reshape(-1, 2)
    if len(quoted):
        spans = np.array([m.span() for m in WORD.finditer(folded)])[places]
        before = np.searchsorted(quoted[:, 0], spans[:, 0], "right") - 1
        in_quotes = (before >= 0) & (spans[:, 1] <= quoted[before, 1])
    scores, entries = [], {}
    for place, is_quoted in zip(places, in_quotes):
        entry, edits = hits[found[place]]
        score = matches.lexicon.weights[entry] * (MISSPELT_SHARE if edits else 1) * (QUOTED_SHARE if is_quoted else 1)
        scores.append(score)
        entries[entry] = max(score, entries.get(entry, 0))
    sums = np.append(0, np.cumsum(scores))
    ends = np.searchsorted(places, np.array(places) + WINDOW_WORDS)
    windows = sums[ends] - sums[:-1]
    return math.log1p(windows.max()), math.log1p(sum(entries.values())), math.log1p(100 * sum(scores) / len(found))


def _probability(row: tuple[float, float, float] | None, model: dict) -> float:
    z = model["bias"] + (float(np.dot(row, model["slopes"])) if row else 0)
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _parts(text: str, stems: bool = True) -> set[str]:
    """Different words of a text and, if wanted, their stems."""
    found = set(WORD.findall(text.lower()))
    return found if not stems else found | {w[:n] + "*" for w in found for n in STEM_LETTERS if len(w) > n}


def _document_counts(texts: DataFrame, wanted: Iterable[str] | None = None, stems: bool = True) -> DataFrame:
    """part, n: number of texts that have each word or stem (only `wanted` ones, if given)."""
    shared = texts.sparkSession.sparkContext.broadcast(set(wanted)) if wanted is not None else None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(_parts(text, stems) if shared is None else _parts(text, stems) & shared.value)
            yield pd.DataFrame({"part": list(counts), "n": list(counts.values())}).astype({"part": str, "n": "int64"})

    return texts.select("text").mapInPandas(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))


def choose_entries(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Lexicon entries and their weights from (part, toxic documents, clean documents).

    A stem is taken where it covers clearly more documents than each of its
    words, and then stands for them.
    """
    weight = {p: math.log((a + 0.5) / (toxic + 1) / ((b + 0.5) / (clean + 1))) for p, a, b in counts}
    support = {p: a for p, a, _ in counts}
    best_word: dict[str, int] = {}
    for part in support:
        if not part.endswith("*"):
            for n in STEM_LETTERS:
                best_word[part[:n] + "*"] = max(support[part], best_word.get(part[:n] + "*", 0))
    chosen: dict[str, float] = {}
    covered: set[str] = set()
    for part in sorted(support, key=lambda p: (-support[p] * weight[p], -len(p), p)):
        plain = part.rstrip("*")
        if any(plain[:n] + "*" in chosen for n in STEM_LETTERS if n <= len(plain)):
            continue
        if part.endswith("*") and (support[part] < 1.3 * best_word.get(part, 0) or part in covered):
            continue
        chosen[part] = weight[part]
        covered |= {plain[:n] + "*" for n in STEM_LETTERS if n < len(plain)}
    return chosen


def _regression(rows: np.ndarray, labels: np.ndarray) -> tuple[float, list[float]]:
    """Logistic regression with a small penalty on the slopes, by Newton's method."""
    x = np.column_stack([np.ones(len(rows)), rows])
    beta, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * rows.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return float(beta[0]), beta[1:].tolist()


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic): a model for `toxicity`.

    Takes up to TRAINING_ROWS labelled rows, equal texts once. Without rows
    of both labels the model scores every text with the share of toxic rows.
    """
    spark = docs.sparkSession
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select("doc_id", (F.col("toxic") > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    known = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    known = settle(known.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-training")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    share = (toxic + 0.5) / (toxic + clean + 1)
    model = {"weights": {}, "usual": [], "bias": math.log(share / (1 - share)), "slopes": [0.0] * 3}
    if not toxic or not clean:
        return model
    frequent = _document_counts(known.where("toxic")).where(F.col("n") >= MIN_DOCUMENTS)
    in_clean = _document_counts(known.where("NOT toxic")).withColumnRenamed("n", "n_clean")
    both = frequent.join(in_clean, "part", "left").fillna(0, "n_clean")
    a, b = F.col("n") + 0.5, F.col("n_clean") + 0.5
    # One standard error less than the weight, so that few documents make no entry by chance.
    sure = F.log(a / (toxic + 1) / (b / (clean + 1))) - F.sqrt(1 / a + 1 / b)
    model["weights"] = choose_entries([tuple(r) for r in both.where(sure >= SURE_WEIGHT).collect()], toxic, clean)
    if not model["weights"]:
        return model
    weights = model["weights"]

    def mistaken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(weights)
        for batch in batches:
            yield batch[[(lexicon.match(word) or ("", 0))[1] > 0 for word in batch["part"]]]

    # Words that clean texts use as readily as toxic ones, but that look like misspelt entries.
    words = _document_counts(known.where("NOT toxic"), stems=False).where(F.col("n") >= MIN_DOCUMENTS)
    alike = {r["part"]: r["n"] for r in words.mapInPandas(mistaken, words.schema).collect()}
    in_toxic = {r["part"]: r["n"] for r in _document_counts(known.where("toxic"), alike).collect()}
    usual = model["usual"] = [w for w, n in alike.items() if in_toxic.get(w, 0) / toxic <= 2 * n / clean]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matches = Matches(weights, usual)
        for batch in batches:
            rows = [features(t, matches) or (0.0, 0.0, 0.0) for t in batch["text"]]
            yield pd.DataFrame(rows, columns=["a", "b", "c"]).assign(toxic=batch["toxic"].to_numpy())

    rows = known.mapInPandas(measured, "a double, b double, c double, toxic boolean").toPandas()
    model["bias"], model["slopes"] = _regression(rows[["a", "b", "c"]].to_numpy(), rows["toxic"].to_numpy(float))
    return model


def toxicity(model: dict):
    """A column function: text to its probability of being toxic (null counts as empty)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matches = Matches(model["weights"], model["usual"])
        for texts in batches:
            yield pd.Series([_probability(features(t, matches) if t else None, model) for t in texts], dtype="float64")

    return score


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that labels are not learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    score = toxicity(fit(docs, labels.where(~held_out(F.col("doc_id")))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model learned from `labels` does not find toxic."""
    return docs.where(toxicity(fit(docs, labels))("text") < THRESHOLD)
