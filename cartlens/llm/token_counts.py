"""Counting word pieces without building them.

Texts are cut into units (a word, a number, a run of signs or white space,
each with the blank before it), and each unit into the longest pieces of the
vocabulary from left to right. The vocabulary is a trie over bytes. Where a
unit leaves the trie, the node's failure link leads to the node of what is
left after cutting off the longest pieces, and the node stores how many
pieces that cuts off. So each byte is read once, however long the pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table

UNIT = re.compile(r" ?[^\W\d_]+| ?\d+| ?[^\s\w]+| ?_+|\s+(?!\S)|\s")

# Every task holds the whole vocabulary; published ones have up to about 260,000 pieces.
MAX_PIECES = 1_000_000
# Units whose counts a task remembers before it starts afresh.
REMEMBERED = 300_000


def read_ranked_pieces(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def piece_automaton(pieces: Iterable[bytes]) -> dict:
    """Trie of the pieces with failure links and counts of popped pieces.

    `step` maps node * 256 + byte to the next node; node 0 is the root. A
    link of -1 means that no piece fits there.
    """
    step: dict[int, int] = {}
    whole = [False]
    for piece in set(pieces):
        if not piece:
            continue
        node = 0
        for byte in piece:
            key = node << 8 | byte
            node = step.get(key, 0)
            if not node:
                node = step[key] = len(whole)
                whole.append(False)
        whole[node] = True
    if sum(whole) > MAX_PIECES:
        raise ValueError(f"the vocabulary has over {MAX_PIECES} pieces")
    children: dict[int, list[tuple[int, int]]] = {}
    for key, child in step.items():
        children.setdefault(key >> 8, []).append((key & 255, child))
    link, popped = [-1] * len(whole), [0] * len(whole)
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for byte, node in children.get(parent, ()):
            queue.append(node)
            if whole[node]:
                link[node], popped[node] = 0, 1
                continue
            at, count = link[parent], popped[parent]
            while at >= 0 and (at << 8 | byte) not in step:
                count += popped[at]
                at = link[at]
            if at >= 0:
                link[node], popped[node] = step[at << 8 | byte], count
    return {"step": step, "link": link, "popped": popped}


def count_pieces(automaton: dict, unit: bytes) -> int:
    """Number of pieces in `unit`; one if the vocabulary cannot cover it."""
    step, link, popped = automaton["step"], automaton["link"], automaton["popped"]
    node = count = 0
    for byte in unit:
        after = step.get(node << 8 | byte)
        while after is None:
            if link[node] < 0:
                return 1
            count += popped[node]
            node = link[node]
            after = step.get(node << 8 | byte)
        node = after
    while node:
        if link[node] < 0:
            return 1
        count += popped[node]
        node = link[node]
    return count


class _Counts(dict):
    """Counts of the units met so far; a new unit is counted when it is asked for."""

    def __init__(self, automaton: dict):
        self.automaton = automaton

    def __missing__(self, unit: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[unit] = count_pieces(self.automaton, unit.encode("utf-8", "replace"))
        return count


def token_counter(spark: SparkSession, pieces: Iterable[bytes]):
    """A column function: text to its number of word pieces (null text: 0)."""
    shared = spark.sparkContext.broadcast(piece_automaton(pieces))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _Counts(shared.value)
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, UNIT.findall(t))) if t else 0 for t in texts], dtype="int64")

    return counted


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word pieces of every document: doc_id, n_tokens.

    `vocabulary` is the path of a ranked vocabulary file; by default the
    50k byte vocabulary in the folder that TOKENIZER_DIR names. Null and
    empty texts have 0 tokens; repeated rows are counted each.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    count = token_counter(spark, read_ranked_pieces(path))
    return read_table(spark, data_dir, "documents").select("doc_id", count("text").alias("n_tokens"))
