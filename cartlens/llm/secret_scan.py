"""Finding secrets such as passwords, access keys and tokens in documents.

One pass of an Aho-Corasick automaton finds all keywords that a secret begins
with. Regular expressions run only where a keyword was found, anchored there,
so most text is never looked at by them. A long run of hexadecimal digits has
no keyword of its own; there the keyword is the run itself, in a copy of the
text that has one letter for all such digits. Formats that carry a checksum
count only if it fits.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table

# Kinds of secrets, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
# Kinds that are told by their form alone. The others have a checksum.
PLAIN_KINDS = KINDS[:3]

# Keywords in lower case, with the kind that each may begin.
KEYWORDS = {
    "password": "assign",
    "passwd": "assign",
    "secret": "assign",
    "token": "assign",
    "apikey": "assign",
    "api_key": "assign",
    "akia": "access",
    "ghp_": "github",
    "gho_": "github",
    "ghu_": "github",
    "ghs_": "github",
    "ghr_": "github",
    "npm_": "npm",
}
PATTERNS = {
    "assign": re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "github": re.compile(rb"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
    "npm": re.compile(rb"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
}
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_DIGITS = b"0123456789abcdef"
_HEX_AS_X = bytes(ord("x") if b in _HEX_DIGITS else ord(" ") for b in range(256))


def checksum(random_part: bytes) -> bytes:
    """The last six characters of a token whose other characters are `random_part`: its CRC-32 in base 62."""
    number, digits = zlib.crc32(random_part), bytearray()
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits.append(_BASE62[digit])
    return bytes(reversed(digits))


def keyword_search() -> ahocorasick.Automaton:
    """An automaton that finds all KEYWORDS in one pass over a text."""
    automaton = ahocorasick.Automaton()
    for keyword, kind in KEYWORDS.items():
        automaton.add_word(keyword, (kind, len(keyword)))
    automaton.make_automaton()
    return automaton


def _is_secret(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= MIN_VALUE
    if kind == "access":
        return len(match[0]) >= MIN_ACCESS
    return checksum(match[1][:-6]) == match[1][-6:]


def _hex_runs(text: bytes) -> Iterator[tuple[int, int]]:
    letters = text.translate(_HEX_AS_X)
    at = letters.find(b"x" * MIN_HEX)
    while at >= 0:
        end = letters.find(b" ", at)
        end = len(letters) if end < 0 else end
        yield at, end
        at = letters.find(b"x" * MIN_HEX, end)


def find_secrets(search: ahocorasick.Automaton, text: bytes) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret in a UTF-8 text, in code points, by start and then in the order of KINDS.

    Matches of one kind do not overlap; the leftmost comes first.
    """
    found = [("hex", *run) for run in _hex_runs(text)]
    done = dict.fromkeys(PATTERNS, 0)
    # One character stands for each byte, so that places in the automaton's text are places in the bytes.
    for last, (kind, length) in search.iter(text.lower().decode("latin-1")):
        start = last - length + 1
        if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if _is_secret(kind, match):
                found.append((kind, *match.span()))
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    if found and not text.isascii():
        # Every character has one byte that does not continue another.
        at, seen, places = 0, 0, {}
        for place in sorted({place for _, *ends in found for place in ends}):
            seen += len(text[at:place].decode("utf-8"))
            at, places[place] = place, seen
        found = [(kind, places[start], places[end]) for kind, start, end in found]
    return found


def secrets(text: Column) -> Column:
    """The secrets in `text` as a list of kind, start and end (exclusive), counted in code points; none if it is null."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = keyword_search()
        for texts in batches:
            rows = [find_secrets(search, t or b"") for t in texts]
            yield pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in row] for row in rows], dtype=object)

    return found(text.cast("binary"))


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """`text` with `mask` in place of each of `spans`; overlapping ones become a single mask."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("until"))
    # A span that begins inside the one before it only moves the end of what is left out.
    step = lambda so_far, span: F.struct(
        F.when(span["start"] < so_far["until"], so_far["kept"])
        .otherwise(F.concat(so_far["kept"], F.substring(text, so_far["until"] + 1, span["start"] - so_far["until"]), F.lit(mask)))
        .alias("kept"),
        F.greatest(so_far["until"], span["end"]).alias("until"),
    )
    rest = lambda done: F.concat(done["kept"], F.substring(text, done["until"] + 1, F.length(text)))
    return F.aggregate(spans, start, step, rest)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of those without checksum, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in PLAIN_KINDS],
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
