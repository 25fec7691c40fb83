"""Replacing personal numbers and dates by pseudonyms of the same format.

Each kind of value is checked (check digits, number ranges, real dates) and
then numbered from 0 to the number of values that its format can write. A
Feistel network keyed with the caller's secret permutes these numbers, and
the result is written in the old format. Equal values get equal pseudonyms
in all documents, different values different ones, and whoever has the key
can turn them back.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table

KEY_SETTING = "spark.cartlens.pseudonymKey"
ROUNDS = 8

FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY
DATE_LAYOUTS = {"-": "ymd", "/": "dmy", ".": "dmy"}


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Keyed permutation of the numbers below `size`; `back` undoes it.

    The network permutes the next larger range of an even number of bits; a
    result outside the wanted range is permuted again until it falls inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8

    def scramble(n: int, right: int) -> int:
        out, block = b"", 0
        while len(out) < width:
            seed = f"{kind} {size} {n} {block} ".encode() + right.to_bytes(width, "big")
            out += blake2b(seed, key=key[:64]).digest()
            block += 1
        return int.from_bytes(out[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        if back:
            for n in reversed(range(ROUNDS)):
                left, right = right ^ scramble(n, left), left
        else:
            for n in range(ROUNDS):
                left, right = right, left ^ scramble(n, right)
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The digit that makes `digits` followed by it a valid card number."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 if place % 2 else 2)
        total += n - 9 if n > 9 else n
    return str(-total % 10)


def _refill(old: str, digits: str) -> str:
    """`old` with its digits replaced one by one; everything else stays."""
    fresh = iter(digits)
    return re.sub("[0-9]", lambda _: next(fresh), old)


Permutation = Callable[[int, int, str], int]


def card(old: str, move: Permutation) -> str | None:
    digits = re.sub("[^0-9]", "", old)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    free = len(digits) - 1
    fresh = str(move(int(digits[:-1]), 10**free, "card")).zfill(free)
    return _refill(old, fresh + luhn_digit(fresh))


# Country codes of telephone numbers: those of one and two digits; all others have three.
COUNTRY = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})")


def phone(old: str, move: Permutation) -> str | None:
    """The country code after a plus sign stays."""
    country = COUNTRY.match(old)
    kept = country.end() if country else 0
    digits = re.sub("[^0-9]", "", old[kept:])
    if not 7 <= len(digits) <= 14:
        return None
    return old[:kept] + _refill(old[kept:], str(move(int(digits), 10 ** len(digits), "phone")).zfill(len(digits)))


def address(old: str, move: Permutation) -> str | None:
    parts = [int(p) for p in old.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(b) for b in move(int.from_bytes(bytes(parts), "big"), 2**32, "address").to_bytes(4, "big"))


def account(old: str, move: Permutation) -> str | None:
    """International bank account numbers: country and layout stay, check digits fit again."""
    plain = old.replace(" ", "")
    value = lambda text: int("".join(str(int(c, 36)) for c in text))
    if not 15 <= len(plain) <= 34 or value(plain[4:] + plain[:4]) % 97 != 1:
        return None
    digits = re.sub("[^0-9]", "", plain[4:])
    body = _refill(plain[4:], str(move(int(digits), 10 ** len(digits), "account")).zfill(len(digits)))
    fresh = iter(plain[:2] + f"{98 - value(body + plain[:2] + '00') % 97:02d}" + body)
    return re.sub("[^ ]", lambda _: next(fresh), old)


def date(old: str, move: Permutation) -> str | None:
    """Dates from 1900 to 2099; one day has one pseudonym, whatever the layout."""
    mark = re.search("[-/.]", old)[0]
    parts = [int(p) for p in old.split(mark)]
    year, month, day = parts if DATE_LAYOUTS[mark] == "ymd" else reversed(parts)
    try:
        number = dt.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    fresh = dt.date.fromordinal(FIRST_DAY + move(number, DAYS, "date"))
    return fresh.strftime("%Y-%m-%d" if DATE_LAYOUTS[mark] == "ymd" else f"%d{mark}%m{mark}%Y")


def mailbox(old: str, move: Permutation) -> str | None:
    """Letters and digits before the @ become others; signs and the domain stay."""
    name, domain = old.rsplit("@", 1)
    radix = [10 if c.isdigit() else 26 for c in name if c.isalnum()]
    value, size = 0, 1
    for c, r in zip((c for c in name.lower() if c.isalnum()), radix):
        value, size = value * r + (int(c) if r == 10 else ord(c) - 97), size * r
    value = move(value, size, "mailbox")
    fresh = []
    for r in reversed(radix):
        value, rest = divmod(value, r)
        fresh.append(str(rest) if r == 10 else chr(97 + rest))
    return re.sub("[A-Za-z0-9]", lambda _: fresh.pop(), name) + "@" + domain


def secret(old: str, move: Permutation) -> str | None:
    """Access tokens: numbers in base 16 that have both digits and letters."""
    if old.isdigit() or old.isalpha():
        return None
    return f"{move(int(old, 16), 16 ** len(old), 'secret'):0{len(old)}x}"


# Tried in this order at each place of a text.
KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "mailbox": (r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mailbox),
    "account": (r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", account),
    "secret": (r"(?<=[\"'])[0-9a-f]{32,64}(?=[\"'])", secret),
    "date": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}", date),
    "address": (r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", address),
    "card": (r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}", card),
    "phone": (
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}"
        r"|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
        phone,
    ),
}
VALUE = re.compile(
    r"(?<![A-Za-z0-9])(?:" + "|".join(f"(?P<{kind}>{form})" for kind, (form, _) in KINDS.items()) + r")(?![A-Za-z0-9])"
)
# Every kind but the mailbox has a stretch like one of these, which most texts lack.
NUMBERS = re.compile(r"[0-9][0-9 ().+/-]{5}|[\"'][0-9a-f]{32}|[A-Z][0-9]{2} ?[A-Z0-9]{4} ?[A-Z0-9]{4}")


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """`text` with its personal values replaced, and their kinds in order."""
    if "@" not in text and not NUMBERS.search(text):
        return text, []
    kinds: list[str] = []
    move = lambda value, size, kind: permute(value, size, key, kind)

    def fresh(match: re.Match) -> str:
        new = KINDS[match.lastgroup][1](match[0], move)
        if new is None:
            return match[0]
        kinds.append(match.lastgroup)
        return new

    return VALUE.sub(fresh, text), kinds


def pseudonymiser(key: bytes):
    """A column function: text to a struct of the new text and the kinds replaced (null text: null, none)."""

    @F.pandas_udf("text string, kinds array<string>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if t is None else pseudonymise(t, key) for t in texts]
        return pd.DataFrame(rows, columns=["text", "kinds"])

    return replaced


def session_key(spark: SparkSession) -> bytes:
    """The key in `spark.cartlens.pseudonymKey`, or a random one that links values within one job only."""
    key = spark.conf.get(KEY_SETTING, None)
    return key.encode() if key else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal values replaced: doc_id, text, kinds (of the values, in order)."""
    replaced = pseudonymiser(session_key(spark))
    docs = read_table(spark, data_dir, "documents").select("doc_id", replaced("text").alias("new"))
    return docs.select("doc_id", "new.text", "new.kinds")
