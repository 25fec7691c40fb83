"""The word rule that several operators share.

A word is a run of digits, ASCII letters and characters beyond ASCII, with
A-Z lower-cased. Every byte of a character beyond ASCII is 0x80 or more, so
the rule works on UTF-8 bytes and runs at the speed of bytes.translate.
"""

from __future__ import annotations

import numpy as np

_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
FOLD = bytes(
    b if b in _WORD else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in order."""
    return text.translate(FOLD).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of `texts`, and the number of words of each text.

    All words of the batch are hashed together: each is a polynomial in its
    bytes, summed with one pass over the bytes.
    """
    folded = [t.translate(FOLD) for t in texts]
    data = np.frombuffer(b" ".join(folded) + b" ", dtype=np.uint8)
    inside = data != 32
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(before & ~inside)
    text_ends = np.cumsum([len(t) + 1 for t in folded])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    letters *= powers[place]
    return mix(np.add.reduceat(letters, first)), counts


def shingle_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the number of runs of each text.

    A text of fewer words, but not none, is one shorter run.
    """
    hashes, counts = word_hashes(texts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text_of = np.repeat(np.arange(len(texts)), runs)
    start = np.cumsum(counts) - counts
    place = np.arange(len(text_of)) - np.repeat(np.cumsum(runs) - runs, runs)
    at = start[text_of] + place
    last = (start + counts)[text_of]
    out = np.zeros(len(text_of), np.uint64)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    for j in range(size):
        out = out * np.uint64(0xA0761D6478BD642F) + np.where(at + j < last, padded[at + j], np.uint64(0))
    return mix(out), runs
