"""Texts as numpy arrays: words, their hashes and runs of words, for whole batches at once."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: ASCII white space; no byte of a longer UTF-8 character is among these.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Thai, Lao, Tibetan, Burmese, Khmer, Kana and Han are written without blanks between words.
DENSE = ("\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
         "\uF900-\uFAFF\uFF66-\uFF9F\U00020000-\U0003FFFF")
#: One character of these scripts, with the marks and signs behind it.
CHARACTER = re.compile(rf"[{DENSE}][^\w\s]*")

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(texts: Sequence[str], chars: int) -> Iterator[slice]:
    """Cuts a batch into runs of whole texts of about ``chars`` characters; a longer text stands alone."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > chars:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, factor in enumerate((BASE, INVERSE)):
            grown = np.full(n + n // 4 + 1, factor, np.uint64)
            grown[0] = 1
            _powers[k] = np.cumprod(grown)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span [start, end) of ``values``, equal for equal spans wherever they stand."""
    up, down = powers(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts], 1)


def words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, lower-cased, and each text's number of words.

    White space separates words; in scripts without blanks each character is a word.
    """
    apart = (t if t.isascii() else CHARACTER.sub(r" \g<0> ", t) for t in texts)
    raw = [t.lower().encode("utf-8", "replace") for t in apart]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    space = SPACE[data]
    change = np.flatnonzero(np.diff(space.view(np.int8), prepend=np.int8(1)))
    starts, ends = change[::2], change[1::2]
    stops = np.cumsum([len(r) + 1 for r in raw])
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, stops), prepend=0)


def shingles(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled hashes of every run of ``width`` words, in text order, and each text's number of runs.

    The first, second, ... occurrence of a run in a text get different
    hashes, so that all hashes of a text differ.  A shorter text with any
    word is one run; a text without words has none.
    """
    word, count = words(texts)
    owner = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first, runs)
    padded = np.concatenate([word, np.zeros(width, np.uint64)])
    owner = np.concatenate([owner, np.full(width, -1)])
    mine, total = owner[place], np.zeros(len(place), np.uint64)
    for k in range(width):
        total = total * BASE + np.where(owner[place + k] == mine, padded[place + k], np.uint64(0))
    total = mixed(total, 2)
    key = mixed(total ^ mixed(mine.astype(np.uint64), 3), 4)
    order = np.argsort(key, kind="stable")
    again = np.concatenate([[False], key[order][1:] == key[order][:-1]])
    if again.any():
        index = np.arange(len(order))
        start = np.maximum.accumulate(np.where(again, 0, index))
        seen = np.zeros(len(order), np.uint64)
        seen[order] = (index - start).astype(np.uint64)
        total = np.where(seen > 0, mixed(total + seen * BASE, 5), total)
    return total, runs
