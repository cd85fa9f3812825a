"""Periodic runs: stretches of a text in which the same few words come again and again.

Periods are tried on a harmonic grid: a run of four or more periods of ``q`` words holds
one of the places 0, 3q, 6q, ..., so a text of n words needs about n * log(n) / 3 looks.
How far the words from two places on agree is told by a difference cover: a few residues
such that any two places reach covered ones after the same few words.  Those words are
compared; beyond them, only covered suffixes are sorted, and a range minimum over the
common lengths of neighbours in that order gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import append, struct_array, utf8

#: A run has at least so many periods and words.
PERIODS, SHORTEST = 4, 6
#: Every difference between two residues modulo ``MODULUS`` occurs among these.
COVER, MODULUS = (0, 1, 3, 9), 13
_COVERED = np.isin(np.arange(MODULUS), COVER)
#: Words from two places (by residue) up to the next pair of covered ones.
_SHIFT = np.array([[next(k for k in range(MODULUS) if _COVERED[(a + k) % MODULUS] and _COVERED[(b + k) % MODULUS])
                    for b in range(MODULUS)] for a in range(MODULUS)])


class CommonExtensions:
    """How many words are the same from two places of a text on."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        # Words are numbered from 1; the end is unlike any word.
        self.words = np.r_[words, np.zeros(MODULUS, words.dtype)]

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For places ``first < second``; most pairs part within a few words."""
        steps = np.arange(MODULUS)
        near = np.minimum(second[:, None] + steps, self.n)
        differ = (self.words[first[:, None] + steps] != self.words[near]) | (near == self.n)
        length = np.argmax(differ, axis=1)
        far = np.flatnonzero(~differ[np.arange(len(first)), length])
        if len(far):
            shift = _SHIFT[first[far] % MODULUS, second[far] % MODULUS]
            length[far] = shift + self._between(first[far] + shift, second[far] + shift)
        return length

    @cached_property
    def _samples(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each covered suffix, and the range minimum table over common lengths of neighbours.

        Suffixes are ranked by their first ``MODULUS`` words, then by twice as many,
        and so on: a covered place is followed by a covered one ``MODULUS`` words on.
        """
        places = np.flatnonzero(_COVERED[np.arange(self.n) % MODULUS])
        number = np.full(self.n + 1, len(places), dtype=np.int64)
        number[places] = np.arange(len(places))
        spread = np.minimum(places[:, None] + np.arange(MODULUS), self.n)
        blocks = self.words[spread].astype(">u4").view(f"S{4 * MODULUS}").ravel()
        levels, width = [np.r_[np.unique(blocks, return_inverse=True)[1] + 1, 0]], MODULUS
        while width < self.n and levels[-1].max() < len(places):
            after = levels[-1][number[np.minimum(places + width, self.n)]]
            pairs = levels[-1][:-1] * (len(places) + 1) + after
            levels.append(np.r_[np.unique(pairs, return_inverse=True)[1] + 1, 0])
            width *= 2
        order = np.argsort(levels[-1][:-1], kind="stable")
        rank = np.empty(self.n, dtype=np.int64)
        rank[places[order]] = np.arange(len(places))
        left, right = places[order[:-1]], places[order[1:]]
        common = np.zeros(len(left), dtype=np.int64)
        for level in reversed(levels):
            a, b = (number[np.minimum(x + common, self.n)] for x in (left, right))
            common += np.where((level[a] == level[b]) & (level[a] > 0), width, 0)
            width //= 2
        a, b = (np.minimum((x + common)[:, None] + np.arange(MODULUS), self.n) for x in (left, right))
        common += np.argmax((self.words[a] != self.words[b]) | (a == self.n) | (b == self.n), axis=1)
        table = [common]
        while 2 << len(table) - 1 <= len(common):
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return rank, table

    def _between(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        rank, table = self._samples
        low, high = np.sort([rank[first], rank[second]], axis=0)
        size = np.frexp(high - low)[1] - 1   # the largest power of two that fits
        length = np.empty(len(low), dtype=np.int64)
        for k in np.unique(size).tolist():
            at = size == k
            length[at] = np.minimum(table[k][low[at]], table[k][high[at] - (1 << k)])
        return length


def _grid(n: int, looks: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at in a text of ``n`` words, about ``looks`` at a time."""
    period = 1
    while period <= n // PERIODS:
        some = np.arange(period, min(n // PERIODS, period + max(1, looks * 3 * period // n)) + 1)
        step = (PERIODS - 1) * some
        count = (n - some - 1) // step + 1
        periods = np.repeat(some, count)
        nth = np.arange(len(periods)) - np.repeat(np.cumsum(count) - count, count)
        yield nth * (PERIODS - 1) * periods, periods
        period = int(some[-1]) + 1


def runs(words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period; words are numbers from 1 on."""
    n, found = len(words), [np.empty((0, 3), dtype=np.int64)]
    if n < SHORTEST:
        return found[0]
    ahead, behind = CommonExtensions(words), CommonExtensions(words[::-1])
    for places, periods in _grid(n):
        same = np.flatnonzero(words[places] == words[places + periods])
        if not len(same):
            continue
        first, period = places[same], periods[same]
        back = behind(n - first - period, n - first)
        length = back + ahead(first, first + period) + period
        whole = length >= np.maximum(PERIODS * period, SHORTEST)
        if whole.any():
            found.append(np.stack([first - back, length, period], axis=1)[whole])
    if len(found) == 1:
        return found[0]
    every = np.unique(np.concatenate(found), axis=0)
    # A stretch is also found at multiples of its period: the smallest comes first.
    return every[np.r_[True, (every[1:, :2] != every[:-1, :2]).any(axis=1)]]


def without_repeats(words: list[bytes], found: np.ndarray) -> list[bytes]:
    """The words without those that any run has after its first period."""
    if not len(found):
        return words
    start, length, period = found.T
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def with_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Append ``runs`` and ``collapsed``, the text's words with each run cut to its first period, joined by one space.

    A run is a stretch of words that is as long as its smallest period allows, at least
    four periods and six words.  ``runs`` has ``start`` (word number from 0), ``length``
    and ``period`` of each, by start and period.  A null, empty or blank text has no run
    and an empty ``collapsed``.  A text is read whole, whatever its length.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def find(column: pa.Array) -> pa.Array:
        tables, left = [], []
        for t in utf8(column):
            words = t.split()
            number = {w: i for i, w in enumerate(set(words), 1)}
            tables.append(runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words))))
            left.append(b" ".join(without_repeats(words, tables[-1])))
        ends = np.cumsum([0, *map(len, tables)])
        start, length, period = np.concatenate([np.empty((0, 3), np.int64), *tables]).T
        each = struct_array({"start": pa.array(start), "length": pa.array(length), "period": pa.array(period)})
        return struct_array({"runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each),
                             "collapsed": pa.array(left, pa.binary()).cast(pa.string())})

    return append(df, find(F.col(text).cast("string")), ["runs", "collapsed"])
