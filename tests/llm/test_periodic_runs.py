"""Periodic runs against a plain search, on words made up for the test."""

import random

import numpy as np
import pytest

from lodestar.llm.periodic_runs import CommonExtensions, runs, with_runs, without_repeats


def by_search(words: list) -> list[tuple[int, int, int]]:
    """Every stretch with period q that no neighbour extends, unless a smaller period has the same stretch."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((*stretch, q) for stretch, q in found.items())


def texts():
    draw = random.Random(5)
    for n in [*range(12), *(draw.randint(12, 150) for _ in range(150))]:
        words = draw.choices(range(1, draw.choice([2, 3, 4, 30]) + 1), k=n)
        for _ in range(draw.randint(0, 3)):
            at, q = draw.randrange(n + 1), draw.randint(1, 9)
            words[at:at + q * 5] = (words[at:at + q] * 6)[:len(words[at:at + q * 5])]
        yield words


def test_runs_match_plain_search():
    for words in texts():
        assert list(map(tuple, runs(np.array(words, dtype=np.int64)).tolist())) == by_search(words), words


def test_common_extensions():
    draw = random.Random(6)
    for n in (1, 14, 60, 300):
        words = np.array(draw.choices([1, 2], [1, 30], k=n) + [1, 2, 2] * 20, dtype=np.int64)
        pairs = np.array([sorted(draw.sample(range(len(words)), 2)) for _ in range(400)])
        plain = [next((k for k in range(len(words) - b) if words[a + k] != words[b + k]), len(words) - b) for a, b in pairs.tolist()]
        assert CommonExtensions(words)(pairs[:, 0], pairs[:, 1]).tolist() == plain


def test_collapsed_words():
    words = [b"so", *[b"a", b"b", b"c"] * 5, b"a", b"end"]
    found = runs(np.array([1, *[2, 3, 4] * 5, 2, 5]))
    assert found.tolist() == [[1, 16, 3]]
    assert without_repeats(words, found) == [b"so", b"a", b"b", b"c", b"end"]


@pytest.mark.parametrize("period", [1, 7, 100_000])
def test_very_long_text(period):
    words = np.resize(np.arange(1, period + 1), 500_003)
    assert runs(words).tolist() == [[0, 500_003, period]]


def test_odd_rows(spark):
    rows = [(1, "na " * 6, "x"), (1, "na " * 6, "x"), (2, None, "x"), (3, "", "x"), (None, " \n\t", "x"), (4, "one two  three", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in with_runs(df).collect())
    assert found == [(0, [], ""), (1, [(0, 6, 1)], "na"), (1, [(0, 6, 1)], "na"), (2, [], ""), (3, [], ""),
                     (4, [], "one two three")]
    assert with_runs(df.limit(0)).count() == 0
