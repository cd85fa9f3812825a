"""Quality rules on how much of a text repeats itself.

Words become numbers, and rolling hashes over them find the n-grams of several
lengths that occur more than once.  Every character inside such an n-gram or in a
repeated line counts once as covered; a text with too much covered is dropped.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import WORD, append, struct_array

_WORDS = re.compile(WORD).findall
_SYMBOLS = str.maketrans("", "", "#*$%&|<>")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Largest share of a text's word characters inside repeated n-grams, by n-gram length, as published for
#: large web corpora, and inside repeated lines.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.30


def rolling_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """One polynomial hash per window of ``n`` numbers."""
    total = np.zeros(max(0, len(ids) - n + 1), dtype=np.uint64)
    for k in range(n if len(total) else 0):
        total = total * _FACTOR + ids[k:k + len(total)]
    return total ^ total >> np.uint64(29)


def covered(ids: np.ndarray, n: int, later_only: bool = False) -> np.ndarray:
    """Which words lie in an ``n``-word window that occurs more than once; ``later_only``: not those of its first place."""
    hashes = rolling_hashes(ids, n)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    at = order[1:][same] if later_only else order[np.r_[same, False] | np.r_[False, same]] if same.any() else order[:0]
    edges = np.bincount(at, minlength=len(ids) + 1) - np.bincount(at + n, minlength=len(ids) + 1)
    return np.cumsum(edges)[:len(ids)] > 0


def measure(text: str) -> dict:
    words = _WORDS(text)
    number = dict(zip(words, range(1, len(words) + 1)))
    ids = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    chars = np.fromiter(map(len, words), np.int64, len(words))
    total = int(chars.sum())
    seen, repeated_lines, line_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
            line_chars += sum(map(len, _WORDS(line)))
        elif line.strip(" \t\n\r\x0b\x0c"):
            seen.add(line)
    repeats = int(covered(ids, 3).sum())
    shares = dict.fromkeys(NGRAM_LIMITS, 0.0)
    for n in shares if repeats else ():
        shares[n] = float(chars[covered(ids, n, later_only=True)].sum() / total)
        if not shares[n]:  # then no longer n-gram is repeated either
            break
    return {"n_words": len(words), "word_chars": total, "n_symbols": len(text) - len(text.translate(_SYMBOLS)),
            "n_dup_lines": repeated_lines, "n_repeat_words": repeats,
            "base_failed": len(words) < 50 or 100 * repeats > 50 * len(words),
            "line_share": line_chars / total if total else 0.0, "ngram_shares": list(shares.values())}


def with_repetition_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """Append the counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or more than half the words in repeated
    3-word windows.  ``kept``: not that, and no share of characters in later
    copies of n-grams (``ngram_shares``, by length 5 to 10) or of lines
    (``line_share``) above its limit.  A null or empty text has no words and fails.
    """

    @F.arrow_udf("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
                 "base_failed:boolean,kept:boolean,line_share:double,ngram_shares:array<double>>")
    def rules(column: pa.Array) -> pa.Array:
        rows = [measure(t or "") for t in column.to_pylist()]
        for r in rows:
            fits = all(share <= limit for share, limit in zip(r["ngram_shares"], NGRAM_LIMITS.values()))
            r["kept"] = not r["base_failed"] and r["line_share"] <= LINE_LIMIT and fits
        numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        kinds = dict.fromkeys(numbers, pa.int64()) | {"base_failed": pa.bool_(), "kept": pa.bool_(),
                                                      "line_share": pa.float64(), "ngram_shares": pa.list_(pa.float64())}
        return struct_array({name: pa.array([r[name] for r in rows], kind) for name, kind in kinds.items()})

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "line_share", "ngram_shares"]
    return append(df, rules(F.col(text).cast("string")), names)
