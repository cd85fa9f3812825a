"""Language identification by prediction by partial matching.

For each language a tree of byte contexts up to ``ORDER`` bytes long counts what
followed them in texts of that language.  A byte costs the code length that an
arithmetic coder would spend on it: with the longest context that knows the byte,
after paying an escape for every longer context that does not.  The counts are
frozen after training, so the cost of a byte depends on it and the ``ORDER``
bytes before only, and a text's exact code length is a sum of looked-up costs.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex as re
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import append, struct_array, utf8

ORDER = 4
UNKNOWN = "und"
_LETTER = re.compile(r"\p{L}")


def grams(text: bytes, order: int = ORDER) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, packed into one number; spaces stand before the text."""
    data = np.frombuffer(b" " * order + text, np.uint8).astype(np.int64)
    packed = np.zeros(len(text), dtype=np.int64)
    for k in range(order + 1):
        packed = packed << 8 | data[k:k + len(text)]
    return packed


class ContextTrees:
    """Frozen counts of all languages and the costs that follow from them.

    ``counts`` maps a language to its grams of ``ORDER + 1`` bytes (ascending) and
    how often each occurred; shorter contexts are sums over these.
    """

    #: Costs at hand, for all languages together.
    COSTS = 1 << 22

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.levels = [[self._level(*counts[name], order) for order in range(ORDER + 1)] for name in self.languages]
        slots = 1 << (self.COSTS // max(len(self.languages), 1)).bit_length() - 1
        self.keys = np.full(slots, -1, dtype=np.int64)           # grams whose costs are at hand
        self.costs = np.zeros((slots, len(self.languages)))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B97F4A7C1 >> 40) & len(self.keys) - 1

    @staticmethod
    def _level(keys: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, ...]:
        """For contexts of ``order`` bytes: grams and counts; contexts, their totals and their distinct followers."""
        short, which = np.unique(keys & (1 << 8 * (order + 1)) - 1, return_inverse=True)
        count = np.bincount(which, weights=counts)
        context, which = np.unique(short >> 8, return_inverse=True)
        return short, count, context, np.bincount(which, weights=count), np.bincount(which)

    def _bits(self, levels: list[tuple[np.ndarray, ...]], keys: np.ndarray) -> np.ndarray:
        """Code length of each gram's last byte; a context is left with probability followers / (total + followers)."""
        bits, open_ = np.zeros(len(keys)), np.ones(len(keys), dtype=bool)
        for order in range(ORDER, -1, -1):
            grams_, count, contexts, total, followers = levels[order]
            short = keys & (1 << 8 * (order + 1)) - 1
            at = np.minimum(np.searchsorted(contexts, short >> 8), len(contexts) - 1)
            seen = open_ & (contexts[at] == short >> 8)
            weight = total[at] + followers[at]
            hit = np.minimum(np.searchsorted(grams_, short), len(grams_) - 1)
            coded = seen & (grams_[hit] == short)
            bits[coded] += np.log2(weight[coded] / count[hit[coded]])
            left = seen & ~coded
            bits[left] += np.log2(weight[left] / followers[at[left]])
            open_ &= ~coded
        return bits + 8.0 * open_

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the text."""
        total = np.zeros(len(self.languages))
        for at in range(0, len(text), 1 << 20):
            lead = min(at, ORDER)
            keys = grams(text[at - lead:at + (1 << 20)])[lead:]
            slot = self._slot(keys)
            new = np.flatnonzero(self.keys[slot] != keys)
            costs = self.costs[slot]
            if len(new):
                missing, which = np.unique(keys[new], return_inverse=True)
                found = np.stack([self._bits(levels, missing) for levels in self.levels], axis=1)
                costs[new] = found[which]
                place, first = np.unique(self._slot(missing), return_index=True)
                self.keys[place], self.costs[place] = missing[first], found[first]
            total += costs.sum(axis=0)  # in the order of the text, whatever was at hand
        return total

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and its probability, all being equally likely before the text is seen."""
        if not self.languages or not _LETTER.search(text.decode(errors="replace")):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = 12_000_000,
          seed: int = 1) -> ContextTrees:
    """Count contexts in whole texts, about ``sample_bytes`` of them shared by all languages, copies of a text once.

    The sample is a share of each language's texts, chosen by hash, so its size
    and that of the trees have a bound whatever the size of the table.  Rows with
    a null text or language are left out.  Without rows there is no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    # Texts are told apart by hash here, so that only those drawn are shuffled.
    distinct = rows.select("lang", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")).distinct()
    sizes = {r["lang"]: r["size"] for r in distinct.groupBy("lang").agg(F.sum("size").alias("size")).collect()}
    if not any(sizes.values()):
        return ContextTrees({})
    shares = F.create_map(*(F.lit(x) for name, size in sizes.items() for x in (name, min(1.0, sample_bytes / len(sizes) / max(size, 1)))))
    chance = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) / 1e6
    names = sorted(sizes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                keys, counts = np.unique(np.concatenate([grams(t.encode()) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": name, "gram": keys, "n": counts})

    counted = (rows.filter(chance < F.element_at(shares, F.col("lang"))).distinct().mapInPandas(count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # At most one row per sampled byte.
    table = counted.toPandas().sort_values(["lang", "gram"])
    return ContextTrees({name: (g["gram"].to_numpy(), g["n"].to_numpy()) for name, g in table.groupby("lang") if name in names})


def with_language(df: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1), judged from the whole text alone.

    A text that is null or has no letter gets ``und`` and score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast({name: (levels[ORDER][0], levels[ORDER][1])
                                                     for name, levels in zip(trees.languages, trees.levels)})
    model: list[ContextTrees] = []

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        if not model:
            model.append(ContextTrees(shared.value))
        found = [model[0].predict(t) for t in utf8(column)]
        return struct_array({"lang_pred": pa.array([x[0] for x in found], pa.string()),
                             "score": pa.array([x[1] for x in found], pa.float64())})

    return append(df, predict(F.col(text).cast("string")), ["lang_pred", "score"])
