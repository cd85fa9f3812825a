"""Toxicity scores from gradient-boosted trees over a few dense features.

The trees see no words, only densities: how much of a text comes from a lexicon
of insults, how close those stand to the second person, how much is in capitals,
punctuation or disguised spelling.  The lexicon holds words and word beginnings
that labelled toxic texts have far more often than others.  Isotonic regression
turns the trees' margin into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import cut_lineage

FOLDS = 5
#: Lengths of the word beginnings in the lexicon, beside whole words.
BEGINNINGS = (4, 5, 6)
#: Second-person words of the languages in use.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes "
                          "vous votre vos tú ti tus usted ustedes vosotros".split())
FEATURES = ["strong_terms", "strong_density", "strongest", "mean_weight", "near_second_person", "capitals",
            "punctuation", "exclamations", "disguised", "stretched"]
_WORD = re.compile(r"[^\W\d_]+(?:[@$*!013457]+[^\W\d_]+)*")
_DISGUISED = re.compile(r"[^\W\d_][@$*!013457]+[^\W\d_]|\b(?:[^\W\d_][ .\-_]){3,}[^\W\d_]\b")
_STRETCHED = re.compile(r"(\w)\1{3,}")
_PLAIN = str.maketrans("@$!013457", "asioieast")


def terms(word: str) -> list[str]:
    """A word of the text and its beginnings, as the lexicon lists them."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) > n)]


def words(text: str) -> list[str]:
    """Lower-cased words, with signs and digits that stand for letters turned back."""
    return [w if w.isalpha() else w.translate(_PLAIN).replace("*", "") for w in _WORD.findall(text.lower())]


def features(text: str, weigh) -> list[float]:
    """The values of ``FEATURES``; ``weigh`` gives a word's lexicon weight. Densities are per word or character."""
    own = words(text)
    weights = [weigh(w) for w in own]
    strong = [i for i, w in enumerate(weights) if w > 1.0]
    n, chars = max(len(own), 1), max(len(text), 1)
    near = sum(not SECOND_PERSON.isdisjoint(own[max(0, i - 3):i + 4]) for i in strong)
    letters = sum(map(len, own)) or 1
    return [len(strong), len(strong) / n, max(weights, default=0.0), sum(weights) / n, near / max(len(strong), 1),
            sum(map(str.isupper, text)) / letters if not text.islower() else 0.0,
            sum(map(text.count, ",.;:?!")) / chars, text.count("!") / chars,
            len(_DISGUISED.findall(text)) / n, len(_STRETCHED.findall(text)) / n]


@dataclass
class Lexicon:
    """Counts of texts with each term, by fold and label; ``texts`` are those of all texts."""

    counts: dict[str, np.ndarray]
    texts: np.ndarray

    def weights(self, without: int | None = None) -> dict[str, float]:
        """Log odds of each term, shrunk towards 0 and cut there, from all folds but one."""
        folds = [f for f in range(FOLDS) if f != without]
        clean, toxic = self.texts[folds].sum(axis=0) + 1.0
        found = {}
        for term, by_fold in self.counts.items():
            c, t = by_fold[folds].sum(axis=0)
            weight = math.log((t + 0.1) / toxic) - math.log((c + 0.1 + 2.0 * (t < 3)) / clean) if t >= 2 else 0.0
            if weight > 1.0:
                found[term] = weight
        return found


@dataclass
class ToxicityModel:
    """A trained model; without examples of both labels there are no trees and ``base_rate`` is every score."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _with_features(df: DataFrame, lexicon: Lexicon, text: str, fold: str | None = None) -> DataFrame:
    """Append ``features``. A training text is judged by the lexicon of the other folds."""
    kinds = [lexicon.weights(f) for f in range(FOLDS)] if fold else [lexicon.weights()]
    shared = df.sparkSession.sparkContext.broadcast(kinds)
    weighers: list = []

    def weigher(table: dict[str, float]):
        known: dict[str, float] = {}

        def weigh(word: str) -> float:
            weight = known.get(word)
            if weight is None:
                if len(known) > 500_000:
                    known.clear()
                weight = known[word] = max(map(table.get, terms(word), [0.0] * 4), default=0.0)
            return weight
        return weigh

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array, folds: pa.Array) -> pa.Array:
        if not weighers:
            weighers.extend(map(weigher, shared.value))
        return pa.array([features(t or "", weighers[f]) for t, f in zip(texts.to_pylist(), folds.to_pylist())],
                        pa.list_(pa.float64()))

    return df.withColumn("features", measure(F.col(text).cast("string"), F.col(fold) if fold else F.lit(0)))


def draw_labelled(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                  sample_rows: int = 12_000, seed: int = 1) -> DataFrame:
    """``text`` and ``label`` of about ``sample_rows`` labelled documents, chosen by hash; copies with the same label count once.

    Labels are matched with ids and hashes only, so no text is moved but those drawn.
    Rows with a null id, label or text are left out.
    """
    hashes = documents.filter(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.xxhash64(text).alias("hash"))
    known = labels.select(F.col(key).alias("id"), F.col(label).alias("label")).dropna()
    distinct = cut_lineage(hashes.join(known, "id").groupBy("hash", "label").agg(F.min("id").alias("id")))
    share = min(1.0, sample_rows / max(distinct.count(), 1))
    # As many rows as are drawn, so their number is bounded.
    drawn = distinct.filter(F.pmod(F.xxhash64(F.lit(seed), "hash"), F.lit(1_000_000)) / 1e6 < share).select("id", "label")
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias(text)).join(F.broadcast(drawn), "id")
    return texts.select(text, F.col("label").alias(label)).distinct()


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", seed: int = 1) -> ToxicityModel:
    """Learn lexicon, trees and calibration from labelled texts, such as ``draw_labelled`` gives.

    Copies with the same label count once, and equal texts share a fold. Trees learn from
    four folds and the calibration from the fifth; both see features from lexicons that do
    not know the text's own fold. Rows with a null label or text are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna()
    # Sorted, as the trees' splits depend on the order of rows.
    drawn = rows.distinct().repartition("text").sortWithinPartitions("text", "label")
    sample = cut_lineage(drawn.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (fold, y), texts in batch.groupby(["fold", "label"])["text"]:
                found: dict[str, int] = {"": len(texts)}
                for t in texts:
                    for term in {x for w in set(words(t)) for x in terms(w)}:
                        found[term] = found.get(term, 0) + 1
                yield pd.DataFrame({"term": list(found), "cell": 2 * fold + int(y > 0), "n": list(found.values())})

    cells = [F.sum(F.when(F.col("cell") == c, F.col("n")).otherwise(0)).alias(str(c)) for c in range(2 * FOLDS)]
    toxic = sum(F.col(str(c)) for c in range(1, 2 * FOLDS, 2))
    clean = sum(F.col(str(c)) for c in range(0, 2 * FOLDS, 2))
    # Terms of several toxic texts that clean ones hardly have: bounded by the sample.
    table = (sample.mapInPandas(count, "term string, cell int, n bigint").groupBy("term").agg(*cells)
             .filter((F.col("term") == "") | (toxic >= 2) & (toxic * 2 >= clean)).toPandas().set_index("term"))
    counts = dict(zip(table.index, table.to_numpy(dtype=np.float64).reshape(-1, FOLDS, 2)))
    texts = counts.pop("", np.zeros((FOLDS, 2)))
    lexicon = Lexicon(counts, texts)
    known, positive = texts.sum(), texts.sum(axis=0)[1]
    rate = float(positive / known) if known else 0.0
    held = texts[0]
    if not 0 < positive < known or not (texts[1:].sum(axis=0) > 0).all():
        return ToxicityModel(lexicon, None, None, rate)
    examples = cut_lineage(_with_features(sample, lexicon, "text", "fold")
                           .select(array_to_vector("features").alias("features"), F.col("label").cast("double"), "fold"))
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3,
                          minInstancesPerNode=2, seed=seed).fit(examples.filter("fold > 0"))
    rest = examples.filter("fold = 0") if (held > 0).all() else examples
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(_with_margin(rest, trees))
    return ToxicityModel(lexicon, trees, calibration, rate)


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("").transform(df)
    return scored.withColumn("margin", vector_to_array("raw")[1]).drop("raw")


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 if the score is 0.5 or more).

    Only the text is looked at, the whole of it; a null text counts as empty.
    """
    names = [c for c in df.columns if c.lower() not in ("score", "predicted")]
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("columns"), F.col(text).alias("text"))
    if model.trees is None:
        scored = rows.withColumn("score", F.lit(model.base_rate))
    else:
        measured = _with_features(rows, model.lexicon, "text").drop("text")
        margins = _with_margin(measured.withColumn("features", array_to_vector("features")), model.trees)
        scored = model.calibration.setPredictionCol("score").transform(margins)
    score = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    return scored.select(*(F.col("columns").getField(c).alias(c) for c in names), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"))
