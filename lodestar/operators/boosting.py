"""Boosted classification trees grown from histograms of binned rows.

The method, its defaults and the trees are those of Spark MLlib's
``GBTClassifier``: each feature is cut into at most 32 bins at quantiles, and a
round fits a regression tree to the logistic loss's gradients, level by level.
Here a row is held as one byte per feature in blocks of a Spark RDD, and a task
adds up a level's histograms with numpy.  Only the histograms, whose size does
not depend on the number of rows, reach the driver.
"""

from __future__ import annotations

import gc
import json
import time
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import run_folder

BINS = 32
SPLIT_SAMPLE = 10_000  # rows from which the quantiles are taken, as in MLlib
BLOCK_ROWS = 1 << 15
STEP = 0.1
ROUNDS_PER_CHECKPOINT = 40
EPSILON = np.finfo(float).eps

NODES = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
         "rawCount bigint, gain double, leftChild int, rightChild int, "
         "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>")


def quantile_cuts(values: np.ndarray, expected: float, n_bins: int) -> np.ndarray:
    """At most ``n_bins - 1`` thresholds midway between neighbouring values, about equally many rows apart.

    ``values`` is a sample that should hold ``expected`` rows; zeros stand for those it falls short of.
    """
    values, counts = np.unique(values[values != 0], return_counts=True)
    counts, n = counts.astype(float), counts.sum()
    if len(values) == 0:
        return np.empty(0)
    if expected - n > EPSILON * n * 100:
        at = np.searchsorted(values, 0.0)
        values, counts = np.insert(values, at, 0.0), np.insert(counts, at, expected - n)
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) < n_bins:
        return middles
    cuts, stride = [], expected / n_bins
    target, seen = stride, np.cumsum(counts)
    for i, middle in enumerate(middles):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            cuts.append(middle)
            target += stride
    return np.array(cuts)


def feature_cuts(rows: DataFrame, features: list[str], n: int, seed: int) -> list[np.ndarray]:
    """Bin thresholds of each feature, from the same sample of rows that MLlib draws for ``seed``."""
    spark, sample, fraction = rows.sparkSession, rows.select(*features), min(1.0, SPLIT_SAMPLE / n)
    if fraction < 1:
        draw = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
        drawn = sample._jdf.toJavaRDD().sample(False, fraction, draw)
        sample = DataFrame(spark._jsparkSession.createDataFrame(drawn, sample._jdf.schema()), spark)
    sample = sample.toPandas()
    return [quantile_cuts(sample[f].to_numpy(float), fraction * n, min(BINS, n)) for f in features]


def _blocks(batches, cuts):
    """Rows as binary blocks: a byte per feature and row, and the label as -1 or 1."""
    held, n = [], 0

    def block():
        t = pa.Table.from_batches(held)
        bins = np.stack([np.searchsorted(c, t.column(i).to_numpy()) for i, c in enumerate(cuts)]).astype(np.uint8)
        sign = (2 * t.column(len(cuts)).to_numpy() - 1).astype(np.int8)
        return pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "sign": [sign.tobytes()]})

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield block()
            held, n = [], 0
    if held:
        yield block()


def _start(row, n_models: int):
    """A block and, for each model, the rows' margins so far."""
    sign = np.frombuffer(row.sign, np.int8)
    return np.frombuffer(row.bins, np.uint8).reshape(-1, len(sign)), sign, np.zeros((n_models, len(sign)))


class Tree:
    """A complete binary tree of ``depth`` levels in heap order; below a leaf, all rows keep to the left."""

    def __init__(self, depth: int):
        inner = 2 ** depth - 1
        self.depth = depth
        self.feature = np.zeros(inner, np.int64)
        self.cut = np.full(inner, 255, np.uint8)
        self.gain = np.full(inner, -1.0)
        self.stats = np.zeros((2 * inner + 1, 3))  # count, sum and sum of squares of the targets
        self.open = np.ones(2 * inner + 1, bool)

    def node(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Position within ``level`` of each row's node."""
        n = bins.shape[1]
        at, flat, row = np.zeros(n, np.int64), bins.reshape(-1), np.arange(n)
        for up in range(level):
            first = 2 ** up - 1
            end = 2 * first + 1
            value = flat[(self.feature[first:end] * n)[at] + row]
            at = 2 * at + (value > self.cut[first:end][at])
        return at

    def values(self) -> np.ndarray:
        """Mean target of each bottom node."""
        count, total, _ = self.stats[2 ** self.depth - 1:].T
        return np.divide(total, count, out=np.zeros(len(count)), where=count > 0)

    def split(self, level: int, sums: np.ndarray) -> None:
        """Split the open nodes of ``level`` where the variance falls most; ``sums`` is (3, feature, node, bin)."""
        left = np.cumsum(sums, axis=3)
        right = left[..., -1:] - left
        if level == 0:
            self.stats[0] = left[:, 0, 0, -1]
        nodes = np.arange(2 ** level - 1, 2 ** (level + 1) - 1)
        whole = left[0] + right[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (_variance(self.stats[nodes].T)[None, :, None] - left[0] / whole * _variance(left)
                    - right[0] / whole * _variance(right))
        fits = (left[0] >= 1) & (right[0] >= 1)
        gain = np.where(fits, gain, -np.inf).transpose(1, 0, 2).reshape(len(nodes), -1)
        for k, (i, best) in enumerate(zip(nodes, gain.argmax(axis=1))):
            children = [2 * i + 1, 2 * i + 2]
            if self.open[i] and gain[k, best] > 0:
                f, b = divmod(best, sums.shape[-1])
                self.feature[i], self.cut[i], self.gain[i] = f, b, gain[k, best]
                self.stats[children] = left[:, f, k, b], right[:, f, k, b]
                self.open[children] = np.abs(_variance(self.stats[children].T)) >= EPSILON
            else:
                self.open[children] = False

    def grows(self, level: int) -> bool:
        return level < self.depth and bool(self.open[2 ** level - 1:2 ** (level + 1) - 1].any())

    def finish(self) -> None:
        """Hand the leaves' values down to the bottom level."""
        for i in np.flatnonzero(self.gain <= 0):
            self.stats[2 * i + 1] = self.stats[i]

    def rows(self, cuts: list[np.ndarray]) -> list[tuple]:
        """Nodes in preorder as MLlib saves them; sibling leaves of equal value are one leaf."""
        out = []

        def add(i: int) -> None:
            at, (count, total, _) = len(out), self.stats[i]
            node = (at, float(total / count), float(_variance(self.stats[i])), self.stats[i].tolist(), int(count))
            leaf = (*node, -1.0, -1, -1, (-1, [], -1))
            out.append(leaf)
            if i >= len(self.gain) or self.gain[i] <= 0:
                return
            add(2 * i + 1)
            second = len(out)
            add(2 * i + 2)
            if len(out) == at + 3 and out[at + 1][1] == out[at + 2][1]:
                out[at:] = [(*leaf[:1], out[at + 1][1], *leaf[2:])]
            else:
                f = int(self.feature[i])
                out[at] = (*node, float(self.gain[i]), at + 1, second, (f, [float(cuts[f][self.cut[i]])], -1))

        add(0)
        return out


def _variance(stats: np.ndarray) -> np.ndarray:
    count, total, squares = stats
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(count > 0, (squares - total * total / count) / count, 0.0)


def _level_sums(blocks, trees: dict[int, Tree], level: int, n_bins: int, first: bool):
    """One partition's histograms of a level for each tree: count, sum and sum of squares by feature, node and bin."""
    if not gc.get_freeze_count():
        gc.freeze()  # a worker collects garbage after each task; without this it would go through all modules each time
    size, totals = n_bins * 2 ** level, {}
    for bins, sign, margins in blocks:
        for k, tree in trees.items():
            target = sign.astype(float) if first else 4.0 * sign / (1.0 + np.exp(2.0 * sign * margins[k]))
            squares, node = target * target, tree.node(bins, level) * n_bins
            sums = np.empty((3, len(bins), size))
            for f, column in enumerate(bins):
                at = node + column
                sums[0, f] = np.bincount(at, minlength=size)
                sums[1, f] = np.bincount(at, target, size)
                sums[2, f] = np.bincount(at, squares, size)
            totals[k] = totals[k] + sums if k in totals else sums
    if totals:
        yield totals


def _add_trees(block, trees: list[Tree], weight: float):
    bins, sign, margins = block
    return bins, sign, np.stack([m + t.values()[t.node(bins, t.depth)] * weight for m, t in zip(margins, trees)])


def fit_trees(rows: DataFrame, features: list[str], label: str, depths: list[int], n_rounds: int,
              seed: int) -> tuple[list[list[Tree]], list[np.ndarray]]:
    """Boosted trees for the 0/1 column ``label``, one model for each of ``depths``, and each feature's thresholds.

    The models grow side by side, so a pass over the rows serves a level of each.
    """
    sc = rows.sparkSession.sparkContext
    rows = rows.select(*(F.col(f).cast("double") for f in features), F.col(label).cast("double").alias("label"))
    n = rows.count()
    if n == 0:
        raise ValueError("no rows to learn from")
    cuts = feature_cuts(rows, features, n, seed)
    n_bins = 1 + max(map(len, cuts))
    blocks = (rows.coalesce(sc.defaultParallelism).mapInArrow(partial(_blocks, cuts=cuts), "bins binary, sign binary")
              .rdd.map(partial(_start, n_models=len(depths))).persist(StorageLevel.MEMORY_AND_DISK))
    rounds, before = [], None
    for m in range(n_rounds):
        trees = [Tree(d) for d in depths]
        for level in range(max(depths)):
            growing = {k: t for k, t in enumerate(trees) if t.grows(level)}
            if not growing:
                break
            parts = blocks.mapPartitions(
                partial(_level_sums, trees=growing, level=level, n_bins=n_bins, first=m == 0)).collect()
            for k, tree in growing.items():
                tree.split(level, sum(p[k] for p in parts).reshape(3, len(features), -1, n_bins))
            if before is not None:
                before.unpersist()
                before = None
        for tree in trees:
            tree.finish()
        rounds.append(trees)
        if m + 1 < n_rounds:
            before = blocks
            blocks = blocks.map(partial(_add_trees, trees=trees, weight=STEP if m else 1.0)).persist(
                StorageLevel.MEMORY_AND_DISK)
            if m % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
                blocks.checkpoint()  # keeps the chain of rounds short
    blocks.unpersist()
    return [list(model) for model in zip(*rounds)], cuts


def classifiers(rows: DataFrame, features: list[str], label: str, depths: list[int], n_rounds: int,
                seed: int) -> list[GBTClassificationModel]:
    """``fit_trees`` as MLlib models."""
    models, cuts = fit_trees(rows, features, label, depths, n_rounds, seed)
    return [mllib_model(rows.sparkSession, trees, cuts, seed) for trees in models]


def mllib_model(spark: SparkSession, trees: list[Tree], cuts: list[np.ndarray], seed: int) -> GBTClassificationModel:
    """The trees as an MLlib model, made through MLlib's file format for models."""
    folder = run_folder(spark, "boosted_trees")
    common = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "defaultParamMap": {}}
    params = {"featuresCol": "features", "labelCol": "label", "impurity": "variance", "maxDepth": trees[0].depth,
              "seed": seed}
    about = {**common, "class": "org.apache.spark.ml.classification.GBTClassificationModel",
             "uid": f"GBTClassifier_{uuid.uuid4().hex[:12]}", "numFeatures": len(cuts), "numTrees": len(trees),
             "paramMap": {**params, "maxIter": len(trees), "stepSize": STEP}}
    of_trees = [(i, json.dumps({**common, "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
                                "uid": f"dtr_{uuid.uuid4().hex[:12]}", "paramMap": params}), STEP if i else 1.0)
                for i in range(len(trees))]
    nodes = [(i, node) for i, tree in enumerate(trees) for node in tree.rows(cuts)]
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    spark.createDataFrame(of_trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{folder}/data")
    return GBTClassificationModel.load(folder)


def margins(model: GBTClassificationModel, rows: DataFrame, features: list[str], prefixes: list[int],
            keep: tuple[str, ...]) -> DataFrame:
    """``keep`` and, for each ``m`` in ``prefixes``, the sum of the first ``m`` trees' weighted values as ``margin_m``."""
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "boosted_trees")
    model.save(folder)
    nodes = (spark.read.parquet(f"{folder}/data").where(F.col("treeID") < max(prefixes))
             .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                     F.col("nodeData.split.featureIndex").alias("feature"),
                     F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"))
             .toPandas().sort_values(["treeID", "id"]))
    trees = []
    for _, t in nodes.groupby("treeID"):
        leaf = t.leftChild.to_numpy() < 0
        left, right = (np.where(leaf, t.id, t[c]).astype(np.int64) for c in ("leftChild", "rightChild"))
        trees.append((np.where(leaf, 0, t.feature), t.threshold.to_numpy(float), left, right, t.prediction.to_numpy()))
    weights, depth = model.treeWeights, model.getMaxDepth()

    def apply(batches):
        for batch in batches:
            n = batch.num_rows
            x = np.concatenate([batch.column(len(keep) + i).to_numpy(zero_copy_only=False) for i in range(len(features))])
            row, margin, found = np.arange(n), np.zeros(n), {}
            for i, (feature, threshold, left, right, value) in enumerate(trees):
                at, first = np.zeros(n, np.int64), feature * n
                for _ in range(depth):
                    at = np.where(x[first[at] + row] <= threshold[at], left[at], right[at])
                margin = margin + value[at] * weights[i]
                if i + 1 in prefixes:
                    found[i + 1] = margin
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *(pa.array(found[m]) for m in prefixes)],
                                             names=[*keep, *(f"margin_{m}" for m in prefixes)])

    schema = rows.select(*keep).schema
    for m in prefixes:
        schema = schema.add(f"margin_{m}", "double")
    return rows.select(*keep, *(F.col(f).cast("double").alias(f"_{f}") for f in features)).mapInArrow(apply, schema)
