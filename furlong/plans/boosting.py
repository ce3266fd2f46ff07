"""Boosted regression trees, grown on histograms.

Each feature is cut into ranges, and the rows are packed into blocks that stay cached with
their scores.  For a level of a tree, Spark sums the residuals by node and range over all
blocks, and the best splits follow from these small sums.  Only the smaller child of each node
is summed; its sibling is what is left of the node.  Boosting ends as soon as the validation
rows stop gaining.  Residuals are rounded to multiples of a power of two that
add up without error, so a model doesn't depend on how its rows were dealt.

Losses and steps are those of MLlib's boosted trees, and so are the models.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.session import ship_package

# Rows worth a task of their own; fewer than twice as many stay in one.
TASK_ROWS = 200_000
# Rows that are packed into one block.
BLOCK_ROWS = 50_000
# Rows from which the ranges of the features are taken.
RANGE_ROWS = 100_000

# Rounds after which scores are computed from all trees again.
REBASE = 50

# A level with more splits than this is passed row by row, not split by split.
FEW_SPLITS = 16


def empty_tree(depth: int) -> dict:
    """A root; the children of node i are 2 i + 1 and 2 i + 2, and a node without a split has feature -1."""
    size = 2 ** (depth + 1) - 1
    return {"levels": 0, "feature": np.full(size, -1, np.int32), "rows": np.zeros(size, np.int64),
            **{name: np.zeros(size) for name in ("cut", "threshold", "value", "gain")}}


def range_cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Up to ``max_bins`` - 1 cuts between the values: between all of them if they are few, else at quantiles."""
    distinct, n = np.unique(values, return_counts=True)
    middle = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= max_bins:
        return middle
    at = np.searchsorted(np.cumsum(n), np.arange(1, max_bins) * len(values) / max_bins)
    return middle[np.unique(np.minimum(at, len(middle) - 1))]


def joint_features(sizes: list[int], depth: int) -> list[list[int]]:
    """Features whose ranges are counted together, as long as a group has few combinations of them."""
    groups, limit = [], 2 ** max(14 - depth, 0)
    for f in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        fitting = [g for g in groups if math.prod(sizes[i] for i in g) * sizes[f] <= limit]
        if fitting:
            fitting[0].append(f)
        else:
            groups.append([f])
    return groups


def joint_codes(codes: np.ndarray, sizes: list[int], groups: list[list[int]]) -> np.ndarray:
    """The combination of ranges that each row has in each group of features."""
    kind = np.uint16 if max(math.prod(sizes[f] for f in g) for g in groups) <= 2 ** 16 else np.int32
    joint = np.zeros((len(groups), codes.shape[1]), kind)
    for row, group in zip(joint, groups):
        for f in group:
            row *= kind(sizes[f])
            row += codes[f].astype(kind)
    return joint


@dataclass
class Block:
    """Packed rows: the range of each feature, alone and joint, labels, random numbers and the scores so far."""
    codes: np.ndarray
    joint: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    valid: bool
    score: np.ndarray

    def nodes(self, tree: dict) -> np.ndarray:
        """The node of a tree that each row has reached."""
        node = np.zeros(len(self.label), np.uint8)
        for level in range(tree["levels"]):
            first = 2 ** level - 1
            splits = first + np.flatnonzero(tree["feature"][first:2 * first + 1] >= 0)
            if first < FEW_SPLITS:
                here, node = node, node.copy()
                for i in splits:
                    later = self.codes[tree["feature"][i]] > tree["cut"][i]
                    node += (here == i) * (later + np.uint8(i + 1))
            else:
                feature = tree["feature"][node]
                later = self.codes[feature, np.arange(len(node))] > tree["cut"][node]
                node = np.where(feature >= 0, 2 * node.astype(np.int64) + 1 + later, node)
        return node

    def after(self, trees: list[tuple[float, dict]]) -> Block:
        """The rows with the weighted trees added to their scores."""
        return replace(self, score=sum((w * t["value"].take(self.nodes(t)) for w, t in trees), self.score))


class TaskRows:
    """Blocks that one task holds through all rounds, as long as they are few."""

    def __init__(self, blocks: Iterator[Block]):
        self.blocks = list(blocks)

    def each(self, work: Callable) -> list:
        return list(work(self.blocks))

    def add(self, trees: list[tuple[float, dict]]) -> None:
        self.blocks = [b.after(trees[-1:]) for b in self.blocks]


class DealtRows:
    """Blocks dealt to many tasks and cached with their scores."""

    def __init__(self, packed: RDD):
        self.packed = packed.persist(StorageLevel.MEMORY_AND_DISK)
        self.state, self.before = self.packed, None

    def each(self, work: Callable) -> list:
        parts = self.state.mapPartitions(work).collect()
        if self.before not in (None, self.packed):
            self.before.unpersist()
            self.before = None
        return parts

    def add(self, trees: list[tuple[float, dict]]) -> None:
        # scores follow from those of the round before; now and then from all trees, which keeps the lineage short
        source, new = (self.packed, trees) if len(trees) % REBASE == 0 else (self.state, trees[-1:])
        self.before, self.state = self.state, source.map(lambda b: b.after(new)).persist(StorageLevel.MEMORY_AND_DISK)

    def close(self) -> None:
        for held in {self.packed, self.state}:
            held.unpersist()


@dataclass
class Boosting:
    """Settings of a booster for the ``loss`` squared or logistic."""
    loss: str
    rounds: int
    rate: float
    depth: int
    min_rows: int
    max_bins: int
    feature_fraction: float = 1.0
    row_fraction: float = 1.0
    seed: int = 42

    def fit(self, train: DataFrame):
        """A model of all rounds, from ``features`` and ``label``."""
        return self.model(self.boost(train))

    def pack(self, train: DataFrame, valid: DataFrame | None) -> tuple[RDD, list[np.ndarray], float]:
        """Blocks of rows dealt evenly, the cuts of each feature, and a unit in which residuals add up exactly."""
        spark = train.sparkSession
        ship_package(spark)
        label = F.col("label").cast("double")
        sides = [side.select(vector_to_array("features").alias("x"),
                             (label if self.loss == "squared" else 2 * label - 1).alias("label"))
                 for side in (train, valid) if side is not None]
        n, largest = sides[0].agg(F.count("*"), F.max(F.abs("label"))).first()
        some = sides[0] if n <= RANGE_ROWS else sides[0].where(
            F.pmod(F.xxhash64("x", "label", F.lit(self.seed)), F.lit(n)) < RANGE_ROWS)
        sample = some.select("x").toArrow().column("x").combine_chunks()
        cuts = [range_cuts(v, self.max_bins) for v in sample.flatten().to_numpy().reshape(len(sample), -1).T]
        packed = [side.select("x", "label", F.xxhash64("x", "label").alias("draw")).mapInArrow(
            packer(cuts), "codes binary, label binary, draw binary").withColumn("valid", F.lit(i == 1))
            for i, side in enumerate(sides)]
        blocks = packed[0] if valid is None else packed[0].unionByName(packed[1])
        tasks = max(1, min(spark.sparkContext.defaultParallelism, n // TASK_ROWS))
        bagged, kind, d = self.row_fraction < 1, code_type(cuts), len(cuts)
        sizes = [len(c) + 1 for c in cuts]
        groups = joint_features(sizes, self.depth)

        def block(row) -> Block:
            y = np.frombuffer(row["label"])
            draw = np.frombuffer(row["draw"], np.uint64) if bagged else np.zeros(0, np.uint64)
            codes = np.frombuffer(row["codes"], kind).reshape(d, len(y))
            return Block(codes, joint_codes(codes, sizes, groups), y, draw, row["valid"], np.zeros(len(y)))

        return blocks.repartition(tasks).rdd.map(block), cuts, 2.0 ** (math.frexp(4 * largest * n)[1] - 52)

    def boost(self, train: DataFrame, valid: DataFrame | None = None, patience: int | None = None) -> list[dict]:
        """The trees with the mean loss after each, until ``patience`` rounds brought no gain on ``valid``."""
        packed, cuts, unit = self.pack(train, valid)
        if packed.getNumPartitions() == 1:
            return packed.mapPartitions(lambda blocks: self._rounds(TaskRows(blocks), cuts, unit, patience)).collect()
        rows = DealtRows(packed)
        try:
            return self._rounds(rows, cuts, unit, patience)
        finally:
            rows.close()

    def _rounds(self, rows: TaskRows | DealtRows, cuts: list[np.ndarray], unit: float, patience: int | None) -> list[dict]:
        trees, best = [], 0
        while True:
            tree = empty_tree(self.depth)
            sums, losses = self._look(rows, tree, len(trees), unit, cuts)
            if trees:
                (loss, n), (held_loss, held) = losses
                trees[-1] |= {"train": float(loss / n), "valid": float(held_loss / held) if held else math.nan}
                if not best or trees[-1]["valid"] < trees[best - 1]["valid"]:
                    best = len(trees)
                if len(trees) >= self.rounds or (patience is not None and len(trees) - best >= patience):
                    return trees
            rng = np.random.default_rng([self.seed, len(trees)])
            while self._split(tree, sums, unit, cuts, rng) and tree["levels"] < self.depth:
                sums, _ = self._look(rows, tree, len(trees), unit, cuts, sums)
            trees.append(tree)
            rows.add([(self.rate if i else 1.0, t) for i, t in enumerate(trees)])

    def _look(self, rows: TaskRows | DealtRows, tree: dict, number: int, unit: float, cuts: list[np.ndarray],
              parents: np.ndarray | None = None) -> tuple:
        """Counts and summed residuals by feature, node of the last level and range; losses and rows of both sides.

        ``parents`` are the sums of the level before.
        """
        sizes, first = [len(c) + 1 for c in cuts], 2 ** tree["levels"] - 1
        groups = joint_features(sizes, self.depth)
        split = np.flatnonzero(tree["feature"][(first - 1) // 2:first] >= 0) if first else np.zeros(1, np.int64)
        left, right = (tree["rows"][first + 2 * split + side] if first else split for side in (0, 1))
        summed = 2 * split + (right < left)
        n = len(summed)
        slots = np.full(len(tree["feature"]), -1)
        slots[first + summed] = np.arange(n)

        def run(blocks: Iterator[Block]) -> Iterator[tuple]:
            joint = [np.zeros((2, n * math.prod(sizes[f] for f in g))) for g in groups]
            losses = np.zeros((2, 2))
            for b in blocks:
                if first == 0:
                    losses[int(b.valid)] += self._loss(b), len(b.label)
                if b.valid:
                    continue
                slot, label, score, codes = slots.take(b.nodes(tree)), b.label, b.score, b.joint
                if self.row_fraction < 1:
                    slot[~drawn(b.draw, number, self.row_fraction)] = -1
                if first or self.row_fraction < 1:
                    some = np.flatnonzero(slot >= 0)
                    slot, label, score, codes = slot[some], label[some], score[some], codes[:, some]
                residual = np.rint(self._residual(label, score, number == 0) / unit)
                for sums, code in zip(joint, codes):
                    cell = slot * (sums.shape[1] // n) + code
                    sums[0] += np.bincount(cell, minlength=sums.shape[1])
                    sums[1] += np.bincount(cell, residual, sums.shape[1])
            yield joint, losses

        parts = rows.each(run)
        some = np.zeros((2, len(cuts), n, max(sizes)))
        for i, group in enumerate(groups):
            sums = sum(p[0][i] for p in parts).reshape(2, n, *[sizes[f] for f in group])
            for at, f in enumerate(group):
                some[:, f, :, :sizes[f]] = sums.sum(tuple(2 + other for other in range(len(group)) if other != at))
        losses = sum(p[1] for p in parts)
        if not first:
            return some, losses
        whole = np.zeros((2, len(cuts), first + 1, max(sizes)))
        whole[:, :, summed] = some
        whole[:, :, summed ^ 1] = parents[:, :, split] - some
        return whole, losses

    def _residual(self, label: np.ndarray, score: np.ndarray, first: bool) -> np.ndarray:
        if first:
            return label
        if self.loss == "squared":
            return 2 * (label - score)
        return 4 * label / (1 + np.exp(np.minimum(2 * label * score, 700)))

    def _loss(self, b: Block) -> float:
        if self.loss == "squared":
            return ((b.label - b.score) ** 2).sum()
        return 2 * np.logaddexp(0, -2 * b.label * b.score).sum()

    def _split(self, tree: dict, total: np.ndarray, unit: float, cuts: list[np.ndarray], rng) -> bool:
        """Split the nodes of the last level where that gains; whether any was."""
        first, n, width = 2 ** tree["levels"] - 1, 2 ** tree["levels"], total.shape[3]
        left, whole = total.cumsum(3)[..., :-1], total.sum(3, keepdims=True)
        right = whole - left
        if first == 0:
            tree["rows"][0], tree["value"][0] = whole[0, 0, 0, 0], unit * whole[1, 0, 0, 0] / max(whole[0, 0, 0, 0], 1)
        usable = np.minimum(left[0], right[0]) >= max(self.min_rows, 1)
        if self.feature_fraction < 1:
            order = rng.random((len(cuts), n)).argsort(0).argsort(0)
            usable &= (order < math.ceil(self.feature_fraction * len(cuts)))[:, :, None]
        if not usable.any():
            return False
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]) / whole[0]
            noise = 1e-12 * (whole[1, 0, :, 0] / whole[0, 0, :, 0]) ** 2
        gain = np.where(usable, gain, -np.inf).transpose(1, 0, 2).reshape(n, -1)
        best = gain.argmax(1)
        chosen = np.flatnonzero(gain[np.arange(n), best] > noise)
        for i in chosen:
            node, (f, c) = first + i, divmod(int(best[i]), width - 1)
            tree["feature"][node], tree["cut"][node], tree["threshold"][node] = f, c, cuts[f][c]
            tree["gain"][node] = gain[i, best[i]] * unit ** 2
            for child, side in ((2 * node + 1, left), (2 * node + 2, right)):
                tree["rows"][child], tree["value"][child] = side[0, f, i, c], unit * side[1, f, i, c] / side[0, f, i, c]
        tree["levels"] += len(chosen) > 0
        return len(chosen) > 0

    def model(self, trees: list):
        """The MLlib model of these trees."""
        gateway = SparkContext._active_spark_context._gateway
        jvm = gateway.jvm.org.apache.spark
        kind, name = (jvm.ml.regression, GBTRegressionModel) if self.loss == "squared" \
            else (jvm.ml.classification, GBTClassificationModel)

        def node(tree, i: int):
            stats = gateway.new_array(gateway.jvm.double, 3)
            count, value = int(tree["rows"][i]), float(tree["value"][i])
            stats[0], stats[1], stats[2] = float(count), count * value, count * value * value
            summary = jvm.mllib.tree.impurity.VarianceCalculator(stats, count)
            if tree["feature"][i] < 0:
                return jvm.ml.tree.LeafNode(value, 0.0, summary)
            split = jvm.ml.tree.ContinuousSplit(int(tree["feature"][i]), float(tree["threshold"][i]))
            return jvm.ml.tree.InternalNode(value, 0.0, float(tree["gain"][i]), node(tree, 2 * i + 1),
                                            node(tree, 2 * i + 2), split, summary)

        java_trees = gateway.new_array(jvm.ml.regression.DecisionTreeRegressionModel, len(trees))
        weights = gateway.new_array(gateway.jvm.double, len(trees))
        for i, tree in enumerate(trees):
            java_trees[i] = jvm.ml.regression.DecisionTreeRegressionModel(f"tree_{i}", node(tree, 0), -1)
            weights[i] = self.rate if i else 1.0
        return name(getattr(kind, name.__name__)("boosted_trees", java_trees, weights))


def drawn(numbers: np.ndarray, tree: int, fraction: float) -> np.ndarray:
    """Which rows a tree takes: ``fraction`` of them, others for every tree."""
    mixed = (numbers ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(11)) < np.uint64(fraction * 2 ** 53)


def code_type(cuts: list[np.ndarray]) -> type:
    return np.uint8 if max(map(len, cuts)) < 256 else np.int32


def packer(cuts: list[np.ndarray]) -> Callable:
    """Packs up to ``BLOCK_ROWS`` rows into one: their ranges by feature, labels and draws."""
    def pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        x = np.concatenate([b.column("x").flatten().to_numpy() for b in batches]).reshape(-1, len(cuts))
        codes = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)]).astype(code_type(cuts))
        rest = [np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("label", "draw")]
        return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (codes, *rest)],
                                          ["codes", "label", "draw"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if rows + batch.num_rows > BLOCK_ROWS and rows:
                yield pack(held)
                held, rows = [], 0
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
        if rows:
            yield pack(held)
    return run
