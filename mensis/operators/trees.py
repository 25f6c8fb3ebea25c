"""Boosted trees and forests over the pooled rows of all areas, several models at once.

Features become the numbers of at most 32 bins, so a row takes a few dozen bytes.
For each level of a tree, every partition adds up rows and targets per node
and bin, and the best cuts follow from these sums. All models of a backtest
share the same Spark jobs, because a boosted model alone needs hundreds of
short ones. Rows stay where they are, and only sums travel.

A boosted model whose rows fit into one portion needs no sums from elsewhere.
It grows in the task that holds this portion, beside those of other models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Rows of each model from which the borders of bins are taken.
BORDER_ROWS = 10_000
PORTION_ROWS = 1_000_000
# Rows up to which one task grows a boosted model sooner than all tasks together, with a job for each level.
ROWS_ALONE = PORTION_ROWS
# Boosted rounds after which scores are computed anew from all trees, so a lost partition replays no more.
REPLAYED_ROUNDS = 50


def bin_borders(values: np.ndarray) -> np.ndarray:
    """Borders halfway between neighbouring values: all of them, or those that cut the rows into about equal bins."""
    distinct, counts = np.unique(values, return_counts=True)
    middle = (distinct[1:] + distinct[:-1]) / 2
    if len(middle) < BINS:
        return middle
    stride = len(values) / BINS
    borders, target, below = [], stride, np.cumsum(counts).tolist()
    for i, (before, after) in enumerate(zip(below, below[1:])):
        if abs(before - target) < abs(after - target):
            borders.append(middle[i])
            target += stride
    return np.array(borders[:BINS - 1])


@dataclass
class Trees:
    """Complete binary trees of one model, nodes level by level; without a useful cut all rows go left."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, trees: int, depth: int) -> Trees:
        inner = (trees, 2**depth - 1)
        return cls(np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner), np.zeros((trees, 2**depth)))

    def node(self, columns: np.ndarray, tree: int, level: int) -> np.ndarray:
        """The place within ``level`` that each row reaches; ``columns`` has one row per feature."""
        place = np.zeros(columns.shape[1], np.min_scalar_type(2**level))
        for above in range(level):
            place = self.below(columns, tree, above, place)
        return place

    def below(self, columns: np.ndarray, tree: int, level: int, place: np.ndarray) -> np.ndarray:
        """The places one level further down, from those within ``level``."""
        right = np.zeros(len(place), bool)
        for node in range(2**level):
            feature, cut = self.feature[tree, 2**level - 1 + node], self.cut[tree, 2**level - 1 + node]
            if np.isfinite(cut):
                right |= (place == node) & (columns[feature] > columns.dtype.type(cut))
        return 2 * place + right

    def score(self, columns: np.ndarray) -> np.ndarray:
        """The sum of all trees' values for each row."""
        depth, total = self.value.shape[1].bit_length() - 1, np.zeros(columns.shape[1])
        for tree in range(len(self.value)):
            total += self.value[tree][self.node(columns, tree, depth)]
        return total

    def grow(self, tree: int, level: int, sums: np.ndarray, min_rows: int) -> None:
        """Cut the nodes of a level where it helps most, by rows and summed targets per feature, node and bin."""
        left = sums.transpose(0, 2, 1, 3).cumsum(axis=3)
        whole = left[..., -1:]
        right = whole - left
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = [total**2 / rows for rows, total in (left, right, whole)]
            gain = parts[0] + parts[1] - parts[2]
        allowed = (left[0] >= max(min_rows, 1)) & (right[0] >= max(min_rows, 1)) & (gain > 1e-12 * (1 + parts[2]))
        gain = np.where(allowed, gain, 0.0).reshape(len(gain), -1)
        best, nodes = gain.argmax(axis=1), np.arange(len(gain))
        feature, cut = np.divmod(best, BINS)
        useful = gain[nodes, best] > 0
        at = slice(2**level - 1, 2 ** (level + 1) - 1)
        self.feature[tree, at], self.gain[tree, at] = feature, gain[nodes, best]
        self.cut[tree, at] = np.where(useful, cut, np.inf)
        if 2 ** (level + 1) == self.value.shape[1]:
            ends = np.where(useful, left[:, nodes, feature, cut], whole[:, :, 0, 0]), right[:, nodes, feature, cut] * useful
            rows, total = np.stack(ends, axis=2).reshape(2, -1)
            self.value[tree] = total / np.maximum(rows, 1)


def node_sums(bins: np.ndarray, node: np.ndarray, nodes: int, target: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
    """Rows and summed targets per feature, node and bin, counted for two features at a time."""
    # The smallest type that holds all places: with it, adding up takes a third of the time.
    small = np.min_scalar_type(nodes * BINS**2 - 1)
    sums, start = np.empty((2, len(bins), nodes, BINS)), node.astype(small) * small.type(BINS**2)
    for i in range(0, len(bins), 2):
        j = min(i + 1, len(bins) - 1)
        place = (start + (bins[i].astype(small) * small.type(BINS) + bins[j])).astype(np.intp)
        for kind, values in enumerate((weight, target)):
            both = np.bincount(place, values, nodes * BINS**2).reshape(nodes, BINS, BINS)
            sums[kind, i], sums[kind, j] = both.sum(axis=2), both.sum(axis=1)
    return sums


@dataclass(frozen=True)
class TreeLearner:
    """Settings of boosted trees, or of a forest where ``step`` is None.

    The first boosted tree has full weight and fits the label; later ones fit
    the loss's negative gradient and have weight ``step``. With ``surge``
    labels are 0 or 1, and the loss is that of their log-odds.
    """

    trees: int
    depth: int
    step: float | None = None
    min_rows: int = 1
    seed: int = 42
    surge: bool = False
    label: str = "y"
    # Column that tells the rows of different models apart.
    model: str | None = None

    def fit(self, train: DataFrame) -> TreeModels:
        """One model for each value of ``model``, all grown by the same jobs."""
        key = F.col(self.model).cast("int") if self.model else F.lit(0)
        rows = train.select(key.alias("model"), vector_to_array("features").alias("x"), F.col(self.label).cast("double").alias("y"))
        counts = {r["model"]: r["count"] for r in rows.groupBy("model").count().orderBy("model").collect()}
        if not counts:
            return TreeModels(self, {})
        borders = self._borders(rows, counts)
        alone = [m for m, n in counts.items() if self.step is not None and n <= ROWS_ALONE]
        shared = [m for m in counts if m not in alone]
        grown = self._grown_alone(_portions(rows, borders, alone), alone) if alone else {}
        if shared:
            cores = train.sparkSession.sparkContext.defaultParallelism
            portions = _dealt(_portions(rows, borders, shared), shared, cores).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                grown |= (self._forest if self.step is None else self._boosted)(portions, shared)
            finally:
                portions.unpersist()
        for model, trees in grown.items():
            width = max(map(len, borders[model]))
            values = np.array([np.append(b, np.full(width + 1 - len(b), np.inf)) for b in borders[model]])
            used = np.isfinite(trees.cut)
            trees.cut[used] = values[trees.feature[used], trees.cut[used].astype(int)]
        return TreeModels(self, grown)

    def _borders(self, rows: DataFrame, counts: dict[int, int]) -> dict[int, list[np.ndarray]]:
        share = F.create_map(*(F.lit(v) for m, n in counts.items() for v in (m, BORDER_ROWS / n)))
        some = rows.where(F.rand(self.seed) < share[F.col("model")]).select("model", "x").toArrow()
        model, x = some["model"].to_numpy(), _matrix(some["x"].combine_chunks())
        return {m: [bin_borders(column) for column in x[model == m].T] for m in counts}

    def _target(self, y: np.ndarray, score: np.ndarray, first: bool) -> np.ndarray:
        if self.surge:
            sign = 2 * y - 1
            return sign if first else 4 * sign / (1 + np.exp(2 * sign * score))
        return y if first else 2 * (y - score)

    def _grown_alone(self, portions: RDD, models: list[int]) -> dict[int, Trees]:
        """Boosted trees of models with few rows, each model in a task of its own."""
        rank = {m: i for i, m in enumerate(models)}

        def grow(own: Iterator[tuple]) -> Iterator[tuple[int, Trees]]:
            own = [portion for _, portion in own]
            return iter([(own[0][0], self._boosted_alone(*_merged(own)[1:]))] if own else [])

        return dict(portions.keyBy(lambda p: rank[p[0]]).partitionBy(len(models), int).mapPartitions(grow).collect())

    def _boosted_alone(self, bins: np.ndarray, y: np.ndarray, score: np.ndarray) -> Trees:
        done = []
        for number in range(self.trees):
            tree, node = Trees.empty(1, self.depth), np.zeros(len(y), np.min_scalar_type(2**self.depth))
            target = self._target(y, score, number == 0)
            for level in range(self.depth):
                tree.grow(0, level, node_sums(bins, node, 2**level, target, None), self.min_rows)
                node = tree.below(bins, 0, level, node)
            tree.value *= self.step if number else 1.0
            score = score + tree.value[0][node]
            done.append(tree)
        return joined(done)

    def _boosted(self, portions: RDD, models: list[int]) -> dict[int, Trees]:
        done: dict[int, list[Trees]] = {m: [] for m in models}
        before, state = portions, portions
        for number in range(self.trees):
            round_trees = {m: Trees.empty(1, self.depth) for m in models}
            for level in range(self.depth):
                sums: dict[int, np.ndarray] = {}
                for m, part in state.mapPartitions(self._level_sums(round_trees, level, number == 0)).collect():
                    sums[m] = sums[m] + part if m in sums else part
                for m, total in sums.items():
                    round_trees[m].grow(0, level, total, self.min_rows)
                if level == 0 and before is not portions:
                    before.unpersist()
            for m, trees in round_trees.items():
                trees.value *= self.step if number else 1.0
                done[m].append(trees)
            replay = (number + 1) % REPLAYED_ROUNDS == 0
            added = {m: joined(trees) for m, trees in done.items()} if replay else round_trees
            before, state = state, (portions if replay else state).map(_advance(added)).persist(StorageLevel.MEMORY_AND_DISK)
        if before is not portions:
            before.unpersist()
        return {m: joined(trees) for m, trees in done.items()}

    def _level_sums(self, grown: dict[int, Trees], level: int, first: bool):
        def add_up(portions: Iterator[tuple]) -> Iterator[tuple]:
            sums: dict[int, np.ndarray] = {}
            for m, bins, y, score in portions:
                node = grown[m].node(bins, 0, level)
                part = node_sums(bins, node, 2**level, self._target(y, score, first), None)
                sums[m] = sums[m] + part if m in sums else part
            return iter(sums.items())

        return add_up

    def _forest(self, portions: RDD, models: list[int]) -> dict[int, Trees]:
        grown = {m: Trees.empty(self.trees, self.depth) for m in models}
        # How often a row is drawn for a tree: Poisson numbers with mean 1, looked up by 16 random bits.
        chances = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)]))
        draws = np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

        def add_up(level: int, trees: dict[int, Trees]):
            def run(index: int, part: Iterator[tuple]) -> Iterator[tuple]:
                part = list(part)
                for tree in range(self.trees):
                    sums: dict[int, np.ndarray] = {}
                    for i, (m, bins, y, _) in enumerate(part):
                        random = np.random.default_rng([self.seed, index, i, tree])
                        weight = draws[random.integers(0, 1 << 16, len(y), np.uint16)].astype(float)
                        found = node_sums(bins, trees[m].node(bins, tree, level), 2**level, weight * y, weight)
                        sums[m] = sums[m] + found if m in sums else found
                    for m, found in sums.items():
                        yield (m, tree), found

            return run

        def cut(level: int):
            def run(sums: np.ndarray) -> Trees:
                tree = Trees.empty(1, self.depth)
                tree.grow(0, level, sums, self.min_rows)
                return tree

            return run

        for level in range(self.depth):
            sums = portions.mapPartitionsWithIndex(add_up(level, grown)).reduceByKey(np.add, portions.getNumPartitions())
            at = slice(2**level - 1, 2 ** (level + 1) - 1)
            for (m, tree), new in sums.mapValues(cut(level)).collect():
                for name in ("feature", "cut", "gain"):
                    getattr(grown[m], name)[tree, at] = getattr(new, name)[0, at]
                grown[m].value[tree] = new.value[0] / self.trees
        return grown


@dataclass(frozen=True)
class TreeModels:
    """Fitted trees for each value of the learner's ``model`` column."""

    learner: TreeLearner
    trees: dict[int, Trees]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``: a value, or the chance of label 1."""
        trees, surge = self.trees, self.learner.surge

        def predict(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for model, x in batches:
                score, columns = np.full(len(x), np.nan), np.stack(x.to_numpy()).T if len(x) else np.zeros((0, 0))
                for m in model.unique():
                    at = np.flatnonzero(model == m)
                    if m in trees:
                        score[at] = trees[m].score(columns[:, at])
                yield pd.Series(1 / (1 + np.exp(-2 * score)) if surge else score)

        key = F.col(self.learner.model).cast("int") if self.learner.model else F.lit(0)
        udf = F.pandas_udf(predict, "double")
        return rows.withColumn("prediction", udf(key, vector_to_array("features")))

    def importances(self, features: int) -> np.ndarray:
        """Share of each feature in what all cuts gained; every tree of a forest counts the same."""
        total = np.zeros(features)
        for trees in self.trees.values():
            for feature, gain in zip(trees.feature, trees.gain):
                whole = gain.sum() if self.learner.step is None else 1.0
                total += np.bincount(feature, gain, features) / (whole or 1.0)
        return total / (total.sum() or 1.0)


def joined(trees: list[Trees]) -> Trees:
    return Trees(*(np.concatenate([getattr(t, name) for t in trees]) for name in ("feature", "cut", "gain", "value")))


def _matrix(x: pa.Array) -> np.ndarray:
    flat = x.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(x), -1)


def _binned(borders: dict[int, list[np.ndarray]]):
    """Bin numbers and labels of each model's rows, many rows in one."""

    def rows_of(parts: dict[int, list]) -> pa.RecordBatch:
        models = list(parts)
        bins = [np.concatenate([b for b, _ in parts[m]], axis=1) for m in models]
        labels = [np.concatenate([y for _, y in parts[m]]) for m in models]
        columns = [pa.array(models, pa.int32()), pa.array([len(y) for y in labels], pa.int32()),
                   pa.array([b.tobytes() for b in bins], pa.binary()), pa.array([y.tobytes() for y in labels], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["model", "n", "bins", "y"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = {}, 0
        for batch in batches:
            model, x, y = batch.column("model").to_numpy(), _matrix(batch.column("x")), batch.column("y").to_numpy()
            for m in np.unique(model).tolist():
                own = model == m
                bins = np.array([np.searchsorted(b, column) for b, column in zip(borders[m], x[own].T)], np.uint8)
                parts.setdefault(m, []).append((bins, y[own]))
            held += len(y)
            if held >= PORTION_ROWS:
                yield rows_of(parts)
                parts, held = {}, 0
        if parts:
            yield rows_of(parts)

    return run


def _portions(rows: DataFrame, borders: dict[int, list[np.ndarray]], models: list[int]) -> RDD:
    """The rows of some models as bin numbers, many rows in one."""
    chosen = rows.where(F.col("model").isin(models))
    return chosen.mapInArrow(_binned(borders), "model int, n int, bins binary, y binary").rdd.map(_portion)


def _portion(row) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Model, bins with one row per feature, labels and scores so far."""
    y = np.frombuffer(row["y"])
    return row["model"], np.frombuffer(row["bins"], np.uint8).reshape(-1, row["n"]), y, np.zeros(len(y))


def _dealt(portions: RDD, models: list[int], cores: int) -> RDD:
    """Few large portions instead of many small ones, with rows of few models in each partition."""
    parts = portions.getNumPartitions()
    tasks, rank = min(cores, parts), {m: i for i, m in enumerate(models)}

    def place(index: int, own: Iterator[tuple]) -> Iterator[tuple]:
        return ((int((rank[p[0]] + index / parts) * tasks / len(rank)), p) for p in own)

    def merge(own: Iterator[tuple]) -> Iterator[tuple]:
        held: dict[int, list[tuple]] = {}
        for _, portion in own:
            same = held.setdefault(portion[0], [])
            same.append(portion)
            if sum(len(p[2]) for p in same) >= PORTION_ROWS:
                yield _merged(held.pop(portion[0]))
        yield from map(_merged, held.values())

    return portions.mapPartitionsWithIndex(place).partitionBy(tasks, int).mapPartitions(merge)


def _merged(portions: list[tuple]) -> tuple:
    _, bins, y, score = zip(*portions)
    return portions[0][0], np.concatenate(bins, axis=1), np.concatenate(y), np.concatenate(score)


def _advance(added: dict[int, Trees]):
    def run(portion: tuple) -> tuple:
        model, bins, y, score = portion
        return model, bins, y, score + added[model].score(bins)

    return run
