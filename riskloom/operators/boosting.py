"""Gradient-boosted trees on log-loss, many models at a time.

A boosted model needs hundreds of passes over its rows, one per tree level. Here
the rows of all models that are to be fitted lie in one cached dataset, as blocks
of binned inputs. Models of few rows are grown side by side, each in one task. For
the larger ones, one Spark job finds the next level's splits of every model: tasks
add up a histogram per tree node, the histograms of a node meet in a shuffle, and
only the chosen splits reach the driver. Many models cost hardly more jobs than one.

The method is gradient boosting after Friedman (2001) as MLlib words it: labels
-1 and 1, a first tree on the labels, then trees on the pseudo-residuals with the
learning rate as weight, splits by variance, leaves by mean. With margin m the
probability of class 1 is 1 / (1 + exp(-2m)).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most bins of an input; their edges are its quantiles.
BINS = 32
#: Bin numbers that an input can have: the smallest value is an edge as well.
BIN_NUMBERS = BINS + 1
#: Trees after which the rows' margins are stored anew.
STORE_EVERY = 5
#: A model with at most so many rows is grown in one task: a job per tree level would take longer than its rows do.
LOCAL_ROWS = 250_000
#: Fewest and most rows that one task should hold of larger models, and rows worked on at once.
TASK_ROWS = 25_000
MOST_TASK_ROWS = 250_000
BLOCK_ROWS = 100_000
#: Rows per tree node from which inputs are counted in pairs.
PAIRED_ROWS = 3_000
#: Tree nodes whose histograms one task adds up.
TASK_NODES = 8


@dataclass(frozen=True)
class BoostingSetting:
    """How one model is boosted. ``features`` is the share of inputs that each node may split on."""

    trees: int = 100
    depth: int = 5
    rate: float = 0.1
    rows: float = 1.0
    features: float = 1.0
    min_rows: int = 1
    seed: int = 42


@dataclass
class BoostedTrees:
    """Trees as arrays (tree x node); the children of node i are 2i + 1 and 2i + 2, leaves have feature -1.

    ``value`` holds a node's share of the margin, learning rate included, and ``cover`` its training weight.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            total += value[_leaves(x, feature, threshold)]
        return total

    def probability(self, features: Sequence[str]) -> Column:
        """The probability of class 1 of rows that hold ``features``."""

        @F.pandas_udf("double")
        def predict(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(1.0 / (1.0 + np.exp(-2.0 * self.margin(rows.to_numpy(dtype=float)))))

        return predict(F.struct(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]))

    def save(self, spark: SparkSession, path: str) -> None:
        trees, nodes = self.feature.shape
        table = pd.DataFrame(
            {
                "tree": np.repeat(np.arange(trees), nodes), "node": np.tile(np.arange(nodes), trees),
                "feature": self.feature.ravel().astype(int), "threshold": self.threshold.ravel(),
                "value": self.value.ravel(), "cover": self.cover.ravel(),
            }
        )
        schema = "tree long, node long, feature long, threshold double, value double, cover double"
        spark.createDataFrame(table, schema).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        table = spark.read.parquet(path).toPandas().sort_values(["tree", "node"])
        shape = table["tree"].max() + 1, table["node"].max() + 1
        return BoostedTrees(*[table[c].to_numpy().reshape(shape) for c in ("feature", "threshold", "value", "cover")])


def _leaves(x: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The node that each row of ``x`` comes to; rows up to the cut go left."""
    node = np.zeros(len(x), dtype=np.int64)
    for _ in range(int(np.log2(len(feature) + 1)) - 1):
        node = _children(x, node, feature, cut)
    return node


def _children(x: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The next node of each row of ``x``; rows in a leaf stay there."""
    split = feature[node]
    child = 2 * node + 2 - (x[np.arange(len(x)), split] <= cut[node])
    return np.where(split >= 0, child, node)


@dataclass
class _Growing:
    """A model under way. Its trees' cuts are bin numbers; ``edges`` has each input's upper bin edges."""

    setting: BoostingSetting
    edges: list[np.ndarray]
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def new_tree(self) -> None:
        nodes = 2 ** (self.setting.depth + 1) - 1
        self.trees.append((np.full(nodes, -1), np.zeros(nodes, dtype=np.int64), np.zeros(nodes), np.zeros(nodes)))

    def level(self, stored: int) -> _Level:
        return _Level(self.setting, np.array([len(e) + 1 for e in self.edges]), len(self.trees) - 1, self.trees[stored:])

    def split(self, node: int, found: tuple) -> None:
        feature, cut, value, cover = self.trees[-1]
        feature[node], cut[node], left_weight, left, right_weight, right, cover[node], value[node] = found
        if feature[node] >= 0:
            value[2 * node + 1], cover[2 * node + 1] = left, left_weight
            value[2 * node + 2], cover[2 * node + 2] = right, right_weight

    def lighter(self, level: int) -> np.ndarray | None:
        """Marks the child of less weight of each two in a level; None for the root."""
        if level == 0:
            return None
        left, right = self.trees[-1][3][2**level - 1 : 2 ** (level + 1) - 1].reshape(-1, 2).T
        return np.stack([left <= right, left > right], axis=1).ravel()

    def end_tree(self) -> None:
        if len(self.trees) > 1:
            self.trees[-1][2][:] *= self.setting.rate

    def finished(self) -> BoostedTrees:
        feature, cut, value, cover = (np.stack(part) for part in zip(*self.trees, strict=True))
        threshold = np.zeros(cut.shape)
        for place in zip(*np.nonzero(feature >= 0), strict=True):
            threshold[place] = self.edges[feature[place]][cut[place]]
        return BoostedTrees(feature, threshold, value, cover)


@dataclass
class _Block:
    """Binned rows of one model, with their margins by the trees stored so far; ``bins`` has a line per input."""

    model: int
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    key: np.ndarray
    margin: np.ndarray

    def advanced(self, trees: Sequence[tuple]) -> _Block:
        margin = self.margin.copy()
        for feature, cut, value, _ in trees:
            margin += value[_leaves(self.bins.T, feature, cut)]
        return _Block(self.model, self.bins, self.label, self.weight, self.key, margin)


def _drawn(key: np.ndarray, seed: int, tree: int, share: float) -> np.ndarray:
    """A random choice of rows that depends on their keys alone, so a repeated task draws the same."""
    x = key ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(11)).astype(float) / 2.0**53 < share


def _edges(frame: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Upper edges of each input's bins but the last."""
    shares = [i / BINS for i in range(BINS)] + [1.0]
    found = frame.agg(*[F.percentile_approx(F.col(f).cast("double"), shares, 1000).alias(f"x{i}") for i, f in enumerate(features)])
    return [np.unique(cuts or [0.0])[:-1] for cuts in found.first()]


def _binned(frame: DataFrame, model: int, features: Sequence[str], label: str, weight: str | None, edges: list[np.ndarray]) -> DataFrame:
    """One row per block of ``frame``'s rows: the model's number and the block's arrays as bytes."""
    names = [f"x{i}" for i in range(len(features))]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bins = np.stack([np.searchsorted(e, rows[n].to_numpy(dtype=float)) for n, e in zip(names, edges, strict=True)], axis=1)
            arrays = bins.astype(np.uint8), rows["label"].to_numpy(float), rows["weight"].to_numpy(float), rows["key"].to_numpy("int64")
            yield pd.DataFrame([(model, *[a.tobytes() for a in arrays])], columns=["model", "bins", "label", "weight", "key"])

    inputs = [F.col(f).cast("double").alias(n) for f, n in zip(features, names, strict=True)]
    rows = frame.select(
        (F.col(label).cast("double") * 2 - 1).alias("label"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"),
        F.xxhash64(*frame.columns).alias("key"),
        *inputs,
    )
    return rows.mapInPandas(blocks, "model int, bins binary, label binary, weight binary, key binary")


def _unpacked(rows: Iterator, inputs: Sequence[int]) -> Iterator[_Block]:
    """Blocks of a task; small ones of the same model are joined."""
    held: dict[int, list] = {}

    def joined(model: int) -> _Block:
        bins, label, weight, key = (np.concatenate(part) for part in zip(*held.pop(model), strict=True))
        return _Block(model, np.ascontiguousarray(bins.T), label, weight, key, np.zeros(len(label)))

    for row in rows:
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, inputs[row.model])
        arrays = bins, np.frombuffer(row.label), np.frombuffer(row.weight), np.frombuffer(row.key, np.uint64)
        held.setdefault(row.model, []).append(arrays)
        if sum(len(part[1]) for part in held[row.model]) >= BLOCK_ROWS:
            yield joined(row.model)
    for model in list(held):
        yield joined(model)


@dataclass
class _Level:
    """What tasks need to split one tree level: the trees that the stored margins lack, the growing one last."""

    setting: BoostingSetting
    sizes: np.ndarray
    number: int
    trees: list[tuple]


@dataclass
class _Sample:
    """The rows of a block that one tree grows on, with their weights and weighted targets."""

    model: int
    bins: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    node: np.ndarray | None = None
    level: int = 0

    def nodes(self, level: int, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Each row's node after ``level`` splits of the growing tree; rows go on from where they were."""
        if self.node is None:
            self.node = np.zeros(len(self.weight), dtype=np.int64)
        while self.level < level:
            self.node = _children(self.bins.T, self.node, feature, cut)
            self.level += 1
        return self.node

    @cached_property
    def pairs(self) -> np.ndarray:
        """The joint bins of each two inputs that follow each other."""
        return self.bins[:-1:2].astype(np.uint16) * BIN_NUMBERS + self.bins[1::2]


def _sampled(block: _Block, at: _Level) -> _Sample:
    y, setting = block.label, at.setting
    target = 4.0 * y / (1.0 + np.exp(2.0 * y * block.advanced(at.trees[:-1]).margin)) if at.number else y
    sample = _Sample(block.model, block.bins, block.weight, block.weight * target)
    if setting.rows < 1.0:
        rows = np.flatnonzero(_drawn(block.key, setting.seed, at.number, setting.rows))
        sample = _Sample(block.model, np.take(sample.bins, rows, axis=1), sample.weight[rows], sample.target[rows])
    return sample


def _histograms(
    sample: _Sample, at: _Level, level: int, counted: np.ndarray | None = None
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Per node of the level, or those marked in ``counted``, and bin of each input: rows, weight and weighted target."""
    weight, target = sample.weight, sample.target
    node = sample.nodes(level, *at.trees[-1][:2]) - (2**level - 1)
    here = node >= 0
    if counted is not None:
        here &= counted[node]
    rows = None if here.all() else np.flatnonzero(here)
    if rows is not None:
        weight, target, node = weight[rows], target[rows], node[rows]
    ends, nodes = np.cumsum(at.sizes), 2**level
    sums = np.empty((3, nodes, ends[-1]))

    def add_up(lines: np.ndarray, cells: int) -> Iterator[np.ndarray]:
        first = node * cells
        for line in lines:
            place = first + (line if rows is None else line[rows])
            yield np.stack([np.bincount(place, amounts, nodes * cells) for amounts in (None, weight, target)])

    # Many rows are counted by the joint bins of two inputs at once, which hold the bins of either.
    paired = len(at.sizes) // 2 * 2 if len(node) >= PAIRED_ROWS * nodes else 0
    for i, found in enumerate(add_up(sample.pairs, BIN_NUMBERS**2) if paired else ()):
        joint = found.reshape(3, nodes, BIN_NUMBERS, BIN_NUMBERS)
        for f, total in ((2 * i, joint.sum(axis=3)), (2 * i + 1, joint.sum(axis=2))):
            sums[:, :, ends[f] - at.sizes[f] : ends[f]] = total[:, :, : at.sizes[f]]
    for f, found in enumerate(add_up(sample.bins[paired:], BIN_NUMBERS), paired):
        sums[:, :, ends[f] - at.sizes[f] : ends[f]] = found.reshape(3, nodes, BIN_NUMBERS)[:, :, : at.sizes[f]]
    for i in np.unique(node):
        yield (sample.model, int(i) + 2**level - 1), sums[:, i]


def _best_split(sums: np.ndarray, at: _Level, node: int) -> tuple:
    """(feature, cut, left weight, left mean, right weight, right mean, weight, mean); feature -1 if no split helps."""
    setting, inputs = at.setting, len(at.sizes)
    starts, owner = np.cumsum(at.sizes) - at.sizes, np.repeat(np.arange(inputs), at.sizes)
    before = np.concatenate([np.zeros((3, 1)), np.cumsum(sums, axis=1)], axis=1)
    left = before[:, 1:] - before[:, starts][:, owner]
    total = left[:, at.sizes[0] - 1]
    right = total[:, None] - left
    mean = total[2] / total[1] if total[1] > 0 else 0.0
    fits = np.minimum(left[0], right[0]) >= max(1, setting.min_rows)
    if setting.features < 1.0:
        draw = np.random.default_rng([setting.seed, at.number, node])
        chosen = draw.choice(inputs, max(1, int(np.ceil(setting.features * inputs))), replace=False)
        fits &= np.isin(np.arange(inputs), chosen)[owner]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.where(fits, left[2] ** 2 / left[1] + right[2] ** 2 / right[1] - total[2] * mean, -np.inf)
    c = int(np.argmax(gains))
    if not gains[c] > 1e-12 * max(1.0, total[1]):
        return -1, 0, 0.0, 0.0, 0.0, 0.0, total[1], mean
    f = int(owner[c])
    return f, c - int(starts[f]), left[1, c], left[2, c] / left[1, c], right[1, c], right[2, c] / right[1, c], total[1], mean


def _grown_here(blocks: Iterator[_Block], models: dict[int, _Growing]) -> Iterator[tuple[int, list[tuple]]]:
    """All trees of the models whose rows this task holds."""
    held: dict[int, list[_Block]] = {}
    for block in blocks:
        held.setdefault(block.model, []).append(block)
    for i, own in held.items():
        model = models[i]
        for number in range(model.setting.trees):
            model.new_tree()
            at = model.level(number)
            samples = [_sampled(block, at) for block in own]
            above: dict[int, np.ndarray] = {}
            for level in range(model.setting.depth):
                sums: dict[int, np.ndarray] = {}
                for sample in samples:
                    for (_, node), found in _histograms(sample, at, level, model.lighter(level)):
                        sums[node] = sums[node] + found if node in sums else found
                # What a node's lighter child lacks of its histogram is the other child's.
                sums |= {node + 1 if node % 2 else node - 1: above[(node - 1) // 2] - found for node, found in sums.items() if node}
                for node, found in sums.items():
                    model.split(node, _best_split(found, at, node))
                above = sums
            model.end_tree()
            own = [block.advanced(model.trees[-1:]) for block in own]
        yield i, model.trees


def fit_boosted(
    frames: Sequence[DataFrame], features: Sequence[Sequence[str]], settings: Sequence[BoostingSetting],
    label: str, weight: str | None = None,
) -> list[BoostedTrees]:
    """One boosted model per frame of training rows, with its own inputs and setting; labels are 0 and 1."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        edges = list(pool.map(_edges, frames, features))
    models = {i: _Growing(setting, e) for i, (setting, e) in enumerate(zip(settings, edges, strict=True))}
    packed = reduce(DataFrame.union, [_binned(f, i, features[i], label, weight, edges[i]) for i, f in enumerate(frames)])
    packed = packed.persist(StorageLevel.MEMORY_AND_DISK)
    rows = {r["model"]: int(r["n"]) for r in packed.groupBy("model").agg(F.sum(F.length("label") / 8).alias("n")).collect()}
    inputs = [len(names) for names in features]
    small = {i: place for place, i in enumerate(i for i, n in rows.items() if n <= LOCAL_ROWS)}
    if small:
        fresh = {i: models[i] for i in small}
        dealt = packed.where(F.col("model").isin(list(small))).rdd.map(lambda r: (small[r.model], r))
        own = dealt.partitionBy(len(small), lambda place: place).values()
        for i, trees in own.mapPartitions(lambda part: _grown_here(_unpacked(part, inputs), fresh)).collect():
            models[i].trees = trees
    large = {i: models[i] for i in rows if i not in small}
    if large:
        total, cores = sum(rows[i] for i in large), packed.sparkSession.sparkContext.defaultParallelism
        tasks = max(total // MOST_TASK_ROWS + 1, min(total // TASK_ROWS + 1, cores))
        # A model's blocks come to few tasks, so that few of them hold histograms of the same node.
        dealt = packed.where(F.col("model").isin(list(large))).repartitionByRange(tasks, "model", F.xxhash64("key")).rdd
        _grow_together(dealt.mapPartitions(lambda part: _unpacked(part, inputs)), large, tasks)
    packed.unpersist()
    return [m.finished() for m in models.values()]


def _grow_together(blocks: RDD, models: dict[int, _Growing], tasks: int) -> None:
    """All trees of models whose rows are spread over tasks, a level of every model per job."""
    blocks, older, stored = blocks.persist(StorageLevel.MEMORY_AND_DISK), [], 0
    for number in range(max(m.setting.trees for m in models.values())):
        active = {i: m for i, m in models.items() if number < m.setting.trees}
        if number - stored == STORE_EVERY:
            older.append(blocks)
            blocks = _with_margins(blocks, {i: m.trees[stored:] for i, m in active.items()})
            stored = number
        for model in active.values():
            model.new_tree()
        for level in range(max(m.setting.depth for m in active.values())):
            _grow_level(blocks, {i: m for i, m in active.items() if level < m.setting.depth}, level, stored, tasks)
        for model in active.values():
            model.end_tree()
        if len(older) > 1:  # the first blocks stay: a lost part of the later ones is computed from them
            older.pop().unpersist()
    for kept in (*older, blocks):
        kept.unpersist()


def _with_margins(blocks: RDD, trees: dict[int, list[tuple]]) -> RDD:
    """The blocks of models that go on, their margins moved on by ``trees``."""
    return blocks.filter(lambda b: b.model in trees).map(lambda b: b.advanced(trees[b.model])).persist(StorageLevel.MEMORY_AND_DISK)


def _grow_level(blocks: RDD, models: dict[int, _Growing], level: int, stored: int, tasks: int) -> None:
    """Split the nodes of one level of each model's last tree."""
    plan = {i: m.level(stored) for i, m in models.items()}

    def counted(part: Iterator[_Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for block in part:
            if block.model in plan:
                yield from _histograms(_sampled(block, plan[block.model]), plan[block.model], level)

    summed = blocks.mapPartitions(counted).reduceByKey(np.add, min(tasks, len(models) * 2**level // TASK_NODES + 1))
    for (i, node), split in summed.map(lambda x: (x[0], _best_split(x[1], plan[x[0][0]], x[0][1]))).collect():
        models[i].split(node, split)
