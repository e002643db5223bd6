"""Exact k nearest neighbours over few columns, by boxes of about equally many rows.

Space is cut at medians of a sample into boxes that hold about ``BOX_ROWS`` rows each,
dense regions into small boxes. A query looks among the rows of its own box first. Its
k-th distance there bounds the answer, so after that it only asks the boxes that reach
into the ball of this radius. Each task compares queries with the rows of one box and
returns k rows a query, so no pairs are stored, and the work grows with the table.

Rows at the same place are searched once: only the k + 1 smallest ids of a place can be
anyone's neighbours, and all its rows share one answer, each without itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_folder

#: Rows that a box should hold, and sampled rows that decide where it ends.
BOX_ROWS = 1024
BOX_SAMPLE = 16
#: Most boxes; the driver and every task hold their bounds.
MAX_BOXES = 1 << 14
#: Distances computed at once.
PAIRS = 1 << 20


@dataclass
class Boxes:
    """A tree of cuts: rows up to ``cut`` in column ``column`` go to child ``left``, others to the next one."""

    column: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @staticmethod
    def of(sample: np.ndarray, count: int) -> Boxes:
        """Up to ``count`` boxes with about equal shares of the sample."""
        nodes: list[list[float]] = [[-1, 0.0, 0]]
        open_nodes = [(0, sample, count)]
        while open_nodes:
            node, rows, share = open_nodes.pop()
            if share < 2 or len(rows) < 2 or not np.ptp(rows, axis=0).any():
                continue
            spread = np.subtract(*np.percentile(rows, [90, 10], axis=0))
            column = int(np.argmax(spread if spread.any() else np.ptp(rows, axis=0)))
            values = rows[:, column]
            cut = np.partition(values, len(values) // 2)[len(values) // 2]
            if cut == values.max():
                cut = values[values < cut].max()
            nodes[node] = [column, cut, len(nodes)]
            low = values <= cut
            open_nodes += [(len(nodes), rows[low], share // 2), (len(nodes) + 1, rows[~low], share - share // 2)]
            nodes += [[-1, 0.0, 0], [-1, 0.0, 0]]
        column, cut, left = np.array(nodes).T
        return Boxes(column.astype(int), cut, left.astype(int))

    def home(self, x: np.ndarray) -> np.ndarray:
        """The box of each row."""
        node, every = np.zeros(len(x), dtype=int), np.arange(len(x))
        while (inner := self.column[node] >= 0).any():
            right = x[every, self.column[node]] > self.cut[node]
            node = np.where(inner, self.left[node] + right, node)
        return node

    def reached(self, x: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Boxes with the rows whose balls may reach into them."""
        open_nodes = [(0, np.arange(len(x)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not len(rows):
                continue
            if self.column[node] < 0:
                yield node, rows
                continue
            ahead = x[rows, self.column[node]] - self.cut[node]
            open_nodes.append((self.left[node], rows[ahead <= radius[rows]]))
            open_nodes.append((self.left[node] + 1, rows[ahead >= -radius[rows]]))


def _nearest(ask: np.ndarray, have: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, distance) of the k rows of ``have`` nearest to each query; equal ones in row order."""
    queries, rows, distances = [], [], []
    step = max(1, PAIRS // len(have))
    for at in range(0, len(ask), step):
        some = ask[at : at + step]
        far = np.sqrt(sum((some[:, i, None] - have[:, i]) ** 2 for i in range(have.shape[1])))
        kth = np.partition(far, min(k, len(have)) - 1, axis=1)[:, min(k, len(have)) - 1]
        query, row = np.nonzero(far <= kth[:, None])
        distance = far[query, row]
        order = np.lexsort((row, distance, query))
        query, row, distance = query[order], row[order], distance[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < k
        queries.append(query[kept] + at)
        rows.append(row[kept])
        distances.append(distance[kept])
    return np.concatenate(queries), np.concatenate(rows), np.concatenate(distances)


def _search(asked: DataFrame, points: DataFrame, xs: Sequence[str], k: int) -> DataFrame:
    """(spot, neighbor_id, distance): the k nearest of ``points(box, id, xs)`` to each of ``asked(box, spot, xs)``."""

    def nearest(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        if ask.empty or have.empty:
            return pd.DataFrame({"spot": [], "neighbor_id": [], "distance": []})
        have = have.sort_values("id")
        query, row, distance = _nearest(ask[list(xs)].to_numpy(), have[list(xs)].to_numpy(), k)
        return pd.DataFrame({"spot": ask["spot"].to_numpy()[query], "neighbor_id": have["id"].to_numpy()[row], "distance": distance})

    return asked.groupBy("box").cogroup(points.groupBy("box")).applyInPandas(nearest, "spot long, neighbor_id long, distance double")


def _first(found: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy("distance", "neighbor_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def nearest_by_boxes(queries: DataFrame, reference: DataFrame, id_col: str, features: Sequence[str], k: int) -> DataFrame:
    """(id, neighbor_id, distance, rank) for the k nearest reference rows of each query row.

    A row is never its own neighbour (same id). Equal distances rank by the smaller id.
    Rows with a missing value neither have neighbours nor are any.
    """
    shared_folder(queries.sparkSession)
    xs = [f"x{i}" for i in range(len(features))]

    def placed(rows: DataFrame) -> DataFrame:
        values = [(F.col(f).cast("double") + F.lit(0.0)).alias(x) for f, x in zip(features, xs, strict=True)]
        return rows.select(F.col(id_col).cast("long").alias("id"), *values).dropna()

    by_place = Window.partitionBy(*xs).orderBy("id")
    points = placed(reference).withColumn("n", F.row_number().over(by_place)).where(F.col("n") <= k + 1).drop("n").checkpoint()
    spots = placed(queries).select(*xs).distinct().withColumn("spot", F.monotonically_increasing_id()).checkpoint()

    count = points.count()
    boxes = min(MAX_BOXES, count // BOX_ROWS + 1)
    share = min(1.0, boxes * BOX_SAMPLE / max(count, 1))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    cuts = Boxes.of(points.where(drawn).select(*xs).toPandas().to_numpy(), boxes)

    @F.pandas_udf("int")
    def home(x: pd.DataFrame) -> pd.Series:
        return pd.Series(cuts.home(x.to_numpy()))

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ask in batches:
            x = ask[xs].to_numpy()
            own = cuts.home(x)
            for box, rows in cuts.reached(x, ask["bound"].to_numpy() * (1 + 1e-9)):
                rows = rows[own[rows] != box]
                if len(rows):
                    yield ask.iloc[rows][["spot", *xs]].assign(box=box)

    points = points.withColumn("box", home(F.struct(*xs)))
    first = _search(spots.withColumn("box", home(F.struct(*xs))), points, xs, k + 1).checkpoint()
    known = first.groupBy("spot").agg(F.when(F.count("*") > k, F.max("distance")).alias("bound"))
    open_spots = spots.join(known, "spot", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    schema = f"spot long, {', '.join(f'{x} double' for x in xs)}, box int"
    more = _search(open_spots.mapInPandas(others, schema), points, xs, k + 1)
    answers = _first(first.unionByName(more), "spot", k + 1).drop("rank").join(spots, "spot").drop("spot")
    found = placed(queries).join(answers, xs).where(F.col("id") != F.col("neighbor_id"))
    return _first(found, "id", k).select(F.col("id").alias(id_col), "neighbor_id", "distance", "rank")
