"""Exact k nearest neighbours over many columns, by distances to pivots.

Each reference row belongs to the nearest of some pivot rows. A query looks among the
rows of its own pivot first. Their k-th distance bounds the answer. Another pivot's rows
lie within its radius, and beyond the plane halfway to it, so most are too far away to
matter; the rest are searched too. The rows of a pivot are cut into blocks, so no task
holds more than two blocks, and a task returns at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.hashing import uniform
from riskloom.session import shared_folder

#: Most pivots; their distances to every query are computed in one go.
MAX_PIVOTS = 1024
#: Rows of a block.
BLOCK = 4096
#: Distances computed at once.
PAIRS = 1 << 17
#: Copies of queries that leave a task at once.
COPIES = 10_000


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of two matrices, exact also where rows are close."""
    return np.stack([np.sqrt(((a - row) ** 2).sum(axis=1)) for row in b], axis=1) if len(b) else np.zeros((len(a), 0))


def _nearest(
    ask: np.ndarray, have: np.ndarray, same: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, distance) of the k rows of ``have`` nearest to each query, without its ``same``; ties in row order.

    A matrix product gives all distances but for rounding. Rows that may be among the
    nearest within that error are then measured exactly.
    """
    a, b = ask - have.mean(axis=0), have - have.mean(axis=0)
    a_square, b_square = (a**2).sum(axis=1)[:, None], (b**2).sum(axis=1)
    rough = np.where(same, np.inf, a_square + b_square - 2.0 * (a @ b.T))
    last = min(k, len(have)) - 1
    kth = np.partition(rough, last, axis=1)[:, last, None]
    query, row = np.nonzero((rough <= kth + 1e-12 * (a_square + b_square.max())) & ~same)
    distance = np.sqrt(((have[row] - ask[query]) ** 2).sum(axis=1))
    order = np.lexsort((row, distance, query))
    query, row, distance = query[order], row[order], distance[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], row[first], distance[first]


def _search(queries: DataFrame, reference: DataFrame, k: int) -> DataFrame:
    """(query, neighbor_id, distance): the k nearest rows of ``reference(cell, id, x)`` to each of ``queries(cell, id, x)``."""
    blocks = reference.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("ours"))
    asked = queries.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("theirs"))
    sizes = F.broadcast(blocks.join(asked, "cell"))  # one row per pivot

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        return rows.join(sizes, "cell").select("cell", "id", "x", part, every).select("cell", "ours", "theirs", "id", "x")

    def nearest(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        if ask.empty or have.empty:
            return pd.DataFrame({"query": [], "neighbor_id": [], "distance": []})
        have = have.sort_values("id")
        ids, x, found = have["id"].to_numpy(), np.stack(have["x"]), []
        step = max(1, PAIRS // len(have))
        for at in range(0, len(ask), step):
            some = ask.iloc[at : at + step]
            asked = some["id"].to_numpy()
            query, row, distance = _nearest(np.stack(some["x"]), x, asked[:, None] == ids, k)
            found.append(pd.DataFrame({"query": asked[query], "neighbor_id": ids[row], "distance": distance}))
        return pd.concat(found)

    keys = "cell", "ours", "theirs"
    left, right = dealt(queries, "theirs", "ours").groupBy(*keys), dealt(reference, "ours", "theirs").groupBy(*keys)
    return left.cogroup(right).applyInPandas(nearest, "query long, neighbor_id long, distance double")


def nearest_by_pivots(queries: DataFrame, reference: DataFrame, id_col: str, features: Sequence[str], k: int) -> DataFrame:
    """(id, neighbor_id, distance, rank) for the k nearest reference rows of each query row.

    A row is never its own neighbour (same id). Equal distances rank by the smaller id.
    Missing values count as 0; ids are integers and not null.
    """
    shared_folder(queries.sparkSession)
    x = F.array(*[F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(0.0)) for f in features]).alias("x")
    points = reference.select(F.col(id_col).cast("long").alias("id"), x).checkpoint()
    asked = points if queries is reference else queries.select(F.col(id_col).cast("long").alias("id"), x)
    count = min(MAX_PIVOTS, math.isqrt(points.count()) + 1)
    pivots = np.array([row.x for row in points.orderBy(uniform("pivots", "id"), "id").limit(count).collect()])
    if not len(pivots):
        return asked.selectExpr(f"id {id_col}", "id neighbor_id", "0D distance", "1 rank").where("false")

    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                far = _distances(np.stack(rows["x"]), pivots)
                yield rows.assign(cell=far.argmin(axis=1), far=far.min(axis=1))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.mapInPandas(homes, "id long, x array<double>, cell int, far double").checkpoint()

    located = placed(points)
    asked = located.toDF(*located.columns) if asked is points else placed(asked)
    radius = np.full(len(pivots), -np.inf)  # a pivot that equals an earlier one has no rows of its own
    for row in located.groupBy("cell").agg(F.max("far").alias("radius")).collect():
        radius[row.cell] = row.radius
    between = _distances(pivots, pivots)

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ask in batches:
            if ask.empty:
                continue
            far, own = _distances(np.stack(ask["x"]), pivots), ask["cell"].to_numpy()
            near, bound = ask["far"].to_numpy()[:, None], ask["bound"].to_numpy()[:, None] * (1 + 1e-9) + 1e-9
            rounding = 1e-12 * (far + near + np.maximum(radius, 0.0)) ** 2
            open_to = (far - radius <= bound) & ((far - near) * (far + near) <= 2.0 * between[own] * bound + rounding)
            open_to &= np.isfinite(radius)
            open_to[np.arange(len(ask)), own] = False
            rows, cells = np.nonzero(open_to)
            for at in range(0, len(rows), COPIES):
                yield ask.iloc[rows[at : at + COPIES]][["id", "x"]].assign(cell=cells[at : at + COPIES])

    first = _search(asked, located, k).checkpoint()
    bounded = asked.join(_kth(first, k), "id", "left").withColumn("bound", F.coalesce("bound", F.lit(math.inf)))
    more = _search(bounded.mapInPandas(others, "id long, x array<double>, cell int"), located, k)
    order = Window.partitionBy("query").orderBy("distance", "neighbor_id")
    ranked = first.unionByName(more).withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(id_col), "neighbor_id", "distance", "rank")


def _kth(found: DataFrame, k: int) -> DataFrame:
    """``id`` and ``bound``, the k-th distance found so far, of queries with k neighbours or more."""
    order = Window.partitionBy("query").orderBy("distance", "neighbor_id")
    ranked = found.withColumn("place", F.row_number().over(order)).where(F.col("place") == k)
    return ranked.select(F.col("query").alias("id"), F.col("distance").alias("bound"))
