"""Exact k nearest neighbours without comparing all pairs, and the resamplers built on it.

Over few columns the search goes by boxes (``box_neighbors``), over many by pivots
(``pivot_neighbors``). Ties in distance go to the smaller id. ``smote`` (Chawla et
al., 2002) and ``edited_nearest_neighbours`` (Wilson, 1972) are built on this search.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.hashing import uniform
from riskloom.operators.box_neighbors import nearest_by_boxes
from riskloom.operators.pivot_neighbors import nearest_by_pivots
from riskloom.operators.ranking import exact_rank
from riskloom.operators.sampling import class_counts
from riskloom.session import shared_folder

#: Over more columns a ball reaches into too many boxes, so the search goes by pivots.
BOX_DIMENSIONS = 8


def nearest_neighbors(
    queries: DataFrame,
    reference: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int,
) -> DataFrame:
    """(id, neighbor_id, distance, rank) for the k nearest reference rows of each query row.

    A row never counts as its own neighbour (same id). Rank 1 is the nearest;
    equal distances rank by the smaller neighbour id.
    """
    if len(features) > BOX_DIMENSIONS:
        return nearest_by_pivots(queries, reference, id_col, features, k)
    return nearest_by_boxes(queries, reference, id_col, features, k)


def edited_nearest_neighbours(df: DataFrame, id_col: str, label: str, features: Sequence[str], k: int = 3) -> DataFrame:
    """Keep rows whose k nearest other rows (among all input rows) all share their label."""
    neighbours = nearest_neighbors(df, df, id_col, features, k)
    labels = df.select(F.col(id_col).alias("neighbor_id"), F.col(label).alias("_nlabel"))
    votes = (
        neighbours.join(labels, "neighbor_id", "inner")
        .join(df.select(id_col, label), id_col, "inner")
        .groupBy(id_col)
        .agg(F.bool_and(F.col("_nlabel") == F.col(label)).alias("_agree"))
    )
    keep = votes.where(F.col("_agree")).select(id_col)
    return df.join(keep, id_col, "left_semi")


def smote(
    df: DataFrame,
    id_col: str,
    label: str,
    features: Sequence[str],
    ratio: float = 0.3,
    k: int = 5,
    salt: str = "smote",
) -> DataFrame:
    """All input rows (``synthetic`` false) plus floor(ratio * n_maj - n_min) synthetic minority rows.

    Each synthetic row is x + t * (y - x) for a minority row x, one of its
    min(k, n_min - 1) nearest minority neighbours y and t in [0, 1]; x cycles
    through the minority rows in a seeded order, y and t are seeded draws.
    Synthetic rows carry a null id.
    """
    counts = class_counts(df, label)
    base = df.select(id_col, *[F.col(f).cast("double").alias(f) for f in features], label).withColumn(
        "synthetic", F.lit(False)
    )
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], str(c)))
    majority = max(counts, key=lambda c: (counts[c], str(c)))
    n_min, n_maj = counts[minority], counts[majority]
    n_new = math.floor(ratio * n_maj - n_min + 1e-9)
    kk = min(k, n_min - 1)
    if n_new <= 0 or kk < 1:
        return base
    minority_rows = base.where(F.col(label) == F.lit(minority))
    neighbours = nearest_neighbors(minority_rows, minority_rows, id_col, features, kk)
    per_row, extra = divmod(n_new, n_min)
    ranked = exact_rank(minority_rows.withColumn("_u", uniform(f"{salt}:order", id_col)), [], "_u", id_col, n_rows=n_min)
    copies = ranked.withColumn(
        "_copies", F.lit(per_row) + F.when(F.col("_rank") <= extra, 1).otherwise(0)
    ).where(F.col("_copies") > 0)
    draws = copies.select(
        id_col, *features, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_j")
    )
    draws = draws.withColumns(
        {
            "rank": (F.floor(uniform(f"{salt}:neighbour", id_col, "_j") * kk) + 1).cast("int"),
            "_t": uniform(f"{salt}:gap", id_col, "_j"),
        }
    )
    partner = neighbours.select(id_col, "rank", "neighbor_id").join(
        minority_rows.select(F.col(id_col).alias("neighbor_id"), *[F.col(f).alias(f"_y_{f}") for f in features]),
        "neighbor_id",
        "inner",
    )
    made = draws.join(partner, [id_col, "rank"], "inner").select(
        F.lit(None).cast("long").alias(id_col),
        *[(F.col(f) + F.col("_t") * (F.col(f"_y_{f}") - F.col(f))).alias(f) for f in features],
        F.lit(minority).cast(df.schema[label].dataType).alias(label),
        F.lit(True).alias("synthetic"),
    )
    return base.unionByName(made)


def oversample_and_clean(
    df: DataFrame, id_col: str, label: str, features: Sequence[str], ratio: float = 0.3, salt: str = "smote"
) -> DataFrame:
    """``smote``, then ``edited_nearest_neighbours`` over original and synthetic rows alike; synthetic ids are null."""
    shared_folder(df.sparkSession)
    grown = smote(df, id_col, label, features, ratio, salt=salt).drop("synthetic").checkpoint()
    numbered = grown.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    return edited_nearest_neighbours(numbered, "_row", label, features).drop("_row")
