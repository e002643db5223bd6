"""Exact ranks and running totals without a single-partition window.

A window ordered over a whole table (or by a two-valued label) puts every row
in one or two tasks. Instead rows are cut into buckets of their ordering value
(a uniform hash draw, or a score), the bucket sizes are counted (a table of
groups x buckets rows), their cumulative offsets are broadcast, and the window
runs only inside each bucket. The offset table's size is bounded by the bucket
count, never by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.session import shared_folder

# Rows per bucket the window sorts in one task; the bucket count follows from it.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 16
MAX_BUCKETS = 1 << 20


def bucket_count(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return int(min(MAX_BUCKETS, max(MIN_BUCKETS, math.ceil(n_rows / rows_per_bucket))))


def exact_rank(
    df: DataFrame,
    groups: Sequence[str],
    draw: str,
    tiebreak: str,
    n_rows: int | None = None,
    rank_col: str = "_rank",
) -> DataFrame:
    """Add the 1-based rank of each row within ``groups`` by (``draw``, ``tiebreak``) ascending.

    ``draw`` must lie in [0, 1) (a ``uniform`` hash), so equal-width buckets
    hold about equally many rows.
    """
    groups = list(groups)
    if n_rows is None:
        n_rows = df.count()
    buckets = bucket_count(n_rows)
    with_bucket = df.withColumn("_bkt", F.least(F.floor(F.col(draw) * F.lit(buckets)), F.lit(buckets - 1)).cast("int"))
    sizes = with_bucket.groupBy(*groups, "_bkt").agg(F.count(F.lit(1)).alias("_bn"))
    within_group = Window.partitionBy(*groups).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(within_group), F.lit(0))).drop("_bn")
    in_bucket = Window.partitionBy(*groups, "_bkt").orderBy(F.col(draw), F.col(tiebreak))
    ranked = with_bucket.join(F.broadcast(offsets), [*groups, "_bkt"], "inner")
    return ranked.withColumn(rank_col, (F.col("_off") + F.row_number().over(in_bucket)).cast("long")).drop(
        "_bkt", "_off"
    )


def quantile_buckets(df: DataFrame, col: str, n_buckets: int, out: str = "_bkt") -> DataFrame:
    """Range-bucket ``col`` at approximate quantile cut points (a JVM binary search per row).

    Bucket ids increase with the value; equal values always share a bucket.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 10000).alias("c")).first()["c"] or []
    # A column without values has no cut points; the bucketizer needs one, and any will do.
    splits = [-math.inf] + (sorted(set(float(c) for c in cuts)) or [0.0]) + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep")
    return bucketizer.transform(df.withColumn(col, F.col(col).cast("double"))).withColumn(
        out, F.col(out).cast("int")
    )


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    groups: Sequence[str] = (),
    descending: bool = True,
    n_rows: int | None = None,
    next_cols: Sequence[str] = (),
) -> DataFrame:
    """Cumulative sums of ``sum_cols`` within ``groups`` in ``order_col`` order.

    Expects one row per (groups, order value). Adds ``cum_<c>`` including the
    current row and, for each of ``next_cols``, ``next_<c>``: the value on the
    following row of the same group (null on the last). Rows are range-bucketed
    on the order value; bucket totals give offsets and the window runs per
    bucket, so no task sorts a whole group.
    """
    groups = list(groups)
    if n_rows is None:
        n_rows = df.count()
    buckets = bucket_count(n_rows)
    bucketed = quantile_buckets(df, order_col, buckets)
    if descending:
        bucketed = bucketed.withColumn("_bkt", F.lit(buckets) - F.col("_bkt"))
    totals = bucketed.groupBy(*groups, "_bkt").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    # These windows span bucket totals only: at most groups x MAX_BUCKETS rows.
    before = Window.partitionBy(*groups).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bkt",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    in_bucket = Window.partitionBy(*groups, "_bkt").orderBy(order)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed.join(F.broadcast(offsets), [*groups, "_bkt"], "inner")
    out = out.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.sum(c).over(upto) for c in sum_cols})
    if next_cols:
        out = out.withColumn("_rn", F.row_number().over(in_bucket))
        out = out.withColumn("_has_next", F.lead(F.lit(True)).over(in_bucket))
        out = out.withColumns({f"_lead_{c}": F.lead(c).over(in_bucket) for c in next_cols})
        firsts = out.where(F.col("_rn") == 1).select(
            *groups, F.col("_bkt").alias("_next_bkt"), *[F.col(c).alias(f"_first_{c}") for c in next_cols]
        )
        # Pair each non-empty bucket with the next non-empty one; this window spans bucket ids only.
        chain = totals.select(*groups, "_bkt").withColumn(
            "_next_bkt", F.lead("_bkt").over(Window.partitionBy(*groups).orderBy("_bkt"))
        )
        firsts = chain.join(firsts, [*groups, "_next_bkt"], "inner").drop("_next_bkt")
        out = out.join(F.broadcast(firsts), [*groups, "_bkt"], "left")
        out = out.withColumns(
            {
                f"next_{c}": F.when(F.col("_has_next").isNotNull(), F.col(f"_lead_{c}")).otherwise(F.col(f"_first_{c}"))
                for c in next_cols
            }
        ).drop("_rn", "_has_next", *[f"_lead_{c}" for c in next_cols], *[f"_first_{c}" for c in next_cols])
    return out.drop("_bkt", *[f"_o_{c}" for c in sum_cols])


def sorted_positions(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Add each row's position, from 0, among the rows of its ``group`` sorted by ``value``.

    The rows are sorted over all tasks. A group's rows are then neighbours in
    each task, so a row's place there and the rows that earlier tasks hold give
    its position. Only row counts per task and group are gathered.
    """
    shared_folder(df.sparkSession)
    placed = df.orderBy(group, value).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the running number name the task, and rise with it.
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    sizes = placed.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    position = F.col("_before") + F.col("_at") - F.col("_first")
    return placed.join(F.broadcast(offsets), [group, "_task"]).select(*df.columns, position.alias(out))
