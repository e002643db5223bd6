"""Profiling: describe, missing values, correlations, class balance and histograms.

Each profile is one or two aggregation jobs over the whole table (all columns
in one ``agg``), unpivoted into long rows afterwards. Correlations are
pairwise-complete Pearson coefficients, null when a column is constant.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.operators.quantiles import exact_quantiles, stored_columns

DESCRIBE_FIELDS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")
MOMENTS = ("n", "x", "y", "xx", "yy", "xy")

PERFECT_TOLERANCE = 1e-12
CONSTANT_TOLERANCE = 1e-13


def _stack(names: Sequence[str], fields: Sequence[str], key: str = "column_name") -> str:
    items = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}__{f}`" for f in fields) for n in names
    )
    return f"stack({len(names)}, {items}) AS ({key}, {', '.join(fields)})"


def describe(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column over its non-null values.

    Quartiles are exact unless ``approx_accuracy`` is given, in which case
    ``percentile_approx`` finds them in a single pass.
    """
    exact = {}
    if not approx_accuracy:
        df = stored_columns(df, columns)
        exact = exact_quantiles(df, {c: [0.25, 0.5, 0.75] for c in columns})
    aggs: list[Column] = []
    for c in columns:
        x = F.col(c).cast("double")
        if approx_accuracy:
            qs = F.percentile_approx(x, [0.25, 0.5, 0.75], approx_accuracy)
        else:
            qs = F.array(*[F.lit(q).cast("double") for q in exact[c]])
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            qs.alias(f"{c}__qs"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    wide = wide.select(
        *[
            col
            for c in columns
            for col in (
                F.col(f"{c}__count"), F.col(f"{c}__mean"), F.col(f"{c}__std"), F.col(f"{c}__min"),
                F.col(f"{c}__qs")[0].alias(f"{c}__q25"), F.col(f"{c}__qs")[1].alias(f"{c}__q50"),
                F.col(f"{c}__qs")[2].alias(f"{c}__q75"), F.col(f"{c}__max"),
            )
        ]
    )
    return wide.selectExpr(_stack(columns, DESCRIBE_FIELDS))


def missing_profile(df: DataFrame, top: int = 15) -> DataFrame:
    """Columns with gaps ranked by missing share (ties by name): rank, column_name, missing, share."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(f"{c}__missing") for c in cols])
    long = wide.selectExpr("__n", _stack(cols, ["missing"]))
    long = long.where(F.col("missing") > 0).withColumn("share", F.col("missing") / F.col("__n"))
    # One row per column of the table: this window spans column names, not data rows.
    order = Window.orderBy(F.col("share").desc(), F.col("column_name"))
    ranked = long.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("rank", "column_name", "missing", "share")


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null when either is constant or n < 2."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(F.regr_count(y, x) >= 2, r)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every pair col_a < col_b by name, over rows where both are present.

    Each task adds up the moments of all pairs as matrix products over its rows
    and emits one row per pair, so the shuffle does not grow with the rows.
    Values are centred on the column's mean first, which keeps the sums exact
    enough to tell a perfect correlation from a strong one.
    """
    names = sorted(columns)
    pairs = list(combinations(names, 2))
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, r double")
    df = stored_columns(df, names)
    means = df.agg(*[F.avg(F.col(c).cast("double")) for c in names]).first()
    centred = df.select(*[(F.col(c).cast("double") - F.lit(m)).alias(f"c{i}") for i, (c, m) in enumerate(zip(names, means, strict=True))])
    first, second = np.triu_indices(len(names), 1)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((6, len(first)))
        for batch in batches:
            x = batch.to_numpy(float)
            present = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x, nan=0.0)
            sums, squares = x.T @ present, (x * x).T @ present
            parts = (present.T @ present, sums, sums.T, squares, squares.T, x.T @ x)
            total += np.array([part[first, second] for part in parts])
        yield pd.DataFrame({"pair": np.arange(len(first)), **dict(zip(MOMENTS, total, strict=True))})

    schema = "pair int, " + ", ".join(f"{m} double" for m in MOMENTS)
    added = centred.mapInPandas(moments, schema).groupBy("pair").agg(*[F.sum(m).alias(m) for m in MOMENTS])

    def spread(squares: str, total: str) -> Column:
        """Sum of squared deviations; null for a constant, of which only rounding is left."""
        left = F.col(squares) - F.try_divide(F.col(total) * F.col(total), F.col("n"))
        return F.when(left > CONSTANT_TOLERANCE * F.col(squares), left)

    shared = F.col("xy") - F.try_divide(F.col("x") * F.col("y"), F.col("n"))
    r = F.when(F.col("n") >= 2, shared / F.sqrt(spread("xx", "x")) / F.sqrt(spread("yy", "y")))
    # One row per column pair of the schema: a table bounded by the column count.
    names_table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
    return names_table.join(F.broadcast(added), "pair", "left").select("col_a", "col_b", r.alias("r"))


def correlated_pairs(df: DataFrame, columns: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Pairs with threshold < |r| < 1: strong but not perfect (perfect pairs stay hidden).

    Rounding leaves a perfect pair's r a few units in the last place from 1, hence the tolerance.
    """
    r = F.abs(F.col("r"))
    return pairwise_correlations(df, columns).where((r > threshold) & (r < 1 - PERFECT_TOLERANCE))


def nullity_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r between the 0/1 'is null' indicators of columns whose indicator is not constant."""
    flags = df.select(*[F.col(c).isNull().cast("int").alias(c) for c in columns])
    spread = flags.agg(*[F.stddev_pop(c).alias(c) for c in columns]).first()
    varying = [c for c in columns if spread[c] is not None and spread[c] > 0]
    return pairwise_correlations(flags, varying)


def label_correlation(df: DataFrame, columns: Sequence[str], label: str, top: int = 10) -> DataFrame:
    """The ``top`` columns by |Pearson r| with the label (ties by name): rank, column_name, abs_r."""
    y = F.col(label).cast("double")
    wide = df.agg(*[pearson(F.col(c).cast("double"), y).alias(f"{c}__r") for c in columns])
    long = wide.selectExpr(_stack(columns, ["r"]))
    long = long.where(F.col("r").isNotNull()).withColumn("abs_r", F.abs("r"))
    # One row per column: this window spans column names, not data rows.
    order = Window.orderBy(F.col("abs_r").desc(), F.col("column_name"))
    ranked = long.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("rank", "column_name", "abs_r")


def class_balance(df: DataFrame, label: str, names: dict) -> DataFrame:
    """Count and share per class, with readable class names."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return counts.select(
        F.coalesce(F.element_at(mapping, F.col(label)), F.col(label).cast("string")).alias("class"),
        "n",
        (F.col("n") / total).alias("share"),
    )


def histogram(df: DataFrame, col: str, bins: int, trim: tuple[float, float] | None = None) -> DataFrame:
    """Equal-width bins between the min and max (after an optional quantile trim).

    Every bin includes its lower edge, the last also the maximum; a constant
    column spans [v - 0.5, v + 0.5]. Empty bins appear with n = 0.
    """
    x = F.col(col).cast("double")
    values = df.where(x.isNotNull()).select(x.alias("_x"))
    if trim is not None:
        values = stored_columns(values, ["_x"])
        least, most = exact_quantiles(values, {"_x": trim})["_x"]
        values = values.where(F.col("_x").between(F.lit(least), F.lit(most)))
    rng = values.agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    rng = rng.select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    lo, hi = rng.select("_lo").scalar(), rng.select("_hi").scalar()
    width = (hi - lo) / F.lit(bins)
    # The bin is the number of inner edges at or below the value.
    bin_of = sum((F.col("_x") >= lo + F.lit(i) * width).cast("int") for i in range(1, bins))
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
