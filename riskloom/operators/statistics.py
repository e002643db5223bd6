"""Whole-column statistics, frequencies, deduplication and top-k.

Exact quantiles are searched for by counting (see ``quantiles``);
``approx_quantile`` takes a single pass. Modes are computed as a count per
value followed by a top-1, so no task buffers a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskloom.operators.quantiles import exact_quantiles, stored_columns

DEFAULT_APPROX_ACCURACY = 10000


def exact_quantile(df: DataFrame, col: str, q: float, name: str) -> DataFrame:
    """One row holding the exact ``q`` quantile of the non-null values of ``col`` (null if none)."""
    value = exact_quantiles(stored_columns(df, [col]), {col: [q]})[col][0]
    return df.sparkSession.range(1).select(F.lit(value).cast("double").alias(name))


def approx_quantile(
    df: DataFrame, col: str, q: float, name: str, accuracy: int = DEFAULT_APPROX_ACCURACY
) -> DataFrame:
    """One row holding an observed value whose rank is within ``n / accuracy`` of ``q * n``."""
    return df.agg(F.percentile_approx(F.col(col).cast("double"), F.lit(q), F.lit(accuracy)).alias(name))


def mode_frame(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row with the most frequent non-null value of ``col``; ties go to the smallest value.

    Values are counted with a distributed ``groupBy``; only the per-value
    counts meet in a final top-1, which Spark computes per partition first.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct((-F.col("_n")).alias("neg_n"), F.col(col).alias("v"))
    return counts.agg(F.min_by(F.col(col), order).alias(name))


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: mean, exact median, mode (smallest on a tie) and exact 90th percentile.

    The means of all columns come from one aggregation; the modes from one
    count per (column, value) over an unpivoted view.
    """
    df = stored_columns(df, columns)
    quantiles = exact_quantiles(df, {c: [0.5, 0.9] for c in columns})
    aggs = []
    for c in columns:
        median, q90 = quantiles[c]
        aggs += [
            F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
            F.lit(median).cast("double").alias(f"{c}__median"),
            F.lit(q90).cast("double").alias(f"{c}__q90"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__mean`, `{c}__median`, `{c}__q90`" for c in columns
    )
    stats = wide.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, mean, median, q90)")
    long_values = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.v")
    counts = long_values.where(F.col("v").isNotNull()).groupBy("column_name", "v").count()
    modes = counts.groupBy("column_name").agg(
        F.min_by(F.col("v"), F.struct((-F.col("count")).alias("n"), F.col("v").alias("v"))).alias("mode")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(stats, "column_name", "left")
        .join(modes, "column_name", "left")
        .select("column_name", "mean", "median", "mode", "q90")
    )


def value_frequencies(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value (exact text), over non-null rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(F.col(col).alias("value"), "n", (F.col("n") / total).alias("share"))


def dedup_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct row once (null equals null), and a one-row report of how many were removed.

    The report counts per distinct row in the same shuffle the deduplication
    needs, so the table is not scanned twice for it.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_rows = counted.select(*cols)
    report = counted.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("removed"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("input_rows"),
        F.count(F.lit(1)).alias("output_rows"),
    )
    return distinct_rows, report


def top_k(df: DataFrame, order_col: str, k: int, tiebreak: str, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows by ``order_col`` descending (nulls last), ties by ``tiebreak`` ascending.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a final merge
    of at most ``k`` rows per partition.
    """
    top = df.orderBy(F.col(order_col).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()).limit(k)
    # The window runs over the k surviving rows only.
    order = Window.orderBy(F.col(order_col).desc_nulls_last(), F.col(tiebreak).asc_nulls_last())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", *columns)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the long, int and double columns, in table order."""
    numeric = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]
