"""How far two tables' columns differ: gaps, and a two-sample distance from merged counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Ranges that a column's values are cut into while shares are added up.
RANGES = 200


def column_drift(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name``, ``missing_first``, ``missing_second`` and ``distance`` for each of ``columns``.

    For numbers and flags ``distance`` is the largest difference, over all x, between the
    tables' shares of values up to x; for text it is half the sum of the differences between
    the values' shares. It is null if a table has no values. Both tables are read once: equal
    values are counted before anything is compared, and no task sorts a whole column.
    """
    texts = {c for c in columns if isinstance(first.schema[c].dataType, T.StringType)}

    def cells(table: DataFrame, is_first: int) -> DataFrame:
        values = [
            F.struct(
                F.lit(c).alias("column_name"),
                (F.lit(None) if c in texts else F.col(c)).cast("double").alias("number"),
                (F.col(c) if c in texts else F.lit(None)).cast("string").alias("text"),
            )
            for c in columns
        ]
        both = F.lit(is_first).alias("in_first"), F.lit(1 - is_first).alias("in_second")
        return table.select(F.explode(F.array(*values)).alias("cell"), *both).select("cell.*", "in_first", "in_second")

    tables = cells(first, 1).unionByName(cells(second, 0))
    counts = tables.groupBy("column_name", "number", "text").agg(F.sum("in_first").alias("a"), F.sum("in_second").alias("b"))
    counts = counts.checkpoint()
    missing = F.col("number").isNull() & F.col("text").isNull()
    totals = counts.groupBy("column_name").agg(
        F.sum("a").alias("rows_a"),
        F.sum("b").alias("rows_b"),
        F.sum(F.when(missing, 0).otherwise(F.col("a"))).alias("n_a"),
        F.sum(F.when(missing, 0).otherwise(F.col("b"))).alias("n_b"),
    )
    shares = F.try_divide("a", "n_a") - F.try_divide("b", "n_b")

    cuts = F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], 10_000)
    numbers = counts.where("number is not null")
    # One row per column: both tables below are as small as the list of columns.
    known = totals.join(numbers.groupBy("column_name").agg(F.array_distinct(cuts).alias("cuts")), "column_name", "left")
    placed = numbers.join(F.broadcast(known), "column_name").withColumn(
        "range", F.size(F.filter("cuts", lambda c: c < F.col("number")))
    )
    ranges = placed.groupBy("column_name", "range").agg(F.sum(shares).alias("gap"))
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("column_name", "range", F.coalesce(F.sum("gap").over(before), F.lit(0.0)).alias("offset"))
    upto = Window.partitionBy("column_name", "range").orderBy("number")
    running = placed.join(F.broadcast(offsets), ["column_name", "range"]).withColumn("gap", F.abs(F.col("offset") + F.sum(shares).over(upto)))
    by_number = running.groupBy("column_name").agg(F.max("gap").alias("distance"))
    by_text = counts.where("text is not null").join(F.broadcast(totals), "column_name")
    by_text = by_text.groupBy("column_name").agg((F.sum(F.abs(shares)) / 2).alias("distance"))
    distances = by_number.unionByName(by_text)
    return totals.join(distances, "column_name", "left").select(
        "column_name",
        (1 - F.col("n_a") / F.nullif("rows_a", F.lit(0))).alias("missing_first"),
        (1 - F.col("n_b") / F.nullif("rows_b", F.lit(0))).alias("missing_second"),
        F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.least("distance", F.lit(1.0))).alias("distance"),
    )
