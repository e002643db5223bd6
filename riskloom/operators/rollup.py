"""Entity rollups: many child rows per key to one row per key.

All rollups are ``groupBy(key).agg(...)`` so Spark aggregates partially on the
map side before the shuffle: a key that holds a third of all rows is folded to
one partial row per input partition, never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLUP_FUNCS = ("sum", "mean", "std", "min", "max", "count")


def rollup_column(col: str, func: str) -> Column:
    """One aggregate named ``{COL}_{FUNC}``. Nulls are skipped; ``std`` is the sample form.

    ``sum`` of only nulls is 0, as a column sum over missing values is zero;
    the other aggregates give null there.
    """
    c = F.col(col)
    name = f"{col}_{func.upper()}"
    if func == "sum":
        return F.coalesce(F.sum(c), F.lit(0)).alias(name)
    if func == "mean":
        return F.avg(c).alias(name)
    if func == "std":
        return F.stddev_samp(c).alias(name)
    if func == "min":
        return F.min(c).alias(name)
    if func == "max":
        return F.max(c).alias(name)
    if func == "count":
        return F.count(c).alias(name)
    raise ValueError(f"unknown rollup function {func!r}; expected one of {ROLLUP_FUNCS}")


def entity_rollup(
    df: DataFrame,
    key: str,
    spec: Mapping[str, Sequence[str]] | Sequence[tuple[str, str]],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``key`` and apply ``{column: [funcs]}``; rows with a null key form no group."""
    items = spec.items() if isinstance(spec, Mapping) else [(c, [f]) for c, f in spec]
    aggs = [rollup_column(col, func) for col, funcs in items for func in funcs]
    aggs.extend(extra)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def group_contains(col: str, value) -> Column:
    """1 if any row of the group equals ``value`` exactly, else 0 (null never matches)."""
    return F.max(F.col(col).eqNullSafe(F.lit(value)).cast("int"))


def top_category(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """Most frequent non-null ``col`` per ``key``; ties go to the smallest value.

    Two small aggregations instead of a per-key value buffer: first count per
    (key, value), which Spark combines map-side, then pick per key the value
    with the largest count and, on a tie, the smallest value.
    """
    name = name or f"TOP_{col}"
    counts = (
        df.where(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key, col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    order = F.struct((-F.col("_n")).alias("neg_n"), F.col(col).alias("v"))
    return counts.groupBy(key).agg(F.min_by(F.col(col), order).alias(name))
