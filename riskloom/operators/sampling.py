"""Splitting, folds, undersampling, class weights and seeded samples.

Every random choice is a hash draw ``uniform(salt, id)``: the same rows are
chosen on a rerun, after a repartition or after a lost executor recomputes a
partition. Exact per-class counts come from ``exact_rank`` (bucketed ranks),
never from a window over a whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.hashing import uniform
from riskloom.operators.ranking import exact_rank


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class: one small aggregate brought to the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_quotas(counts: dict, test_fraction: float) -> dict:
    """Training rows per class: the test part holds ceil(f * n); classes share the training part
    by their floor quotas, leftovers going to the largest fractional parts."""
    n = sum(counts.values())
    n_test = math.ceil(test_fraction * n)
    n_train = n - n_test
    exact = {c: n_train * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_train - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), str(c)))[:left]:
        quota[c] += 1
    return quota


def stratified_split(
    df: DataFrame, label: str, id_col: str, test_fraction: float = 0.2, salt: str = "split"
) -> DataFrame:
    """Add ``split`` ('train' or 'validation') keeping each class's share in both parts."""
    counts = class_counts(df, label)
    quota = split_quotas(counts, test_fraction)
    ranked = exact_rank(df.withColumn("_u", uniform(salt, id_col)), [label], "_u", id_col, n_rows=sum(counts.values()))
    quota_col = F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))])
    is_train = F.col("_rank") <= F.element_at(quota_col, F.col(label))
    return ranked.withColumn("split", F.when(is_train, "train").otherwise("validation")).drop("_u", "_rank")


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 5, salt: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1; per class the fold sizes differ by at most one."""
    ranked = exact_rank(df.withColumn("_u", uniform(salt, id_col)), [label], "_u", id_col)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_u", "_rank")


def undersample(df: DataFrame, label: str, id_col: str, ratio: float = 0.3, salt: str = "undersample") -> DataFrame:
    """Keep every minority row and floor(n_min / ratio) majority rows drawn without replacement.

    Raises when the majority class has fewer rows than that.
    """
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df
    minority = min(counts, key=lambda c: (counts[c], str(c)))
    majority = max(counts, key=lambda c: (counts[c], str(c)))
    keep = math.floor(counts[minority] / ratio + 1e-9)
    if keep > counts[majority]:
        raise ValueError(
            f"undersample: ratio {ratio} needs {keep} majority rows but class {majority} has {counts[majority]}"
        )
    ranked = exact_rank(df.withColumn("_u", uniform(salt, id_col)), [label], "_u", id_col, n_rows=sum(counts.values()))
    kept = (F.col(label) != F.lit(majority)) | (F.col("_rank") <= keep)
    return ranked.where(kept).drop("_u", "_rank")


def balanced_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Row weight n / (2 * n_class): both classes weigh n / 2 in total."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    n = counts.agg(F.sum("_nc")).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    # One row per class: the weight table is as small as the label's domain.
    weights = counts.select(label, (n / (k * F.col("_nc"))).alias(weight_col))
    return df.join(F.broadcast(weights), label, "left")


def sample_rows(df: DataFrame, id_col: str, n: int, salt: str = "sample") -> DataFrame:
    """Exactly ``n`` seeded random rows (all if fewer): the ``n`` smallest hash draws, a top-k."""
    return df.withColumn("_u", uniform(salt, id_col)).orderBy("_u", id_col).limit(n).drop("_u")
