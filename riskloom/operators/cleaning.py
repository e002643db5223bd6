"""Cleaning: column selection, value mapping, imputation, money parsing, rare-category
merging, casting and winsorising, in that fixed order.

Statistics (fills, clip bounds, frequent-value sets) are small aggregates
computed by distributed jobs; only those few numbers reach the driver. A
``CleaningModel`` can freeze them from training rows (``stats='frozen'``) or
recompute them on every batch it cleans (``stats='batch'``), which is how the
recipe's batch scoring treats a new batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.expressions import coerce, map_values, null_sentinel, parse_money
from riskloom.functions.hashing import uniform
from riskloom.operators.quantiles import exact_quantiles, stored_columns
from riskloom.operators.ranking import running_totals
from riskloom.operators.statistics import mode_frame
from riskloom.plans.spec import CleaningSpec

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
INTEGRAL_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
FILL_KEYWORDS = ("mean", "median", "mode", "prior", "drop")
# Bucket count for the range join that maps a uniform draw to a category interval.
PRIOR_BUCKETS = 1024


def _dtype(df: DataFrame, col: str) -> T.DataType:
    return df.schema[col].dataType


def is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(_dtype(df, col), NUMERIC_TYPES)


# ---------------------------------------------------------------- selection, mapping


def select_features(df: DataFrame, keep: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Keep whitelisted columns in whitelist order, skipping absent ones; ``carry`` columns lead."""
    present = set(df.columns)
    carried = [c for c in carry if c in present]
    kept = [c for c in keep if c in present and c not in carried]
    return df.select(*carried, *kept)


def _mapping_type(df: DataFrame, col: str, mapping: Mapping[Any, Any]) -> T.DataType:
    current = _dtype(df, col)
    if isinstance(current, NUMERIC_TYPES):
        targets = [v for v in mapping.values() if v is not None and not (isinstance(v, str) and v.lower() == "nan")]
        if all(isinstance(v, int) for v in targets):
            return current
        return T.DoubleType()
    targets = [v for v in mapping.values() if v is not None and not (isinstance(v, str) and v.lower() == "nan")]
    if targets and all(isinstance(v, int) and not isinstance(v, bool) for v in targets):
        return T.LongType()
    if targets and all(isinstance(v, (int, float)) for v in targets):
        return T.DoubleType()
    return T.StringType()


def apply_mappings(df: DataFrame, mappings: Mapping[str, Mapping[Any, Any]], label: str | None = None) -> DataFrame:
    """Replace mapped values per column; unmapped values are kept and the label is never mapped.

    Each column gets one output type; an unmapped value that does not fit it
    fails the job with the column's name.
    """
    exprs = {}
    for col, mapping in mappings.items():
        if col == label or col not in df.columns:
            continue
        out_type = _mapping_type(df, col, mapping)
        exprs[col] = map_values(col, mapping, out_type, col)
    return df.withColumns(exprs) if exprs else df


def nan_text_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The exact text 'NaN' in string columns becomes null."""
    cols = columns if columns is not None else df.columns
    exprs = {
        c: null_sentinel(c, "NaN")
        for c in cols
        if c in df.columns and isinstance(_dtype(df, c), T.StringType)
    }
    return df.withColumns(exprs) if exprs else df


# ---------------------------------------------------------------- imputation


def fit_fills(df: DataFrame, rules: Mapping[str, Any]) -> dict[str, Any]:
    """Compute the fill value of every mean, median and mode rule.

    The columns are computed once and stored for all statistics. All means come
    from one aggregation; each mode is a count per value and a top-1. Columns
    that are absent, or numeric statistics on a text column, are skipped.
    """
    fills: dict[str, Any] = {}
    present = [c for c, rule in rules.items() if c in df.columns and rule in ("mean", "median", "mode")]
    if not present:
        return fills
    df = stored_columns(df, present)
    aggs, medians = [], {}
    for col, rule in rules.items():
        if col not in df.columns:
            continue
        if rule == "mean" and is_numeric(df, col):
            aggs.append(F.avg(F.col(col).cast("double")).alias(col))
        elif rule == "median" and is_numeric(df, col):
            medians[col] = [0.5]
    if aggs:
        fills.update(df.agg(*aggs).first().asDict())
    fills.update({col: found[0] for col, found in exact_quantiles(df, medians).items()})
    for col, rule in rules.items():
        if col in df.columns and rule == "mode":
            fills[col] = mode_frame(df, col, "_mode").first()["_mode"]
    return fills


def _fill_expr(df: DataFrame, col: str, value: Any, keyword: bool):
    dtype = _dtype(df, col)
    c = F.col(col)
    if value is None:
        return c
    if keyword:
        if isinstance(value, float) and isinstance(dtype, INTEGRAL_TYPES) and not value.is_integer():
            return F.coalesce(c.cast("double"), F.lit(value))
        if isinstance(value, float) and isinstance(dtype, INTEGRAL_TYPES):
            return F.coalesce(c.cast("double"), F.lit(value))
        return F.coalesce(c, F.lit(value).cast(dtype))
    if isinstance(dtype, T.StringType):
        return F.coalesce(c, F.lit(str(value)))
    if isinstance(dtype, INTEGRAL_TYPES) and isinstance(value, int):
        return F.coalesce(c, F.lit(value).cast(dtype))
    if isinstance(dtype, NUMERIC_TYPES):
        return F.coalesce(c.cast("double"), F.lit(float(value)))
    return F.coalesce(c, F.lit(value).cast(dtype))


def impute_prior(df: DataFrame, col: str, id_col: str, salt: str | None = None) -> DataFrame:
    """Fill each null of ``col`` with a seeded draw from the observed value distribution.

    Every distinct value owns an interval of [0, 1) as wide as its share. A
    null row draws ``u = uniform(salt, id)`` and takes the value whose interval
    holds ``u``: an equi-join on one of ``PRIOR_BUCKETS`` buckets of [0, 1)
    plus a range check, so neither side is broadcast blindly and null rows
    spread over all buckets. Rows with a value skip the join.
    """
    salt = salt or f"prior:{col}"
    observed = df.where(F.col(col).isNotNull())
    counts = observed.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_h", F.xxhash64(col).cast("double"))
    # Intervals follow a fixed hash order of the distinct values; cumulative counts come from
    # bucketed running totals, so no single task orders all distinct values.
    total = counts.agg(F.sum("_n")).scalar()
    cum = running_totals(counts, "_h", ["_n"], descending=False)
    intervals = cum.select(
        F.col(col).alias("_value"),
        ((F.col("cum__n") - F.col("_n")) / total).alias("_lo"),
        (F.col("cum__n") / total).alias("_hi"),
    )
    b = F.lit(PRIOR_BUCKETS)
    intervals = intervals.withColumn(
        "_b",
        F.explode(
            F.sequence(
                F.floor(F.col("_lo") * b).cast("int"),
                F.least(F.ceil(F.col("_hi") * b).cast("int") - 1, F.lit(PRIOR_BUCKETS - 1)),
            )
        ),
    )
    missing = df.where(F.col(col).isNull()).withColumn("_u", uniform(salt, id_col))
    missing = missing.withColumn("_b", F.floor(F.col("_u") * b).cast("int"))
    drawn = missing.join(
        intervals,
        (missing["_b"] == intervals["_b"]) & (missing["_u"] >= intervals["_lo"]) & (missing["_u"] < intervals["_hi"]),
        "left",
    )
    drawn = drawn.withColumn(col, F.col("_value").cast(_dtype(df, col))).select(*df.columns)
    return observed.unionByName(drawn)


def impute(
    df: DataFrame,
    rules: Mapping[str, Any],
    fills: Mapping[str, Any] | None = None,
    id_col: str | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply fill rules in spec order after turning the text 'NaN' into null.

    ``fills`` freezes the statistic-based fills; when absent they are computed
    from ``df``. A 'drop' rule removes rows before the statistics of later
    rules are taken, so those see only the survivors. Returns the cleaned
    frame and the fills used.
    """
    df = nan_text_to_null(df)
    used: dict[str, Any] = {}
    pending: dict[str, Any] = {}

    def flush(frame: DataFrame) -> DataFrame:
        if not pending:
            return frame
        stat_rules = {c: r for c, r in pending.items() if r in ("mean", "median", "mode")}
        if fills is not None:
            values = {c: fills.get(c) for c in stat_rules}
        else:
            values = fit_fills(frame, stat_rules)
        exprs = {}
        for c, rule in pending.items():
            if rule in ("mean", "median", "mode"):
                if c in values and values[c] is not None:
                    exprs[c] = _fill_expr(frame, c, values[c], keyword=True)
                used[c] = values.get(c)
            elif rule != "prior":
                exprs[c] = _fill_expr(frame, c, rule, keyword=False)
        frame = frame.withColumns(exprs) if exprs else frame
        for c, rule in pending.items():
            if rule == "prior" and id_col is not None:
                frame = impute_prior(frame, c, id_col)
        pending.clear()
        return frame

    for col, rule in rules.items():
        if col not in df.columns:
            continue
        if rule == "drop":
            df = flush(df)
            df = df.dropna(subset=[col])
        else:
            pending[col] = rule
    df = flush(df)
    return df, used


# ---------------------------------------------------------------- money, rare, casts, clips


def parse_money_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    exprs = {c: parse_money(c) for c in columns if c in df.columns}
    return df.withColumns(exprs) if exprs else df


def fit_frequent_values(df: DataFrame, col: str, percent: float) -> list[Any]:
    """Values whose share of non-null rows exceeds ``percent``: at most 100 / percent of them."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    frequent = counts.where(F.col("_n") > total * F.lit(percent / 100.0))
    return [r[0] for r in frequent.select(col).collect()]


def merge_rare(
    df: DataFrame,
    rules: Mapping[str, tuple[float, str]],
    frequent: Mapping[str, list[Any]] | None = None,
) -> tuple[DataFrame, dict[str, list[Any]]]:
    """Replace values holding at most ``percent`` of non-null rows by one name; nulls stay.

    The kept set has at most 100 / percent values, so it travels as a literal
    list: no join with a per-value table, however many rare values exist.
    """
    used: dict[str, list[Any]] = {}
    exprs = {}
    for col, (percent, name) in rules.items():
        if col not in df.columns:
            raise ValueError(f"merge_rare: column {col} is missing")
        keep = frequent[col] if frequent is not None and col in frequent else fit_frequent_values(df, col, percent)
        used[col] = keep
        c = F.col(col)
        exprs[col] = F.when(c.isNull(), c).when(c.isin(keep), c).otherwise(F.lit(name).cast(_dtype(df, col)))
    return (df.withColumns(exprs) if exprs else df), used


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; ``int`` truncates toward zero and nulls stay null."""
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"coerce_types: columns {missing} are missing")
    return df.withColumns({c: coerce(c, kind) for c, kind in types.items()})


def fit_clip_bounds(df: DataFrame, rules: Mapping[str, tuple[float, float]]) -> dict[str, tuple[float, float]]:
    """Exact percentile bounds (linear interpolation) for every clipped column."""
    present = {c: r for c, r in rules.items() if c in df.columns}
    if not present:
        return {}
    wanted = {c: [lo / 100.0, hi / 100.0] for c, (lo, hi) in present.items()}
    return {c: (lo, hi) for c, (lo, hi) in exact_quantiles(stored_columns(df, list(wanted)), wanted).items()}


def fit_clip_bounds_approx(
    df: DataFrame, rules: Mapping[str, tuple[float, float]], accuracy: int = 10000
) -> dict[str, tuple[float, float]]:
    """Approximate percentile bounds with bounded memory, for very large tables."""
    present = {c: r for c, r in rules.items() if c in df.columns}
    if not present:
        return {}
    aggs = []
    for c, (lo, hi) in present.items():
        x = F.col(c).cast("double")
        aggs += [
            F.percentile_approx(x, F.lit(lo / 100.0), F.lit(accuracy)).alias(f"{c}__lo"),
            F.percentile_approx(x, F.lit(hi / 100.0), F.lit(accuracy)).alias(f"{c}__hi"),
        ]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in present}


def clip(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Winsorise to the given bounds; null stays null (``least`` alone would fill it)."""
    exprs = {}
    for col, (lo, hi) in bounds.items():
        if col not in df.columns:
            continue
        x = F.col(col).cast("double")
        clipped = x
        if lo is not None:
            clipped = F.when(clipped < F.lit(lo), F.lit(lo)).otherwise(clipped)
        if hi is not None:
            clipped = F.when(clipped > F.lit(hi), F.lit(hi)).otherwise(clipped)
        exprs[col] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(clipped)
    return df.withColumns(exprs) if exprs else df


# ---------------------------------------------------------------- the sequence


@dataclass
class CleaningModel:
    """Fitted cleaning: the spec plus the statistics frozen from training rows."""

    spec: CleaningSpec
    fills: dict[str, Any] = field(default_factory=dict)
    frequent: dict[str, list[Any]] = field(default_factory=dict)
    clip_bounds: dict[str, tuple[float, float]] = field(default_factory=dict)
    stats: str = "frozen"
    impute: bool = True
    cast: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        """Clean ``df``: id and label (when present) lead, then the whitelisted columns."""
        out, used = clean(
            df,
            self.spec,
            fitted=None if self.stats == "batch" else self,
            impute_missing=self.impute,
            cast=self.cast,
        )
        # A column without any value in the batch has no fill of its own; the training fill stands in.
        gaps = {c: self.fills[c] for c, v in used.fills.items() if v is None and self.fills.get(c) is not None}
        return out.fillna(gaps) if gaps and self.impute else out

    def to_json(self) -> str:
        d = asdict(self)
        return json.dumps(d, default=str)

    @staticmethod
    def from_json(text: str) -> CleaningModel:
        d = json.loads(text)
        spec = CleaningSpec(**d.pop("spec"))
        d["clip_bounds"] = {k: tuple(v) for k, v in d.get("clip_bounds", {}).items()}
        return CleaningModel(spec=spec, **d)


def apply_steps(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Run custom table-to-table functions in order (``DataFrame.transform``)."""
    for step in steps:
        df = df.transform(step)
    return df


def clean(
    df: DataFrame,
    spec: CleaningSpec,
    fitted: CleaningModel | None = None,
    impute_missing: bool = True,
    cast: bool = True,
    steps: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> tuple[DataFrame, CleaningModel]:
    """Select, map, impute, parse money, merge rare, cast, clip.

    With ``fitted`` the frozen statistics are used; otherwise they are taken
    from ``df``. ``impute_missing=False, cast=False`` gives the profiling view,
    where gaps stay visible. ``steps`` are custom table functions run right
    after the selection.
    """
    carry = [c for c in (spec.id_column, spec.label) if c]
    out = apply_steps(select_features(df, spec.keep_features, carry=carry), steps)
    out = apply_mappings(out, spec.value_mappings, label=spec.label)
    fills: dict[str, Any] = {}
    if impute_missing:
        rules = {c: r for c, r in spec.missing_handling.items() if c not in carry}
        out, fills = impute(out, rules, fills=fitted.fills if fitted else None, id_col=spec.id_column)
    out = parse_money_columns(out, spec.money_columns)
    out, frequent = merge_rare(out, spec.rare_categories, frequent=fitted.frequent if fitted else None)
    if cast:
        out = coerce_types(out, {c: k for c, k in spec.type_coercion.items() if c in out.columns})
    bounds = fitted.clip_bounds if fitted else fit_clip_bounds(out, spec.clip_features)
    out = clip(out, bounds)
    model = CleaningModel(spec=spec, fills=fills, frequent=frequent, clip_bounds=bounds,
                          impute=impute_missing, cast=cast)
    return out, model


def fit_cleaning(df: DataFrame, spec: CleaningSpec, stats: str = "frozen") -> CleaningModel:
    """Fit the cleaning statistics on ``df`` (training rows)."""
    _, model = clean(df, spec)
    model.stats = stats
    return model
