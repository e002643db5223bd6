"""Encoders fitted once on training rows, then frozen and applied to any batch.

Vocabulary-sized state (frequency shares, target codes, ordinal indexes) stays
a DataFrame with one row per (column, value), so a column with very many
distinct values never passes through the driver. One lookup applies the codes
of all columns (see ``value_codes``). Fixed-size state (means, deviations,
bin edges, one-hot vocabularies, which become columns) is kept as plain
numbers and written as JSON.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.expressions import sanitize_name
from riskloom.operators.quantiles import exact_quantiles, stored_columns
from riskloom.operators.ranking import sorted_positions
from riskloom.operators.value_codes import ValueCodes, as_text, attach_codes, code_sizes
from riskloom.session import shared_folder
from riskloom.sources.sinks import read_json, write_json


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows: every listed column's value as text, one row per input row."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")


def _computed(table: DataFrame) -> DataFrame:
    """A table of codes, computed once for all lookups that read it."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


# ---------------------------------------------------------------- scaling


@dataclass
class StandardScalerModel:
    """(x - mean) / sd with the population sd of training values; sd 0 is treated as 1."""

    stats: dict[str, tuple[float | None, float | None]]

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        exprs = {}
        for c, (mean, sd) in self.stats.items():
            scale = 1.0 if not sd else sd
            exprs[prefix + c] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)
        return df.withColumns(exprs)


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> StandardScalerModel:
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}__m") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s") for c in columns],
    ).first()
    return StandardScalerModel({c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns})


# ---------------------------------------------------------------- one-hot


@dataclass
class OneHotModel:
    """One 0/1 column per training category (null included); unseen values give all zeros."""

    vocab: dict[str, list[str | None]]

    def column_names(self, col: str, prefix: str = "oneh__") -> list[str]:
        return [f"{prefix}{col}_{'nan' if v is None else v}" for v in self.vocab[col]]

    def transform(self, df: DataFrame, prefix: str = "oneh__") -> DataFrame:
        exprs = {}
        for col, values in self.vocab.items():
            for v, name in zip(values, self.column_names(col, prefix)):
                exprs[name] = as_text(col).eqNullSafe(F.lit(v)).cast("int")
        return df.withColumns(exprs)

    def transform_long(self, df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
        """One row per (row, category) with its flag: a projection, no join."""
        cells = [
            F.struct(F.lit(v).cast("string").alias("category"), as_text(col).eqNullSafe(F.lit(v)).cast("int").alias("flag"))
            for v in self.vocab[col]
        ]
        return df.select(*keep, F.explode(F.array(*cells)).alias("_cell")).select(*keep, "_cell.category", "_cell.flag")


def fit_one_hot(df: DataFrame, columns: Sequence[str]) -> OneHotModel:
    """Sorted vocabulary per column, null included. Each category becomes a column, so all are kept."""
    values = _long_values(df, columns).distinct()
    vocab: dict[str, list[str | None]] = {c: [] for c in columns}
    for r in values.collect():
        vocab[r["column_name"]].append(r["value"])
    for c in vocab:
        vocab[c] = sorted(vocab[c], key=lambda v: (v is None, v or ""))
    return OneHotModel(vocab)


# ---------------------------------------------------------------- frequency, target, ordinal


@dataclass
class TableEncoderModel:
    """Codes per (column_name, value) in a DataFrame; ``default`` for values absent from it."""

    table: DataFrame
    default: dict[str, float | None]
    kind: str

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None, prefix: str = "") -> DataFrame:
        return encode_values(df, {prefix: self}, columns)

    def codes(self, columns: Sequence[str], prefix: str) -> list[ValueCodes]:
        """The codes of each column, to be looked up as ``{prefix}{column}__code``."""
        sizes = code_sizes(self.table)
        return [
            ValueCodes(c, f"{prefix}{c}__code", self.table.where(F.col("column_name") == c), sizes.get(c, 0)) for c in columns
        ]

    def value(self, column: str, code: Column) -> Column:
        """A column's encoded value, given the code found for it or null."""
        if self.kind == "ordinal":
            return F.when(F.col(column).isNotNull(), F.coalesce(code, F.lit(-1.0)))
        return F.coalesce(code, F.lit(self.default[column]).cast("double"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.table.write.mode("overwrite").parquet(f"{path}/table")
        write_json(spark, {"default": self.default, "kind": self.kind}, f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TableEncoderModel:
        meta = read_json(spark, f"{path}/meta")
        return TableEncoderModel(spark.read.parquet(f"{path}/table"), meta["default"], meta["kind"])


def encode_values(df: DataFrame, models: dict[str, TableEncoderModel], columns: Sequence[str] | None = None) -> DataFrame:
    """Encode columns with several models in one lookup; a model's key is the prefix of its outputs."""
    routed = [(prefix, model, list(columns or model.default)) for prefix, model in models.items()]
    coded = attach_codes(df, [codes for prefix, model, names in routed for codes in model.codes(names, prefix)])
    outputs = {f"{prefix}{c}": model.value(c, F.col(f"{prefix}{c}__code")) for prefix, model, names in routed for c in names}
    return coded.withColumns(outputs).drop(*[f"{name}__code" for name in outputs])


def fit_frequency(df: DataFrame, columns: Sequence[str]) -> TableEncoderModel:
    """Share of training rows per value (null is a value); unseen values get 0."""
    n = df.count()
    table = (
        _long_values(df, columns)
        .groupBy("column_name", "value")
        .agg((F.count(F.lit(1)) / F.lit(float(n))).alias("code"))
    )
    return TableEncoderModel(_computed(table), {c: 0.0 for c in columns}, "frequency")


def shrunk_code(n: Column, s: Column, prior_mean: Column) -> Column:
    """Empirical-Bayes mean label for a category with n rows and label sum s.

    With m = s/n, v = m(1-m), M the prior mean and V = M(1-M):
    lambda = nV / (nV + v) and the code is lambda*m + (1-lambda)*M, or M when
    lambda is undefined (including an empty category).
    """
    m = F.try_divide(s.cast("double"), n.cast("double"))
    v = m * (1 - m)
    big_v = prior_mean * (1 - prior_mean)
    lam = F.try_divide(n * big_v, n * big_v + v)
    return F.when((n > 0) & lam.isNotNull(), lam * m + (1 - lam) * prior_mean).otherwise(prior_mean)


def fit_target(df: DataFrame, columns: Sequence[str], label: str) -> TableEncoderModel:
    """Shrunken mean label per value (null is a value); unseen values get the global mean."""
    prior = df.agg(F.avg(F.col(label).cast("double"))).first()[0]
    pairs = df.select(
        F.col(label).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in columns])).alias("p"),
    ).select("p.column_name", "p.value", "_y")
    table = pairs.groupBy("column_name", "value").agg(
        shrunk_code(F.count(F.lit(1)), F.sum("_y"), F.lit(prior)).alias("code")
    )
    return TableEncoderModel(_computed(table), {c: prior for c in columns}, "target")


def target_encode_out_of_fold(
    df: DataFrame, columns: Sequence[str], label: str, fold: str, prefix: str = ""
) -> DataFrame:
    """Cross-fitted target codes: a row in fold f is encoded from the rows outside f only.

    Counts and label sums per (column, value, fold) and per fold are combined
    into out-of-fold totals (all minus own fold) and joined back on
    (column, value, fold); a row's own label never enters its code.
    """
    y = F.col(label).cast("double")
    per_fold = df.groupBy(fold).agg(F.count(F.lit(1)).alias("_fn"), F.sum(y).alias("_fs"))
    totals = per_fold.agg(F.sum("_fn").alias("_tn"), F.sum("_fs").alias("_ts"))
    # One row per fold: a table as small as the fold count.
    fold_prior = per_fold.select(
        fold, ((totals.select("_ts").scalar() - F.col("_fs")) / (totals.select("_tn").scalar() - F.col("_fn"))).alias("_prior")
    )
    pairs = df.select(
        fold, y.alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in columns])).alias("p"),
    ).select(fold, "p.column_name", "p.value", "_y")
    cell = pairs.groupBy("column_name", "value", fold).agg(F.count(F.lit(1)).alias("_cn"), F.sum("_y").alias("_cs"))
    value_tot = Window.partitionBy("column_name", "value")
    cell = cell.withColumns({"_vn": F.sum("_cn").over(value_tot), "_vs": F.sum("_cs").over(value_tot)})
    # A row's own (value, fold) cell always exists, so every row finds its code;
    # a value seen only in the row's fold gets the out-of-fold prior.
    codes = cell.join(F.broadcast(fold_prior), fold, "inner").select(
        "column_name", "value", fold,
        shrunk_code(F.col("_vn") - F.col("_cn"), F.col("_vs") - F.col("_cs"), F.col("_prior")).alias("code"),
    )
    codes = _computed(codes)
    sizes = code_sizes(codes)
    wanted = [ValueCodes(c, f"{prefix}{c}__code", codes.where(F.col("column_name") == c), sizes.get(c, 0)) for c in columns]
    out = attach_codes(df, wanted, by=[fold]).join(F.broadcast(fold_prior), fold, "left")
    outputs = {f"{prefix}{c}": F.coalesce(F.col(f"{prefix}{c}__code"), F.col("_prior")) for c in columns}
    return out.withColumns(outputs).drop("_prior", *[f"{name}__code" for name in outputs])


def fit_ordinal(df: DataFrame, columns: Sequence[str]) -> TableEncoderModel:
    """Index in the sorted non-null training vocabulary; unseen values -1, null stays null."""
    values = _long_values(df, columns).where(F.col("value").isNotNull()).distinct()
    places = sorted_positions(values, "column_name", "value", "code")
    table = places.withColumn("code", F.col("code").cast("double"))
    return TableEncoderModel(table, {c: -1.0 for c in columns}, "ordinal")


# ---------------------------------------------------------------- quantile bins


@dataclass
class QuantileBinModel:
    """Bin = number of inner edges <= x; equal edges collapse; null stays null."""

    edges: dict[str, list[float]] = field(default_factory=dict)

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        exprs = {}
        for c, edges in self.edges.items():
            inner = edges[1:-1]
            x = F.col(c).cast("double")
            count = sum(((x >= F.lit(e)).cast("double") for e in inner), F.lit(0.0))
            exprs[prefix + c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(count)
        return df.withColumns(exprs)


def fit_quantile_bins(df: DataFrame, columns: Sequence[str], n_bins: int = 5) -> QuantileBinModel:
    probs = [i / n_bins for i in range(n_bins + 1)]
    quantiles = exact_quantiles(stored_columns(df, columns), {c: probs for c in columns})
    edges = {}
    for c in columns:
        raw = [e for e in quantiles[c] if e is not None]
        kept: list[float] = []
        for e in raw:
            if not kept or e - kept[-1] > 1e-8:
                kept.append(e)
        edges[c] = kept
    return QuantileBinModel(edges)


# ---------------------------------------------------------------- routing


ENCODER_PREFIXES = ("nums__", "oneh__", "freq__", "targ__", "ordi__", "bins__", "remainder__")


@dataclass
class ColumnEncoderModel:
    """Routes column lists to encoders and passes the rest through, with prefixed names.

    Output order: scaled, one-hot, frequency, target, ordinal, binned, then the
    remaining columns; names are sanitised (every non-word character to '_').
    """

    scale: StandardScalerModel | None
    onehot: OneHotModel | None
    frequency: TableEncoderModel | None
    target: TableEncoderModel | None
    ordinal: TableEncoderModel | None
    binned: QuantileBinModel | None
    inputs: list[str]
    passthrough: list[str]
    keep: list[str]

    def output_columns(self) -> list[tuple[str, str]]:
        """(internal column, sanitised output name) in output order."""
        cols: list[tuple[str, str]] = []
        if self.scale:
            cols += [(f"nums__{c}", f"nums__{c}") for c in self.scale.stats]
        if self.onehot:
            for c in self.onehot.vocab:
                cols += [(n, n) for n in self.onehot.column_names(c)]
        if self.frequency:
            cols += [(f"freq__{c}", f"freq__{c}") for c in self.frequency.default]
        if self.target:
            cols += [(f"targ__{c}", f"targ__{c}") for c in self.target.default]
        if self.ordinal:
            cols += [(f"ordi__{c}", f"ordi__{c}") for c in self.ordinal.default]
        if self.binned:
            cols += [(f"bins__{c}", f"bins__{c}") for c in self.binned.edges]
        cols += [(c, f"remainder__{c}") for c in self.passthrough]
        names = [sanitize_name(n) for _, n in cols]
        if len(set(names)) != len(names):
            dupes = sorted({n for n in names if names.count(n) > 1})
            raise ValueError(f"encoded column names collide after sanitising: {dupes}")
        return [(c, sanitize_name(n)) for c, n in cols]

    def transform(self, df: DataFrame, target_from: str | None = None) -> DataFrame:
        """Encode ``df``. With ``target_from``, target codes are read from columns
        ``{target_from}{col}`` already present (cross-fitted training codes)."""
        out = df
        if self.scale:
            out = self.scale.transform(out, prefix="nums__")
        if self.onehot:
            out = self.onehot.transform(out)
        tables = {"freq__": self.frequency, "targ__": self.target, "ordi__": self.ordinal}
        if self.target and target_from is not None:
            out = out.withColumns({f"targ__{c}": F.col(f"{target_from}{c}") for c in self.target.default})
            tables["targ__"] = None
        out = encode_values(out, {prefix: model for prefix, model in tables.items() if model})
        if self.binned:
            out = self.binned.transform(out, prefix="bins__")
        return out.select(*self.keep, *[F.col(c).alias(n) for c, n in self.output_columns()])


def fit_column_encoder(
    df: DataFrame,
    spec,
    label: str | None,
    keep: Sequence[str] = (),
) -> ColumnEncoderModel:
    """Fit every encoder the spec names on ``df``; other input columns pass through."""
    present = [c for c in df.columns if c not in keep]

    def pick(cols: Sequence[str]) -> list[str]:
        return [c for c in cols if c in present]

    routed = set(pick(spec.scale) + pick(spec.onehot) + pick(spec.frequency) + pick(spec.target)
                 + pick(spec.ordinal) + pick(spec.binned))
    return ColumnEncoderModel(
        scale=fit_standard_scaler(df, pick(spec.scale)) if pick(spec.scale) else None,
        onehot=fit_one_hot(df, pick(spec.onehot)) if pick(spec.onehot) else None,
        frequency=fit_frequency(df, pick(spec.frequency)) if pick(spec.frequency) else None,
        target=fit_target(df, pick(spec.target), label) if pick(spec.target) and label else None,
        ordinal=fit_ordinal(df, pick(spec.ordinal)) if pick(spec.ordinal) else None,
        binned=fit_quantile_bins(df, pick(spec.binned)) if pick(spec.binned) else None,
        inputs=present,
        passthrough=[c for c in present if c not in routed],
        keep=list(keep),
    )
