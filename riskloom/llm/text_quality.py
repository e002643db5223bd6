"""Quality rules: exact text statistics, fixed rules, and robust multivariate outliers.

Documents of one language and source resemble each other, so what is odd is
judged within that group. Each group's centre and covariance come from the
minimum-covariance-determinant estimate: the half or more of its documents that
lie closest together. Every step is an aggregate over all documents; only the
small matrix inversions run in Python, one group per row. A document whose
squared Mahalanobis distance from its group is extreme is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.arrow_batches import slices
from riskloom.llm.text_arrays import WHITE_SPACE, TextBytes, mixed, windows
from riskloom.llm.stored_tables import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Share of a group's documents that the estimate rests on.
CORE_SHARE = 0.75
#: Concentration steps; each lowers the determinant, and they settle within a few.
STEPS = 4
#: Groups with fewer documents are judged by their whole language, and small languages by all documents.
MIN_GROUP = 100
#: Share of ordinary documents, were their statistics normal, that lie nearer than the farthest one kept.
KEPT_SHARE = 0.9999
#: Words added at a typical value to each ratio, so that short texts are not outliers by chance.
PRIOR_WORDS = 60.0
#: The same for symbols, which clean texts lack whatever their length.
SYMBOL_PRIOR_WORDS = 20.0
#: Least standard deviations of the transformed word length, symbols, repeated lines and repeated words. Most
#: documents have no symbols or repeats at all, which would leave the estimate singular; a few repeats are harmless.
LEAST_SPREAD = (0.1, 0.05, 0.12, 0.12)


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the columns of ``STATISTICS`` to ``docs``, computed over whole texts; a null text has none of them.

    ``n_words`` are runs without ASCII white space, ``word_chars`` their code
    points, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside 5-word runs found at least twice. Columns
    of ``docs`` with these names are replaced.
    """

    @F.arrow_udf("array<long>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = [
            _measure(TextBytes(b.column("t"))) for b in slices([pa.record_batch([texts], ["t"])], "t")
        ]
        values = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), np.int64)
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(STATISTICS)).cast(pa.list_(pa.int64()))

    columns = [c for c in docs.columns if c not in STATISTICS]
    measured = docs.select(*columns, measure(text_column).alias("_measured"))
    return measured.select(*columns, *[F.col("_measured")[i].alias(name) for i, name in enumerate(STATISTICS)])


def _measure(texts: TextBytes) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    data, count = texts.data, len(texts.begins) - 1
    space = WHITE_SPACE[data]
    begin, end = texts.spans(space)
    owner = texts.text_of(begin)
    starts, runs = windows(texts.hashes(begin, end), owner, 5)
    again = _repeated(runs + mixed(owner[starts].astype(np.uint64)))
    cover = np.zeros(len(begin) + 1, np.int32)
    np.add.at(cover, starts[again], 1)
    np.add.at(cover, starts[again] + 5, -1)
    in_run = np.cumsum(cover[:-1]) > 0

    line_begin, line_end = texts.spans(data == 10)  # empty lines have no word
    words_before = np.concatenate([[0], np.cumsum(~space)])
    full = words_before[line_end] > words_before[line_begin]
    line_begin, line_end = line_begin[full], line_end[full]
    line_owner = texts.text_of(line_begin)
    lines = texts.hashes(line_begin, line_end) + mixed(line_owner.astype(np.uint64))
    duplicate = np.ones(len(lines), bool)
    duplicate[np.unique(lines, return_index=True)[1]] = False
    return np.stack(
        [
            np.bincount(owner, minlength=count),
            texts.per_text(~space & (data & 0xC0 != 0x80)),
            texts.per_text(SYMBOLS[data]),
            np.bincount(line_owner[duplicate], minlength=count),
            np.bincount(owner[in_run], minlength=count),
            np.bincount(line_owner, minlength=count),
        ],
        axis=1,
    ).astype(np.int64)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = np.diff(values[order]) == 0
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _chi_square(size: int, share: float) -> float:
    """Quantile of the chi-square distribution, by Wilson and Hilferty's approximation."""
    part = 2 / (9 * size)
    return size * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


def _features() -> list[Column]:
    """Transformed statistics in units of their ``LEAST_SPREAD``."""
    words = F.col("n_words") + PRIOR_WORDS
    transformed = [
        F.log((F.col("word_chars") + PRIOR_WORDS * 5.5) / words) * 2,
        F.sqrt(F.col("n_symbols") / (F.col("n_words") + SYMBOL_PRIOR_WORDS)),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
        F.sqrt(F.col("n_repeat_words") / words),
    ]
    return [x / spread for x, spread in zip(transformed, LEAST_SPREAD, strict=True)]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of array ``x`` under ``centre`` and row-major ``precision``."""
    gaps = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return reduce(add, [gaps[i] * gaps[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size)])


def _with_precision(estimates: DataFrame, size: int) -> DataFrame:
    """Replace averaged products by the inverse covariance, one group per row; each feature's variance grows by 1."""

    @F.pandas_udf("array<double>")
    def invert(centre: pd.Series, products: pd.Series) -> pd.Series:
        def one(m: np.ndarray, p: np.ndarray) -> np.ndarray:
            covariance = np.reshape(p, (size, size)) - np.outer(m, m)
            return np.linalg.inv(covariance + np.eye(size)).ravel()

        return pd.Series([one(m, p) for m, p in zip(centre, products, strict=True)])

    return estimates.withColumn("precision", invert("centre", "products")).drop("products")


def outlier_distances(rows: DataFrame, groups: list[str], features: list[Column]) -> DataFrame:
    """Each row's squared robust distance from its group, as column ``distance``.

    ``rows`` must be cheap to read again (a stored table), as each step of the
    estimate aggregates all of them. Null group values form groups of their own.
    Groups under ``MIN_GROUP`` rows are judged by the estimate for all rows with
    their first group value, or for the whole table if those are too few as well.
    Small tables are judged too: every variance has a least value.
    What is known of each group is stored before it is joined with the rows, so
    rows are not shuffled for it unless there are very many groups.
    """
    size = len(features)
    keys = F.struct(*[F.coalesce(F.col(g).cast("string"), F.lit("\0")).alias(f"g{i}") for i, g in enumerate(groups)])
    x = rows.withColumns({"x": F.array(*[f.cast("double") for f in features]), "own": keys})
    counts = x.groupBy("own").count().withColumn("wide", F.struct(F.col("own.g0").alias("wide")))
    of_wide = F.sum("count").over(Window.partitionBy("wide"))
    pools = F.to_json("own"), F.to_json("wide"), F.lit("all")
    pool = F.when(F.col("count") >= MIN_GROUP, pools[0]).when(of_wide >= MIN_GROUP, pools[1]).otherwise(pools[2])
    chosen = stored(counts.select("own", pool.alias("pool"), F.array(*pools).alias("within")))
    # A pool's estimate rests on all rows within it, also on those of groups with an estimate of their own.
    members = chosen.select("own", F.explode("within").alias("pool")).join(chosen.select("pool").distinct(), "pool", "left_semi")
    points = x.select("own", "x").join(stored(members), "own").drop("own")
    middle = [F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(size)]
    estimates = points.groupBy("pool").agg(F.array(*middle).alias("centre")).withColumn(
        "precision", F.array(*[F.lit(float(i == j)) for i in range(size) for j in range(size)])
    )
    estimates = stored(estimates)
    for _ in range(STEPS):
        near = points.join(estimates, "pool").select("pool", "x", _distance(size).alias("d"))
        limits = near.groupBy("pool").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit"))
        core = near.join(stored(limits), "pool").where("d <= limit")
        estimates = core.groupBy("pool").agg(
            F.array(*[F.avg(F.col("x")[i]) for i in range(size)]).alias("centre"),
            F.array(*[F.avg(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(size)]).alias("products"),
        )
        estimates = stored(_with_precision(estimates, size))
    far = points.join(estimates, "pool").withColumn("d", _distance(size))
    # The core's covariance is too small by a factor that the median distance shows: it should be
    # near the chi-square median.
    scales = far.groupBy("pool").agg(
        (F.percentile_approx("d", 0.5, 1000) / _chi_square(size, 0.5)).alias("scale")
    )
    distance = _distance(size) / F.greatest("scale", F.lit(1.0))
    judged = x.join(chosen.drop("within"), "own").join(stored(estimates.join(scales, "pool")), "pool")
    return judged.withColumn("distance", distance).drop("x", "own", "pool", "centre", "precision", "scale")


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Statistics, distance and verdict per document.

    ``base_failed`` marks texts under 10 words or with more than 20 % of their
    words in repeated 5-word runs; null and empty texts are among them. Others
    are ``kept`` unless they are far outliers of their language and source.
    Repeated rows are judged one by one, alike.
    """
    columns = [F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), *[F.col(g).alias(f"_{g}") for g in groups]]
    measured = stored(text_statistics(docs.select(*columns)).drop("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    passing = outlier_distances(measured.where("not base_failed"), [f"_{g}" for g in groups], _features())
    failing = measured.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    farthest = _chi_square(len(_features()), KEPT_SHARE)
    verdict = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest)
    return passing.unionByName(failing).withColumn("kept", verdict).drop(*[f"_{g}" for g in groups])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).drop("n_lines")
