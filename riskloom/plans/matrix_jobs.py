"""Profiles of the encoded training matrix, the input that models really see."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.profiling import correlated_pairs, describe, histogram, label_correlation
from riskloom.plans.model_jobs import ID, LABEL, dataset_path, prepare_data
from riskloom.session import work_path

#: Column, number of bins, and the quantiles between which values are kept.
HISTOGRAMS = [
    ("pass__EXT_SOURCE_2", 15, (0.01, 0.999)),
    ("pass__EXPECTED_TERM", 15, (0.0, 0.99)),
    ("pass__OVERFINANCE_AMOUNT", 10, (0.01, 0.99)),
    ("pass__OVERFINANCE_AMOUNT", 10, None),
    ("pass__DAYS_EMPLOYED", 15, (0.001, 1.0)),
    ("targ__OCCUPATION_TYPE", 25, None),
]


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned and encoded training rows with their label; target codes are fitted on all of them.

    Inputs that are not encoded have the prefix ``pass__``.
    """
    matrix = prepare_data(spark, root).where("split = 'train'").drop("split", ID)
    names = {c: c.replace("remainder__", "pass__", 1) for c in matrix.columns if c.startswith("remainder__")}
    return matrix.withColumnsRenamed(names).checkpoint()


def correlated_inputs_path(spark: SparkSession, root: str) -> str:
    """Where ``profile_model_matrix`` keeps the pairs of inputs with a correlation between 0.7 and 1."""
    return f"{dataset_path(spark, root)}-correlated-inputs"


def profile_model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread, quartiles and range of every model input, and its correlation with default.

    Pairs of strongly correlated inputs are stored beside the matrix, at ``correlated_inputs_path``.
    """
    matrix = training_matrix(spark, root)
    inputs = [c for c in matrix.columns if c != LABEL]
    correlated_pairs(matrix, inputs).write.mode("overwrite").parquet(correlated_inputs_path(spark, root))
    related = label_correlation(matrix, inputs, LABEL, top=len(inputs)).drop("rank")
    return describe(matrix, inputs).join(related, "column_name", "left")


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of the most telling model inputs, with and without their extreme tails."""
    work_path(spark)
    matrix = training_matrix(spark, root)
    return reduce(
        DataFrame.unionByName,
        [
            histogram(matrix, name, bins, trim).select(
                F.lit(name).alias("column_name"), F.lit(trim is not None).alias("trimmed"), "bin", "lower", "upper", "n"
            )
            for name, bins, trim in HISTOGRAMS
        ],
    )
