"""Codes of text values, looked up for many columns of a table in one go.

Codes of columns with few values are broadcast, so the table stays where it is.
Columns with more values than that share one lookup: only their values and a
row number are shuffled to the codes, and the table itself once, to take the
codes in. How much is broadcast is decided by the measured size of the codes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_path

#: Most bytes of codes that one lookup broadcasts, over all columns together.
BROADCAST_BYTES = 64 << 20
#: What a code takes in memory besides its value's text.
CODE_BYTES = 64


@dataclass(frozen=True)
class ValueCodes:
    """The codes of one column: rows of ``value`` (text or null), ``code`` and the lookup's ``by`` columns."""

    column: str
    output: str
    codes: DataFrame
    size: int


def as_text(column: str) -> Column:
    return F.col(column).cast("string")


def code_sizes(table: DataFrame) -> dict[str, int]:
    """About how many bytes the codes of each ``column_name`` take when broadcast."""
    size = F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + CODE_BYTES)
    return dict(tuple(row) for row in table.groupBy("column_name").agg(size).collect())


def attach_codes(
    df: DataFrame, wanted: Sequence[ValueCodes], by: Sequence[str] = (), broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """``df`` with each ``output``: the code of the row's value (null matches null), or null where there is none.

    With ``by``, codes also depend on these columns of ``df``, which must not be null.
    """
    large, left = [], broadcast_bytes
    for one in sorted(wanted, key=lambda w: w.size):
        left -= one.size
        if left < 0:
            large.append(one)
            continue
        codes = one.codes.select(
            F.col("value").alias("_value"), F.col("code").alias(one.output), *[F.col(b).alias(f"_by_{b}") for b in by]
        )
        same = reduce(Column.__and__, [F.col(b) == F.col(f"_by_{b}") for b in by], as_text(one.column).eqNullSafe(F.col("_value")))
        df = df.join(F.broadcast(codes), same, "left").drop("_value", *[f"_by_{b}" for b in by])
    return _attach_large(df, large, by) if large else df


def _attach_large(df: DataFrame, wanted: Sequence[ValueCodes], by: Sequence[str]) -> DataFrame:
    path = work_path(df.sparkSession, "numbered", uuid.uuid4().hex)
    # Stored, so that a row keeps its number when a lost task is computed again.
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = df.sparkSession.read.parquet(path)
    cells = [F.struct(F.lit(i).alias("_which"), as_text(w.column).alias("value")) for i, w in enumerate(wanted)]
    values = numbered.select("_row", *by, F.explode(F.array(*cells)).alias("_cell")).select("_row", *by, "_cell.*")
    codes = reduce(
        DataFrame.unionByName, [w.codes.select("value", "code", *by, F.lit(i).alias("_which")) for i, w in enumerate(wanted)]
    )
    # A value stands in a column of its own for null, as a plain key joins and splits like any other.
    keyed = [t.withColumns({"_null": F.col("value").isNull(), "value": F.coalesce("value", F.lit(""))}) for t in (values, codes)]
    found = keyed[0].join(keyed[1], ["_which", "_null", "value", *by])
    per_row = found.groupBy("_row").agg(*[F.max(F.when(F.col("_which") == i, F.col("code"))).alias(w.output) for i, w in enumerate(wanted)])
    return numbered.join(per_row, "_row", "left").drop("_row")
