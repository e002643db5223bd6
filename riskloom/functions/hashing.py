"""Portable seeded randomness.

``uniform(salt, id)`` is the first 32 bits of ``md5(salt || ':' || id)`` read
as an unsigned integer and divided by 2^32. It depends only on the salt and the
row's id, never on partitioning or row order, so a rerun, a repartition or a
recomputed partition after a lost executor draws the same value. Each use gets
its own salt so that split, fold and sample draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(salt: str, *cols: str | Column) -> Column:
    """A deterministic draw in [0, 1) from ``salt`` and the given id columns."""
    parts = [F.lit(salt)] + [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def uniform_sql(salt: str, id_expr: str) -> str:
    """The same draw as DuckDB SQL, for oracle queries."""
    return (
        f"(('0x' || substr(md5('{salt}' || ':' || CAST({id_expr} AS VARCHAR)), 1, 8))::BIGINT"
        f" / 4294967296.0)"
    )
