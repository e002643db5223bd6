"""Column expressions for flags, lookups, sentinels, ratios, money text and casts.

Every helper returns a ``Column`` so that callers compose them inside one
``select``; nothing here leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters that may not appear in a model column name: anything but a letter, digit or underscore.
NON_WORD_PATTERN = r"[^\p{L}\p{Nd}_]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_flag(c: str | Column, value: Any, negate: bool = False) -> Column:
    """0/1 flag for ``c == value``; a missing input gives 0, or 1 with ``negate``."""
    matches = _col(c).eqNullSafe(F.lit(value))
    return (~matches if negate else matches).cast("int")


def lookup(c: str | Column, mapping: Mapping[Any, Any]) -> Column:
    """Dictionary lookup; values absent from ``mapping`` (and null) become null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), _col(c))


def map_values(
    c: str | Column, mapping: Mapping[Any, Any], output_type: T.DataType, name: str
) -> Column:
    """Replace mapped values; keep the rest, which must fit ``output_type``.

    A target of ``None`` (or the text ``nan`` in any case) means missing. An
    unmapped non-null value that cannot take the output type stops the job
    with an error naming the column, rather than mixing types in one column.
    """
    col = _col(c)
    expr = None
    for key, value in mapping.items():
        if value is None or (isinstance(value, str) and value.lower() == "nan"):
            target = F.lit(None).cast(output_type)
        else:
            target = F.lit(value).cast(output_type)
        cond = col == F.lit(key)
        expr = F.when(cond, target) if expr is None else expr.when(cond, target)
    kept = col.try_cast(output_type)
    failure = F.raise_error(
        F.concat(F.lit(f"map_values: column {name} holds unmapped value '"), col.cast("string"), F.lit("'"))
    ).cast(output_type)
    base = F.when(col.isNull(), F.lit(None).cast(output_type))
    expr = base if expr is None else expr.when(col.isNull(), F.lit(None).cast(output_type))
    # A number passes through; text must be named in the mapping, even text that reads as a number.
    return expr.when(kept.isNotNull() & (F.typeof(col) != "string"), kept).otherwise(failure)


def null_sentinel(c: str | Column, sentinel: Any) -> Column:
    """Turn a placeholder value (``'NaN'``, ``365243``, ``0``, ``''``) into null."""
    return F.nullif(_col(c), F.lit(sentinel))


def safe_ratio(a: str | Column, b: str | Column, default: Any = None) -> Column:
    """``a / b`` that is null on a zero divisor or a null operand, or ``default`` then."""
    ratio = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def parse_money(c: str | Column) -> Column:
    """Money text to double: drop every ``$`` and ``,``, trim, and parse a plain number.

    Empty text, anything that is not a plain decimal number (``(5)``, ``5d``,
    ``n/a``, ``nan``, ``inf``) and null give null.
    """
    stripped = F.trim(F.regexp_replace(_col(c), r"[$,]", ""))
    stripped = F.regexp_replace(stripped, r"(?U)^\s+|\s+$", "")  # (?U): all Unicode white space
    return F.when(stripped.rlike(PLAIN_NUMBER_PATTERN), stripped.try_cast("double"))


def coerce(c: str | Column, kind: str) -> Column:
    """Cast to ``int`` (truncating toward zero), ``float``, ``str`` or ``bool``; null stays null.

    As a ``bool``, a number is true unless it is 0, and text unless it is empty, whatever it says.
    """
    col = _col(c)
    if kind == "int":
        return col.cast("int")
    if kind == "float":
        return col.cast("double")
    if kind == "str":
        return col.cast("string")
    if kind == "bool":
        return F.when(F.typeof(col) == "string", F.length(col.cast("string")) > 0).otherwise(
            col.try_cast("double") != 0
        )
    raise ValueError(f"unknown type {kind!r}")


def sanitize_name(name: str) -> str:
    """Replace each non-word character of a column name with ``_``."""
    return re.sub(r"[^\w]", "_", name)


def sanitize_text(c: str | Column) -> Column:
    """The same rule as ``sanitize_name``, applied to text values inside Spark."""
    return F.regexp_replace(_col(c), NON_WORD_PATTERN, "_")
