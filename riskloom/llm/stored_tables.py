"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_path


def stored(table: DataFrame) -> DataFrame:
    """``table``, written and read again.

    A lost executor costs no earlier step. Spark also knows the size of what it
    reads: in joins it broadcasts a small table and shuffles a larger one.
    """
    path = work_path(table.sparkSession, "steps", uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def with_row_keys(table: DataFrame, name: str) -> DataFrame:
    """``table`` with a column ``name`` that holds another integer in each row, the same whenever the rows are read.

    A key is the row's place in its Parquet file. A table that is not read
    straight from Parquet files is stored first.
    """
    if not _is_parquet_scan(table):
        table = stored(table)
    place = table.metadataColumn("_metadata")
    paths = sorted(row[0] for row in table.select(place["file_path"]).distinct().collect())
    files = table.sparkSession.createDataFrame(list(enumerate(paths)), "_file long, _path string")
    placed = table.select("*", place["file_path"].alias("_path"), place["row_index"].alias("_index"))
    key = F.shiftleft("_file", 40) + F.col("_index")
    return placed.join(F.broadcast(files), "_path").select(*table.columns, key.alias(name))


def _is_parquet_scan(table: DataFrame) -> bool:
    plan = table._jdf.queryExecution().analyzed()
    return plan.nodeName() == "LogicalRelation" and plan.simpleString(100).endswith(" parquet")
