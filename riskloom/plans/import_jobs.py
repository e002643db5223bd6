"""Raw CSV exports in, typed tables out, with a report of what each column holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.tables import CREDIT_TABLES, read_csv_table, table_path


def column_contents(table: DataFrame, name: str) -> DataFrame:
    """``table_name``, ``column_name``, ``n_rows``, ``n_missing`` and exact ``n_distinct`` per column.

    Values are counted per column and value first, so a common value is no burden for one task.
    """
    cells = []
    for field in table.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.FractionalType):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value")))
    counts = table.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.column_name", "cell.value").count()
    missing = F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0))
    return counts.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum("count").alias("n_rows"), missing.alias("n_missing"), F.count("value").alias("n_distinct")
    )


def import_csv_exports(
    spark: SparkSession, exports: str, tables: str, names: tuple[str, ...] = CREDIT_TABLES
) -> DataFrame:
    """Write each export ``{exports}/{name}.csv`` as a typed table below ``tables``, and report its columns.

    All jobs then run on the folder ``tables``. An export is a file or a folder of files.
    """
    reports = []
    for name in names:
        read_csv_table(spark, f"{exports}/{name}.csv", name).write.parquet(table_path(tables, name))
        reports.append(column_contents(spark.read.parquet(table_path(tables, name)), name))
    return reduce(DataFrame.unionByName, reports)
