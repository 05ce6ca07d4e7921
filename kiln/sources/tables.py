"""Parquet tables, with an exact file-order key when a job needs row order.

Several operators number values "by first appearance" or keep the "first"
value, so they need the position of every row in the input files. Parquet
scans expose ``_metadata.row_index`` (position inside a file); adding the
number of rows in all files that sort before it gives an exact 0-based global
position with no sort and no single-partition window. The offsets table has
one row per input file, so broadcasting it is bounded by the file listing the
driver already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER_COL = "_order"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               with_order: bool = False, order_col: str = ORDER_COL) -> DataFrame:
    """Read table ``name`` from ``folder``; optionally add its file-order column."""
    df = spark.read.parquet(table_path(folder, name))
    return with_file_order(df, order_col) if with_order else df


def with_file_order(df: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Add ``order_col``: the row's 0-based position across files in name order.

    ``df`` must be a direct Parquet scan (the ``_metadata`` column is only
    available there).
    """
    columns = df.columns
    located = df.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_file")
            .select(*columns, (F.col("_offset") + F.col("_pos")).alias(order_col)))
