"""Database tables over JDBC: write a DataFrame and read a query back.

The URL, driver and credentials are the caller's; the write is partitioned
by the DataFrame's own partitions and the read can be split on a numeric
column so that no single task reads the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
                properties: dict[str, str] | None = None) -> None:
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """Read the result of ``query``; with ``partition_column`` the read is
    split into ``partitions`` range queries."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
            .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions).load())
