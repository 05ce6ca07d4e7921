"""Writing job outputs as Parquet tables in fresh run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.session import output_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder ``path`` (fails if it exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh output folder for job ``name`` and read it back.

    This both records the job's output and cuts the lineage for later stages.
    """
    path = write_table(df, output_dir(spark, name))
    return spark.read.parquet(path)
