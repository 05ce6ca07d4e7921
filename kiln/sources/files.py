"""Files in any store that Spark reaches, through its Hadoop file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    system, located = _located(spark, path)
    return system.exists(located)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, located = _located(spark, path)
    return system.exists(located) and system.getFileStatus(located).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    system, located = _located(spark, path)
    return system.getContentSummary(located).getLength()


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file that the caller holds in memory; fails if it exists."""
    system, located = _located(spark, path)
    out = system.create(located, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate data. Only for folders that the caller wrote itself."""
    system, located = _located(spark, path)
    system.delete(located, True)


def share_with_tasks(spark: SparkSession, path: str) -> str:
    """Have Spark copy a file to every executor. Tasks open the copy at
    ``pyspark.SparkFiles.get(name)``, where name is what this returns."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]
