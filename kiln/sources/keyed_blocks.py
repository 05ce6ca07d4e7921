"""Keyed sparse blocks: ``user:yyyyMMdd,dimension,type,label,id:value ...``.

One line per block. The feature field holds space-separated pairs and never a
comma, so the lines read back as five comma-separated fields with a fixed
schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_SCHEMA = "key string, dimension bigint, type string, label int, features string"


def block_lines(df: DataFrame, key: str, dimension: str, type_: str, label: str,
                features: str) -> DataFrame:
    """One ``value`` text column per block."""
    return df.select(F.concat_ws(",", F.col(key), F.col(dimension).cast("string"), F.col(type_),
                                 F.col(label).cast("string"), F.coalesce(F.col(features), F.lit("")))
                     .alias("value"))


def write_blocks(df: DataFrame, path: str) -> str:
    """Write (key, dimension, type, label, features) rows as block lines in gzip files."""
    block_lines(df, "key", "dimension", "type", "label", "features").write \
        .mode("errorifexists").text(path, compression="gzip")
    return path


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read block lines back as (key, dimension, type, label, features)."""
    df = spark.read.schema(BLOCK_SCHEMA).option("sep", ",").option("quote", "\u0000") \
        .option("mode", "FAILFAST").csv(path)
    return df.withColumn("features", F.coalesce(F.col("features"), F.lit("")))
