"""Words of scan findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.unlisted_words import split_with_unlisted
from kiln.sources.tables import read_table

# Phrases that say that nothing was found, which stay whole.
NOTHING_FOUND = ["未发现明显异常", "未发现异常", "未见异常", "未见明显异常", "未检出明显异常", "未检出异常", "阴性", "阳性", "未检出", "正常"]


def findings_unlisted_words(spark: SparkSession, folder: str, phrases: Sequence[str] = NOTHING_FOUND) -> DataFrame:
    """Each finding cut into words, and those of its words that the word list lacks: candidates
    to extend the list with."""
    findings = read_table(spark, folder, "scan_findings").select(F.col("finding_id").alias("id"), F.col("body").alias("text"))
    return split_with_unlisted(findings, read_table(spark, folder, "finding_words"), phrases).withColumnRenamed("id", "finding_id")
