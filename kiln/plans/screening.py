"""What goes together in health checks: findings of a screening with blood pressure and blood
values, and the numbers of any two attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.ml.sparse_selection import f_scores
from kiln.operators.attribute_links import attribute_links
from kiln.plans import health
from kiln.sources.tables import ORDER_COL, read_table


def finite_numbers(results: DataFrame) -> DataFrame:
    """Normalised rows whose value is a number, and neither nan nor infinite."""
    return results.where(F.col("is_number") & ~F.isnan("number") & (F.abs("number") != float("inf")))


def screening_features(results: DataFrame) -> DataFrame:
    """vid, table_id, term and value: a number of an attribute (term null; a person's first in
    file order), or 1 for each text that an attribute has. Missing values give none."""
    rows = health.with_normalized(results)
    numbers = finite_numbers(rows).groupBy("vid", "table_id").agg(F.min_by("number", ORDER_COL).alias("value"))
    terms = rows.where(~F.col("is_number") & F.col("value").isNotNull()).select("vid", "table_id", F.col("value").alias("term")).distinct()
    return numbers.select("vid", "table_id", F.lit(None).cast("string").alias("term"), "value").unionByName(terms.withColumn("value", F.lit(1.0)))


def screening_feature_ranking(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Every feature of the screenings, ranked by how well it alone predicts each target; with ``k``,
    the best k of each. People count for a target if they were screened and it is known."""
    results = read_table(spark, folder, "screening_results", with_order=True)
    cleaned = health.clean_targets(read_table(spark, folder, "screening_targets"))
    known = health.long_targets(cleaned).where("value is not null and value != -1").join(results.select("vid").distinct(), "vid", "left_semi")
    value = F.when(F.col("target") == "triglyceride", F.log1p("value")).otherwise(F.col("value"))
    ranked = f_scores(screening_features(results), known.select("vid", "target", value.alias("value")), "vid", ["table_id", "term"])
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def health_attribute_links(spark: SparkSession, folder: str) -> DataFrame:
    """Which attributes of exams and screenings go together across people: the correlation of
    every two attributes with numbers."""
    results = read_table(spark, folder, "exam_results").unionByName(read_table(spark, folder, "screening_results"))
    numbers = finite_numbers(health.with_normalized(results))
    return attribute_links(numbers.select(F.col("vid").alias("entity"), F.col("table_id").alias("attribute"), F.col("number").alias("value")))
