"""Correlations between attributes that are stored as rows, one for each value of an entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.parquet_io import materialize

# What means of the same value may differ by, as a share of it.
ROUNDING = 1e-12


def attribute_means(df: DataFrame) -> DataFrame:
    """The mean ``x`` of an entity's values of an attribute, from rows of entity, attribute and value.

    Equal values are counted first and added up in order of size, so that the mean depends on the
    values alone, and not on the order of rows."""
    counted = df.dropna().groupBy("entity", "attribute", "value").agg(F.count(F.lit(1)).alias("times"))
    values = counted.groupBy("entity", "attribute").agg(F.array_sort(F.collect_list(F.struct("value", "times"))).alias("own"))
    total = F.aggregate("own", F.lit(0.0), lambda sum_, v: sum_ + v["value"] * v["times"])
    times = F.aggregate("own", F.lit(0).cast("long"), lambda sum_, v: sum_ + v["times"])
    # A single value is its own mean, whatever rounding would make of it.
    return values.select("entity", "attribute", F.when(F.size("own") == 1, F.get("own", F.lit(0))["value"]).otherwise(total / times).alias("x"))


def attribute_links(df: DataFrame) -> DataFrame:
    """How any two attributes go together: a, b (a before b), n (entities that have both, two at
    least) and corr, the Pearson correlation of their means over these entities; null if one of
    the attributes is the same for all of them (to 12 digits, as means are rounded).

    An entity gives a row for each pair of its own attributes, which tasks add up before they
    shuffle: what is shuffled depends on the number of attributes, not of entities."""
    means = materialize(df.sparkSession, attribute_means(df), "attribute-means")
    left = means.select("entity", F.col("attribute").alias("a"), "x")
    right = means.select("entity", F.col("attribute").alias("b"), F.col("x").alias("y"))
    pairs = left.join(right, "entity").where(F.col("a") < F.col("b"))
    # Means that are equal in decimals may differ in their last bits.
    spread = lambda v: F.max(v) - F.min(v) > ROUNDING * F.max(F.abs(v))
    varied = spread("x") & spread("y")
    corr = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    sums = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), varied.alias("varied"), corr.alias("corr")).where("n > 1")
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "corr"))
    return sums.select("a", "b", "n", F.when(F.col("varied") & F.col("corr").isNotNull(), within).alias("corr"))
