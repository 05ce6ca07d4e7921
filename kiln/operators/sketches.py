"""Quantiles of any range of days from small stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a summary: ranks are off by about 0.4 % of the rows, however many are merged.
SKETCH_SIZE = 800


def daily_sketches(rows: DataFrame, value: str, by: Sequence[str], day: str) -> DataFrame:
    """One KLL sketch of ``value`` for each group and day, with its number of rows n. Null
    values don't count."""
    return rows.where(F.col(value).isNotNull()).groupBy(*by, day).agg(
        F.count(value).alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"))


def trailing_quantiles(sketches: DataFrame, by: Sequence[str], day: str, days: int, probabilities: Sequence[float], out: str) -> DataFrame:
    """For each group and day of ``sketches`` the quantiles of the last ``days`` days up to it: by, day,
    probability, n and ``out``. Only the sketches are read."""
    later = F.explode(F.sequence(day, F.date_add(day, days - 1)))
    spread = sketches.select(*by, day, later.alias("_day"), "n", "sketch").withColumn("_own", F.col(day) == F.col("_day")).drop(day)
    merged = spread.groupBy(*by, F.col("_day").alias(day)).agg(
        F.max("_own").alias("_own"), F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")).where("_own")
    quantiles = F.array(*[F.struct(F.lit(p).alias("probability"), F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(out)) for p in probabilities])
    return merged.select(*by, day, "n", F.inline(quantiles)).select(*by, day, "probability", "n", out)
