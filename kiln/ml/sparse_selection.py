"""How well each of very many sparse features predicts a target by itself.

A feature is zero for everyone who lacks it. Its sums run over the pairs that exist, and
the zeros come in by subtraction, so that no wide table is ever made."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.ordering import with_position
from kiln.sources.parquet_io import materialize

# A share of unexplained variance up to this is rounding.
EXACT = 1e-13


def f_scores(pairs: DataFrame, targets: DataFrame, key: str, feature: Sequence[str]) -> DataFrame:
    """target, the ``feature`` columns, f_score and rank (from 1, best first).

    ``pairs`` holds key, feature columns and value, each feature once a key at most;
    ``targets`` holds key, target and value, for those whom the target is known of. The score is that
    of a linear regression on one feature, F = r^2 (n - 2) / (1 - r^2), infinite for a
    perfect fit. Features that are the same for everyone have no row, nor do
    targets with under three rows or one value."""
    spread = targets.groupBy("target").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.min("value").alias("_low"), F.max("value").alias("_high"))
    spread = spread.where((F.col("n") >= 3) & (F.col("_low") < F.col("_high"))).drop("_low", "_high")
    # One row for each target. Deviations from the mean keep the sums small and exact.
    known = targets.join(F.broadcast(spread), "target").select(key, "target", "n", (F.col("value") - F.col("mean")).alias("y"))
    known = materialize(targets.sparkSession, known, "centred-targets")
    squares = known.groupBy("target").agg(F.sum(F.col("y") * F.col("y")).alias("yy"))
    x, y = F.col("value"), F.col("y")
    sums = pairs.select(key, *feature, "value").join(known, key).groupBy("target", "n", *feature).agg(
        F.count(x).alias("present"), F.min(x).alias("low"), F.max(x).alias("high"), F.sum(x).alias("sx"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    absent = F.col("present") < F.col("n")
    varies = F.when(absent, F.least("low", F.lit(0.0)) < F.greatest("high", F.lit(0.0))).otherwise(F.col("low") < F.col("high"))
    explained = F.col("xy") * F.col("xy") / ((F.col("xx") - F.col("sx") * F.col("sx") / F.col("n")) * F.col("yy"))
    score = F.when(1 - explained <= EXACT, float("inf")).otherwise(explained * (F.col("n") - 2) / (1 - explained))
    scored = sums.where(varies).join(F.broadcast(squares), "target").select("target", *feature, score.alias("f_score"))
    scored = materialize(targets.sparkSession, scored.withColumn("_falling", -F.col("f_score")), "feature-scores")
    ranked = with_position(scored, ["_falling", *feature], ["target"], out="rank")
    return ranked.select("target", *feature, "f_score", (F.col("rank") + 1).alias("rank"))
