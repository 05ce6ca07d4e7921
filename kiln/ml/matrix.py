"""Matrix products over tables.

A matrix is either a table of fixed-length array rows (one row per matrix
row) or coordinates ``(i, j, value)``. Products of a tall matrix with its
own transpose, or with a vector, are aggregations over rows: each task sums
its rows' outer products (a k x k partial) and the partials are combined, so
the shuffle carries k*k numbers per task, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, vector: str) -> DataFrame:
    """(i, j, value) of A^T A for the array column ``vector`` (rows of A).

    Each task multiplies its rows batch by batch and hands on one k x k sum. Null
    vectors take no part; null elements count as 0.
    """
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch["e"]
            for k, same in rows.groupby(rows.map(len)):
                a = np.stack(same.to_numpy())
                sums[k] = sums.get(k, 0.0) + a.T @ a
        for k, total in sums.items():
            i, j = np.indices((k, k))
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    elements = F.transform(vector, lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))
    parts = df.where(F.size(vector) > 0).select(elements.alias("e")).mapInPandas(multiply, "i int, j int, value double")
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"))


def coordinate_product(a: DataFrame, b: DataFrame, trans_a: bool = False, trans_b: bool = False) -> DataFrame:
    """C = op(A) op(B) for coordinate tables (i, j, value); joins on the shared index."""
    if trans_a:
        a = a.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")
    if trans_b:
        b = b.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")
    left = a.select(F.col("i"), F.col("j").alias("_k"), F.col("value").alias("_a"))
    right = b.select(F.col("i").alias("_k"), F.col("j"), F.col("value").alias("_b"))
    return left.join(right, "_k").groupBy("i", "j").agg(F.sum(F.col("_a") * F.col("_b")).alias("value"))


def logistic_gradient(df: DataFrame, vector: str, label: str, dim: int,
                      weights: list[float] | None = None, bias: float = 0.0) -> DataFrame:
    """Full-table gradient of the logistic loss of a linear model.

    G = -(y - sigmoid(e.w + b)) per row; dW[j] = sum e[j] G; db = sum G.
    Returns (j, grad) with j = -1 for the bias.
    """
    w = F.array(*[F.lit(float(x)) for x in (weights or [0.0] * dim)])
    e = F.col(vector)
    score = F.aggregate(F.zip_with(e, w, lambda x, y: x.cast("double") * y), F.lit(0.0),
                        lambda acc, v: acc + v) + F.lit(bias)
    g = df.select(vector, (-(F.col(label) - 1 / (1 + F.exp(-score)))).alias("_g"))
    per_j = g.select(F.posexplode(vector).alias("j", "_v"), "_g").groupBy("j").agg(
        F.sum(F.col("_v").cast("double") * F.col("_g")).alias("grad"))
    bias_row = g.agg(F.sum("_g").alias("grad")).select(F.lit(-1).alias("j"), "grad")
    return per_j.select(F.col("j").cast("int"), "grad").unionByName(
        bias_row.select(F.col("j").cast("int"), "grad"))
