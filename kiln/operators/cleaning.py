"""Cleaning: fills, clips and caps derived from the data's own statistics.

Statistics that set a fill value or a cap are computed first (a handful of
numbers reach the driver) and then applied as literals, so the row pass is a
narrow projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, ByteType

from kiln.operators.stats import clip_col, exact_quantiles

INTEGRAL = (IntegerType, LongType, ShortType, ByteType)


def fill_constant(df: DataFrame, value: int = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in integral columns (or ``columns``) by ``value``."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL)]
    return df.na.fill(value, subset=list(columns))


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls by each column's interpolated median; columns become double.

    A column with no values stays null.
    """
    out = df
    for c in columns:
        (median,) = exact_quantiles(df, c, [0.5])
        filled = F.col(c).cast("double")
        if median is not None:
            filled = F.coalesce(filled, F.lit(float(median)))
        out = out.withColumn(c, filled)
    return out


def clip(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Clamp ``column`` to [lo, hi], keeping nulls null."""
    return df.withColumn(column, clip_col(F.col(column), lo, hi))


def quartile_cap(df: DataFrame, column: str, anchor: str = "Q3") -> float | None:
    """anchor + 3 * (Q3 - Q2), with anchor Q3 or Q2."""
    q2, q3 = exact_quantiles(df, column, [0.5, 0.75])
    if q2 is None:
        return None
    base = {"Q3": q3, "Q2": q2}[anchor.upper()]
    return base + 3 * (q3 - q2)


def sigma_cap(df: DataFrame, column: str, k: float = 3.0) -> float | None:
    """mean + k sample deviations of non-null values."""
    row = df.agg(F.avg(column).alias("m"), F.stddev_samp(column).alias("s")).first()
    if row.m is None:
        return None
    return row.m + k * (row.s or 0.0)


def median_multiple_caps(df: DataFrame, columns: Sequence[str], multiple: float = 10.0) -> dict:
    """Per column: ``multiple`` times its interpolated median."""
    caps = {}
    for c in columns:
        (m,) = exact_quantiles(df, c, [0.5])
        caps[c] = None if m is None else multiple * m
    return caps
