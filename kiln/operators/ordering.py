"""Exact positions and ranks without a single-partition window.

``prefix_count`` is the building block: for every row it gives the number of
rows (or the sum of a weight) that precede it in a total order, optionally
within groups. Rows are split into ordered range buckets on the leading order
key (bucket bounds come from approximate quantiles, so buckets are balanced
whatever the key's distribution); a per-bucket total table, one row per
(group, bucket), gives each bucket's offset; a window partitioned by
(group, bucket) gives the position inside the bucket. No task ever sees more
than one bucket of one group, and the offsets table is bounded by groups x
buckets.

Positions, dense ranks, first-appearance numbering, rank sums for AUC and
sorted slices are all built on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def bucket_bounds(df: DataFrame, col: str, n_buckets: int) -> list[float]:
    """Interior bucket bounds of numeric ``col``: approximate quantiles, deduplicated."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    values = df.select(F.col(col).cast("double").alias("_k")).na.drop() \
        .approxQuantile("_k", probs, 1.0 / (4 * n_buckets))
    return sorted(set(values))


def with_bucket(df: DataFrame, col: str, bounds: Sequence[float], out: str = "_bucket") -> DataFrame:
    """Add ``out``: how many of the sorted ``bounds`` are at most ``col``.

    Monotone in the value, so bucket order agrees with value order. Nulls get
    bucket -1 (they sort first, as in an ascending Spark sort). Each row costs
    a binary search, whatever the number of buckets.
    """
    x = F.col(col).cast("double")
    finite = [float(b) for b in bounds if math.isfinite(b)]
    if not finite:
        return df.withColumn(out, F.when(x.isNull(), -1).otherwise(0))
    search = Bucketizer(splits=[-math.inf, *finite, math.inf], inputCol="_searched", outputCol=out, handleInvalid="keep")
    return search.transform(df.withColumn("_searched", x)).drop("_searched") \
        .withColumn(out, F.coalesce(F.col(out).cast("int"), F.lit(-1)))


def prefix_count(df: DataFrame, order: Sequence[str], by: Sequence[str] = (),
                 weight: str | None = None, out: str = "_before",
                 n_buckets: int | None = None,
                 bounds: Sequence[float] | None = None) -> DataFrame:
    """Add ``out``: rows (or total ``weight``) strictly before each row.

    ``order`` lists ascending sort columns (nulls first); the leading one must
    be numeric. Within each ``by`` group the order should be total (unique)
    for positions to be gapless; tied rows get distinct positions in a fixed
    but unspecified order.
    """
    order, by = list(order), list(by)
    lead = order[0]
    if bounds is None:
        bounds = bucket_bounds(df, lead, n_buckets or default_buckets(df))
    w_expr = F.col(weight) if weight else F.lit(1).cast("long")
    bucketed = with_bucket(df, lead, bounds).withColumn("_w", w_expr)
    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum("_w").alias("_bucket_total"))
    before_bucket = Window.partitionBy(*by).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket",
                            F.coalesce(F.sum("_bucket_total").over(before_bucket),
                                       F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(*[F.col(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    if not by:
        # One row per bucket: bounded by the bucket count.
        offsets = F.broadcast(offsets)
    return (local.join(offsets, [*by, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.col("_local")))
            .drop("_bucket", "_w", "_offset", "_local"))


def with_position(df: DataFrame, order: Sequence[str], by: Sequence[str] = (),
                  out: str = "position", **kw) -> DataFrame:
    """0-based position of each row in ``order`` (within ``by`` groups)."""
    return prefix_count(df, order, by, out=out, **kw).withColumn(out, F.col(out).cast("long"))


def string_sort_key(c: str) -> Column:
    """A number that never decreases as the string increases in Spark's
    (UTF-8 byte) order: its first six bytes read as a big-endian integer.

    Exact in a double (48 bits), so it can lead a bucketed order; the full
    string breaks the ties.
    """
    head = F.substring(F.encode(F.col(c), "UTF-8"), 1, 6)
    return F.conv(F.rpad(F.hex(head), 12, "0"), 16, 10).cast("long")


def dense_codes(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "code",
                **kw) -> DataFrame:
    """Distinct values of ``value`` (per ``by``) with their 0-based rank in
    ascending order (numeric order for numbers, byte order for strings).
    Returns (by..., value, out)."""
    distinct = df.select(*by, value).distinct()
    if dict(distinct.dtypes)[value] == "string":
        keyed = distinct.withColumn("_sk", string_sort_key(value))
        return with_position(keyed, ["_sk", value], by, out=out, **kw).drop("_sk")
    return with_position(distinct, [value], by, out=out, **kw)


def first_appearance_ids(df: DataFrame, value: str, order_col: str, by: Sequence[str] = (),
                         out: str = "local_id", count_col: str | None = "cover",
                         **kw) -> DataFrame:
    """Number the distinct values of ``value`` (per ``by``) from 1 by the
    position of their first row in ``order_col``.

    Returns (by..., value, first, out[, count_col]). The first aggregate uses
    map-side partial aggregation, so a value on a third of all rows is one row
    before the shuffle.
    """
    by = list(by)
    aggs = [F.min(order_col).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    firsts = df.groupBy(*by, value).agg(*aggs)
    ranked = with_position(firsts, ["_first"], by, out=out, **kw)
    return ranked.withColumn(out, F.col(out) + 1).withColumnRenamed("_first", "first")
