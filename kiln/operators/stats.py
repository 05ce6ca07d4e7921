"""Distribution statistics: exact quantiles, describe, moments, correlations, profiles.

Exact quantiles are computed without holding a column in one task: values
are first reduced to (value, count) pairs, ranked with a distributed prefix
sum, and only the (at most two per probability) order statistics that an
interpolated quantile needs are kept. Grouped quantiles work the same way
within groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.ordering import prefix_count


def grouped_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str] = (), out: str = "quantile") -> DataFrame:
    """Linearly interpolated quantiles of non-null ``value`` per ``by`` group.

    Returns (by..., probability, out). Matches the usual "linear" definition:
    h = p * (n - 1); q = x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]).
    """
    by = list(by)
    counts = (df.select(*by, F.col(value).cast("double").alias("_v"))
              .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
              .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranked = prefix_count(counts, ["_v"], by, weight="_c", out="_before")
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    targets = (sizes.select(*by, F.explode(prob_array).alias("probability"), "_n")
               .withColumn("_h", F.col("probability") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h")))
    # Each (value, count) row covers ranks [before, before + count); keep the
    # rows that cover a wanted rank.
    if by:
        # One small row per group: the ranks its quantiles need.
        wanted = targets.groupBy(*by).agg(
            F.array_distinct(F.flatten(F.collect_list(F.array("_lo", "_hi")))).alias("_ranks"))
        joined = ranked.join(wanted, by)
    else:
        # Without groups the needed ranks follow from the row count alone.
        n = counts.agg(F.sum("_c")).first()[0] or 0
        ranks = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
        joined = ranked.withColumn("_ranks", F.array(*[F.lit(int(r)).cast("long") for r in ranks])
                                   if ranks else F.array().cast("array<long>"))
    covering = joined.select(
        *by, "_v", F.explode(F.filter("_ranks", lambda r: (r >= F.col("_before")) &
                                      (r < F.col("_before") + F.col("_c")))).alias("_rank"))
    lo = covering.select(*by, F.col("_rank").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = covering.select(*by, F.col("_rank").alias("_hi"), F.col("_v").alias("_vhi"))
    result = targets.join(lo, [*by, "_lo"]).join(hi, [*by, "_hi"])
    return result.select(
        *by, "probability",
        (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias(out))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Interpolated quantiles of non-null ``value`` as Python floats (one per
    probability; None for an empty column). Only len(probs) numbers reach the driver."""
    rows = {r["probability"]: r["quantile"]
            for r in grouped_quantiles(df, value, probs).collect()}
    return [rows.get(float(p)) for p in probs]


def describe(df: DataFrame, value: str) -> DataFrame:
    """count, mean, std (sample), min, 25%, 50%, 75%, max of non-null ``value``.

    Returns (statistic, value) rows.
    """
    x = F.col(value).cast("double")
    base = df.agg(
        F.count(x).cast("double").alias("count"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
    first = base.unpivot([], ["count", "mean", "std", "min", "max"], "statistic", "value")
    quartiles = grouped_quantiles(df, value, [0.25, 0.5, 0.75]).select(
        F.concat((F.col("probability") * 100).cast("int").cast("string"), F.lit("%")).alias("statistic"),
        F.col("quantile").alias("value"))
    return first.unionByName(quartiles)


def moments(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, mean, std, min, max, median, mad, skew, kurt of non-null ``value``.

    skew and kurt carry the usual small-sample corrections:
    g1*sqrt(n(n-1))/(n-2) and ((n+1)*g2 + 6)*(n-1)/((n-2)(n-3)); mad is the
    mean absolute deviation about the mean (a second pass over the rows).
    """
    by = list(by)
    x = F.col(value).cast("double")
    present = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull())
    first = present.groupBy(*by).agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("std"),
        F.min("_x").alias("min"), F.max("_x").alias("max"),
        F.skewness("_x").alias("_g1"), F.kurtosis("_x").alias("_g2"))
    mad = (present.join(first.select(*by, "mean"), by)
           .groupBy(*by).agg(F.avg(F.abs(F.col("_x") - F.col("mean"))).alias("mad")))
    median = grouped_quantiles(present, "_x", [0.5], by, out="median").drop("probability")
    n = F.col("n").cast("double")
    flat = (F.col("std") == 0) | F.col("std").isNull()
    skew = F.when((n < 3) | flat, None).otherwise(
        F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((n < 4) | flat, None).otherwise(
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return (first.join(median, by).join(mad, by)
            .select(*by, "n", "mean", "std", "min", "max", "median", "mad",
                    skew.alias("skew"), kurt.alias("kurt")))


def quantile_edges(df: DataFrame, value: str,
                   probs: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """(probability, edge, dropped): interpolated edges; ``dropped`` marks an
    edge equal to the previous one (repeated edges merge)."""
    q = grouped_quantiles(df, value, probs, out="edge")
    w = Window.orderBy("probability")  # one row per probability
    return q.select("probability", "edge",
                    F.coalesce(F.col("edge") == F.lag("edge").over(w), F.lit(False)).alias("dropped"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """(column, probability, value) from ``percentile_approx`` (bounded memory;
    rank error at most n/accuracy)."""
    parts = []
    for c in columns:
        parts.append(df.agg(F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy)
                            .alias("_q"))
                     .select(F.lit(c).alias("column"),
                             F.posexplode("_q").alias("_i", "value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    return out.select("column", F.element_at(prob_arr, F.col("_i") + 1).alias("probability"), "value")


def null_profile(df: DataFrame, table: str, minus_one_code: bool = True) -> DataFrame:
    """(table, column, rows, nulls, minus_one) for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    numeric = {"byte", "short", "int", "bigint", "long", "float", "double", "smallint", "tinyint"}
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        t = f.dataType.simpleString()
        if minus_one_code and (t in numeric or t.startswith("decimal")):
            aggs.append(F.count_if(c == -1).alias(f"m__{f.name}"))
        elif minus_one_code and t == "string":
            aggs.append(F.count_if(c == "-1").alias(f"m__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"m__{f.name}"))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"), F.col(f"`n__{f.name}`").alias("nulls"),
                        F.col(f"`m__{f.name}`").alias("minus_one")) for f in df.schema.fields]
    return wide.select(F.lit(table).alias("table"), F.col("_rows").alias("rows"),
                       F.explode(F.array(*structs)).alias("_s")) \
        .select("table", "_s.column", "rows", "_s.nulls", "_s.minus_one")


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise complete rows.

    (a, b, n, corr). corr is null with fewer than two rows or a constant side.
    Each row contributes one small struct per column pair where both values
    are present; an aggregate by pair (six sums, combined map-side) leaves
    one row per pair, and the centred sums give the coefficient.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    # Shifting each column by its mean keeps the sums well conditioned; the
    # coefficient does not depend on the shift. One number per column.
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shift = {c: float(means[c]) if means[c] is not None else 0.0 for c in cols}
    structs = []
    for a, b in pairs:
        ca = F.col(a).cast("double") - F.lit(shift[a])
        cb = F.col(b).cast("double") - F.lit(shift[b])
        structs.append(F.when(ca.isNotNull() & cb.isNotNull(), F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"), ca.alias("x"), cb.alias("y"))))
    long = df.select(F.explode(F.array(*structs)).alias("_s")).where(F.col("_s").isNotNull()).select("_s.*")
    sums = long.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"))
    n = F.col("n").cast("double")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    corr = F.when(F.col("varied") & (cxx > 0) & (cyy > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(cxy, F.sqrt(cxx * cyy)))))
    one = sums.select("a", "b", F.col("n").cast("long").alias("n"), corr.alias("corr"))
    mirrored = one.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "corr")
    everything = df.sparkSession.createDataFrame(
        [(a, b) for a in cols for b in cols], "a string, b string")
    # Pairs with no complete row still get a row (n = 0, corr null).
    return everything.join(one.unionByName(mirrored), ["a", "b"], "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "corr")


def ranked_by_abs_corr(corr: DataFrame, target: str, k: int = 3) -> DataFrame:
    """Top ``k`` columns by |corr| with ``target`` (nulls excluded, ties by name)."""
    w = Window.orderBy(F.abs("corr").desc(), F.col("a"))  # one row per column
    return (corr.where((F.col("b") == target) & (F.col("a") != target) & F.col("corr").isNotNull())
            .select(F.row_number().over(w).cast("int").alias("rank"), F.col("a").alias("column"), "corr")
            .where(F.col("rank") <= k))


def f_scores(corr: DataFrame, target: str) -> DataFrame:
    """Univariate regression F score r^2 (n-2)/(1-r^2) of each column against ``target``."""
    r2 = F.col("corr") * F.col("corr")
    return (corr.where((F.col("b") == target) & (F.col("a") != target))
            .select(F.col("a").alias("column"),
                    F.try_divide(r2 * (F.col("n") - 2), 1 - r2).alias("f_score")))


def top_k_by_f_score(corr: DataFrame, target: str, k: int = 5) -> DataFrame:
    w = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("column"))  # one row per column
    return (f_scores(corr, target).select(F.row_number().over(w).cast("int").alias("rank"),
                                          "column", "f_score")
            .where(F.col("rank") <= k))


def clip_col(c: Column, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi]; null stays null (unlike least/greatest, which skip nulls)."""
    out = c
    if lo is not None:
        out = F.when(c.isNotNull() & (c < lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c.isNotNull() & (c > hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)
