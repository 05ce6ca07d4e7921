"""Jobs over the ad click data: ads (``ad_groups``), user profiles
(``ad_users``) and shown ads (``impressions``).

Profiling, cleaning, slicing and joining jobs. Joins of the impression log
to the ad and user dimensions pre-aggregate the impression side to one row
per join key (or per key pair) first, so a hot user or ad costs one row in
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.dates import epoch_date
from kiln.ml.metrics import binary_scores
from kiln.operators import cleaning, stats
from kiln.operators.ordering import with_position
from kiln.operators.sketches import daily_sketches, trailing_quantiles
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table


def ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_groups")


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_users")


def impressions(spark: SparkSession, folder: str, with_order: bool = False) -> DataFrame:
    return read_table(spark, folder, "impressions", with_order=with_order)


# ---------------------------------------------------------------- profiling

def ad_price_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of non-null ad prices."""
    return stats.describe(ads(spark, folder), "price")


def ad_price_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: n, mean, std, min, max, median, mad, skew, kurt of prices."""
    return stats.moments(ads(spark, folder), "price", ["cate_id"])


def quantile_edges(spark: SparkSession, folder: str,
                   probabilities: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Interpolated price edges at ``probabilities``, repeated edges flagged."""
    return stats.quantile_edges(ads(spark, folder), "price", probabilities)


def approx_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of behaviour time stamps and ad prices."""
    deciles = [i / 10 for i in range(1, 10)]
    behavior = read_table(spark, folder, "behavior_log")
    return stats.approx_quantiles(behavior, ["time_stamp"], deciles).unionByName(
        stats.approx_quantiles(ads(spark, folder), ["price"], deciles))


# ---------------------------------------------------------------- cleaning

def price_clip_quartile(spark: SparkSession, folder: str, anchor: str = "Q3") -> DataFrame:
    """Cap prices at anchor + 3 (Q3 - Q2); negatives become 0; nulls stay."""
    df = ads(spark, folder)
    cap = cleaning.quartile_cap(df, "price", anchor)
    return df.select("adgroup_id", stats.clip_col(F.col("price"), 0.0, cap).alias("price"),
                     F.lit(cap).cast("double").alias("cap"))


def price_clip_sigma(spark: SparkSession, folder: str) -> DataFrame:
    """Clip prices to [0, mean + 3 sample deviations]; nulls stay."""
    df = ads(spark, folder)
    cap = cleaning.sigma_cap(df, "price")
    return df.select("adgroup_id", stats.clip_col(F.col("price"), 0.0, cap).alias("price"),
                     F.lit(cap).cast("double").alias("cap"))


def clip_constant(spark: SparkSession, folder: str, lo: float = 1.0, hi: float = 10000.0) -> DataFrame:
    """Clamp prices to [lo, hi]; nulls stay."""
    df = ads(spark, folder)
    return cleaning.clip(df, "price", lo, hi).select("adgroup_id", "price")


def user_profile_fill_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing pvalue and new-user class levels filled by each column's median."""
    cols = ["pvalue_level", "new_user_class_level"]
    return cleaning.fill_median(users(spark, folder), cols).select("userid", *cols)


def user_profile_fill_constant(spark: SparkSession, folder: str, fill: int = 0) -> DataFrame:
    """All user profile columns with integer nulls replaced by ``fill``."""
    return cleaning.fill_constant(users(spark, folder), fill)


# ---------------------------------------------------------------- slicing

def sort_and_head(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First and last ``n`` ads by price descending (nulls last, ties by id)."""
    df = ads(spark, folder).select("adgroup_id", "price")
    # Ascending sort key for "price desc nulls last": negated price, nulls after all values.
    keyed = df.withColumn("_k", F.coalesce(-F.col("price"), F.lit(float("inf"))))
    ranked = with_position(keyed, ["_k", "adgroup_id"])
    total = df.count()
    head = ranked.where(F.col("position") < n).withColumn("part", F.lit("head"))
    tail = ranked.where(F.col("position") >= total - n).withColumn("part", F.lit("tail"))
    return head.unionByName(tail).select("part", "position", "adgroup_id", "price")


def row_select(spark: SparkSession, folder: str, start: int = 10, stop: int = 20,
               labels: Sequence[int] = (10002411, 10008431, -1)) -> DataFrame:
    """Rows at positions [start, stop) in userid order, and rows for a label
    list in its order (an unknown label gives a row of nulls)."""
    df = users(spark, folder).select("userid", "age_level")
    ranked = with_position(df, ["userid"])
    sliced = ranked.where((F.col("position") >= start) & (F.col("position") < stop)).select(
        F.lit("slice").alias("part"), F.col("position").alias("ord"), "userid", "age_level")
    label_df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(labels)], "ord long, label long")
    picked = label_df.join(df, label_df.label == df.userid, "left").select(
        F.lit("labels").alias("part"), "ord", "userid", "age_level")
    return sliced.unionByName(picked)


def concat_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ads (by adgroup_id) and users (by userid) side by side by position."""
    a = with_position(ads(spark, folder).select("adgroup_id", "price"), ["adgroup_id"])
    u = with_position(users(spark, folder).select("userid", "age_level"), ["userid"])
    return a.join(u, "position", "full").select("position", "adgroup_id", "price", "userid", "age_level")


# ---------------------------------------------------------------- joins and aggregates

def impression_ad_join(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of inner, left, right and full joins of impressions to ads.

    Both sides are reduced to (key, count) before one full outer join, so the
    counts of all four kinds come from a single small join.
    """
    imp = impressions(spark, folder).groupBy("adgroup_id").agg(F.count(F.lit(1)).alias("_li"))
    ad = ads(spark, folder).groupBy("adgroup_id").agg(F.count(F.lit(1)).alias("_ra"))
    both = imp.alias("l").join(ad.alias("r"), F.col("l.adgroup_id") == F.col("r.adgroup_id"), "full")
    t = both.agg(
        F.coalesce(F.sum(F.col("_li") * F.col("_ra")), F.lit(0)).alias("inner"),
        F.coalesce(F.sum(F.when(F.col("_ra").isNull(), F.col("_li"))), F.lit(0)).alias("ul"),
        F.coalesce(F.sum(F.when(F.col("_li").isNull(), F.col("_ra"))), F.lit(0)).alias("ur"))
    kinds = F.array(
        F.struct(F.lit("inner").alias("kind"), F.col("inner").alias("rows")),
        F.struct(F.lit("left").alias("kind"), (F.col("inner") + F.col("ul")).alias("rows")),
        F.struct(F.lit("right").alias("kind"), (F.col("inner") + F.col("ur")).alias("rows")),
        F.struct(F.lit("full").alias("kind"), (F.col("inner") + F.col("ul") + F.col("ur")).alias("rows")))
    return t.select(F.explode(kinds).alias("_k"), "ul", "ur").select(
        "_k.kind", F.col("_k.rows").cast("long").alias("rows"),
        F.col("ul").cast("long").alias("unmatched_left"), F.col("ur").cast("long").alias("unmatched_right"))


def shown_price_deciles(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Deciles of the prices of shown ads in each slot, over each day and those before it, ``days`` in
    all. One small summary for each slot and day is stored and answers every range."""
    shown = read_table(spark, folder, "impressions").join(read_table(spark, folder, "ad_groups").select("adgroup_id", "price"), "adgroup_id")
    sketches = daily_sketches(shown.withColumn("day", F.to_date(F.timestamp_seconds("time_stamp"))), "price", ["pid"], "day")
    stored = materialize(spark, sketches, "shown-price-sketches")
    return trailing_quantiles(stored, ["pid"], "day", days, [i / 10 for i in range(1, 10)], "price")


def click_margin_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Shows and clicks per (slot, day) plus a grand total row (pid and day null)."""
    df = impressions(spark, folder).withColumn("day", epoch_date("time_stamp"))
    agg = df.groupingSets([["pid", "day"], []], "pid", "day").agg(
        F.sum("nonclk").cast("long").alias("nonclk"), F.sum("clk").cast("long").alias("clk"))
    return agg.select("pid", "day", "nonclk", "clk", (F.col("nonclk") + F.col("clk")).alias("total"))


def approx_distinct_users_per_ad(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per ad (relative error ~rsd)."""
    return impressions(spark, folder).groupBy("adgroup_id").agg(
        F.approx_count_distinct("user", rsd).cast("long").alias("users"))


def click_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Shows, clicks, rate and distinct users per (category, gender, age level).

    Impressions join the ad dimension, then are reduced to one row per
    (user, category) before the user join; each reduced row is one distinct
    user of its segment, so distinct users need no separate distinct pass.
    """
    imp = impressions(spark, folder).select("user", "adgroup_id", "clk")
    per_user_cate = (imp.join(ads(spark, folder).select("adgroup_id", "cate_id"), "adgroup_id")
                     .groupBy("user", "cate_id")
                     .agg(F.count(F.lit(1)).alias("_shows"), F.sum("clk").alias("_clicks")))
    u = users(spark, folder).select(F.col("userid").alias("user"), "final_gender_code", "age_level")
    joined = per_user_cate.join(u, "user")
    return joined.groupBy("cate_id", "final_gender_code", "age_level").agg(
        F.sum("_shows").cast("long").alias("shows"), F.sum("_clicks").cast("long").alias("clicks"),
        (F.sum("_clicks") / F.sum("_shows")).alias("ctr"), F.count(F.lit(1)).cast("long").alias("users"))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, log loss and accuracy of clicks against ln(1 + ad price), centred at its median."""
    imp = impressions(spark, folder).select("adgroup_id", "clk")
    scored = imp.join(ads(spark, folder).select("adgroup_id", "price"), "adgroup_id") \
        .withColumn("_s", F.log1p("price"))
    (median,) = stats.exact_quantiles(scored, "_s", [0.5])
    z = scored.withColumn("_z", F.col("_s") - F.lit(median))
    return binary_scores(z, "clk", "_z")


# Expected-result SQL (DuckDB) -------------------------------------------------

AD_PRICE_DESCRIBE_SQL = """
SELECT * FROM (
  SELECT 'count' AS statistic, CAST(count(price) AS DOUBLE) AS value FROM ad_groups
  UNION ALL SELECT 'mean', avg(price) FROM ad_groups
  UNION ALL SELECT 'std', stddev_samp(price) FROM ad_groups
  UNION ALL SELECT 'min', min(price) FROM ad_groups
  UNION ALL SELECT '25%', quantile_cont(price, 0.25) FROM ad_groups
  UNION ALL SELECT '50%', quantile_cont(price, 0.5) FROM ad_groups
  UNION ALL SELECT '75%', quantile_cont(price, 0.75) FROM ad_groups
  UNION ALL SELECT 'max', max(price) FROM ad_groups)
"""

AD_PRICE_MOMENTS_SQL = """
WITH p AS (SELECT cate_id, price FROM ad_groups WHERE price IS NOT NULL),
m AS (SELECT cate_id, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS std,
             min(price) AS min, max(price) AS max, quantile_cont(price, 0.5) AS median,
             var_pop(price) AS m2 FROM p GROUP BY cate_id),
c AS (SELECT p.cate_id, avg(abs(price - mean)) AS mad,
             avg(power(price - mean, 3)) AS m3, avg(power(price - mean, 4)) AS m4
      FROM p JOIN m USING (cate_id) GROUP BY p.cate_id)
SELECT cate_id, n, mean, std, min, max, median, mad,
  CASE WHEN n < 3 OR std = 0 OR std IS NULL THEN NULL
       ELSE (m3 / power(m2, 1.5)) * sqrt(n * (n - 1.0)) / (n - 2) END AS skew,
  CASE WHEN n < 4 OR std = 0 OR std IS NULL THEN NULL
       ELSE ((n + 1.0) * (m4 / (m2 * m2) - 3) + 6) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END AS kurt
FROM m JOIN c USING (cate_id)
"""

QUANTILE_EDGES_SQL = """
WITH e AS (
  SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS probability,
         unnest(quantile_cont(price, [0.0, 0.25, 0.5, 0.75, 1.0])) AS edge FROM ad_groups)
SELECT probability, edge,
       coalesce(edge = lag(edge) OVER (ORDER BY probability), false) AS dropped
FROM e
"""

PRICE_CLIP_QUARTILE_SQL = """
WITH q AS (SELECT quantile_cont(price, 0.5) AS q2, quantile_cont(price, 0.75) AS q3 FROM ad_groups),
c AS (SELECT q3 + 3 * (q3 - q2) AS cap FROM q)
SELECT adgroup_id, CASE WHEN price IS NULL THEN NULL WHEN price < 0 THEN 0.0
                        WHEN price > cap THEN cap ELSE price END AS price, cap
FROM ad_groups, c
"""

PRICE_CLIP_SIGMA_SQL = """
WITH c AS (SELECT avg(price) + 3 * stddev_samp(price) AS cap FROM ad_groups)
SELECT adgroup_id, CASE WHEN price IS NULL THEN NULL WHEN price < 0 THEN 0.0
                        WHEN price > cap THEN cap ELSE price END AS price, cap
FROM ad_groups, c
"""

CLIP_CONSTANT_SQL = """
SELECT adgroup_id, CASE WHEN price IS NULL THEN NULL WHEN price < 1 THEN 1.0
                        WHEN price > 10000 THEN 10000.0 ELSE price END AS price
FROM ad_groups
"""

USER_PROFILE_FILL_MEDIAN_SQL = """
SELECT userid,
  coalesce(CAST(pvalue_level AS DOUBLE), (SELECT quantile_cont(pvalue_level, 0.5) FROM ad_users)) AS pvalue_level,
  coalesce(CAST(new_user_class_level AS DOUBLE),
           (SELECT quantile_cont(new_user_class_level, 0.5) FROM ad_users)) AS new_user_class_level
FROM ad_users
"""

USER_PROFILE_FILL_CONSTANT_SQL = """
SELECT userid, coalesce(cms_segid, 0) AS cms_segid, coalesce(cms_group_id, 0) AS cms_group_id,
  coalesce(final_gender_code, 0) AS final_gender_code, coalesce(age_level, 0) AS age_level,
  coalesce(pvalue_level, 0) AS pvalue_level, coalesce(shopping_level, 0) AS shopping_level,
  coalesce(occupation, 0) AS occupation, coalesce(new_user_class_level, 0) AS new_user_class_level
FROM ad_users
"""

SORT_AND_HEAD_SQL = """
WITH r AS (SELECT adgroup_id, price,
             row_number() OVER (ORDER BY price DESC NULLS LAST, adgroup_id) - 1 AS position,
             count(*) OVER () AS total FROM ad_groups)
SELECT 'head' AS part, position, adgroup_id, price FROM r WHERE position < 10
UNION ALL
SELECT 'tail', position, adgroup_id, price FROM r WHERE position >= total - 10
"""

ROW_SELECT_SQL = """
WITH r AS (SELECT userid, age_level, row_number() OVER (ORDER BY userid) - 1 AS position FROM ad_users),
l AS (SELECT * FROM (VALUES (0, 10002411), (1, 10008431), (2, -1)) t(ord, label))
SELECT 'slice' AS part, position AS ord, userid, age_level FROM r WHERE position >= 10 AND position < 20
UNION ALL
SELECT 'labels', l.ord, a.userid, a.age_level FROM l LEFT JOIN ad_users a ON a.userid = l.label
"""

CONCAT_COLUMNS_SQL = """
WITH a AS (SELECT adgroup_id, price, row_number() OVER (ORDER BY adgroup_id) - 1 AS position FROM ad_groups),
u AS (SELECT userid, age_level, row_number() OVER (ORDER BY userid) - 1 AS position FROM ad_users)
SELECT coalesce(a.position, u.position) AS position, adgroup_id, price, userid, age_level
FROM a FULL JOIN u ON a.position = u.position
"""

IMPRESSION_AD_JOIN_SQL = """
WITH i AS (SELECT count(*) AS n FROM impressions i JOIN ad_groups a USING (adgroup_id)),
ul AS (SELECT count(*) AS n FROM impressions i WHERE NOT EXISTS (
         SELECT 1 FROM ad_groups a WHERE a.adgroup_id = i.adgroup_id)),
ur AS (SELECT count(*) AS n FROM ad_groups a WHERE NOT EXISTS (
         SELECT 1 FROM impressions i WHERE a.adgroup_id = i.adgroup_id))
SELECT 'inner' AS kind, i.n AS rows, ul.n AS unmatched_left, ur.n AS unmatched_right FROM i, ul, ur
UNION ALL SELECT 'left', i.n + ul.n, ul.n, ur.n FROM i, ul, ur
UNION ALL SELECT 'right', i.n + ur.n, ul.n, ur.n FROM i, ul, ur
UNION ALL SELECT 'full', i.n + ul.n + ur.n, ul.n, ur.n FROM i, ul, ur
"""

CLICK_MARGIN_TOTALS_SQL = """
WITH d AS (SELECT pid, DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS day, nonclk, clk
           FROM impressions)
SELECT pid, day, sum(nonclk) AS nonclk, sum(clk) AS clk, sum(nonclk) + sum(clk) AS total
FROM d GROUP BY GROUPING SETS ((pid, day), ())
"""

CLICK_RATE_BY_SEGMENT_SQL = """
SELECT a.cate_id, u.final_gender_code, u.age_level, count(*) AS shows, sum(i.clk) AS clicks,
       sum(i.clk) / count(*) AS ctr, count(DISTINCT i."user") AS users
FROM impressions i JOIN ad_groups a USING (adgroup_id) JOIN ad_users u ON i."user" = u.userid
GROUP BY ALL
"""

BINARY_METRICS_SQL = """
WITH s AS (SELECT i.clk AS y, ln(1 + a.price) AS s FROM impressions i JOIN ad_groups a USING (adgroup_id)),
m AS (SELECT quantile_cont(s, 0.5) AS med FROM s),
z AS (SELECT y, s - med AS z FROM s, m),
per AS (SELECT z, sum(y) AS pos, sum(1 - y) AS neg FROM z GROUP BY z),
cum AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY z ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
          AS below FROM per)
SELECT (SELECT sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) FROM cum) AS auc,
       avg(greatest(z, 0) + ln(1 + exp(-abs(z))) - y * z) AS logloss,
       avg(CASE WHEN (z > 0) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS n
FROM z
"""
