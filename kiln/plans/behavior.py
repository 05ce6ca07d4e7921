"""Jobs over the user behaviour log (``behavior_log``): numbering, cohort
thinning, frequency ranks, calendar spines and tag text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import dates
from kiln.functions.strings import first_char, n_chars
from kiln.operators.ordering import with_position
from kiln.operators.sampling import observed_filter
from kiln.session import output_dir
from kiln.sources.parquet_io import write_table
from kiln.sources.tables import ORDER_COL, read_table

log = logging.getLogger(__name__)

COLUMNS = ["user", "time_stamp", "btag", "cate", "brand"]


def behavior(spark: SparkSession, folder: str, with_order: bool = False) -> DataFrame:
    return read_table(spark, folder, "behavior_log", with_order=with_order)


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its 0-based position in file order (files in name order)."""
    return behavior(spark, folder, with_order=True).select(
        F.col(ORDER_COL).alias("row_index"), *COLUMNS)


def thin_cohort(df: DataFrame, since: str, modulus: int = 10, keep_below: int = 3):
    """Keep rows of users with user mod ``modulus`` < ``keep_below`` on or after
    UTC date ``since``. Returns (kept rows, observation of input and kept counts)."""
    cond = (F.pmod(F.col("user"), F.lit(modulus)) < keep_below) & \
        (dates.epoch_date("time_stamp") >= F.to_date(F.lit(since)))
    return observed_filter(df, cond, "cohort_thin")


def behavior_cohort_thin(spark: SparkSession, folder: str, since: str = "2026-05-06") -> DataFrame:
    """Write the thinned log and report the removed row count; return the kept rows."""
    kept, obs = thin_cohort(behavior(spark, folder), since)
    path = write_table(kept, output_dir(spark, "behavior_cohort_thin"))
    counts = obs.get
    log.info("cohort thinning removed %d of %d rows", counts["input_rows"] - counts["kept_rows"],
             counts["input_rows"])
    return spark.read.parquet(path).select(*COLUMNS)


def behavior_frequency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Categories by row count (descending, ties by category) with per-tag counts."""
    counts = behavior(spark, folder).groupBy("cate").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("btag") == t).alias(f"n_{t}") for t in ("pv", "cart", "fav", "buy")])
    ranked = with_position(counts.withColumn("_k", -F.col("n")), ["_k", "cate"], out="rank")
    return ranked.select("cate", "n", "n_pv", "n_cart", "n_fav", "n_buy", (F.col("rank") + 1).alias("rank"))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, Sunday, month-end and month-start dates over the log's UTC span."""
    span = behavior(spark, folder).agg(F.min(dates.epoch_date("time_stamp")).alias("lo"),
                                       F.max(dates.epoch_date("time_stamp")).alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    spines = F.array(
        F.struct(F.lit("D").alias("freq"), F.sequence(lo, hi).alias("dates")),
        F.struct(F.lit("W").alias("freq"), dates.sundays_between(lo, hi).alias("dates")),
        F.struct(F.lit("M").alias("freq"), dates.month_ends_between(lo, hi).alias("dates")),
        F.struct(F.lit("MS").alias("freq"), dates.month_starts_between(lo, hi).alias("dates")))
    return span.where(lo.isNotNull()).select(F.inline(spines)).select(
        "freq", F.explode("dates").alias("date"))


def string_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct tag: lower case, first character and length."""
    tags = behavior(spark, folder).select("btag").distinct()
    return tags.select("btag", F.lower("btag").alias("lower"), first_char("btag").alias("first"),
                       n_chars("btag").cast("int").alias("n_chars"))


# Expected-result SQL (DuckDB) ------------------------------------------------

COHORT_THIN_SQL = """
SELECT "user", time_stamp, btag, cate, brand FROM behavior_log
WHERE ((("user" % 10) + 10) % 10) < 3
  AND DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) >= DATE '2026-05-06'
"""

FREQUENCY_RANK_SQL = """
SELECT cate, count(*) AS n, count(*) FILTER (WHERE btag = 'pv') AS n_pv,
       count(*) FILTER (WHERE btag = 'cart') AS n_cart, count(*) FILTER (WHERE btag = 'fav') AS n_fav,
       count(*) FILTER (WHERE btag = 'buy') AS n_buy,
       row_number() OVER (ORDER BY count(*) DESC, cate) AS rank
FROM behavior_log GROUP BY cate
"""

DATE_SPINE_SQL = """
WITH s AS (SELECT min(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER)) AS lo,
                  max(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER)) AS hi FROM behavior_log),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT 'D' AS freq, date FROM d
UNION ALL SELECT 'W', date FROM d WHERE dayofweek(date) = 0
UNION ALL SELECT 'M', date FROM d WHERE date = last_day(date)
UNION ALL SELECT 'MS', date FROM d WHERE day(date) = 1
"""

STRING_BASICS_SQL = """
SELECT btag, lower(btag) AS lower, substring(btag, 1, 1) AS first, CAST(length(btag) AS INTEGER) AS n_chars
FROM (SELECT DISTINCT btag FROM behavior_log)
"""
