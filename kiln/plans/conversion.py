"""Conversion prediction on the shop ad log (``conversion_log``).

Stages, each a DataFrame job:

1. collapse copied rows and derive the UTC day;
2. trailing three-day purchase rates per item and per (age level, item),
   dropping days whose whole-table history is empty;
3. recency features per (user, item): seconds since first and previous ad,
   and position in bursts of ads at most 900 s apart;
4. feature dictionary and sparse sample lines (see ``conversion_encoding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.dates import epoch_date
from kiln.operators.relational import collapse_copies
from kiln.operators.temporal import keep_days_with_history, nested_trailing_rates, recency_features
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import ORDER_COL, read_table

TABLE = "conversion_log"
KEY = "instance_id"
LABEL = "is_trade"
TS = "context_timestamp"

# Columns that carry -1 for a missing value in the raw log.
MISSING_CODE = -1


def load_conversion_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with one row per instance_id, its first file position and its UTC day."""
    raw = read_table(spark, folder, TABLE, with_order=True)
    return collapse_copies(raw, KEY, ORDER_COL).withColumn("day", epoch_date(TS))


def with_history_rates(log: DataFrame, drop_days_without_history: bool = True,
                       days_back: int = 3) -> DataFrame:
    """Add ``item_posrate`` and ``age_item_posrate`` (pooled trailing purchase rates).

    Rates draw on every row of the log; afterwards rows on days whose window
    holds no rows at all are dropped (when ``drop_days_without_history``).
    """
    rated = nested_trailing_rates(
        log, LABEL,
        [(["item_id"], "item_posrate"), (["user_age_level", "item_id"], "age_item_posrate")],
        day="day", days_back=days_back)
    if drop_days_without_history:
        rated = keep_days_with_history(rated, "day", days_back)
    return rated


def with_recency(log: DataFrame, burst_gap: int = 900) -> DataFrame:
    """Add ``first_to_now``, ``prev_to_now`` and ``recent_15minutes`` per (user, item)."""
    return recency_features(log, ["user_id", "item_id"], TS, KEY, burst_gap=burst_gap)


def prepared_log(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed log with history rates and recency features (rows with history only)."""
    return with_recency(with_history_rates(load_conversion_log(spark, folder)))


def conversion_history_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log with day and both trailing rates; return the rate columns."""
    written = materialize(spark, with_history_rates(load_conversion_log(spark, folder)),
                          "conversion_history_rates")
    return written.select(KEY, "day", "item_posrate", "age_item_posrate")


def conversion_recency_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log with the three recency columns; return them per instance_id."""
    written = materialize(spark, prepared_log(spark, folder), "conversion_recency_features")
    return written.select(KEY, "first_to_now", "prev_to_now", "recent_15minutes")


def item_price_level_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change in an item's price level from its previous shown ad (0 for the first)."""
    from kiln.operators.temporal import lag_change
    log = load_conversion_log(spark, folder)
    return lag_change(log, ["item_id"], "item_price_level", [TS, KEY]).select(KEY, "change")


# Expected-result SQL (DuckDB) for the trailing rates: pooled item and age-item rates
# over the three previous days, rows on days without any history dropped.
HISTORY_RATES_SQL = """
WITH base AS (
  SELECT DISTINCT instance_id, item_id, user_age_level, is_trade,
         DATE '1970-01-01' + CAST(floor(context_timestamp / 86400) AS INTEGER) AS day
  FROM conversion_log),
days AS (SELECT DISTINCT day FROM base),
ok AS (SELECT d.day FROM days d WHERE EXISTS (
         SELECT 1 FROM days e WHERE e.day BETWEEN d.day - 3 AND d.day - 1)),
kept AS (SELECT * FROM base WHERE day IN (SELECT day FROM ok)),
item_daily AS (SELECT item_id, day, sum(is_trade) s, count(*) n FROM base GROUP BY item_id, day),
age_daily AS (SELECT user_age_level, item_id, day, sum(is_trade) s, count(*) n
              FROM base GROUP BY user_age_level, item_id, day)
SELECT k.instance_id, k.day,
  coalesce((SELECT sum(s) / sum(n) FROM item_daily i
            WHERE i.item_id = k.item_id AND i.day BETWEEN k.day - 3 AND k.day - 1), 0.0) AS item_posrate,
  coalesce((SELECT sum(s) / sum(n) FROM age_daily a
            WHERE a.item_id = k.item_id AND a.user_age_level = k.user_age_level
              AND a.day BETWEEN k.day - 3 AND k.day - 1), 0.0) AS age_item_posrate
FROM kept k
"""

# Expected-result SQL (DuckDB) for the recency features over the rows kept above.
RECENCY_SQL = """
WITH base AS (
  SELECT DISTINCT instance_id, user_id, item_id, context_timestamp AS ts,
         DATE '1970-01-01' + CAST(floor(context_timestamp / 86400) AS INTEGER) AS day
  FROM conversion_log),
days AS (SELECT DISTINCT day FROM base),
kept AS (SELECT * FROM base b WHERE EXISTS (
           SELECT 1 FROM days e WHERE e.day BETWEEN b.day - 3 AND b.day - 1)),
stepped AS (
  SELECT *, ts - min(ts) OVER k AS first_to_now,
         coalesce(ts - lag(ts) OVER w, 0) AS prev_to_now,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 900 THEN 1 ELSE 0 END AS brk,
         row_number() OVER w AS pos
  FROM kept
  WINDOW w AS (PARTITION BY user_id, item_id ORDER BY ts, instance_id),
         k AS (PARTITION BY user_id, item_id)),
runs AS (SELECT *, max(CASE WHEN brk = 1 THEN pos END) OVER (
           PARTITION BY user_id, item_id ORDER BY ts, instance_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start FROM stepped)
SELECT instance_id, first_to_now, prev_to_now, CAST(pos - run_start + 1 AS INTEGER) AS recent_15minutes
FROM runs
"""

# Expected-result SQL (DuckDB) for the price-level change per item.
PRICE_LEVEL_CHANGE_SQL = """
WITH base AS (SELECT DISTINCT instance_id, item_id, item_price_level, context_timestamp FROM conversion_log)
SELECT instance_id, CAST(coalesce(item_price_level - lag(item_price_level) OVER (
         PARTITION BY item_id ORDER BY context_timestamp, instance_id), 0) AS INTEGER) AS change
FROM base
"""


# ---------------------------------------------------------------- sparse samples

def conversion_families():
    """Families of the conversion model, in id-range order."""
    from kiln.operators.encoding import BIN, VAL, Family
    return [Family("item_id", BIN), Family("item_brand_id", BIN), Family("shop_id", BIN),
            Family("item_posrate", VAL), Family("recent_15minutes", VAL), Family("shop_score_delivery", VAL)]


def fit_conversion_dictionary(prepared: DataFrame) -> DataFrame:
    """Dictionary over the prepared rows, values numbered in file order."""
    from kiln.operators.encoding import fit_dictionary
    return fit_dictionary(prepared, conversion_families(), ORDER_COL)


def conversion_feature_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the feature dictionary; return it."""
    dictionary = materialize(spark, fit_conversion_dictionary(prepared_log(spark, folder)),
                             "conversion_feature_dictionary")
    return dictionary.select("family", "kind", "value", "feature_id", "cover", "dimension")


def encoded_samples(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(samples, dictionary): samples are (instance_id, label, pairs) of the
    prepared rows, encoded with one saved fit of the dictionary."""
    from kiln.operators.encoding import encode
    prepared = materialize(spark, prepared_log(spark, folder), "conversion_prepared")
    dictionary = materialize(spark, fit_conversion_dictionary(prepared), "conversion_feature_dictionary")
    encoded = encode(prepared, dictionary, conversion_families(), [KEY])
    samples = prepared.select(KEY, F.col(LABEL).alias("label")).join(encoded, KEY)
    return samples, dictionary


def conversion_sparse_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Write 'label qid:N id:value ...' lines to a sample folder; return them by instance_id."""
    from kiln.session import output_dir
    from kiln.sources.libsvm import write_samples
    samples, _ = encoded_samples(spark, folder)
    path = write_samples(samples, output_dir(spark, "conversion_sparse_samples"), qid=KEY)
    lines = spark.read.text(path)
    qid = F.regexp_extract("value", r"qid:(\d+)", 1).cast("long")
    return lines.select(qid.alias(KEY), F.split("value", " ").getItem(0).cast("int").alias("label"),
                        F.col("value").alias("line"))
