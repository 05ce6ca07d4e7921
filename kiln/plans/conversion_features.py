"""Feature jobs over the conversion log: list parsing, codes, bins, term
counts, scaling, crosses, correlations, calendar parts and the holdout split.

Every job starts from the log with copies collapsed (one row per
instance_id) unless it says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import dates, lists
from kiln.functions.strings import word_terms
from kiln.operators import stats
from kiln.operators.encoding import quantile_bin_codes
from kiln.operators.ordering import dense_codes, with_position
from kiln.operators.sampling import hash_split
from kiln.plans.conversion import KEY, LABEL, TS, load_conversion_log, prepared_log
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import ORDER_COL, read_table
from kiln.session import output_dir

SCORE_COLUMNS = ["shop_review_positive_rate", "shop_score_service", "shop_score_delivery",
                 "shop_score_description"]


def _log(spark, folder):
    return load_conversion_log(spark, folder)


def measure_columns(df: DataFrame) -> list[str]:
    """INT and DOUBLE columns that are measures: not ids or codes named ``*_id``."""
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() in ("int", "double") and not f.name.endswith("_id")]


def with_missing_as_null(df: DataFrame, columns: Sequence[str], code: int = -1) -> DataFrame:
    """Replace the missing-value code by null in ``columns``."""
    for c in columns:
        df = df.withColumn(c, F.when(F.col(c) == code, None).otherwise(F.col(c)))
    return df


# ---------------------------------------------------------------- lists

def category_property_match(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs in the predicted category-property list, the path position of the
    last matching category, and equal property pairs."""
    log = _log(spark, folder)
    return log.select(
        KEY,
        lists.pair_count("predict_category_property").cast("int").alias("n_pairs"),
        lists.match_position("item_category_list", "predict_category_property").alias("match_position"),
        lists.overlap_count("predict_category_property", "item_property_list").cast("int").alias("overlap"))


def conversion_list_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Category and property lists, their lengths, and predicted categories and properties."""
    log = _log(spark, folder)
    cats = lists.split_list("item_category_list")
    props = lists.split_list("item_property_list")
    return log.select(
        KEY, cats.alias("categories"), F.size(cats).cast("int").alias("n_categories"),
        props.alias("properties"), F.size(props).cast("int").alias("n_properties"),
        lists.predicted_categories("predict_category_property").alias("predicted_categories"),
        lists.predicted_properties("predict_category_property").alias("predicted_properties"))


def list_cross_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """'hour#cat=H#c' for each distinct category c of the item's path."""
    log = _log(spark, folder)
    cats = F.array_distinct(lists.split_list("item_category_list", drop_empty=False))
    return log.select(KEY, F.explode(lists.cross_tokens(
        "hour#cat", dates.epoch_hour(TS), cats)).alias("token"))


# ---------------------------------------------------------------- codes and bins

def conversion_quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-frequency decile bin codes of the four shop score columns (-1 = missing)."""
    log = _log(spark, folder)
    long = log.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in SCORE_COLUMNS
    ])).alias("_s")).select(KEY, "_s.column", "_s.value")
    long = long.withColumn("value", F.when(F.col("value") == -1, None).otherwise(F.col("value")))
    probs = [i / 10 for i in range(11)]
    return quantile_bin_codes(long, "value", ["column"], probs).select(KEY, "column", "code")


def label_encode(spark: SparkSession, folder: str,
                 columns: Sequence[str] = ("item_city_id", "user_occupation_id")) -> DataFrame:
    """0-based codes of each column's distinct values in ascending numeric order."""
    log = _log(spark, folder)
    long = log.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in columns
    ])).alias("_s")).select("_s.column", "_s.value")
    return dense_codes(long, "value", ["column"]).select("column", "value", "code")


# ---------------------------------------------------------------- text weights

def property_term_counts(log: DataFrame) -> DataFrame:
    """(instance_id, term, count) of lower-cased property-list terms, for one row an instance.

    A list is short and counted within its row, so no task keeps the terms of many rows."""
    terms = log.select(KEY, word_terms("item_property_list").alias("_terms")).withColumn("_distinct", F.array_distinct("_terms"))
    once = F.size("_distinct") == F.size("_terms")
    count = lambda term: F.when(once, 1).otherwise(F.size(F.filter("_terms", lambda other: other == term))).cast("long")
    return terms.select(KEY, F.inline(F.transform("_distinct", lambda term: F.struct(term.alias("term"), count(term).alias("count")))))


def count_vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary (sorted as text) and per-row term counts of property lists."""
    counts = property_term_counts(_log(spark, folder))
    vocab = dense_codes(counts, "term", out="term_index")
    return counts.join(vocab, "term").select(KEY, "term", "term_index", "count")


# ---------------------------------------------------------------- numeric features

def scale_features(spark: SparkSession, folder: str, column: str = "shop_score_service") -> DataFrame:
    """Max-abs, min-max and standard scaling of one score (-1 as missing)."""
    log = with_missing_as_null(_log(spark, folder).select(KEY, column), [column])
    x = F.col(column)
    s = log.agg(F.max(F.abs(x)).alias("ma"), F.min(x).alias("lo"), F.max(x).alias("hi"),
                F.avg(x).alias("mu"), F.stddev_pop(x).alias("sd")).first()
    maxabs = x / F.lit(s.ma) if s.ma else F.lit(None).cast("double") * x
    if s.hi is not None and s.hi != s.lo:
        minmax = (x - F.lit(s.lo)) / F.lit(s.hi - s.lo)
    else:
        minmax = F.when(x.isNotNull(), F.lit(0.5))
    if s.sd:
        standard = (x - F.lit(s.mu)) / F.lit(s.sd)
    else:
        standard = F.when(x.isNotNull(), F.lit(0.0))
    return log.select(KEY, maxabs.cast("double").alias("maxabs"), minmax.cast("double").alias("minmax"),
                      standard.cast("double").alias("standard"))


def interactions(spark: SparkSession, folder: str, columns: Sequence[str] = tuple(SCORE_COLUMNS)) -> DataFrame:
    """Products of every unordered pair of the raw score columns."""
    log = _log(spark, folder)
    cols = list(columns)
    pairs = [F.struct(F.lit(f"{a}*{b}").alias("pair"), (F.col(a) * F.col(b)).cast("double").alias("product"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    return log.select(KEY, F.inline(F.array(*pairs)))


def _measure_log(spark, folder):
    log = _log(spark, folder)
    cols = measure_columns(log.drop(ORDER_COL))
    return with_missing_as_null(log, [c for c in cols if c != LABEL]), cols


def conversion_corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of the measure columns on pairwise complete rows."""
    log, cols = _measure_log(spark, folder)
    return stats.corr_matrix(log, cols)


def top_correlated_with_trade(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` measures most correlated (in absolute value) with the purchase label."""
    log, cols = _measure_log(spark, folder)
    return stats.ranked_by_abs_corr(stats.corr_matrix(log, cols), LABEL, k)


def select_k_best(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` measures with the highest univariate regression F score against the label."""
    log, cols = _measure_log(spark, folder)
    return stats.top_k_by_f_score(stats.corr_matrix(log, cols), LABEL, k)


# ---------------------------------------------------------------- order and filters

def distinct_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shops with the file position of their first row and its rank."""
    raw = read_table(spark, folder, "conversion_log", with_order=True)
    firsts = raw.groupBy("shop_id").agg(F.min(ORDER_COL).alias("first_row"))
    return with_position(firsts, ["first_row"], out="rank").select("shop_id", "first_row", "rank")


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with price level above sales level, gender 0 or 2, and a path of two or more levels."""
    raw = read_table(spark, folder, "conversion_log")
    return raw.where((F.col("item_price_level") > F.col("item_sales_level"))
                     & F.col("user_gender_id").isin(0, 2)
                     & F.col("item_category_list").rlike(";[0-9]+$")) \
        .select(KEY, "item_price_level", "item_sales_level", "user_gender_id")


def train_test_split(spark: SparkSession, folder: str, seed: int = 42, test_share: float = 0.3) -> DataFrame:
    """Repeatable 70/30 split decided by a hash of (seed, instance_id)."""
    log = _log(spark, folder).select(KEY)
    return hash_split(log, KEY, seed, test_share)


# ---------------------------------------------------------------- dates

def epoch_parts(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Date, hour, yyyymmdd text, next day and the three previous days in ``zone``."""
    log = _log(spark, folder)
    d = dates.epoch_date(TS, zone)
    return log.select(KEY, d.alias("date"), dates.epoch_hour(TS, zone).alias("hour"),
                      dates.yyyymmdd(d).alias("yyyymmdd"), F.date_add(d, 1).alias("next_day"),
                      dates.day_offsets(d, -3, 0).alias("prev_days"))


def calendar_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Parsing, calendar addition, business month ends and month-start spines per day."""
    days = _log(spark, folder).select(dates.epoch_date(TS).alias("d")).distinct()
    d = F.col("d")
    return days.select(
        "d", dates.parse_compact_date(dates.yyyymmdd(d)).alias("parsed_compact"),
        dates.parse_dashed_date(F.date_format(d, "yyyy-MM-dd")).alias("parsed_dashed"),
        dates.add_months_days(d, 4, 5).alias("plus_4m5d"),
        dates.business_month_end_back(d).alias("bme_back"),
        dates.business_month_end_forward(d).alias("bme_fwd"),
        dates.month_starts_between(d, F.date_add(d, 300)).alias("month_starts"))


# ---------------------------------------------------------------- token samples

# Pairs of columns of which the combination can tell more than each: what shoppers
# of a standing pay, how deep an age group browses, and what an occupation buys.
TOKEN_CROSSES = [("user_star_level", "item_price_level"), ("user_age_level", "context_page_id"),
                 ("user_occupation_id", "item_sales_level")]


# What the prepared log adds, and the measures of which samples have the decile.
PREPARED_COLUMNS = ["item_posrate", "age_item_posrate", "first_to_now", "prev_to_now", "recent_15minutes"]
BINNED_COLUMNS = SCORE_COLUMNS + PREPARED_COLUMNS[:4]


def decile_tokens(log: DataFrame) -> DataFrame:
    """(instance_id, deciles): tokens ``name=code`` of the measures that a row has."""
    long = log.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.when(F.col(c) != -1, F.col(c).cast("double")).alias("value")) for c in BINNED_COLUMNS])))
    codes = quantile_bin_codes(long, "value", ["column"], [i / 10 for i in range(11)]).where("code >= 0")
    return codes.groupBy(KEY).agg(F.sort_array(F.collect_list(F.concat("column", F.lit("="), F.col("code").cast("string")))).alias("deciles"))


def token_sample_lines(log: DataFrame, crosses: Sequence[tuple[str, str]] = TOKEN_CROSSES) -> DataFrame:
    """(instance_id, label, line): one tab-separated sample a row.

    A line has the instance, the UTC day, the label and then tokens ``name=value``:
    every whole-number column but keys and time, the hour, ``crosses`` as
    ``a*b=x*y``, how well the prediction matches the item, the deciles of scores,
    purchase rates and times since earlier ads, and each category (by its depth),
    property, predicted category and predicted property. Missing values, -1 in the
    log, give no token; nor do rates and times on days without history."""
    skipped = {KEY, LABEL, TS, "context_id", ORDER_COL, *BINNED_COLUMNS}
    columns = [name for name, kind in log.dtypes if kind in ("int", "bigint") and name not in skipped]
    text = lambda name: F.when(F.col(name) != -1, F.col(name).cast("string"))
    named = lambda name, value: F.concat(F.lit(f"{name}="), value)
    single = [named(c, text(c)) for c in columns] + [named("hour", dates.epoch_hour(TS).cast("string"))]
    matches = [named("category_match", lists.match_position("item_category_list", "predict_category_property").cast("string")),
               named("property_matches", lists.overlap_count("predict_category_property", "item_property_list").cast("string"))]
    crossed = [named(f"{a}*{b}", F.concat(text(a), F.lit("*"), text(b))) for a, b in crosses]
    path = F.transform(lists.split_list("item_category_list"), lambda c, i: F.concat(F.lit("category"), i.cast("string"), F.lit("="), c))
    properties = F.transform(lists.split_list("item_property_list"), lambda p: named("property", p))
    predicted = F.transform(lists.predicted_categories("predict_category_property"), lambda c: named("predicted", c))
    predicted_properties = F.transform(F.filter(lists.predicted_properties("predict_category_property"), lambda p: ~p.isin("", "-1")),
                                       lambda p: named("predicted_property", p))
    lists_of_tokens = [F.coalesce(tokens, F.array().cast("array<string>")) for tokens in (F.col("deciles"), path, properties, predicted, predicted_properties)]
    tokens = F.array_compact(F.concat(F.array(*single, *matches, *crossed), *lists_of_tokens))
    head = [F.col(KEY).cast("string"), F.date_format(dates.epoch_date(TS), "yyyy-MM-dd"), F.col(LABEL).cast("string")]
    return log.join(decile_tokens(log), KEY, "left").select(KEY, F.col(LABEL).alias("label"), F.concat_ws("\t", *head, tokens).alias("line"))


def conversion_token_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log's token samples as text and return them as read back."""
    path = output_dir(spark, "conversion_token_samples")
    prepared = prepared_log(spark, folder).select(KEY, *PREPARED_COLUMNS)
    log = materialize(spark, _log(spark, folder).join(prepared, KEY, "left"), "conversion_token_log")
    token_sample_lines(log).select("line").write.mode("errorifexists").text(path)
    fields = F.split("value", "\t", 4)
    return spark.read.text(path).select(fields[0].cast("long").alias(KEY), fields[2].cast("int").alias("label"), F.col("value").alias("line"))


# ---------------------------------------------------------------- assembled slots

def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Slot table of the assembled vector: four scores, one-hot gender values,
    property terms; consecutive slots, values ascending within a block."""
    log = _log(spark, folder)
    numeric = spark.createDataFrame([(i, c) for i, c in enumerate(SCORE_COLUMNS)],
                                    "slot long, source_column string") \
        .withColumn("value", F.lit(None).cast("string"))
    genders = dense_codes(log.select(F.col("user_gender_id").cast("long").alias("g")), "g", out="_i")
    n_genders = genders.count()
    gender_slots = genders.select((F.col("_i") + len(SCORE_COLUMNS)).alias("slot"),
                                  F.lit("user_gender_id").alias("source_column"),
                                  F.col("g").cast("string").alias("value"))
    vocab = dense_codes(property_term_counts(log), "term", out="_i")
    term_slots = vocab.select((F.col("_i") + len(SCORE_COLUMNS) + n_genders).alias("slot"),
                              F.lit("item_property_list").alias("source_column"), F.col("term").alias("value"))
    return numeric.unionByName(gender_slots).unionByName(term_slots)


# Expected-result SQL (DuckDB) ------------------------------------------------

_BASE = "(SELECT DISTINCT * FROM conversion_log)"

CATEGORY_PROPERTY_MATCH_SQL = f"""
WITH b AS (SELECT instance_id, item_category_list AS path, item_property_list AS props,
                  list_filter(string_split(predict_category_property, ';'),
                              lambda u: length(u) - length(replace(u, ':', '')) = 1) AS units
           FROM {_BASE}),
p AS (SELECT instance_id, path, props, units,
             flatten(list_transform(units, lambda u: string_split(split_part(u, ':', 2), ','))) AS pp
      FROM b)
SELECT instance_id, CAST(len(pp) AS INTEGER) AS n_pairs,
  CAST(coalesce(list_reduce(list_transform(units, lambda u: list_position(string_split(path, ';'), split_part(u, ':', 1))),
              lambda acc, x: CASE WHEN x IS NOT NULL AND x > 0 THEN x ELSE acc END, 0), 0) AS INTEGER) AS match_position,
  CAST(coalesce(list_sum(list_transform(pp, lambda q: len(list_filter(string_split(props, ';'), lambda z: z = q)))), 0)
       AS INTEGER) AS overlap
FROM p
"""

FILTER_ROWS_SQL = """
SELECT instance_id, item_price_level, item_sales_level, user_gender_id FROM conversion_log
WHERE item_price_level > item_sales_level AND user_gender_id IN (0, 2)
  AND regexp_matches(item_category_list, ';[0-9]+$')
"""

LABEL_ENCODE_SQL = f"""
SELECT 'item_city_id' AS "column", item_city_id AS value, dense_rank() OVER (ORDER BY item_city_id) - 1 AS code
FROM (SELECT DISTINCT item_city_id FROM conversion_log)
UNION ALL
SELECT 'user_occupation_id', user_occupation_id, dense_rank() OVER (ORDER BY user_occupation_id) - 1
FROM (SELECT DISTINCT user_occupation_id FROM conversion_log)
"""

COUNT_VECTORIZE_SQL = f"""
WITH t AS (SELECT instance_id, unnest(regexp_extract_all(lower(item_property_list), '\\b\\w\\w+\\b')) AS term
           FROM {_BASE}),
c AS (SELECT instance_id, term, count(*) AS count FROM t GROUP BY ALL),
v AS (SELECT term, row_number() OVER (ORDER BY term COLLATE "C") - 1 AS term_index FROM (SELECT DISTINCT term FROM c))
SELECT instance_id, term, term_index, count FROM c JOIN v USING (term)
"""

INTERACTIONS_SQL = f"""
SELECT instance_id, pair, product FROM (
  SELECT instance_id, unnest([
    {{'pair': 'shop_review_positive_rate*shop_score_service', 'product': shop_review_positive_rate * shop_score_service}},
    {{'pair': 'shop_review_positive_rate*shop_score_delivery', 'product': shop_review_positive_rate * shop_score_delivery}},
    {{'pair': 'shop_review_positive_rate*shop_score_description', 'product': shop_review_positive_rate * shop_score_description}},
    {{'pair': 'shop_score_service*shop_score_delivery', 'product': shop_score_service * shop_score_delivery}},
    {{'pair': 'shop_score_service*shop_score_description', 'product': shop_score_service * shop_score_description}},
    {{'pair': 'shop_score_delivery*shop_score_description', 'product': shop_score_delivery * shop_score_description}}
  ], recursive := true) FROM {_BASE})
"""

SCALE_FEATURES_SQL = f"""
WITH b AS (SELECT instance_id, CASE WHEN shop_score_service = -1 THEN NULL ELSE shop_score_service END AS x
           FROM {_BASE}),
s AS (SELECT max(abs(x)) AS ma, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_pop(x) AS sd FROM b)
SELECT instance_id, x / ma AS maxabs,
  CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END AS minmax,
  CASE WHEN x IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (x - mu) / sd END AS standard
FROM b, s
"""

LIST_CROSS_TOKENS_SQL = f"""
SELECT DISTINCT instance_id, 'hour#cat=' || CAST(floor((context_timestamp % 86400) / 3600) AS INTEGER) || '#' || c AS token
FROM (SELECT instance_id, context_timestamp, unnest(string_split(item_category_list, ';')) AS c FROM {_BASE})
"""

EPOCH_PARTS_SQL = f"""
WITH b AS (SELECT instance_id, DATE '1970-01-01' + CAST(floor(context_timestamp / 86400) AS INTEGER) AS d,
                  CAST(floor((context_timestamp % 86400) / 3600) AS INTEGER) AS hour FROM {_BASE})
SELECT instance_id, d AS date, hour, strftime(d, '%Y%m%d') AS yyyymmdd, d + 1 AS next_day,
       [d - 3, d - 2, d - 1] AS prev_days FROM b
"""

CALENDAR_OPS_SQL = """
WITH days AS (SELECT DISTINCT DATE '1970-01-01' + CAST(floor(context_timestamp / 86400) AS INTEGER) AS d
              FROM conversion_log),
x AS (SELECT d,
  last_day(d) AS me, last_day(CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE)) AS pme,
  last_day(CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS DATE)) AS nme FROM days),
w AS (SELECT d,
  CASE dayofweek(me) WHEN 0 THEN me - 2 WHEN 6 THEN me - 1 ELSE me END AS bme,
  CASE dayofweek(pme) WHEN 0 THEN pme - 2 WHEN 6 THEN pme - 1 ELSE pme END AS pbme,
  CASE dayofweek(nme) WHEN 0 THEN nme - 2 WHEN 6 THEN nme - 1 ELSE nme END AS nbme FROM x)
SELECT d, strptime(strftime(d, '%Y%m%d'), '%Y%m%d')::DATE AS parsed_compact,
  strptime(strftime(d, '%Y-%m-%d'), '%Y-%m-%d')::DATE AS parsed_dashed,
  CAST(d + INTERVAL 4 MONTH AS DATE) + 5 AS plus_4m5d,
  CASE WHEN bme <= d THEN bme ELSE pbme END AS bme_back,
  CASE WHEN bme >= d THEN bme ELSE nbme END AS bme_fwd,
  list_filter(list_transform(generate_series(0, 11),
                             lambda k: CAST(date_trunc('month', d) + to_months(CAST(k AS INTEGER)) AS DATE)),
              lambda m: m >= d AND m <= d + 300) AS month_starts
FROM w
"""


def _corr_sql(columns: Sequence[str]) -> str:
    parts = []
    for a in columns:
        for b in columns:
            xa = a if a == LABEL else f"CASE WHEN {a} = -1 THEN NULL ELSE {a} END"
            xb = b if b == LABEL else f"CASE WHEN {b} = -1 THEN NULL ELSE {b} END"
            parts.append(
                f"SELECT '{a}' AS a, '{b}' AS b, regr_count({xa}, {xb}) AS n, "
                f"CASE WHEN regr_sxx({xa}, {xb}) > 0 AND regr_syy({xa}, {xb}) > 0 THEN "
                f"greatest(-1.0, least(1.0, regr_sxy({xa}, {xb}) / sqrt(regr_sxx({xa}, {xb}) * regr_syy({xa}, {xb}))))"
                f" END AS corr FROM {_BASE}")
    return "\nUNION ALL\n".join(parts)


# The measure columns of the conversion log, in table order.
MEASURE_COLUMNS = ["item_price_level", "item_sales_level", "item_collected_level", "item_pv_level",
                   "user_age_level", "user_star_level", "shop_review_num_level", "shop_review_positive_rate",
                   "shop_star_level", "shop_score_service", "shop_score_delivery", "shop_score_description",
                   "is_trade"]

# Pairwise-complete Pearson correlations, -1 as missing except in the label.
CORR_MATRIX_SQL = _corr_sql(MEASURE_COLUMNS)

TOP_CORRELATED_SQL = f"""
WITH m AS ({CORR_MATRIX_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(corr) DESC, a) AS INTEGER) AS rank, a AS "column", corr
FROM m WHERE b = 'is_trade' AND a <> 'is_trade' AND corr IS NOT NULL
QUALIFY rank <= 3
"""

SELECT_K_BEST_SQL = f"""
WITH m AS ({CORR_MATRIX_SQL}),
f AS (SELECT a AS "column", corr * corr * (n - 2) / (1 - corr * corr) AS f_score
      FROM m WHERE b = 'is_trade' AND a <> 'is_trade')
SELECT CAST(row_number() OVER (ORDER BY f_score DESC NULLS LAST, "column") AS INTEGER) AS rank, "column", f_score
FROM f QUALIFY rank <= 5
"""
