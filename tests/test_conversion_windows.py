import datetime as dt

from pyspark.sql import functions as F
from kiln.plans import conversion
from tests.helpers import assert_query_matches_sql


def test_history_rates_match_sql(spark, sf001):
    df = conversion.conversion_history_rates(spark, sf001)
    assert_query_matches_sql(df, sf001, conversion.HISTORY_RATES_SQL)


def test_recency_match_sql(spark, sf001):
    df = conversion.conversion_recency_features(spark, sf001)
    assert_query_matches_sql(df, sf001, conversion.RECENCY_SQL)


def test_price_level_change_matches_sql(spark, odd):
    df = conversion.item_price_level_change(spark, odd)
    assert_query_matches_sql(df, odd, conversion.PRICE_LEVEL_CHANGE_SQL)


def test_history_rates_on_odd_rows(spark, odd):
    df = conversion.conversion_history_rates(spark, odd)
    assert df.count() == df.select("instance_id").distinct().count()
    assert df.filter((F.col("item_posrate") < 0) | (F.col("item_posrate") > 1)).count() == 0
    assert_query_matches_sql(df, odd, conversion.HISTORY_RATES_SQL)


def _brute_recency(rows, gap=900):
    out = {}
    by_key = {}
    for k, t, e in rows:
        by_key.setdefault(k, []).append((t, e))
    for k, events in by_key.items():
        events.sort()
        first, prev, run = events[0][0], None, 0
        for t, e in events:
            run = run + 1 if prev is not None and t - prev <= gap else 1
            out[e] = (t - first, 0 if prev is None else t - prev, run)
            prev = t
    return out
