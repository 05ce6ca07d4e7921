import datetime as dt

import pytest

from kiln.plans import ads
from tests.helpers import assert_query_matches_sql

CASES = [
    (ads.ad_price_describe, ads.AD_PRICE_DESCRIBE_SQL),
    (ads.ad_price_moments, ads.AD_PRICE_MOMENTS_SQL),
    (ads.quantile_edges, ads.QUANTILE_EDGES_SQL),
    (ads.price_clip_quartile, ads.PRICE_CLIP_QUARTILE_SQL),
    (ads.price_clip_sigma, ads.PRICE_CLIP_SIGMA_SQL),
    (ads.clip_constant, ads.CLIP_CONSTANT_SQL),
    (ads.user_profile_fill_median, ads.USER_PROFILE_FILL_MEDIAN_SQL),
    (ads.user_profile_fill_constant, ads.USER_PROFILE_FILL_CONSTANT_SQL),
    (ads.sort_and_head, ads.SORT_AND_HEAD_SQL),
    (ads.row_select, ads.ROW_SELECT_SQL),
    (ads.concat_columns, ads.CONCAT_COLUMNS_SQL),
    (ads.impression_ad_join, ads.IMPRESSION_AD_JOIN_SQL),
    (ads.click_margin_totals, ads.CLICK_MARGIN_TOTALS_SQL),
    (ads.click_rate_by_segment, ads.CLICK_RATE_BY_SEGMENT_SQL),
    (ads.binary_metrics, ads.BINARY_METRICS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ad_jobs_match_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_query_matches_sql(job(spark, folder), folder, sql, tol=1e-6)


def test_approx_distinct_users_within_error(spark, sf001):
    from pyspark.sql import functions as F
    got = ads.approx_distinct_users_per_ad(spark, sf001).toPandas().set_index("adgroup_id")
    exact = (ads.impressions(spark, sf001).groupBy("adgroup_id").agg(F.countDistinct("user").alias("u"))
             .toPandas().set_index("adgroup_id"))
    joined = got.join(exact)
    allowed = (joined.u * 0.05).clip(lower=3)
    assert ((joined.users - joined.u).abs() <= allowed).all()


def test_approx_quantiles_rank_error(spark, sf001):
    got = ads.approx_quantile_edges(spark, sf001).toPandas()
    ts = ads.read_table(spark, sf001, "behavior_log").select("time_stamp").toPandas().time_stamp
    for _, r in got[got.column == "time_stamp"].iterrows():
        rank = (ts <= r.value).sum()
        assert abs(rank - r.probability * len(ts)) <= 0.01 * len(ts) + 1


def test_price_deciles_are_within_their_rank_error(spark, sf001):
    got = ads.shown_price_deciles(spark, sf001, days=4).toPandas()
    shown = spark.read.parquet(f"{sf001}/impressions.parquet").toPandas().merge(spark.read.parquet(f"{sf001}/ad_groups.parquet").toPandas(), on="adgroup_id")
    shown["day"] = shown["time_stamp"] // 86400
    assert len(got) == 9 * len(shown.groupby(["pid", "day"]))
    for r in got.itertuples():
        day = (r.day - dt.date(1970, 1, 1)).days
        prices = shown[(shown["pid"] == r.pid) & shown["day"].between(day - 3, day)]["price"]
        assert r.n == len(prices)
        assert (prices < r.price).sum() <= (r.probability + 0.01) * r.n and (prices <= r.price).sum() >= (r.probability - 0.01) * r.n
