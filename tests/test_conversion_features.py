import pandas as pd
import pytest
from pyspark.sql import functions as F
from kiln.plans import conversion_features as cf
from tests.helpers import assert_query_matches_sql


def test_bins_are_in_range(spark, sf001):
    out = cf.conversion_quantile_bins(spark, sf001)
    assert out.count() == out.select("instance_id").distinct().count() * 4
    assert out.where((F.col("code") < -1) | (F.col("code") > 9)).count() == 0


CASES = [
    (cf.category_property_match, cf.CATEGORY_PROPERTY_MATCH_SQL),
    (cf.filter_rows, cf.FILTER_ROWS_SQL),
    (cf.label_encode, cf.LABEL_ENCODE_SQL),
    (cf.count_vectorize, cf.COUNT_VECTORIZE_SQL),
    (cf.interactions, cf.INTERACTIONS_SQL),
    (cf.scale_features, cf.SCALE_FEATURES_SQL),
    (cf.list_cross_tokens, cf.LIST_CROSS_TOKENS_SQL),
    (cf.epoch_parts, cf.EPOCH_PARTS_SQL),
    (cf.calendar_ops, cf.CALENDAR_OPS_SQL),
    (cf.conversion_corr_matrix, cf.CORR_MATRIX_SQL),
    (cf.top_correlated_with_trade, cf.TOP_CORRELATED_SQL),
    (cf.select_k_best, cf.SELECT_K_BEST_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_conversion_feature_jobs_match_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_query_matches_sql(job(spark, folder), folder, sql, tol=1e-6)


def test_property_terms_are_counted_without_a_shuffle(spark):
    log = spark.createDataFrame([(1, "10;20;10;30"), (2, "20"), (3, ""), (4, None)], "instance_id long, item_property_list string")
    counts = cf.property_term_counts(log)
    assert sorted(map(tuple, counts.collect())) == [(1, "10", 2), (1, "20", 1), (1, "30", 1), (2, "20", 1)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_train_test_split_share_and_repeatability(spark, sf001):
    a = cf.train_test_split(spark, sf001).toPandas().set_index("instance_id")
    b = cf.train_test_split(spark, sf001).toPandas().set_index("instance_id")
    assert (a.split == b.split).all()
    share = (a.split == "test").mean()
    assert 0.25 < share < 0.35


def test_distinct_first_seen_ranks(spark, sf001):
    got = cf.distinct_first_seen(spark, sf001).toPandas()
    raw = spark.read.parquet(f"{sf001}/conversion_log.parquet").select("shop_id").toPandas()
    first = raw.reset_index().groupby("shop_id")["index"].min()
    assert dict(zip(got.shop_id, got.first_row)) == first.to_dict()
    assert sorted(got["rank"]) == list(range(len(got)))
    assert (got.sort_values("first_row")["rank"].values == range(len(got))).all()


def test_token_samples_hold_known_values(spark, sf001):
    log = {r.instance_id: r for r in spark.read.parquet(f"{sf001}/conversion_log.parquet").collect()}
    samples = cf.conversion_token_samples(spark, sf001).collect()
    assert {r.instance_id for r in samples} == set(log)
    for r in samples[:200]:
        row, (key, day, label, *tokens) = log[r.instance_id], r.line.split("\t")
        assert (int(key), int(label), r.label) == (row.instance_id, row.is_trade, row.is_trade)
        assert day == pd.Timestamp(row.context_timestamp, unit="s").strftime("%Y-%m-%d")
        assert (f"item_brand_id={row.item_brand_id}" in tokens) == (row.item_brand_id != -1)
        assert [t for t in tokens if t.startswith("property=")] == [f"property={p}" for p in row.item_property_list.split(";") if p]


def test_token_samples_hold_scores_predictions_and_history(spark, sf001):
    log = {r.instance_id: r for r in spark.read.parquet(f"{sf001}/conversion_log.parquet").collect()}
    bins = {(r.instance_id, r.column): r.code for r in cf.conversion_quantile_bins(spark, sf001).collect()}
    recent = {r.instance_id: r.recent_15minutes for r in cf.prepared_log(spark, sf001).collect()}
    matches = {r.instance_id: r for r in cf.category_property_match(spark, sf001).collect()}
    for r in cf.conversion_token_samples(spark, sf001).collect():
        tokens, key = r.line.split("\t")[3:], r.instance_id
        for column in cf.SCORE_COLUMNS:
            code = bins[key, column]
            assert [t for t in tokens if t.startswith(f"{column}=")] == [f"{column}={code}"] * (code >= 0)
        units = [u.split(":")[1] for u in log[key].predict_category_property.split(";") if u.count(":") == 1]
        expected = [f"predicted_property={p}" for u in units for p in u.split(",") if p not in ("", "-1")]
        assert [t for t in tokens if t.startswith("predicted_property=")] == expected
        assert {f"category_match={matches[key].match_position}", f"property_matches={matches[key].overlap}"} <= set(tokens)
        assert [t for t in tokens if t.startswith("recent_15")] == [f"recent_15minutes={recent.get(key)}"] * (key in recent)
        assert any(t.startswith("item_posrate=") for t in tokens) == any(t.startswith("first_to_now=") for t in tokens) == (key in recent)


def test_assemble_features_slots(spark, sf001):
    slots = cf.assemble_features(spark, sf001).orderBy("slot").toPandas()
    assert list(slots.slot) == list(range(len(slots)))
    assert list(slots.source_column[:4]) == cf.SCORE_COLUMNS
