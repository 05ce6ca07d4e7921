import pytest

from kiln.plans import behavior
from tests.helpers import assert_query_matches_sql


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (behavior.behavior_cohort_thin, behavior.COHORT_THIN_SQL),
    (behavior.behavior_frequency_rank, behavior.FREQUENCY_RANK_SQL),
    (behavior.date_spine, behavior.DATE_SPINE_SQL),
    (behavior.string_basics, behavior.STRING_BASICS_SQL),
], ids=["cohort", "rank", "spine", "strings"])
def test_behavior_jobs_match_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_query_matches_sql(job(spark, folder), folder, sql)


def test_row_index_is_file_order(spark, odd):
    got = behavior.row_index(spark, odd).orderBy("row_index").toPandas()
    raw = spark.read.parquet(f"{odd}/behavior_log.parquet").toPandas()
    assert list(got.row_index) == list(range(len(raw)))
    assert (got.user.values == raw.user.values).all()
    assert (got.time_stamp.values == raw.time_stamp.values).all()


def test_cohort_thin_reports_removed(spark, sf001):
    df = behavior.behavior(spark, sf001)
    kept, obs = behavior.thin_cohort(df, "2026-05-06")
    n_kept = kept.count()
    counts = obs.get
    assert counts["input_rows"] == df.count() and counts["kept_rows"] == n_kept
