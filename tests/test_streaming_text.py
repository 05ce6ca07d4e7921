import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kiln.plans import text
from kiln.streaming import logs
from tests.helpers import assert_query_matches_sql, assert_same_rows, run_sql


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (logs.impression_stream_daily_ctr, logs.DAILY_CTR_SQL),
    (logs.behavior_stream_dedup_counts, logs.DEDUP_COUNTS_SQL),
    (text.tfidf, text.TFIDF_SQL),
], ids=["daily_ctr", "dedup_counts", "tfidf"])
def test_jobs_match_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_query_matches_sql(job(spark, folder), folder, sql)


def test_tfidf_worked_case(spark):
    rows = [(1, "t0", 1), (1, "t1", 1), (1, "t2", 1), (1, "t3", 1), (2, "t0", 1), (2, "t4", 1), (2, "t5", 1)]
    counts = spark.createDataFrame(rows, "doc long, term string, count long")
    got = {(r.doc, r.term): (r.idf, r.weight) for r in text.smoothed_tfidf(counts, "doc", 2).collect()}
    assert got[(1, "t0")][0] == pytest.approx(1.0) and got[(1, "t1")][0] == pytest.approx(1.405465, abs=1e-6)
    assert got[(1, "t0")][1] == pytest.approx(0.379978, abs=1e-6)
    assert got[(1, "t1")][1] == pytest.approx(0.534046, abs=1e-6)
    assert got[(2, "t0")][1] == pytest.approx(0.449436, abs=1e-6)
    assert got[(2, "t4")][1] == pytest.approx(0.631667, abs=1e-6)


def test_stream_batches_and_restart_do_not_double_count(spark, sf001):
    # A copy of the impressions cut into files, made up for this test only.
    work = tempfile.mkdtemp(prefix="kiln-stream-", dir="/tmp")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    imp = spark.read.parquet(f"{sf001}/impressions.parquet")
    parts = imp.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:3]):
        part.coalesce(1).write.parquet(f"{work}/stage{i}")
        for f in os.listdir(f"{work}/stage{i}"):
            if f.endswith(".parquet"):
                os.makedirs(src, exist_ok=True)
                os.link(f"{work}/stage{i}/{f}", f"{src}/part{i}.parquet")
    stream = logs.folder_stream(spark, src, logs.IMPRESSION_SCHEMA, max_files=1)
    logs.run_update_stream(logs.daily_ctr_stream(stream), out, ckpt)
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 3
    parts[3].coalesce(1).write.parquet(f"{work}/stage3")
    for f in os.listdir(f"{work}/stage3"):
        if f.endswith(".parquet"):
            os.link(f"{work}/stage3/{f}", f"{src}/part3.parquet")
    restarted = logs.folder_stream(spark, src, logs.IMPRESSION_SCHEMA, max_files=1)
    logs.run_update_stream(logs.daily_ctr_stream(restarted), out, ckpt)
    got = logs.latest_state(spark, out, ["adgroup_id", "day"]).toPandas()
    want = run_sql(sf001, logs.DAILY_CTR_SQL)
    assert_same_rows(got, want, ["adgroup_id", "day", "shows", "clicks", "ctr"])


def test_state_partitions_grow_with_the_log(spark, sf001):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with logs.state_settings(spark, 100 * logs.STATE_BYTES + 1):
        assert spark.conf.get(key) == "101" and "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert spark.conf.get(key) == before


def test_texts_are_dealt_out_before_they_are_cut_into_terms(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (1, "bb"), (2, "aa"), (3, None)], "doc long, text string")
    counts = text.term_counts(docs, "doc", "text")
    assert sorted(map(tuple, counts.collect())) == [(1, "aa", 2), (1, "bb", 2), (2, "aa", 1)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("RepartitionByExpression")  # the plan's last steps come first
    assert counts._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
