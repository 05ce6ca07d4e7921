import random

import numpy as np
import pandas as pd
import pytest

from kiln.operators import stats
from kiln.operators.ordering import first_appearance_ids, prefix_count, with_bucket, with_position


def test_prefix_count_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "c"]), rng.choice([None, 1.0, 2.0, 2.0, 5.5, float(rng.randint(0, 50))]),
             rng.randint(1, 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, x double, w int")
    got = prefix_count(df, ["x", "id"], by=["g"], weight="w", out="before", n_buckets=7).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "x", "w"])
    for _, r in got.iterrows():
        same = pdf[pdf.g == r.g]
        if pd.isna(r.x):
            earlier = same[same.x.isna() & (same.id < r.id)]
        else:
            earlier = same[same.x.isna() | (same.x < r.x) | ((same.x == r.x) & (same.id < r.id))]
        assert r.before == earlier.w.sum()


def test_positions_are_gapless(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 as k")
    got = with_position(df, ["k"], n_buckets=9).toPandas()
    assert sorted(got.position) == list(range(1000))
    assert (got.sort_values("k").position.values == np.arange(1000)).all()


def test_positions_with_thousands_of_buckets(spark):
    df = spark.range(0, 20_000).selectExpr("id", "if(id = 7, null, double((id * 7919) % 20000)) as k")
    got = with_position(df, ["k", "id"], n_buckets=5000).toPandas()
    assert (got.sort_values(["k", "id"], na_position="first").position.values == np.arange(20_000)).all()


def test_buckets_count_the_bounds_up_to_each_value(spark):
    values = [None, float("-inf"), -1.0, 0.0, 1.5, 2.0, 9.0, float("inf")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x double")
    for bounds in ([], [0.0, 2.0], [float("-inf"), 0.0, 2.0, float("inf")]):
        got = {r.id: r.b for r in with_bucket(df, "x", bounds, "b").collect()}
        finite = [b for b in bounds if abs(b) < float("inf")]
        assert got == {i: -1 if v is None else sum(b <= v for b in finite) for i, v in enumerate(values)}


def test_first_appearance_ids(spark):
    df = spark.createDataFrame([(0, "x"), (1, "y"), (2, "x"), (3, "z"), (4, "y")], "o long, v string")
    got = {r.v: (r.local_id, r.cover) for r in first_appearance_ids(df, "v", "o").collect()}
    assert got == {"x": (1, 2), "y": (2, 2), "z": (3, 1)}


def test_moments_worked_case(spark):
    df = spark.createDataFrame([(1, float(x)) for x in [1, 2, 3, 4, 100]] + [(2, 5.0)], "g int, x double")
    m = {r.g: r for r in stats.moments(df, "x", ["g"]).collect()}
    r = m[1]
    assert r.std == pytest.approx(43.617657, abs=1e-6)
    assert r.mad == pytest.approx(31.2)
    assert r.skew == pytest.approx(2.232396, abs=1e-6)
    assert r.kurt == pytest.approx(4.986866, abs=1e-6)
    assert r.median == 3.0
    assert m[2].std is None and m[2].skew is None and m[2].kurt is None


def test_quantiles_match_pandas(spark):
    rng = np.random.default_rng(3)
    xs = [float(v) for v in rng.integers(0, 30, 400)] + [None] * 5
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = stats.exact_quantiles(df, "x", probs)
    want = pd.Series([x for x in xs if x is not None]).quantile(probs).tolist()
    assert got == pytest.approx(want)


def test_describe_and_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    d = {r.statistic: r.value for r in stats.describe(df, "x").collect()}
    assert d["count"] == 5 and d["25%"] == 2 and d["50%"] == 3 and d["75%"] == 4 and d["max"] == 100
    e = stats.quantile_edges(df, "x", [0.0, 0.1, 0.2, 1.0]).orderBy("probability").collect()
    assert [r.dropped for r in e] == [False, False, False, False]
    df2 = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (2.0,)], "x double")
    e2 = stats.quantile_edges(df2, "x", [0.0, 0.25, 0.5, 1.0]).orderBy("probability").collect()
    assert [r.dropped for r in e2] == [False, True, True, False]


def test_corr_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.a, r.b): (r.n, r.corr) for r in stats.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "c")][1] is None and got[("c", "c")][1] is None
    assert got[("a", "b")][0] == 3 and got[("a", "a")][1] == pytest.approx(1.0)
    assert got[("a", "b")][1] == pytest.approx(got[("b", "a")][1])
