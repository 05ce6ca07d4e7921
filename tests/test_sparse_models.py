"""Sparse logistic regression, feature ranking and unlisted words against plain versions."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from kiln.functions import values
from kiln.ml.sparse_selection import f_scores
from kiln.operators.unlisted_words import FIRST, INNER, LAST, SINGLE, WordModel, split_with_unlisted
from kiln.plans import health, scans, screening


def check_weights(rows: pd.DataFrame, label, columns, weights, within):
    """The equations that hold at the minimum and nowhere else."""
    by = {(r.column, r.value): r for r in weights.itertuples()}
    assert len(by) == len(weights) == 1 + sum(rows[c].nunique() for c in columns)
    score = by["intercept", 0].weight + sum(rows[c].map({v: r.weight for (k, v), r in by.items() if k == c}) for c in columns)
    miss = rows[label] - 1 / (1 + np.exp(-score))
    assert abs(miss.sum()) <= within and by["intercept", 0].n_rows == len(rows)
    for c in columns:
        for value, own in miss.groupby(rows[c]):
            assert abs(own.sum() - by[c, value].weight) <= within and by[c, value].n_rows == len(own)


def dense_scores(wide: pd.DataFrame, y: pd.Series):
    out = {}
    for column in wide:
        x = wide[column]
        if x.min() < x.max():
            r = np.corrcoef(x, y)[0, 1]
            out[column] = math.inf if 1 - r * r < 1e-12 else r * r * (len(x) - 2) / (1 - r * r)
    return out


def test_sparse_scores_equal_dense_ones(spark):
    pairs = [(i, "n", None, 100.5 + i % 3) for i in range(9)] + [(i, "same", None, 5.1) for i in range(9)]
    pairs += [(i, "t", "x", 1.0) for i in (1, 4, 8)] + [(i, "perfect", None, float(i)) for i in range(1, 9)] + [(77, "n", None, 1.0)]
    targets = [(i, "y", 2.0 * i + 3) for i in range(9)] + [(i, "short", float(i)) for i in range(2)] + [(i, "flat", 1.0) for i in range(9)]
    got = f_scores(spark.createDataFrame(pairs, "k long, f string, term string, value double"),
                   spark.createDataFrame(targets, "k long, target string, value double"), "k", ["f", "term"]).toPandas()
    people = range(9)
    wide = pd.DataFrame({f: [next((v for k, g, _, v in pairs if (k, g) == (i, f)), 0.0) for i in people] for f in {p[1] for p in pairs}})
    want = dense_scores(wide, pd.Series([2.0 * i + 3 for i in people]))
    assert {r.f: r.f_score for r in got.itertuples()} == pytest.approx(want, abs=1e-9)
    assert set(got["target"]) == {"y"} and list(got.sort_values("rank")["f_score"]) == pytest.approx(sorted(want.values(), reverse=True))


def test_screening_ranking_equals_dense_scores(spark, sf001):
    got = screening.screening_feature_ranking(spark, sf001).where("target = 'triglyceride'").toPandas()
    rows = spark.read.parquet(f"{sf001}/screening_results.parquet").select("*", values.normalize_value("field_results").alias("value"))
    rows = rows.select("vid", "table_id", "value", values.is_number("value").alias("number"), values.number_value("value").alias("x")).toPandas()
    y = health.clean_targets(spark.read.parquet(f"{sf001}/screening_targets.parquet")).toPandas().set_index("vid")["triglyceride"]
    y = np.log1p(y[y.notna() & (y != -1) & y.index.isin(rows["vid"])])
    rows = rows[rows["vid"].isin(y.index)]
    numbers = rows[rows["number"] & np.isfinite(rows["x"])].drop_duplicates(["vid", "table_id"]).assign(term="")
    terms = rows[~rows["number"]].drop_duplicates(["vid", "table_id", "value"]).assign(x=1.0).drop(columns="term", errors="ignore").rename(columns={"value": "term"})
    wide = pd.concat([numbers, terms]).pivot(index="vid", columns=["table_id", "term"], values="x").reindex(y.index).fillna(0)
    want = dense_scores(wide, y)
    assert {(r.table_id, r.term or ""): r.f_score for r in got.itertuples()} == pytest.approx(want, abs=1e-7)
    assert sorted(got["rank"]) == list(range(1, len(want) + 1))


def test_likeliest_split_by_trying_all():
    model = WordModel.from_counts({(FIRST, "a"): 5, (LAST, "b"): 4, (LAST, "c"): 1, (INNER, "b"): 2, (SINGLE, "c"): 3}, 4, (0, 2), (2, 3))

    def cost(words):
        total = 0.0
        for w in words:
            states = [SINGLE] if len(w) == 1 else [FIRST, *[INNER] * (len(w) - 2), LAST]
            total += sum(model.characters[s].get(c, model.unseen[s]) for s, c in zip(states, w)) + (model.single if len(w) == 1 else model.longer)
            total += sum((model.end if b == LAST else model.go_on)[a] for a, b in zip(states, states[1:]))
        return total

    for text in map("".join, itertools.product("abcd", repeat=5)):
        splits = [[text[a:b] for a, b in zip((0, *cut), (*cut, 5))] for n in range(5) for cut in itertools.combinations(range(1, 5), n)]
        assert cost(model.split(text)) == pytest.approx(max(map(cost, splits)))


def test_planted_words_are_found(spark):
    """Made-up findings: the list lacks 结节 and 囊肿, and a phrase stays whole."""
    listed = ["左肺", "右肺", "肝脏", "可见", "上叶", "下叶", "a肺", "见", None, "可见"]
    bodies = [f"{a}{b}可见结节，{c}可见囊肿0.8cm" for a in ("左肺", "右肺") for b in ("上叶", "下叶") for c in ("肝脏", "右肺")] + [None, "", "abc", "未见异常!肝脏"]
    rows = {r.id: r for r in split_with_unlisted(spark.createDataFrame(list(enumerate(bodies)), "id long, text string"),
                                                 spark.createDataFrame([(w,) for w in listed], "word string"), ["未见异常"]).collect()}
    assert all(rows[i].unlisted == ["结节", "囊肿"] for i in range(8))
    assert rows[0].words == ["左肺", "上叶", "可见", "结节", "肝脏", "可见", "囊肿"]
    assert [rows[i].words for i in (8, 9, 10, 11)] == [[], [], [], ["未见异常", "肝脏"]]


def test_words_of_all_findings(spark, sf001):
    rows = scans.findings_unlisted_words(spark, sf001).toPandas().set_index("finding_id")
    bodies = spark.read.parquet(f"{sf001}/scan_findings.parquet").toPandas().set_index("finding_id")["body"]
    listed = {w for w in spark.read.parquet(f"{sf001}/finding_words.parquet").toPandas()["word"] if re.fullmatch("[一-鿿]+", w)} | set(scans.NOTHING_FOUND)
    longest = max(map(len, listed))
    assert set(rows.index) == set(bodies.index)
    for i, body in bodies.items():
        assert "".join(rows["words"][i]) == "".join(re.findall("[一-鿿]", body or ""))
        taken = []
        for run in re.findall("[一-鿿]+", body or ""):
            at = 0
            while at < len(run):
                n = next((n for n in range(longest, 0, -1) if run[at:at + n] in listed and at + n <= len(run)), 0)
                taken += [run[at:at + n]] if n else []
                at += n or 1
        assert Counter(rows["words"][i]) - Counter(rows["unlisted"][i]) == Counter(taken)
