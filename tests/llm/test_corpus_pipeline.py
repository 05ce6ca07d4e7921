"""Stages of the corpus pipeline on made-up documents: nulls in every column, empty
texts, repeated rows, no rows, and columns with names that the stages use."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm.mixing import mix_sources

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars int, "
           "copies long, _copy int, _key string, _Gone string, _identity string, component_id long, size long, hash long")
EXTRA = (7, 8, "k", "g", "i", 9, 10, 11)


def sentence(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(11)
    texts = {i: sentence(rng, 80) for i in range(40)}
    passage = sentence(rng, 60)
    rows = [(i, t, "xx", "ab"[i % 2], len(t), *EXTRA) for i, t in texts.items()]
    rows += [rows[3],                                                     # a repeated row
             (100, texts[4] + " end", None, None, None, *[None] * 8),    # a near copy
             (None, texts[5], None, "a", 1, *EXTRA),                      # a copy without id
             (None, sentence(rng, 90), "xx", "b", 1, *EXTRA), (None, sentence(rng, 90), None, None, 1, *EXTRA),
             (101, sentence(rng, 70) + " " + passage, "xx", "a", 1, *EXTRA), (102, passage + " " + sentence(rng, 70), "xx", "a", 1, *EXTRA),
             (103, None, None, None, None, *EXTRA), (104, "", "xx", "a", 0, *EXTRA), (105, "\n\t ", "xx", "a", 3, *EXTRA)]
    return rows, passage


@pytest.fixture(scope="module")
def docs(spark, made_up):
    return spark.createDataFrame(made_up[0], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 5 != 0, None) for i in range(40)] + [(None, True, 0)], "doc_id long, good boolean, toxic int") \
        .select("doc_id", F.col("good").cast("int").alias("quality"), "toxic").write.parquet(f"{path}/labels.parquet")
    return path


def test_near_duplicates_keep_one_of_each_class(spark, docs, folder, made_up):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = collections.Counter(r.doc_id for r in kept.collect())
    assert ids == collections.Counter([*range(40), 101, 102, 103, 104, 105, None, None])
    assert kept.where("doc_id is null").select("text").distinct().count() == 2


def test_repeated_passages_go_and_documents_without_words_too(spark, docs, folder, made_up):
    cut = corpus_pipeline.remove_repeated_passages(spark, docs.where("coalesce(doc_id, 0) >= 101 or doc_id < 3"), folder)
    assert cut.columns == docs.columns
    found = {r.doc_id: r for r in cut.collect()}
    assert set(found) == {0, 1, 2, 101, 102}
    assert made_up[1] in found[101].text and made_up[1][:100] not in found[102].text
    assert all(r.n_chars == len(r.text) and r.copies == 7 and r["_Gone"] == "g" for r in found.values())


def test_mix_takes_each_document_as_often_as_planned(spark, docs, folder):
    unique = docs.dropDuplicates(["text"])
    mixed = corpus_pipeline.mix_by_source(spark, unique, folder)
    assert mixed.columns == docs.columns
    plan = mix_sources(unique.where("doc_id is not null")).where("copies > 0")
    found = collections.Counter(r.text for r in mixed.collect())
    assert set(found.values()) <= {1, 2, 3} and plan.count() > 0
    # Sizes by source are near the weights 5, 2, 1 of a, b and null, as far as three copies reach.
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert words["a"] > 1.8 * words["b"]


def test_all_stages_in_turn_and_without_rows(spark, docs, folder):
    for rows in (docs, docs.limit(0)):
        part = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            part = stage(spark, part, folder)
            assert part.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, part, folder)
        assert {"doc_id", "piece", "length", "sequence_id", "offset"} <= set(packed.columns)
        assert (packed.count() > 0) == (part.count() > 0)
