import pytest
from pyspark.sql import functions as F

from kiln.functions import values
from kiln.plans import health
from tests.helpers import assert_query_matches_sql

CASES = [
    (health.health_value_normalize, health.VALUE_NORMALIZE_SQL),
    (health.health_attribute_kinds, health.ATTRIBUTE_KINDS_SQL),
    (health.health_text_clean, health.TEXT_CLEAN_SQL),
    (health.health_term_glossary, health.TERM_GLOSSARY_SQL),
    (health.health_categorical_dictionary, health.CATEGORICAL_DICTIONARY_SQL),
    (health.health_target_clean, health.TARGET_CLEAN_SQL),
    (health.target_log_transform, health.TARGET_LOG_TRANSFORM_SQL),
    (health.regression_metrics, health.REGRESSION_METRICS_SQL),
    (health.targets_observations_left_join, health.TARGETS_OBSERVATIONS_LEFT_JOIN_SQL),
    (health.union_observations, health.UNION_OBSERVATIONS_SQL),
    (health.exam_group_count, health.EXAM_GROUP_COUNT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_health_jobs_match_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_query_matches_sql(job(spark, folder), folder, sql)


def test_lenient_number_worked_case(spark):
    df = spark.createDataFrame([("-2.5",), (">7.1 high",), ("n/a",), (None,), ("16.04.",)], "s string")
    got = [r[0] for r in df.select(values.lenient_number("s")).collect()]
    assert got == [-2.5, 7.1, -1.0, None, 16.04]


def test_attribute_kinds_worked_case(spark):
    rows = [("p", "a", "1"), ("p", "a", "<2"), ("p", "b", "+"), ("p", "b", "Normal"),
            ("p", "c", "+"), ("p", "c", None)]
    obs = spark.createDataFrame(rows, "vid string, table_id string, field_results string")
    got = {r.table_id: r.kind for r in health.attribute_kinds(obs).collect()}
    assert got == {"a": "Numerical", "b": "Categorical", "c": "Mix"}


def test_number_rules(spark):
    texts = ["１１６", "１．１６", " 10.19 ", "nan", "-inf", "1e5", "+-", "1_0", "0x1p3"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.isn, r.v) for r in df.select(values.is_number("s").alias("isn"),
                                          values.number_value("s").alias("v")).collect()]
    assert [g[0] for g in got] == [True, False, True, True, True, True, False, False, False]
    assert got[0][1] == 116.0 and got[2][1] == 10.19 and got[5][1] == 1e5


def test_segmentation_prefers_frequent_words_and_keeps_phrases(spark):
    # Made-up findings; 侧大 only joins the end of one word to the start of the next.
    lexicon = spark.createDataFrame([(p,) for p in ["左侧", "大小", "侧大", "正常", "左侧", "肝"]], "phrase string")
    found = ["左侧大小正常", "正常左侧", "左侧正常", "大小", "侧大小正常", "肝大小正"]
    texts = spark.createDataFrame([(t,) for t in found], "t string")
    got = {r.t: r.words for r in health.segment_texts(texts, "t", lexicon).collect()}
    assert got["左侧大小正常"] == ["左侧", "大小", "正常"]
    assert got["侧大小正常"] == ["侧", "大小", "正常"]
    assert got["肝大小正"] == ["肝", "大小", "正"]
    whole = {r.t: r.words for r in health.segment_texts(texts, "t", lexicon, ["小正"]).collect()}
    assert whole["左侧大小正常"] == ["左侧", "大", "小正", "常"]
    assert {r.t: r.words for r in health.segment_texts(texts, "t", lexicon.limit(0)).collect()}["大小"] == ["大", "小"]


def test_segmentation_takes_whole_words_and_letters(spark):
    lexicon = spark.createDataFrame([(p,) for p in ["未见异常", "未见", "肝脏", "大小", "正常"]], "phrase string")
    texts = spark.createDataFrame([("肝脏大小正常未见异常CDFI血流12mm",), ("",), ("未见明显",)], "t string")
    got = {r.t: r.words for r in health.segment_texts(texts, "t", lexicon).collect()}
    assert got["肝脏大小正常未见异常CDFI血流12mm"] == ["肝脏", "大小", "正常", "未见异常", "CDFI", "血", "流", "12mm"]
    assert got[""] == []
    assert got["未见明显"] == ["未见", "明", "显"]


def test_segmented_words_rebuild_the_text(spark, sf001):
    corpus = health.health_segment_corpus(spark, sf001)
    bad = corpus.where(F.array_join("words", "") != F.col("text")).count()
    assert corpus.count() > 0 and bad == 0


def test_sparse_lines_are_sorted_and_unique(spark, sf001):
    lines = health.health_sparse_encode(spark, sf001).toPandas()
    people = spark.read.parquet(f"{sf001}/exam_results.parquet").select("vid").distinct().count()
    assert len(lines) == people
    for text in lines["sparse"].dropna():
        ids = [int(p.split(":")[0]) for p in text.split(" ")]
        assert ids == sorted(set(ids))


def test_token_bags_cover_every_row(spark, odd):
    bags = health.health_token_bags(spark, odd)
    rows = spark.read.parquet(f"{odd}/exam_results.parquet").count()
    assert bags.select("row_number").distinct().count() == rows


def test_format_fixed_three_places(spark, sf001):
    got = health.format_fixed(spark, sf001).toPandas()
    clean = health.long_targets(health.health_target_clean(spark, sf001)).toPandas()
    merged = got.merge(clean, on=["vid", "target"])
    assert len(merged) == clean.value.notna().sum()
    assert merged.text.str.fullmatch(r"-?\d+\.\d{3}").all()
    assert ((merged.text.astype(float) - merged.value).abs() <= 0.0005 + 1e-9).all()


def test_discovered_words_have_any_length(spark):
    from collections import Counter
    # Made-up findings for this test: a long term between changing characters.
    texts = [a + "甲状腺弥漫性病变伴粗大钙化" + b for a, b in zip("一二三四五六", "东南西北上下")] + ["甲状腺弥漫性病变伴囊肿"] * 2 + ["正常"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.phrase: r["count"] for r in health.discovered_words(df, "text", min_pmi=-100.0).collect()}
    grams = Counter(t[i:j] for t in texts for i in range(len(t)) for j in range(i + 2, len(t) + 1))
    assert got == {g: c for g, c in grams.items() if c >= 5} and max(map(len, got)) == 13


def test_discovered_words_match_brute_force(spark):
    import math
    from collections import Counter
    # Made-up findings for this test: repeated words with some noise.
    texts = ["肝脏大小正常", "肝脏回声均匀", "回声均匀大小正常", "胆囊大小正常", "肝脏大小", "甲"] * 3
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.phrase: (r["count"], r.pmi) for r in
           health.discovered_words(df, "text", max_n=3, min_count=3, min_pmi=0.5).collect()}
    grams = Counter(t[i:i + n] for t in texts for n in range(1, 4) for i in range(len(t) - n + 1))
    total = sum(c for g, c in grams.items() if len(g) == 1)
    want = {}
    for g, c in grams.items():
        if len(g) >= 2 and c >= 3:
            pmi = min(math.log(c * total / (grams[g[:k]] * grams[g[k:]])) for k in range(1, len(g)))
            if pmi >= 0.5:
                want[g] = (c, pmi)
    assert set(got) == set(want)
    for g, (c, pmi) in want.items():
        assert got[g][0] == c and abs(got[g][1] - pmi) < 1e-9
