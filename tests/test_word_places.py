import random

from pyspark.sql import functions as F

from kiln.operators.word_places import word_places


def test_places_equal_those_of_a_plain_search(spark):
    """Made-up texts, some with characters beyond 16 bits; words also overlap."""
    draw = random.Random(5)
    texts = ["".join(draw.choice("肺叶可见a𠀀") for _ in range(draw.randrange(30))) for _ in range(200)] + [None, ""]
    words = ["肺", "肺叶", "叶可见", "𠀀a", "见见见见", "无"]
    got = word_places(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), spark.createDataFrame([(w,) for w in words], "word string"))
    plain = {(i, at, len(w), w) for i, t in enumerate(texts) for w in words for at in range(len(t or "")) if t.startswith(w, at)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(plain) and set(rows) == plain
    assert word_places(got.select("id", F.col("word").alias("text")), got.select("word").limit(0)).count() == 0


def test_runs_without_a_word_make_no_rows(spark):
    """What is joined with the list, and might be sent to all tasks, holds hardly more than the words found."""
    texts = spark.range(2000).select("id", F.repeat(F.md5(F.col("id").cast("string")), 4).alias("text"))
    words = spark.createDataFrame([("abc",), ("0123456",)], "word string")
    plan = word_places(texts, words)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "MapInArrow" in plan.split("LeftSemi")[1]
