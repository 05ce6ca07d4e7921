"""Health-check records in entity-attribute-value form, through to features.

``exam_results`` holds one raw text value per (person ``vid``, attribute
``table_id``) measurement; ``exam_targets`` five dirty target columns per
person. The table stays long throughout: values are normalised, attributes
labelled Numerical / Categorical / Mix, values routed to tokens (a number,
a whole short term, or segmented words), and tokens numbered by a feature
dictionary into sparse lines. Every aggregation is keyed by attribute,
term or person and pre-aggregated before its shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import strings, values
from kiln.ml.metrics import regression_scores
from kiln.operators.ordering import first_appearance_ids, with_position
from kiln.operators.stats import clip_col, grouped_quantiles
from kiln.operators.word_places import word_places
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import ORDER_COL, read_table

RESULTS = "exam_results"
TARGETS = "exam_targets"
WORDS = "finding_words"
TARGET_COLUMNS = ["systolic", "diastolic", "triglyceride", "hdl", "ldl"]

NUMERICAL, CATEGORICAL, MIX = "Numerical", "Categorical", "Mix"

# Short terms stay whole: at most 12 characters, or starting with 未 ("not")
# and shorter than 24.
SHORT_TERM_CHARS = 12
NOT_PREFIX = "未"
NOT_TERM_CHARS = 24

# Cost of a character in words that must stay whole: below that of any others together.
WHOLE = -1e6

# Rare categorical values: fewer rows than this lose their indicator.
MIN_COVER = 20


def observations(spark: SparkSession, folder: str, with_order: bool = False) -> DataFrame:
    return read_table(spark, folder, RESULTS, with_order=with_order)


def with_normalized(obs: DataFrame) -> DataFrame:
    """Add ``value`` (canonical text), ``is_number`` and ``number``."""
    norm = values.normalize_value("field_results")
    return obs.withColumn("value", norm) \
        .withColumn("is_number", values.is_number(F.col("value"))) \
        .withColumn("number", values.number_value(F.col("value")))


def is_short_term(c) -> F.Column:
    """A whole term: CJK text of at most 12 characters, or starting with 未 and shorter than 24."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.char_length(c)
    return strings.contains_cjk(c) & ((n <= SHORT_TERM_CHARS) |
                                      (c.startswith(NOT_PREFIX) & (n < NOT_TERM_CHARS)))


# ---------------------------------------------------------------- values and kinds

def health_value_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical form of every distinct raw value and whether it is a number."""
    raw = observations(spark, folder).select(F.col("field_results").alias("raw")).distinct()
    norm = values.normalize_value("raw")
    return raw.select("raw", norm.alias("normalized"), values.is_number(norm).alias("is_number"),
                      values.number_value(norm).alias("number"))


def attribute_kinds(obs: DataFrame) -> DataFrame:
    """(table_id, kind, n_values, n_numeric) over all rows of normalised observations."""
    counts = with_normalized(obs).groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if("is_number").alias("n_numeric"))
    kind = (F.when(F.col("n_numeric") == F.col("n_values"), F.lit(NUMERICAL))
            .when(F.col("n_numeric") == 0, F.lit(CATEGORICAL)).otherwise(F.lit(MIX)))
    return counts.select("table_id", kind.alias("kind"), "n_values", "n_numeric")


def health_attribute_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the attribute kind table."""
    return materialize(spark, attribute_kinds(observations(spark, folder)), "health_attribute_kinds")


def health_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned forms of every distinct non-null raw value."""
    raw = (observations(spark, folder).where(F.col("field_results").isNotNull())
           .select(F.col("field_results").alias("raw")).distinct())
    return raw.select("raw", strings.contains_cjk("raw").alias("has_cjk"),
                      strings.underscore_whitespace("raw").alias("underscored"),
                      strings.strip_punctuation("raw").alias("stripped"),
                      strings.n_chars("raw").cast("int").alias("n_chars"))


def health_term_glossary(spark: SparkSession, folder: str) -> DataFrame:
    """Short CJK terms kept whole: rows and distinct persons per term.

    Counted per (term, vid) first so that a common term is reduced on the map
    side before the per-term shuffle.
    """
    obs = with_normalized(observations(spark, folder))
    terms = obs.where(is_short_term("value")).groupBy(F.col("value").alias("term"), "vid") \
        .agg(F.count(F.lit(1)).alias("_n"))
    return terms.groupBy("term").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_vids"))


def health_categorical_dictionary(spark: SparkSession, folder: str,
                                  min_cover: int = MIN_COVER) -> DataFrame:
    """Indicator ids for the values of Categorical attributes, rare ones removed.

    Families are ordered by table_id text; values are numbered from 1 by
    first appearance in file order; ranges are fixed before rare values go.
    """
    obs = with_normalized(observations(spark, folder, with_order=True))
    kinds = materialize(spark, attribute_kinds(observations(spark, folder)), "health_attribute_kinds")
    categorical = kinds.where(F.col("kind") == CATEGORICAL).select("table_id")
    cat_obs = obs.join(categorical, "table_id")
    ids = first_appearance_ids(cat_obs, "value", ORDER_COL, by=["table_id"], out="local_id",
                               count_col="cover")
    starts = family_starts(ids.groupBy("table_id").agg(F.max("local_id").alias("size")), "table_id")
    out = ids.join(starts, "table_id").select(
        "table_id", "value", (F.col("_start") + F.col("local_id") - 1).alias("feature_id"),
        F.col("cover").cast("long").alias("cover"))
    return out.where(F.col("cover") >= min_cover)


def family_starts(sizes: DataFrame, family: str) -> DataFrame:
    """(family, _start): consecutive id ranges from 1 in ascending family order.

    ``sizes`` has one row per family (attribute), so the running sum is a
    window over a table bounded by the number of attributes.
    """
    w = Window.orderBy(family).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(family, (F.coalesce(F.sum("size").over(w), F.lit(0)) + 1).alias("_start"))


# ---------------------------------------------------------------- tokens

def character_runs(df: DataFrame, text: str, shortest: int, longest: int, *keep: str) -> DataFrame:
    """(``keep``..., length, place, run): every run of ``shortest`` to ``longest``
    characters of ``text``, with its place from 0. Each text is cut into characters
    once, and rows carry ``keep`` but not the text."""
    chars = F.regexp_extract_all(F.col(text), F.lit("(?s)."), F.lit(0))
    sized = df.select(*keep, chars.alias("_chars"), F.explode(F.sequence(F.lit(shortest), F.lit(longest))).alias("length")) \
        .where(F.size("_chars") >= F.col("length"))
    runs = F.transform(F.sequence(F.lit(1), F.size("_chars") - F.col("length") + 1),
                       lambda place: F.array_join(F.slice("_chars", place, F.col("length")), ""))
    return sized.select(*keep, "length", F.posexplode(runs).alias("place", "run"))


# Runs up to this length are counted all at once, longer ones step by step.
SHORT_RUN = 8


def longer_runs(texts: DataFrame, text: str, counts: DataFrame, min_count: int, max_n: int | None) -> Iterator[DataFrame]:
    """(gram, _n, c) of runs longer than ``SHORT_RUN``, one table a length, until none
    is frequent. ``counts`` has the runs of that length.

    A run can only be frequent if both runs that are one character shorter are, so
    each step keeps the places of frequent runs and joins neighbours."""
    spark, length = texts.sparkSession, SHORT_RUN
    frequent = counts.where((F.col("_n") == length) & (F.col("c") >= min_count))
    if length == max_n or frequent.isEmpty():
        return
    distinct = texts.groupBy(text).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_text", F.md5(text))
    places = character_runs(distinct, text, length, length, "_text", "_copies").withColumnRenamed("run", "gram")
    in_text = Window.partitionBy("_text").orderBy("place")
    while length != max_n and not frequent.isEmpty():
        length += 1
        following = F.when(F.lead("place").over(in_text) == F.col("place") + 1, F.lead("gram").over(in_text))
        places = places.join(frequent.select("gram"), "gram", "left_semi").select(
            "_text", "_copies", "place", F.concat("gram", F.substring(following, -1, 1)).alias("gram")).where("gram is not null")
        places = materialize(spark, places, "run_places")
        found = materialize(spark, places.groupBy("gram").agg(F.lit(length).alias("_n"), F.sum("_copies").alias("c")), "character_runs")
        yield found
        frequent = found.where(F.col("c") >= min_count)


def discovered_words(texts: DataFrame, text: str, max_n: int | None = None, min_count: int = 5,
                     min_pmi: float = 2.0) -> DataFrame:
    """(phrase, count, pmi): character n-grams of ``texts``, from 2 characters
    to ``max_n`` or any length, that are frequent and cohesive.

    Every n-gram occurrence is counted (map-side combined, one row per
    distinct gram after the shuffle); long ones only where their parts are
    frequent. Cohesion is the smallest pointwise
    mutual information over the gram's split points, ln(c(w) N / (c(l) c(r)))
    with N the number of characters, so a gram is kept only if no split
    explains it as two independent parts. Sub-gram counts are joined on the
    gram text, never broadcast.
    """
    counts = character_runs(texts, text, 1, min(max_n or SHORT_RUN, SHORT_RUN)).groupBy(F.col("run").alias("gram"), F.col("length").alias("_n")) \
        .agg(F.count(F.lit(1)).alias("c"))
    counts = materialize(texts.sparkSession, counts, "character_runs")
    total = counts.where(F.col("_n") == 1).agg(F.sum("c")).first()[0] or 1
    for longer in longer_runs(texts, text, counts, min_count, max_n):
        counts = counts.unionByName(longer)
    cands = counts.where((F.col("_n") >= 2) & (F.col("c") >= min_count))
    splits = cands.select("gram", "c", F.explode(F.sequence(F.lit(1), F.col("_n") - 1)).alias("_k")) \
        .select("gram", "c", F.substring("gram", 1, F.col("_k")).alias("_l"),
                F.expr("substring(gram, _k + 1)").alias("_r"))
    left = counts.select(F.col("gram").alias("_l"), F.col("c").alias("_cl"))
    right = counts.select(F.col("gram").alias("_r"), F.col("c").alias("_cr"))
    pmi = F.log(F.col("c") * F.lit(float(total)) / (F.col("_cl") * F.col("_cr")))
    scored = splits.join(left, "_l").join(right, "_r").groupBy("gram", "c").agg(F.min(pmi).alias("pmi"))
    return scored.where(F.col("pmi") >= min_pmi).select(F.col("gram").alias("phrase"),
                                                        F.col("c").alias("count"), "pmi")


def long_findings(obs: DataFrame) -> DataFrame:
    """(text): every long CJK finding (one row per observation), stripped for segmentation."""
    norm = with_normalized(obs)
    rows = norm.where(strings.contains_cjk("value") & ~F.col("is_number") &
                      ~is_short_term(strings.underscore_whitespace("value")))
    return rows.select(_long_text(F.col("value")).alias("text"))


def health_segment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """(phrase, count, pmi): words discovered in the long findings, to extend a word list with."""
    return discovered_words(long_findings(observations(spark, folder)), "text")


def finding_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """(phrase): the word list for findings."""
    return read_table(spark, folder, WORDS).select(F.col("word").alias("phrase"))


def _long_text(value: F.Column) -> F.Column:
    """A long CJK finding with punctuation and white space removed."""
    return F.regexp_replace(strings.strip_punctuation(value), r"(?U)[\s_]+", "")


def likeliest_words(text: str, places: Iterable[tuple[int, int, float]], unseen: float) -> list[str]:
    """Cut ``text`` into words of the least total cost. ``places`` are the words found
    in it: place, length and cost. Other characters are words of cost ``unseen``, but
    runs of ASCII letters and digits always stay whole."""
    starting = defaultdict(list)
    for place, length, cost in places:
        starting[place].append((length, cost))
    for run in re.finditer("[A-Za-z0-9.]+", text):
        starting[run.start()].append((len(run[0]), WHOLE * len(run[0])))
    least, back = [0.0] + [math.inf] * len(text), [0] * (len(text) + 1)
    for place in range(len(text)):
        for length, cost in [(1, unseen), *starting[place]]:
            if least[place] + cost < least[place + length]:
                least[place + length], back[place + length] = least[place] + cost, place
    cuts = [len(text)]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [text[a:b] for b, a in zip(cuts, cuts[1:])][::-1]


def segment_texts(texts: DataFrame, text: str, lexicon: DataFrame, phrases: Sequence[str] = ()) -> DataFrame:
    """(text, words): each distinct text, cut into the likeliest words.

    A word of ``lexicon`` (phrase) is as likely as it is frequent in ``texts``, so
    that entries which only join the end of one word to the start of the next lose.
    ``phrases`` are the caller's and always stay whole. The lexicon may be of any size."""
    spark = texts.sparkSession
    given = spark.createDataFrame([(p,) for p in phrases], "word string")
    words = lexicon.select(F.col("phrase").alias("word")).union(given).where(F.char_length("word") >= 2).distinct()
    distinct = materialize(spark, texts.select(F.col(text).alias("_text")).na.drop().distinct().withColumn("_id", F.unhex(F.md5("_text"))), "distinct_texts")
    found = materialize(spark, word_places(distinct.select(F.col("_id").alias("id"), F.col("_text").alias("text")), words), "word_places")
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = found.count() + 1
    cost = F.when(F.col("word").isin(list(phrases)), F.col("length") * F.lit(WHOLE)).otherwise(-F.log(F.col("n") / F.lit(float(total))))
    # As many places as a text has room for.
    places = found.join(counts, "word").groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("place", "length", cost.alias("cost"))).alias("_places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["_text"].to_pylist(), batch["_places"].to_pylist())
            cut_texts = [likeliest_words(t, [(p["place"], p["length"], p["cost"]) for p in found or ()], math.log(2 * total)) for t, found in rows]
            yield pa.record_batch({text: batch["_text"], "words": pa.array(cut_texts, pa.list_(pa.string()))})

    return distinct.join(places, "_id", "left").select("_text", "_places").mapInArrow(cut, f"`{text}` string, words array<string>")


def value_tokens(obs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Long token table: (vid, row_number, word, table_id, token, number).

    Numbers give ``table_id=<number>`` with ``number`` set; CJK short terms
    stay whole; longer CJK text is stripped and segmented into words; any
    other text is one token with white space runs as '_'.
    """
    norm = with_normalized(obs)
    underscored = strings.underscore_whitespace("value")
    routed = norm.select(
        "vid", F.col(ORDER_COL).alias("row_number"), "table_id", "value", "number",
        F.when(F.col("is_number"), F.lit("number"))
        .when(strings.contains_cjk("value") & ~is_short_term(underscored), F.lit("segment"))
        .otherwise(F.lit("whole")).alias("_route"),
        underscored.alias("_under"))
    single = routed.where(F.col("_route") != "segment").select(
        "vid", "row_number", F.lit(0).alias("word"), "table_id",
        F.when(F.col("_route") == "number", number_token_text(F.col("number")))
        .otherwise(F.col("_under")).alias("_v"), "number")
    long_rows = routed.where(F.col("_route") == "segment").withColumn("_long", _long_text(F.col("value")))
    segmented = segment_texts(long_rows, "_long", lexicon)
    words = long_rows.join(segmented, "_long").select(
        "vid", "row_number", "table_id", F.posexplode("words").alias("word", "_v"),
        F.lit(None).cast("double").alias("number"))
    both = single.unionByName(words.select("vid", "row_number", "word", "table_id", "_v", "number"))
    return both.select("vid", "row_number", F.col("word").cast("int").alias("word"), "table_id",
                       F.concat_ws("=", "table_id", "_v").alias("token"), "number")


def number_token_text(x: F.Column) -> F.Column:
    """Text of a parsed number as in 'v=1.0': always with a fractional part, 'nan' for NaN."""
    return F.when(F.isnan(x), F.lit("nan")).otherwise(
        F.when((x == F.floor(x)) & (F.abs(x) < 1e16), F.format_string("%.1f", x))
        .otherwise(x.cast("string")))


def health_segment_corpus(spark: SparkSession, folder: str,
                          phrases: Sequence[str] = ()) -> DataFrame:
    """(text, words, n_words): every distinct long CJK finding, stripped and segmented."""
    obs = observations(spark, folder)
    norm = with_normalized(obs)
    long_rows = norm.where(strings.contains_cjk("value") &
                           ~is_short_term(strings.underscore_whitespace("value")) & ~F.col("is_number"))
    texts = long_rows.select(_long_text(F.col("value")).alias("text"))
    segmented = segment_texts(texts, "text", finding_lexicon(spark, folder), phrases)
    return segmented.select("text", "words", F.size("words").alias("n_words"))


def health_token_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's tokens in row order, long form (vid, row_number, word, token)."""
    obs = observations(spark, folder, with_order=True)
    toks = value_tokens(obs, finding_lexicon(spark, folder))
    return materialize(spark, toks, "health_token_bags").select("vid", "row_number", "word", "table_id", "token")


# ---------------------------------------------------------------- sparse encoding

KIND_TO_FAMILY = {NUMERICAL: "VAL", CATEGORICAL: "BIN", MIX: "MIX"}


def fit_token_dictionary(tokens: DataFrame, kinds: DataFrame) -> DataFrame:
    """Dictionary (table_id, kind, value, feature_id, cover) over long tokens.

    Numerical attributes have one value slot; Categorical ones an indicator
    per token; Mix ones reserve id 1 for numbers and number text tokens from
    2. Values are numbered by first appearance (row, then word order), and
    attributes take consecutive ranges in ascending table_id order.
    """
    fam = tokens.join(kinds.select("table_id", "kind"), "table_id")
    is_slot = (F.col("kind") == NUMERICAL) | ((F.col("kind") == MIX) & F.col("number").isNotNull())
    fam = fam.withColumn("_slot", is_slot)
    # Numbered by first row; of words that first appear in one row, by their place there.
    firsts = fam.where(~F.col("_slot")).groupBy("table_id", "kind", "token").agg(
        F.min(F.struct("row_number", "word")).alias("_first"), F.count(F.lit(1)).alias("cover"))
    firsts = firsts.select("table_id", "kind", "token", "cover", "_first.row_number", "_first.word")
    ids = with_position(firsts, ["row_number", "word"], by=["table_id", "kind"], out="local_id") \
        .withColumn("local_id", F.col("local_id") + 1)
    ids = ids.withColumn("local_id", F.when(F.col("kind") == MIX, F.col("local_id") + 1)
                         .otherwise(F.col("local_id")))
    slots = fam.where(F.col("_slot")).groupBy("table_id", "kind").agg(F.count(F.lit(1)).alias("cover")) \
        .select("table_id", "kind", F.lit(None).cast("string").alias("token"),
                F.lit(1).cast("long").alias("local_id"), "cover")
    entries = ids.select("table_id", "kind", "token", "local_id", "cover").unionByName(slots)
    sizes = kinds.join(entries.groupBy("table_id").agg(F.max("local_id").alias("_n")), "table_id", "left") \
        .select("table_id", F.greatest(F.coalesce("_n", F.lit(0)),
                                        F.when(F.col("kind") != CATEGORICAL, 1).otherwise(0)).alias("size"))
    starts = family_starts(sizes, "table_id")
    return entries.join(starts, "table_id").select(
        "table_id", "kind", F.col("token").alias("value"),
        (F.col("_start") + F.col("local_id") - 1).alias("feature_id"), F.col("cover").cast("long").alias("cover"))


def encode_tokens(tokens: DataFrame, dictionary: DataFrame, kinds: DataFrame) -> DataFrame:
    """(vid, pairs): sorted (id, value) pairs per person, first value of a repeated id kept."""
    fam = tokens.join(kinds.select("table_id", "kind"), "table_id")
    is_slot = (F.col("kind") == NUMERICAL) | ((F.col("kind") == MIX) & F.col("number").isNotNull())
    pos = F.struct("row_number", "word")
    slot_rows = fam.where(is_slot).join(
        dictionary.where(F.col("value").isNull()).select("table_id", "feature_id"), "table_id") \
        .select("vid", pos.alias("_pos"), "feature_id",
                F.when(F.isnan("number"), 0.0).otherwise(F.col("number")).alias("x"))
    text_rows = fam.where(~is_slot).join(
        dictionary.where(F.col("value").isNotNull()).select("table_id", F.col("value").alias("token"), "feature_id"),
        ["table_id", "token"]).select("vid", pos.alias("_pos"), "feature_id", F.lit(1.0).alias("x"))
    hits = slot_rows.unionByName(text_rows)
    # A person's repeated id keeps its first value; afterwards each person has
    # at most one entry per dictionary id.
    firsts = hits.groupBy("vid", "feature_id").agg(F.min_by("x", "_pos").alias("x"))
    pairs = firsts.groupBy("vid").agg(F.array_sort(F.collect_list(
        F.struct(F.col("feature_id").alias("id"), F.col("x").alias("value")))).alias("pairs"))
    people = tokens.select("vid").distinct()
    return people.join(pairs, "vid", "left").select(
        "vid", F.coalesce("pairs", F.array().cast("array<struct<id:bigint,value:double>>")).alias("pairs"))


def health_sparse_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the token dictionary, write 'vid,id:value ...' lines, return them."""
    from kiln.operators.encoding import pairs_text
    from kiln.session import output_dir
    obs = observations(spark, folder, with_order=True)
    kinds = materialize(spark, attribute_kinds(observations(spark, folder)), "health_attribute_kinds")
    toks = materialize(spark, value_tokens(obs, finding_lexicon(spark, folder)),
                       "health_token_bags")
    dictionary = materialize(spark, fit_token_dictionary(toks, kinds), "health_token_dictionary")
    encoded = encode_tokens(toks, dictionary, kinds)
    lines = encoded.select("vid", pairs_text("pairs").alias("sparse"), F.size("pairs").alias("n_features"))
    path = output_dir(spark, "health_sparse_encode")
    lines.write.option("header", True).csv(path)
    return spark.read.option("header", True).schema("vid string, sparse string, n_features int").csv(path)


# ---------------------------------------------------------------- targets

def targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TARGETS)


def clean_targets(raw: DataFrame, columns: Sequence[str] = TARGET_COLUMNS,
                  multiple: float = 10.0, missing: float = -1.0) -> DataFrame:
    """Parse dirty targets leniently and clip each to [missing, multiple * median]."""
    parsed = raw.select("vid", *[values.lenient_number(c, missing).alias(c) for c in columns])
    # All medians in one job: the long form is grouped by column name, and
    # only one number per column reaches the driver.
    long = parsed.unpivot("vid", list(columns), "_column", "_value")
    medians = {r["_column"]: r["quantile"]
               for r in grouped_quantiles(long, "_value", [0.5], by=["_column"]).collect()}
    return parsed.select("vid", *[
        (clip_col(F.col(c), missing, multiple * medians[c]) if medians.get(c) is not None else F.col(c)).alias(c)
        for c in columns])


def health_target_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_targets(targets(spark, folder))


def long_targets(cleaned: DataFrame, columns: Sequence[str] = TARGET_COLUMNS) -> DataFrame:
    return cleaned.unpivot("vid", list(columns), "target", "value")


def target_log_transform(spark: SparkSession, folder: str) -> DataFrame:
    """(vid, target, value, log_value, back): log1p of cleaned targets and its inverse."""
    long = long_targets(health_target_clean(spark, folder))
    logv = F.when(F.col("value") > -1, F.log1p("value"))
    return long.select("vid", "target", "value", logv.alias("log_value"),
                       F.expm1(logv).alias("back"))


def format_fixed(spark: SparkSession, folder: str, digits: int = 3) -> DataFrame:
    """(vid, target, text): cleaned values as fixed-point text for export."""
    long = long_targets(health_target_clean(spark, folder)).where(F.col("value").isNotNull())
    return long.select("vid", "target", F.format_string(f"%.{digits}f", "value").alias("text"))


def regression_metrics(spark: SparkSession, folder: str, ratio: float = 0.62) -> DataFrame:
    """Scores of the baseline systolic = diastolic / 0.62 on cleaned targets."""
    t = health_target_clean(spark, folder)
    rows = t.where(F.col("systolic").isNotNull() & F.col("diastolic").isNotNull() &
                   (F.col("systolic") >= 0) & (F.col("diastolic") >= 0))
    return regression_scores(rows.withColumn("_p", F.col("diastolic") / ratio), "systolic", "_p")


def targets_observations_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with targets, with the number of observation rows (0 for none).

    Observations are counted per vid before the join, so the join sees one
    row per person on each side.
    """
    counts = observations(spark, folder).groupBy("vid").agg(F.count(F.lit(1)).alias("n_obs"))
    people = targets(spark, folder).select("vid")
    joined = people.join(counts, "vid", "left")
    n = F.coalesce(F.col("n_obs"), F.lit(0)).cast("long")
    return joined.select("vid", n.alias("n_obs"), (n > 0).alias("matched"))


def union_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations stacked with the unpivoted raw targets, by column name."""
    obs = observations(spark, folder).select("vid", "table_id", "field_results")
    t = targets(spark, folder).unpivot("vid", TARGET_COLUMNS, "table_id", "field_results")
    return obs.unionByName(t, allowMissingColumns=True)


def exam_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute: rows, non-null values and distinct persons (two-level aggregate)."""
    per_person = observations(spark, folder).groupBy("table_id", "vid").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("field_results").alias("_values"))
    return per_person.groupBy("table_id").agg(
        F.sum("_rows").alias("rows"), F.sum("_values").alias("values"), F.count(F.lit(1)).alias("persons"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

def _sql_normalized(col: str) -> str:
    t = f"regexp_replace(coalesce({col}, 'nan'), '[<>]', '', 'g')"
    return (f"CASE WHEN {t} = '-' THEN '阴性' WHEN {t} = '+' THEN '阳性' WHEN {t} = 'Normal' THEN '正常' "
            f"WHEN starts_with({t}, '阴性') THEN '阴性' WHEN starts_with({t}, '阳性') THEN '阳性' ELSE {t} END")


def _sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g')"


def _sql_is_number(expr: str) -> str:
    t = _sql_trim(expr)
    return (f"(regexp_matches({t}, '^[+-]?([0-9０-９]+\\.?[0-9０-９]*|\\.[0-9０-９]+)([eE][+-]?[0-9０-９]+)?$') "
            f"OR regexp_matches(lower({t}), '^[+-]?(inf|infinity|nan)$'))")


def _sql_number(expr: str) -> str:
    t = f"translate({_sql_trim(expr)}, '０１２３４５６７８９', '0123456789')"
    return f"CASE WHEN {_sql_is_number(expr)} THEN TRY_CAST({t} AS DOUBLE) END"


_NORM = _sql_normalized("field_results")

VALUE_NORMALIZE_SQL = f"""
WITH d AS (SELECT DISTINCT field_results FROM exam_results),
n AS (SELECT field_results AS raw, {_NORM} AS normalized FROM d)
SELECT raw, normalized, {_sql_is_number('normalized')} AS is_number, {_sql_number('normalized')} AS number FROM n
"""

ATTRIBUTE_KINDS_SQL = f"""
WITH n AS (SELECT table_id, {_sql_is_number(_NORM)} AS isn FROM exam_results),
c AS (SELECT table_id, count(*) AS n_values, count(*) FILTER (WHERE isn) AS n_numeric FROM n GROUP BY table_id)
SELECT table_id, CASE WHEN n_numeric = n_values THEN 'Numerical' WHEN n_numeric = 0 THEN 'Categorical'
       ELSE 'Mix' END AS kind, n_values, n_numeric FROM c
"""

TEXT_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT field_results AS raw FROM exam_results WHERE field_results IS NOT NULL)
SELECT raw, regexp_matches(raw, '[一-鿿]') AS has_cjk,
       regexp_replace(raw, '[\\s\\p{Z}\\x{85}]+', '_', 'g') AS underscored,
       regexp_replace(raw, '[\\p{P}\\p{S}]', '', 'g') AS stripped,
       CAST(length(raw) AS INTEGER) AS n_chars
FROM d
"""

TERM_GLOSSARY_SQL = f"""
WITH n AS (SELECT vid, {_NORM} AS term FROM exam_results)
SELECT term, count(*) AS n_rows, count(DISTINCT vid) AS n_vids FROM n
WHERE regexp_matches(term, '[一-鿿]') AND (length(term) <= 12 OR (starts_with(term, '未') AND length(term) < 24))
GROUP BY term
"""

CATEGORICAL_DICTIONARY_SQL = f"""
WITH o AS (SELECT row_number() OVER () - 1 AS rn, table_id, {_NORM} AS value FROM exam_results),
k AS (SELECT table_id FROM o GROUP BY table_id HAVING count(*) FILTER (WHERE {_sql_is_number('value')}) = 0),
v AS (SELECT o.table_id, value, min(rn) AS first_rn, count(*) AS cover FROM o JOIN k USING (table_id)
      GROUP BY o.table_id, value),
l AS (SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY first_rn) AS local_id FROM v),
s AS (SELECT table_id, max(local_id) AS size FROM l GROUP BY table_id),
st AS (SELECT table_id, coalesce(sum(size) OVER (ORDER BY table_id ROWS BETWEEN UNBOUNDED PRECEDING
       AND 1 PRECEDING), 0) + 1 AS start FROM s)
SELECT l.table_id, value, CAST(start + local_id - 1 AS BIGINT) AS feature_id, cover
FROM l JOIN st USING (table_id) WHERE cover >= 20
"""


def _sql_lenient(col: str) -> str:
    t = _sql_trim(col)
    return (f"CASE WHEN {col} IS NULL THEN NULL "
            f"WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN regexp_extract({t}, '([0-9]+(\\.[0-9]+)?)', 1) <> '' "
            f"THEN TRY_CAST(regexp_extract({t}, '([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) ELSE -1.0 END")


_PARSED = ", ".join(f"{_sql_lenient(c)} AS {c}" for c in TARGET_COLUMNS)
_MEDIANS = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in TARGET_COLUMNS)
_CLIPPED = ", ".join(f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}, -1.0), 10 * m_{c}) END AS {c}"
                     for c in TARGET_COLUMNS)

TARGET_CLEAN_SQL = f"""
WITH p AS (SELECT vid, {_PARSED} FROM exam_targets), m AS (SELECT {_MEDIANS} FROM p)
SELECT vid, {_CLIPPED} FROM p, m
"""

_LONG = " UNION ALL ".join(f"SELECT vid, '{c}' AS target, {c} AS value FROM c" for c in TARGET_COLUMNS)

TARGET_LOG_TRANSFORM_SQL = f"""
WITH c AS ({TARGET_CLEAN_SQL}), l AS ({_LONG})
SELECT vid, target, value, CASE WHEN value > -1 THEN ln(1 + value) END AS log_value,
       CASE WHEN value > -1 THEN exp(ln(1 + value)) - 1 END AS back FROM l
"""

REGRESSION_METRICS_SQL = f"""
WITH c AS ({TARGET_CLEAN_SQL}),
r AS (SELECT systolic AS y, diastolic / 0.62 AS p FROM c
      WHERE systolic IS NOT NULL AND diastolic IS NOT NULL AND systolic >= 0 AND diastolic >= 0)
SELECT count(*) AS n, avg((y - p) ^ 2) AS mse,
       avg((ln(1 + greatest(y, 0)) - ln(1 + greatest(p, 0))) ^ 2) AS mse_log,
       CASE WHEN sum((y - (SELECT avg(y) FROM r)) ^ 2) > 0
            THEN 1 - sum((y - p) ^ 2) / sum((y - (SELECT avg(y) FROM r)) ^ 2) END AS r2
FROM r
"""

TARGETS_OBSERVATIONS_LEFT_JOIN_SQL = """
SELECT t.vid, count(o.vid) AS n_obs, count(o.vid) > 0 AS matched
FROM exam_targets t LEFT JOIN exam_results o ON t.vid = o.vid GROUP BY t.vid
"""

_RAW_LONG = " UNION ALL ".join(f"SELECT vid, '{c}' AS table_id, {c} AS field_results FROM exam_targets"
                               for c in TARGET_COLUMNS)

UNION_OBSERVATIONS_SQL = f"""
SELECT vid, table_id, field_results FROM exam_results UNION ALL {_RAW_LONG}
"""

EXAM_GROUP_COUNT_SQL = """
SELECT table_id, count(*) AS "rows", count(field_results) AS "values", count(DISTINCT vid) AS persons
FROM exam_results GROUP BY table_id
"""
