"""Phrases whose words belong together, by counts of everything that occurs.

All runs of one to a few words are summed to a stream of counts, a length at a time. A phrase needs the counts of what it starts with and ends with,
and of the phrases that extend it. The stream is therefore kept in two orders,
by the phrase without its last word and by the phrase without its first, and the
counts of each length are merged in lockstep (sort-merge joins) with those that
are one word shorter. Each length hands on what it learned, so that no count is
looked up twice and no table of counts is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.ngrams import Spans, mix
from kiln.llm.tables import as_bytes, map_batches, pieces
from kiln.llm.word_codes import LOWER, byte_set, code_words
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

# Phrases do not run across these.
BREAKS = b".,;:!?\n\x0b\f\r"
UNKNOWN = "und"


# Size of the table of bits that tells which phrases may be frequent: 16 MB.
BITS = 1 << 27


def _fold(parts: list[np.ndarray]) -> np.ndarray:
    """A place in the table of bits for each row of word hashes."""
    total = np.zeros_like(parts[0])
    for part in parts:
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + part)
    return (total % np.uint64(BITS)).astype(np.int64)


def _word_hashes(distinct: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset:distinct.offset + len(distinct) + 1]
    return Spans(np.frombuffer(distinct.buffers()[2] or b"", np.uint8)).hash(offsets[:-1], offsets[1:])


def _hashes_of(names: Sequence[str]) -> np.ndarray:
    return _word_hashes(pa.array([name.encode() for name in names], pa.large_binary()))


def _local_counts(texts: list[bytes], langs: list[str], n: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """Counts of the phrases of ``n`` words in a few texts, if both their parts of one word
    less are among the ``frequent``. The phrase of no words occurs once at every word."""
    words = code_words([t.translate(LOWER) for t in texts], BREAKS + b" \t")
    names, lang = np.unique(np.array(langs, object), return_inverse=True)
    lang = lang[words.text]
    piece = np.cumsum(byte_set(BREAKS)[words.data])[words.start] + words.text
    m = max(0, len(piece) - max(n, 1) + 1)
    at = np.flatnonzero(piece[:m] == piece[len(piece) - m:])
    if n > 1:
        hashes = _word_hashes(words.distinct)[words.code]
        place = _fold([_hashes_of(names)[lang[:m + 1]]] + [hashes[k:m + 1 + k] for k in range(n - 1)]) if m else at
        known = frequent[place >> 3] >> (place & 7) & 1 == 1
        at = at[known[at] & known[at + 1]]
    key, kinds = lang[at].astype(np.int64), len(words.distinct)
    for k in range(n):
        key = np.unique(key, return_inverse=True)[1] * kinds + words.code[at + k]
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    first = at[first]
    parts = [words.distinct.take(pa.array(words.code[first + k])) for k in range(n)]
    phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if n else pa.array([b""] * len(first), pa.large_binary())
    return pa.record_batch({"lang": pa.array(names[lang[first]], pa.string()), "words": pa.array(np.full(len(first), n, np.int32)),
                            "phrase": phrase.cast(pa.large_string()).cast(pa.string()), "a": count.astype(np.int64)})


def _frequent_bits(phrases: DataFrame, n: int) -> np.ndarray:
    """A table of bits, of fixed size, in which the places of all ``phrases`` are set."""
    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = code_words(as_bytes(batch["phrase"]), b" ")
        hashes = _word_hashes(words.distinct)[words.code].reshape(-1, n)
        return pa.record_batch({"place": _fold([_hashes_of(batch["lang"].to_pylist()), *hashes.T]) + 1})

    bits = map_batches(phrases.select("lang", "phrase"), places, "place long")
    # Spark numbers bits from 1, and so their blocks of 32768.
    blocks = bits.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros(BITS // 8, np.uint8)
    for row in blocks.collect():  # BITS / 32768 rows at most
        table[(row["block"] - 1) * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def count_phrases(docs: DataFrame, max_words: int = 3, least_count: int = 10) -> DataFrame:
    """How often each phrase of up to ``max_words`` words occurs in each language, if
    ``least_count`` times or more: lang, words, phrase (joined by spaces) and a. The row
    with 0 words counts all words, however few.

    A-Z become a-z; words stand between spaces and tabs, and no phrase runs across a
    mark of ``BREAKS``. A null text counts as empty, a null language as ``und``.

    A phrase is no more frequent than its parts. Each length is therefore counted by
    itself, and only where both parts of one word less may be frequent. A table of bits of fixed
    size tells so: it lets some rare phrases pass, which are counted and then dropped."""
    spark = docs.sparkSession
    rows = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))

    def counter(lengths: list[int], frequent: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, langs = as_bytes(batch["text"]), batch["lang"].to_pylist()
                for a, b in pieces(texts, max_bytes=1 << 20, max_texts=10_000):
                    for n in lengths:
                        yield _local_counts(texts[a:b], langs[a:b], n, frequent and frequent.value)
        return count

    counts = frequent = None
    for n in range(1, max_words + 1):
        local = rows.mapInArrow(counter([0, 1] if n == 1 else [n], frequent), "lang string, words int, phrase string, a long")
        summed = local.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a")).where((F.col("a") >= least_count) | (F.col("words") == 0))
        summed = materialize(spark, summed, "phrase-counts")
        counts = summed if counts is None else counts.union(summed)
        if n < max_words:
            frequent = spark.sparkContext.broadcast(_frequent_bits(summed.where("words > 0"), n))
    return counts


def _cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a^2 / (left right)), exact up to counts of 10^16."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide(a) * wide(a)), wide(left) * wide(right))


def score_phrases(counts: DataFrame, max_words: int = 3, extended_percent: int = 50) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut: lang, phrase,
    a, l, r, n and score.

    ``counts`` comes from ``count_phrases``. Cutting a phrase in two gives the counts l
    and r of its parts and the score floor(1000000 a^2 / (l r)); the lowest score
    counts, of equal ones the first cut. Left out are phrases that lie in a longer one
    with ``extended_percent`` of their occurrences or more. n is the number of all words of the
    language."""
    spark, kept = counts.sparkSession, counts
    totals = kept.where("words = 0").select("lang", F.col("a").alias("n"))
    none = F.array().cast("array<long>")
    shorter = kept.where("words = 1").select("lang", "phrase", "a", none.alias("lefts"), none.alias("rights"))
    scored = None
    for n in range(2, max_words + 1):
        stream = kept.where(F.col("words") == n).select(
            "lang", "phrase", "a", F.substring_index("phrase", " ", n - 1).alias("head"), F.substring_index("phrase", " ", 1 - n).alias("tail"))
        heads = shorter.select("lang", F.col("phrase").alias("head"), F.concat("lefts", F.array("a")).alias("lefts"))
        tails = shorter.select("lang", F.col("phrase").alias("tail"), F.concat(F.array("a"), "rights").alias("rights"))
        longer = stream.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"])
        longer = materialize(spark, longer, "phrase-parts")
        if n > 2:
            scored = _append(scored, _unextended(shorter, longer, extended_percent))
        shorter = longer
    scored = _append(scored, shorter)
    cuts = F.transform(F.arrays_zip("lefts", "rights"), lambda cut, k: F.struct(
        _cut_score(F.col("a"), cut["lefts"], cut["rights"]).alias("score"), k.alias("k"), cut["lefts"].alias("l"), cut["rights"].alias("r")))
    return (scored.withColumn("_cut", F.array_min(cuts)).join(F.broadcast(totals), "lang")  # one row per language
            .select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"))


def _append(scored: DataFrame | None, more: DataFrame) -> DataFrame:
    more = more.select("lang", "phrase", "a", "lefts", "rights")
    return more if scored is None else scored.unionByName(more)


def _unextended(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """``phrases`` without those that one more word leaves nearly as frequent. A phrase
    that is longer still cannot be more frequent than its parts."""
    before = longer.groupBy("lang", F.col("head").alias("phrase")).agg(F.max("a").alias("before"))
    after = longer.groupBy("lang", F.col("tail").alias("phrase")).agg(F.max("a").alias("after"))
    merged = phrases.join(before.hint("merge"), ["lang", "phrase"], "left").join(after.hint("merge"), ["lang", "phrase"], "left")
    most = F.coalesce(F.greatest("before", "after"), F.lit(0))
    return merged.where(100 * most < percent * F.col("a"))


def top_phrases(scored: DataFrame, top: int = 2000, groups: int = 16) -> DataFrame:
    """The first ``top`` phrases of each language with their rank from 1: by falling
    score, then falling count, then phrase. Languages are first ranked in ``groups``
    parts, so that the last task of each gets a bounded number of rows."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = scored.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(groups)))
    part = part.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("_rank") <= top)
    ranked = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of two and three words in each language of the documents."""
    return top_phrases(score_phrases(count_phrases(read_table(spark, folder, "documents"))))
