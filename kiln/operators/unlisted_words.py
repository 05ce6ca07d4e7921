"""Chinese text cut into words, also where a word list has none.

Listed words are taken first, the longest at each place from the left. What stays between
them is split by a hidden Markov model: a character is the first, an inner or the last
one of a word, or a word by itself. The model learns from the listed words that were taken; its
counts are one row for each state and character."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.word_places import word_places
from kiln.sources.parquet_io import materialize

CHINESE = "[一-鿿]"
FIRST, INNER, LAST, SINGLE = range(4)
PARTS = "array<struct<text: string, listed: boolean>>"


def listed_parts(text: str, places: dict[int, int]) -> list[dict]:
    """The Chinese characters of ``text`` in order: listed words, and between them the longest runs of
    characters that no listed word takes. ``places`` has the longest word at each place."""
    parts = []
    for run in re.finditer(f"{CHINESE}+", text):
        place = loose = run.start()
        while place <= run.end():
            length = places.get(place, 0)
            if (length or place == run.end()) and loose < place:
                parts.append({"text": text[loose:place], "listed": False})
            if length:
                parts.append({"text": text[place:place + length], "listed": True})
                loose = place + length
            place += length or 1
    return parts


@dataclass(frozen=True)
class WordModel:
    """Logarithms of the chances of characters in each state, and of the next state."""

    characters: list[dict[str, float]]
    unseen: list[float]
    longer: float      # a word has more than one character
    single: float
    go_on: list[float]  # an inner character follows, after the first and after an inner one
    end: list[float]    # the last one follows

    @classmethod
    def from_counts(cls, counts: dict[tuple[int, str], int], alphabet: int, after_inner: tuple[int, int], after_first: tuple[int, int]) -> WordModel:
        """``counts`` by state and character; the pairs say how often an inner and a last character came next.
        One is added to every count."""
        total = [sum(n for (state, _), n in counts.items() if state == s) for s in range(4)]
        chance = lambda n, all_, outcomes: math.log((n + 1) / (all_ + outcomes))
        characters: list[dict[str, float]] = [{} for _ in range(4)]
        for (state, character), n in counts.items():
            characters[state][character] = chance(n, total[state], alphabet)
        words = total[FIRST] + total[SINGLE]
        nexts = (after_first, after_inner)
        return cls(characters, [chance(0, t, alphabet) for t in total], chance(total[FIRST], words, 2), chance(total[SINGLE], words, 2),
                   [chance(inner, inner + last, 2) for inner, last in nexts], [chance(last, inner + last, 2) for inner, last in nexts])

    def split(self, text: str) -> list[str]:
        """The likeliest words that make up ``text`` (Viterbi)."""
        never = -math.inf
        best, back = [never, never, never, 0.0], []  # a word may start at the beginning
        for character in text:
            seen = [self.characters[s].get(character, self.unseen[s]) for s in range(4)]
            start = LAST if best[LAST] > best[SINGLE] else SINGLE
            inner = FIRST if best[FIRST] + self.go_on[0] > best[INNER] + self.go_on[1] else INNER
            last = FIRST if best[FIRST] + self.end[0] > best[INNER] + self.end[1] else INNER
            back.append((start, inner, last, start))
            best = [best[start] + self.longer + seen[FIRST], best[inner] + self.go_on[inner] + seen[INNER],
                    best[last] + self.end[last] + seen[LAST], best[start] + self.single + seen[SINGLE]]
        state, words, end = (LAST if best[LAST] > best[SINGLE] else SINGLE), [], len(text)
        for i in range(len(text) - 1, -1, -1):
            if state in (FIRST, SINGLE):
                words.append(text[i:end])
                end = i
            state = back[i][state]
        return words[::-1]


def _learn(parts: DataFrame, texts: DataFrame) -> WordModel:
    """Count the characters of all listed words that were taken, by their state."""
    words = parts.select(F.explode("parts").alias("part")).where("part.listed").select(F.col("part.text").alias("word"))
    # One row for each distinct word before its characters are looked at.
    spelt = words.groupBy("word").count().select("count", F.char_length("word").alias("n"), F.posexplode(F.split("word", "(?<=.)(?=.)")).alias("i", "character"))
    state = F.when(F.col("n") == 1, SINGLE).when(F.col("i") == 0, FIRST).when(F.col("i") == F.col("n") - 1, LAST).otherwise(INNER)
    rows = spelt.groupBy(state.alias("state"), "character").agg(F.sum("count").alias("count"), F.sum(F.when(F.col("i") == 1, F.col("count")).otherwise(0)).alias("second")).collect()
    alphabet = texts.select(F.explode(F.array_distinct(F.expr(f"regexp_extract_all(text, '{CHINESE}', 0)"))).alias("c")).distinct().count()
    total, second = defaultdict(int), defaultdict(int)
    for r in rows:  # at most four rows for each Chinese character
        total[r["state"]] += r["count"]
        second[r["state"]] += r["second"]
    after_first = (second[INNER], second[LAST])
    after_inner = (total[INNER] - second[INNER], total[LAST] - second[LAST])
    return WordModel.from_counts({(r["state"], r["character"]): r["count"] for r in rows}, alphabet, after_inner, after_first)


def split_with_unlisted(texts: DataFrame, lexicon: DataFrame, phrases: Sequence[str] = ()) -> DataFrame:
    """id, words and unlisted for each row of ``texts`` (id, text), whose ids are distinct.

    words are all Chinese characters of the text (U+4E00 to U+9FFF), cut into words; unlisted
    are those that neither ``lexicon`` (word) nor ``phrases`` has, in order, repeats kept. Only listed
    words of Chinese characters alone count. A null text has no words. Texts and words meet in a
    join, so that the word list may be of any size."""
    spark = texts.sparkSession
    given = spark.createDataFrame([(p,) for p in phrases], "word string")
    words = lexicon.select("word").union(given).where(F.col("word").rlike(f"^{CHINESE}+$")).distinct()
    present = texts.where(F.col("text").isNotNull())
    # As many places as a text has words.
    found = word_places(present, words).groupBy("id").agg(F.collect_list(F.struct("place", "length")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In rising order, so that the longest word at a place stays.
            longest = [dict(sorted((p["place"], p["length"]) for p in places or ())) for places in batch["places"].to_pylist()]
            parts = [listed_parts(text or "", places) for text, places in zip(batch["text"].to_pylist(), longest)]
            yield pa.record_batch({"id": batch["id"], "parts": pa.array(parts, pa.list_(pa.struct([("text", pa.string()), ("listed", pa.bool_())])))})

    joined = texts.select("id", "text").join(found, "id", "left")
    parts = materialize(spark, joined.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, parts {PARTS}"), "listed-words")
    model = _learn(parts, present)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            everything, made = [], []
            for row in batch["parts"].to_pylist():
                split_parts = [([p["text"]] if p["listed"] else model.split(p["text"]), p["listed"]) for p in row]
                everything.append([w for own, _ in split_parts for w in own])
                made.append([w for own, listed in split_parts if not listed for w in own])
            yield pa.record_batch({"id": batch["id"], "words": pa.array(everything, pa.list_(pa.string())), "unlisted": pa.array(made, pa.list_(pa.string()))})

    return parts.mapInArrow(split, f"id {texts.schema['id'].dataType.simpleString()}, words array<string>, unlisted array<string>")
