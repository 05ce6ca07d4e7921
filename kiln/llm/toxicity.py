"""Toxicity of texts, by abusive terms in any spelling and how they are used.

The lexicon is learned: words, and stems with any ending, that labelled toxic documents
have and others lack, by more than chance. An automaton over the lexicon also finds misspelt terms. Each
find is then weighed by the words around it, as quoting or reporting an insult is not
abuse, and the sum becomes a probability that is calibrated on the labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.ngrams import mix, split_words, word_windows
from kiln.llm.tables import as_bytes, map_batches, pieces
from kiln.llm.term_automaton import ANY_ENDING, TermAutomaton
from kiln.llm.word_codes import CodedWords, code_words
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

# Marks that may enclose a word without being part of it.
EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„‟«»‹›‘’‚¡¿…–—"
OPENING = ("\"", "“", "„", "«", "»", "‘", "‚", "'")
CLOSING = ("\"", "”", "“", "»", "«", "’", "'")

# Words that report what somebody else said, and words that address the reader.
REPORTING = frozenset("""said says say saying wrote writes called calls calling quoted quotes quote word words term phrase insult insults
    dit écrit appelé mot insulte dijo escribió llamó palabra insulto sagte schrieb nannte wort beleidigung""".split())
ADDRESSING = frozenset("you your you're youre yourself u ur tu toi vous tú usted ustedes du dich ihr euch".split())
WINDOW = 8
LEAST_STEM, LONGEST_STEM = 3, 12


@dataclass(frozen=True)
class ToxicityModel:
    """Abusive terms, words that only look like one, and the calibration."""

    terms: dict[str, float]  # term and its weight
    harmless: frozenset[str]
    abuse: np.ndarray   # sums of weights, rising
    chance: np.ndarray  # probabilities at these sums

    def probability(self, abuse: np.ndarray) -> np.ndarray:
        return np.interp(abuse, self.abuse, self.chance)


def fit_rising(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve through the shares of ``y`` = 1 at ``x`` (isotonic
    regression): neighbours whose shares would fall are pooled, and each pool has one
    level. One more row with the share of all rows joins every pool, so that few
    rows prove little."""
    prior = (y.sum() + 1) / (len(y) + 2)
    values, place = np.unique(x, return_inverse=True)
    pools: list[list[float]] = []  # sum of y, rows, least and largest x
    for n, positive, value in zip(np.bincount(place), np.bincount(place, y), values):
        pools.append([positive, n, value, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2], last[3]]
    positive, n, least, largest = np.array(pools).T
    level = np.maximum.accumulate((positive + prior) / (n + 1))
    return np.stack([least, largest], axis=1).ravel(), np.repeat(level, 2)


def plain_word(word: bytes) -> str:
    return word.decode("utf-8", "replace").strip(EDGES).lower()


def context_weight(around: Sequence[str], at: int) -> float:
    """How far the term at place ``at`` of ``around`` is meant as abuse: 1 by itself, less
    between quotation marks or beside a reporting word, more where the reader is addressed."""
    opened = any(w.startswith(OPENING) for w in around[:at + 1])
    closed = any(w.rstrip(".,;:!?").endswith(CLOSING) for w in around[at:])
    plain = {w.strip(EDGES).lower() for w in around}
    weight = 1 - 0.5 * (opened and closed) - 0.3 * bool(plain & REPORTING) + 0.2 * bool(plain & ADDRESSING)
    return min(1.0, weight)


class AbuseCounter:
    """Weighs the terms of a lexicon in texts. Each distinct word is matched once."""

    def __init__(self, terms: dict[str, float], harmless: frozenset[str] = frozenset()):
        self.automaton = TermAutomaton(list(terms))
        self.weights = list(terms.values())
        self.harmless = harmless
        self.known: dict[bytes, float] = {}

    def strength(self, word: bytes) -> float:
        """The weight of a term, less for each error in its spelling, 0 for other words."""
        if word not in self.known:
            if len(self.known) > 1_000_000:
                self.known.clear()
            plain = plain_word(word)
            found = self.automaton.match(plain)
            self.known[word] = 0.0 if found is None or (found[0] and plain in self.harmless) else self.weights[found[1]] * 0.75 ** found[0]
        return self.known[word]

    def count(self, texts: list[bytes]) -> np.ndarray:
        """The sum of all terms in each text."""
        total = np.zeros(len(texts))
        for a, b in pieces(texts, max_bytes=8 << 20, max_texts=10_000):
            words = code_words(texts[a:b])
            strength = np.array([self.strength(w) for w in words.distinct.to_pylist()] + [0.0])[words.code]
            text = words.text
            for i in np.flatnonzero(strength):
                first, last = max(i - WINDOW, words.bounds[text[i]]), min(i + WINDOW + 1, words.bounds[text[i] + 1])
                total[a + text[i]] += strength[i] * context_weight(_spelt(words, first, last), i - first)
        return total


def _spelt(words: CodedWords, first: int, last: int) -> list[str]:
    return words.data[words.start[first]:words.end[last - 1]].tobytes().decode("utf-8", "replace").split() if last > first else []


def _signatures(texts: list[bytes]) -> np.ndarray:
    """Three numbers a text: the least hashes of its runs of five words. Near copies
    share most of them. A text of fewer words is taken as a whole."""
    words = split_words(texts)
    first, runs = word_windows(words, words.spans.hash(words.start, words.end), 5)
    whole = words.spans.hash(words.offset[:-1], words.offset[1:])
    out = np.stack([whole] * 3)
    owner, begin = np.unique(words.text[first], return_index=True)
    for k in range(3 if len(owner) else 0):
        out[k, owner] = np.minimum.reduceat(mix(runs ^ np.uint64(k)), begin)
    return out.T.astype(np.int64)


def _training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Labelled texts (doc_id, text, toxic), stored, without copies and near copies."""
    spark = docs.sparkSession
    chosen = (labels.select("doc_id", "toxic").na.drop().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").na.drop().join(F.broadcast(chosen), "doc_id")  # max_rows rows at most
    texts = materialize(spark, texts, "labelled-texts")

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        bodies = as_bytes(batch["text"])
        found = np.vstack([_signatures(bodies[a:b]) for a, b in pieces(bodies)])
        return pa.record_batch({"doc_id": batch["doc_id"]} | {f"s{k}": found[:, k] for k in range(3)})

    rows = map_batches(texts, sign, "doc_id long, s0 long, s1 long, s2 long").toPandas().sort_values("doc_id")
    for column in ("doc_id", "s0", "s1", "s2"):
        rows = rows.drop_duplicates(column)
    if rows.empty:
        return texts
    return texts.join(F.broadcast(spark.createDataFrame(rows[["doc_id"]])), "doc_id").dropDuplicates(["doc_id"])


def _pattern_labels(sample: DataFrame) -> DataFrame:
    """pattern, toxic and clean: how many texts of each label hold a word, or any longer
    word that starts with a stem of three to twelve letters."""
    def patterns(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter = Counter()
        for text, toxic in zip(as_bytes(batch["text"]), batch["toxic"].to_pylist()):
            words = {plain_word(w) for w in set(text.split())} - {""}
            stems = {w[:k] + ANY_ENDING for w in words for k in range(LEAST_STEM, min(len(w), LONGEST_STEM + 1))}
            found.update((pattern, toxic > 0) for pattern in words | stems)
        return pa.record_batch({"pattern": pa.array([w for w, _ in found], pa.string()), "toxic": pa.array([n * t for (_, t), n in found.items()], pa.int64()),
                                "clean": pa.array([n * (not t) for (_, t), n in found.items()], pa.int64())})

    counts = map_batches(sample, patterns, "pattern string, toxic long, clean long")
    return counts.groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _choose_terms(patterns: list[str], toxic: np.ndarray, excess: np.ndarray, clear: np.ndarray) -> list[str]:
    """The clear patterns, strongest first. A stem stands for its words only if no single
    longer stem or word explains most of its texts; the words are then left out."""
    most: dict[str, float] = {}  # of the stems and words that are one letter longer
    for pattern, n in zip(patterns, toxic):
        stem = pattern.removesuffix(ANY_ENDING)[:-1] + ANY_ENDING
        most[stem] = max(most.get(stem, 0), n)
    chosen = {p for p, n, ok in zip(patterns, toxic, clear) if ok and (not p.endswith(ANY_ENDING) or 3 * most.get(p, 0) < 2 * n)}
    covered = lambda p: any(p[:k] + ANY_ENDING in chosen for k in range(LEAST_STEM, len(p.removesuffix(ANY_ENDING))))
    return [patterns[i] for i in np.argsort(-excess, kind="stable") if patterns[i] in chosen and not covered(patterns[i])]


def _excess(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Twice the log likelihood ratio of a word going with the label; 0 if it goes against it."""
    share = n_toxic / (n_toxic + n_clean)
    total = toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(toxic * np.log(toxic / (total * share))) + np.nan_to_num(clean * np.log(clean / (total * (1 - share))))
    return np.where(toxic > total * share, 2 * gain, 0.0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 5000,
                         least_texts: int = 4, least_odds: float = 5.0) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has doc_id and toxic (1 or 0); rows with a null in either are left out.
    Copies and near copies count once, as all their words would look abusive. A term
    is a word or stem in ``least_texts`` toxic texts or more, ``least_odds`` times as common in them
    as in clean texts, and so clearly that fewer than one in ten lexicons would hold a term
    by chance. The logarithm of these odds is its weight. Words close to a term
    that clean texts use are harmless. Only words and one number a text reach
    the driver. Without labels of both kinds, every text gets the same score."""
    sample = materialize(docs.sparkSession, _training_sample(docs, labels, max_rows), "toxicity-sample")
    sizes = {bool(r["t"]): r["count"] for r in sample.groupBy((F.col("toxic") > 0).alias("t")).count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, frozenset(), np.zeros(1), np.array([(n_toxic + 0.05) / (n_toxic + n_clean + 1)]))
    counts = materialize(docs.sparkSession, _pattern_labels(sample), "word-labels")
    frequent = counts.where(F.col("toxic") >= least_texts).toPandas().sort_values("pattern")
    toxic, clean = frequent["toxic"].to_numpy(float), frequent["clean"].to_numpy(float)
    excess = _excess(toxic, clean, n_toxic, n_clean)
    odds = (toxic + 0.5) / (n_toxic + 1) / ((clean + 0.5) / (n_clean + 1))
    clear = (excess > 2 * math.log(10 * max(len(frequent), 1))) & (odds >= least_odds)
    weight = dict(zip(frequent["pattern"], np.log(odds).tolist()))
    terms = {t: weight[t] for t in _choose_terms(list(frequent["pattern"]), toxic, excess, clear)[:max_terms]}

    def near_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        automaton = TermAutomaton(list(terms))
        return pa.record_batch({"word": pa.array([w for w in batch["word"].to_pylist() if (automaton.match(w) or (0, 0))[0]], pa.string())})

    common = counts.where(~F.endswith("pattern", F.lit(ANY_ENDING)) & (F.col("clean") * n_toxic >= F.col("toxic") * n_clean)).select(F.col("pattern").alias("word"))
    harmless = frozenset(r["word"] for r in map_batches(common, near_terms, "word string").collect()) if terms else frozenset()

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "abuse": AbuseCounter(terms, harmless).count(as_bytes(batch["text"]))})

    rows = map_batches(sample.select("doc_id", "toxic", "text"), weigh, "doc_id long, toxic int, abuse double").toPandas().sort_values("doc_id")
    return ToxicityModel(terms, harmless, *fit_rising(rows["abuse"].to_numpy(), (rows["toxic"] > 0).to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, score, predicted and abuse.

    abuse is the sum of the weights of abusive terms, score the probability that the text
    is toxic, predicted 1 from ``threshold`` on. A null or empty text has no terms and
    the score of a text without any. Repeated rows are scored each."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = AbuseCounter(model.terms, model.harmless)
        for batch in batches:
            abuse = counter.count(as_bytes(batch["text"]))
            chance = model.probability(abuse)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": chance, "predicted": (chance >= threshold).astype(np.int32), "abuse": abuse})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int, abuse double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document. A third of the documents, chosen by a checksum of the id,
    is kept out of training to measure accuracy on."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity_model(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).withColumn("held_out", held_out)
