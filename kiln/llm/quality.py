"""Quality rules: plain counts that reject broken texts, and a classifier
trained on labelled documents that judges the rest.

The classifier is a logistic regression on hashed word and character n-grams.
Part of its labelled sample is held out to turn margins into probabilities, and
texts are scored in Arrow batches against a fixed probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.linear import fit_calibration, fit_logistic, sigmoid
from kiln.llm.ngrams import Words, hashed_features, split_words, word_windows
from kiln.llm.tables import as_bytes, map_batches, pieces
from kiln.sources.tables import read_table

DIMS = 4096
CHAR_ORDERS = (3,)
WORD_ORDERS = (1, 2)

# The characters that broken markup and menus are full of.
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """Weights and calibration. Without labels of both kinds every text passes."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (features @ self.weights).astype(np.float64) + self.shift)


def text_features(words: Words) -> np.ndarray:
    return hashed_features(words, DIMS, CHAR_ORDERS, WORD_ORDERS)


def text_counts(texts: list[bytes], words: Words) -> dict[str, np.ndarray]:
    """The counts of each text that the fixed rules need.

    - n_words: runs of characters other than ASCII white space
    - word_chars: code points in words
    - n_symbols: characters of ``SYMBOLS``
    - n_dup_lines: lines with a word that equal an earlier line of the text
    - n_repeat_words: words in runs of three words that the text has twice or
      more, the first run included
    """
    n = len(texts)
    space = (words.data == 32) | ((words.data >= 9) & (words.data <= 13))
    per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[words.offset])
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]

    first, windows = word_windows(words, words.spans.hash(words.start, words.end), 3)
    keys = windows + words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    equal = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    repeated = first[order[np.union1d(equal, equal + 1)]]
    covered = np.zeros(len(words.start) + 2, bool)
    for k in range(3):
        covered[repeated + k] = True
    covered = covered[:len(words.start)]

    return {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": per_text(~space & ((words.data & 0xC0) != 0x80)),
        "n_symbols": per_text(np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.bincount(words.text[covered], minlength=n),
    }


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, chosen by
    a hash of their id. ``labels`` has doc_id and quality (1 good, 0 bad); rows
    with a null in either are left out. Only features, ``DIMS`` numbers a
    document, reach the driver."""
    sample = (labels.select("doc_id", "quality").na.drop().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = as_bytes(batch["text"])
        rows = [text_features(split_words(texts[a:b])) for a, b in pieces(texts)]
        return pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "features": pa.array([x.tobytes() for x in np.vstack(rows)], pa.binary())})

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # max_rows rows at most
    rows = map_batches(chosen, features, "doc_id long, quality int, features binary").toPandas().sort_values("doc_id")
    y = np.where(rows["quality"] > 0, 1, -1)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(DIMS, np.float32), 1.0, 10.0)
    x = np.vstack([np.frombuffer(v, np.float32) for v in rows["features"]])
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    weights, shift = fit_logistic(x[~held], y[~held, None].astype(np.float32))
    check = held if held.any() else ~held
    slope, bias = fit_calibration(x[check] @ weights[:, 0] + shift[0], y[check])
    return QualityModel(weights[:, 0], slope, bias + slope * float(shift[0]))


def _verdicts(texts: list[bytes], model: QualityModel, least_probability: float, least_words: int, most_repeated_percent: int) -> dict[str, np.ndarray]:
    counts, chance = [], []
    for a, b in pieces(texts):
        words = split_words(texts[a:b])
        counts.append(text_counts(texts[a:b], words))
        chance.append(model.probability(text_features(words)))
    columns = {name: np.concatenate([c[name] for c in counts]).astype(np.int64) for name in COUNTS}
    failed = ((columns["n_words"] < least_words)
              | (100 * columns["n_repeat_words"] > most_repeated_percent * columns["n_words"]))
    probability = np.concatenate(chance)
    return columns | {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= least_probability)}


def judge_quality(docs: DataFrame, model: QualityModel, least_probability: float = 0.5,
                  least_words: int = 50, most_repeated_percent: int = 50) -> DataFrame:
    """One row per document: doc_id, the counts of ``text_counts``, base_failed,
    probability and kept.

    base_failed: fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` of them in repeated runs of three. kept: not
    base_failed, and good with a probability of ``least_probability`` or more.
    A null text counts as empty and fails. Repeated rows are judged each."""
    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"]} | _verdicts(
            as_bytes(batch["text"]), model, least_probability, least_words, most_repeated_percent))

    schema = f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, probability double, kept boolean"
    return map_batches(docs.select("doc_id", "text"), judge, schema)


def keep_good_documents(docs: DataFrame, model: QualityModel, least_probability: float = 0.5,
                        least_words: int = 50, most_repeated_percent: int = 50) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``judge_quality`` keeps."""
    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(_verdicts(as_bytes(batch["text"]), model, least_probability, least_words, most_repeated_percent)["kept"]))

    return map_batches(docs, keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the fixed rules and a model of the quality labels."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, train_quality_model(docs, read_table(spark, folder, "labels")))
