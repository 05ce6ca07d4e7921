"""Language identification with error-correcting output codes.

Each language gets a codeword of -1 and 1. One binary classifier a bit, all on
the same hashed character n-grams, predicts that bit; a text gets the language
whose codeword has the least loss against the predicted margins, each bit
weighted by how often it was right on held-out rows. A text whose two best
languages lie close together is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.linear import fit_calibration, fit_logistic
from kiln.llm.ngrams import hashed_features, split_words
from kiln.llm.tables import as_bytes, map_batches, pieces
from kiln.sources.tables import read_table

DIMS = 4096
CHAR_ORDERS = (2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray    # languages x bits
    weights: np.ndarray  # features x bits
    shift: np.ndarray
    slope: float         # turns differences of loss into probabilities
    bit_weight: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """A probability for each text and language."""
        margin = (features @ self.weights + self.shift).astype(np.float64)
        loss = np.stack([np.logaddexp(0, -4 * margin * code) @ self.bit_weight for code in self.codes], axis=1)
        odds = np.exp(-self.slope * (loss - loss.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def make_codes(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of ``n`` classes. Up to five classes get every way to split
    them in two, which keeps codewords furthest apart; more get the best of
    several random codes of about 10 log2(n) bits."""
    if n <= 5:
        splits = [[1] + [1 if bits >> i & 1 else -1 for i in range(n - 1)] for bits in range(2 ** (n - 1) - 1)]
        return np.array(splits or [[1] * n]).T
    rng = np.random.default_rng(seed)
    drawn = (rng.choice([-1, 1], (n, int(10 * np.log2(n)))) for _ in range(50))
    spread = lambda code: ((len(code[0]) - code @ code.T) // 2 + len(code[0]) * np.eye(n, dtype=int)).min()
    return max((c for c in drawn if (np.abs(c.sum(axis=0)) < n).all()), key=spread)


def features_of(texts: list[bytes]) -> np.ndarray:
    rows = [hashed_features(split_words([t.lower() for t in texts[a:b]]), DIMS, CHAR_ORDERS, (1,)) for a, b in pieces(texts)]
    return np.vstack(rows)


def train_language_model(docs: DataFrame, rows_per_language: int = 600, max_rows: int = 4000) -> LanguageModel | None:
    """Fit on documents with a known ``lang``: at most ``rows_per_language`` of
    each, and ``max_rows`` in all, chosen by a hash of the id. Rows without id,
    text or language are left out; with none left there is no model."""
    known = docs.where(F.col("text").isNotNull()).select("doc_id", "lang").na.drop()
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*by_hash))
    sample = known.withColumn("_rank", rank).where(F.col("_rank") <= rows_per_language).orderBy("_rank", *by_hash).limit(max_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.dropDuplicates(["doc_id"])), "doc_id")  # max_rows rows at most

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = features_of(as_bytes(batch["text"]))
        return pa.record_batch({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "features": pa.array([x.tobytes() for x in rows], pa.binary())})

    rows = map_batches(chosen, features, "doc_id long, lang string, features binary").toPandas().sort_values("doc_id")
    if rows.empty:
        return None
    languages = sorted(set(rows["lang"]))
    label = rows["lang"].map({v: i for i, v in enumerate(languages)}).to_numpy()
    x = np.vstack([np.frombuffer(v, np.float32) for v in rows["features"]])
    codes = make_codes(len(languages))
    y = codes[label].astype(np.float32)
    held = np.arange(len(label)) % 4 == 3
    if set(label[~held]) != set(label) or not held.any():
        held = np.zeros(len(label), bool)
    weights, shift = fit_logistic(x[~held], y[~held])
    check = held if held.any() else ~held
    right = ((x[check] @ weights + shift) * y[check] > 0).mean(axis=0)
    bit_weight = np.maximum(right - 0.5, 1e-3)
    draft = LanguageModel(languages, codes, weights, shift, 1.0, bit_weight / bit_weight.sum())
    if len(languages) == 1:
        return draft
    # One slope for all texts: how sure a lead of the best over the second language makes the choice.
    odds = np.log(np.maximum(draft.scores(x[check]), 1e-300))
    top = np.sort(odds, axis=1)
    correct = np.where(odds.argmax(axis=1) == label[check], 1, -1)
    slope, _ = fit_calibration(top[:, -1] - top[:, -2], correct)
    return LanguageModel(languages, codes, weights, shift, max(slope, 1.0), draft.bit_weight)


def identify_language(docs: DataFrame, model: LanguageModel | None, least_lead: float = 0.2) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and ambiguous.

    score is the probability of the predicted language; ambiguous says that it
    leads the second by less than ``least_lead``. A text that is null or has no
    letter gets ``und`` with score 0, as does every text when there is no model."""
    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = as_bytes(batch["text"])
        lettered = np.array([any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts])
        if model is None:
            names, best, lead = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        else:
            scores = model.scores(features_of(texts))
            names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(scores.argmax(axis=1), lettered)]
            top = np.sort(np.hstack([np.zeros((len(texts), 1)), scores]), axis=1)
            best, lead = np.where(lettered, top[:, -1], 0.0), np.where(lettered, top[:, -1] - top[:, -2], 0.0)
        return pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()),
                                "score": best, "ambiguous": lead < least_lead})

    return map_batches(docs.select("doc_id", "text"), identify, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language. A quarter of the documents, chosen by
    a checksum of the id, is kept out of training to measure accuracy on."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_language(docs, train_language_model(docs.where(~held_out)))
    return found.withColumn("held_out", held_out)
