"""Where the words of a list stand in texts.

Nearly all runs of characters in a text are no words. A table of bits, which has one set
for every word of the list, tells most of them apart inside the task that reads the text,
so that only runs that may be words are made into rows. A join with the list then keeps the
true ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At least 64 bits for every word, and 16 MB for more than two million.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 27
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CHARACTERS = 1_000_000


def _texts_together(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``CHARACTERS`` characters; a text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > CHARACTERS:
            yield start, i
            start, size = i, 0
        size += len(text)
    yield start, len(texts)


def _runs(text: str, lengths: list[int], bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``lengths`` (rising), the bit of the run that starts at each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    hashes = codes
    for length in range(1, min(lengths[-1], len(codes)) + 1):
        if length > 1:
            hashes = hashes[:-1] * FACTOR + codes[length - 1:]
        if length in lengths:
            mixed = (hashes ^ (hashes >> np.uint64(32))) * FACTOR
            yield length, (mixed >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)


def _bit_table(words: DataFrame, bits: int) -> np.ndarray:
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"bit": pa.array([int(next(_runs(w, [len(w)], bits))[1][0]) + 1 for w in batch["word"].to_pylist()], pa.int64())})

    # Spark numbers bits from 1, in blocks of 32768.
    blocks = words.mapInArrow(places, "bit long").groupBy(F.bitmap_bucket_number("bit").alias("block")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    for row in blocks.collect():  # at most MOST_BITS / 32768 rows
        table[(row["block"] - 1) * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def word_places(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(id, place, length, word) for each place, from 0, where a word stands in a text.

    ``texts`` has id and text, ``words`` distinct values of word, none of them null or empty. Both may
    be of any size."""
    spark, id_type = texts.sparkSession, texts.schema["id"].dataType.simpleString()
    by_length = words.groupBy(F.char_length("word").alias("length")).count().collect()
    lengths = sorted(r["length"] for r in by_length)
    if not lengths:
        return spark.createDataFrame([], f"id {id_type}, place int, length int, word string")
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (64 * sum(r["count"] for r in by_length)).bit_length()))
    known = spark.sparkContext.broadcast(_bit_table(words, bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for start, end in _texts_together(texts):
                text, sizes = "".join(texts[start:end]), [len(t) for t in texts[start:end]]
                row, ends = np.repeat(np.arange(start, end), sizes), np.repeat(np.cumsum(sizes), sizes)
                begins = ends - np.repeat(sizes, sizes)
                for length, bit in _runs(text, lengths, bits):
                    may = known.value[bit >> 3] >> (bit & 7) & 1 == 1
                    at = np.flatnonzero(may & (np.arange(len(bit)) + length <= ends[:len(bit)]))
                    yield pa.record_batch({
                        "id": batch["id"].take(pa.array(row[at])), "place": (at - begins[at]).astype(np.int32),
                        "length": np.full(len(at), length, np.int32), "word": pa.array([text[i:i + length] for i in at.tolist()], pa.string())})

    found = texts.select("id", "text").mapInArrow(find, f"id {id_type}, place int, length int, word string")
    # Of a semi-join only the words can be sent to every task, never what was found.
    return found.join(words, "word", "left_semi").select("id", "place", "length", "word")
