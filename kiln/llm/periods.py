"""Stretches of a text that repeat the same words over and over.

The search keeps a dictionary of basic factors: for every length 1, 2, 4, ... a
number for each string of so many words, made from the numbers of its halves.
Where three occurrences of a string follow each other at equal distance, within
twice its length, they form an arithmetic progression, and its distance is
proposed as a period. Neighbouring starts that propose the same period extend
each other to one stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import as_bytes, map_batches, pieces
from kiln.llm.word_codes import code_words

RUNS = "array<struct<start: long, length: long, period: long>>"


def find_periods(code: np.ndarray, text: np.ndarray, least_length: int = 6, least_exponent: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every stretch of ``code`` inside one
    text that no neighbour extends, with at least ``least_length`` members and
    ``least_exponent`` (4 or more) times its period. In order of start and period.

    A period is looked for with the shortest strings that are no shorter than it:
    these recur inside the stretch at multiples of the period and nowhere else, so
    that the distance to the next occurrence is the smallest period. Their length
    is under twice the period, hence three of them fit into four periods."""
    if least_exponent < 4:
        raise ValueError("stretches of under four periods may be missed")
    n = len(code)
    at, name, size = np.arange(n), code.astype(np.int64), 1
    starts, lengths, periods = [], [], []
    number, distance = np.empty(n, np.int64), np.empty(n, np.int64)
    while len(at):
        order = np.argsort(name, kind="stable")
        place = at[order]
        follows = (name[order][1:] == name[order][:-1]) & (text[place[1:]] == text[place[:-1]])
        distance[:] = 0
        distance[place[:-1][follows]] = np.diff(place)[follows]

        # Shorter periods have shown at a shorter length.
        first = np.flatnonzero((distance <= size) & (2 * distance > size))
        first = first[distance[first + distance[first]] == distance[first]]
        if len(first):
            period = distance[first]
            new = np.concatenate([[True], (np.diff(first) != 1) | (np.diff(period) != 0)])
            head, tail = np.flatnonzero(new), np.concatenate([np.flatnonzero(new)[1:], [len(first)]]) - 1
            starts.append(first[head])
            periods.append(period[head])
            lengths.append(first[tail] - first[head] + 2 * period[head] + size)

        # Strings twice as long recur only where both halves do.
        recurs = np.concatenate([follows, [False]]) | np.concatenate([[False], follows])
        number[:] = -1
        number[place[recurs]] = np.cumsum(np.concatenate([[True], ~follows]))[recurs]
        at = np.flatnonzero(number[:n - size] >= 0) if size < n else np.empty(0, np.int64)
        at = at[(number[at + size] >= 0) & (text[at] == text[at + size])]
        name = number[at] * (n + 1) + number[at + size]
        size *= 2
    if not starts:
        return (np.empty(0, np.int64),) * 3
    start, length, period = map(np.concatenate, (starts, lengths, periods))
    kept = np.flatnonzero(length >= np.maximum(least_length, least_exponent * period))
    kept = kept[np.lexsort((period[kept], start[kept]))]
    return start[kept], length[kept], period[kept]


def _collapse(texts: list[bytes], least_length: int, least_exponent: int) -> tuple[pa.Array, pa.Array]:
    """The stretches of each text, and its words without the repeats."""
    words = code_words(texts)
    text = words.text
    start, length, period = find_periods(words.code, text, least_length, least_exponent)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0

    bounds = np.searchsorted(start, words.bounds)
    runs = pa.StructArray.from_arrays([pa.array(start - words.bounds[text[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs)
    left = words.distinct.take(pa.array(words.code[kept]))
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(kept_before[words.bounds]), left), pa.scalar(b" ", pa.large_binary()))
    return runs, joined.cast(pa.large_string()).cast(pa.string())


def collapse_periods(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, runs and text.

    runs: every stretch of words (between ASCII white space, numbered from 0) that
    repeats with a period of so many words ``least_exponent`` times or more, has
    ``least_length`` words or more, and goes on neither before nor after; by start,
    then period. text: the words, joined by single spaces, without those that a
    stretch repeats: of each, the first period stays unless another one repeats it.
    A null or empty text has no runs and becomes empty. Repeated rows are treated
    each by itself; without rows the result is empty."""
    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = as_bytes(batch["text"])
        parts = [_collapse(texts[a:b], least_length, least_exponent) for a, b in pieces(texts, max_texts=4096)]
        return pa.record_batch({"doc_id": batch["doc_id"], "runs": pa.concat_arrays([runs for runs, _ in parts]),
                                "text": pa.concat_arrays([text for _, text in parts])})

    return map_batches(docs.select("doc_id", "text"), collapse, f"doc_id long, runs {RUNS}, text string")


def summarise_periods(collapsed: DataFrame) -> DataFrame:
    """Figures and digests of what ``collapse_periods`` found, to report on a corpus or
    to compare two of its versions without their texts.

    n_runs; start, length, period and exponent_milli (1000 times length over period,
    cut to a whole number) of the stretch with most periods, the first one if there
    are several, all null without any; SHA-256 digests runs_sha256 (a line
    ``start,length,period`` for every stretch) and collapsed_sha256 (the text)."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return collapsed.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
