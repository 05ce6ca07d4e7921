"""Removing long passages that the corpus has had before.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or further up in the same one.

Every string of ``LENGTH`` bytes has an anchor: of the ``GRAM``-byte strings in
it, that with the smallest hash. Equal strings have equal anchors, so a task that
holds all occurrences of an anchor can judge its strings alone. Neighbouring
strings with one anchor form a context, and are handled in two steps:

1. Contexts whose whole text has come before go at once. Anchors that are left
   with a single context are done.
2. The contexts of each other anchor differ somewhere. Their texts are put into a
   run-length compressed index, matching statistics tell for each string where it
   occurs, and those with an earlier place go. Where very many documents have a
   passage after different text, an anchor has too many contexts for one index. They
   are split into strings, and a plain aggregate finds the first place of each.

Each task first drops what it has itself seen before, so that a passage on a third
of all documents is a few rows when it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.ngrams import Spans
from kiln.llm.run_index import RunIndex
from kiln.llm.tables import as_bytes, joined_rows, map_batches, spare_name
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

LENGTH = 100
GRAM = 32

# Bytes of text that a task looks through at a time, and contexts that share an index.
BLOCK_BYTES = 64 << 20
INDEX_STRINGS = 1500

# Contexts and strings that a task hands on at a time.
CUT_ROWS = 1 << 16

_PLACE = np.uint64((1 << 24) - 1)
_Columns = dict[str, np.ndarray]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def contexts_of(text: bytes) -> _Columns:
    """The contexts of a text: anchor, digest of the context, start of its first
    string and number of strings."""
    parts = []
    for begin in range(0, len(text) - LENGTH + 1, 1 << 23):
        data = np.frombuffer(text[begin:begin + (1 << 23) + LENGTH - 1], np.uint8)
        if len(data) < LENGTH:
            break
        spans = Spans(data)
        place = np.arange(len(data) - GRAM + 1)
        grams = spans.hash(place, place + GRAM)
        at = (_smallest(grams & ~_PLACE | place.astype(np.uint64), LENGTH - GRAM + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        count = np.diff(first, append=len(at))
        parts.append((grams[at[first]], spans.hash(first, first + count - 1 + LENGTH), first + begin, count))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.uint64)] * 2 + [np.empty(0, np.int64)] * 2
    return dict(zip(("anchor", "digest", "start", "strings"), columns))


def _joined(parts: list[_Columns]) -> _Columns:
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _seen_before(rows: _Columns, *keys: str) -> tuple[np.ndarray, np.ndarray]:
    """Whether a row with the same keys has an earlier place; and whether it has
    the very place of the first, as the copies of a repeated document do."""
    order = np.lexsort((rows["start"], rows["doc_id"], *(rows[k] for k in keys)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= rows[key][order][1:] != rows[key][order][:-1]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    twin = (rows["doc_id"][order] == rows["doc_id"][first]) & (rows["start"][order] == rows["start"][first]) & ~new
    earlier, twins = np.empty((2, len(order)), bool)
    earlier[order], twins[order] = ~new & ~twin, twin
    return earlier, twins


def _batch(rows: _Columns, keep: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({k: v[keep].view(np.int64) for k, v in rows.items()} | {k: v[keep] for k, v in more.items()})


def _find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts of all texts; ``gone`` marks those that the same task saw earlier."""
    parts, size = [], 0

    def flush() -> pa.RecordBatch:
        rows = _joined(parts)
        gone, twins = _seen_before(rows, "anchor", "digest")
        return _batch(rows, ~twins, gone=gone)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            found = contexts_of(text or b"")
            parts.append({"doc_id": np.full(len(found["start"]), doc_id, np.int64)} | found)
            size += len(text or b"")
            if size > BLOCK_BYTES:
                yield flush()
                parts, size = [], 0
    if parts:
        yield flush()


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a partition by anchor: contexts that go, and the first of each kind where
    an anchor has several, with their number."""
    parts = [{name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names} for batch in batches if batch.num_rows]
    if not parts:
        return
    rows = _joined(parts)
    gone = rows.pop("gone").astype(bool)
    left = np.flatnonzero(~gone)
    own = {name: values[left] for name, values in rows.items()}
    twins = np.zeros(len(gone), bool)
    gone[left], twins[left] = _seen_before(own, "anchor", "digest")
    kinds = np.zeros(len(gone), np.int64)
    first = np.flatnonzero(~gone & ~twins)
    _, which, count = np.unique(rows["anchor"][first], return_inverse=True, return_counts=True)
    kinds[first] = count[which]
    del rows["digest"]
    yield _batch(rows, gone | (kinds > 1), kinds=kinds)


def _cut_contexts(most_kinds: int):
    """The texts of a document's contexts. Those of an anchor with more than
    ``most_kinds`` are split into single strings, which have a digest for a text and
    no anchor."""
    def rows(batch: pa.RecordBatch) -> Iterator[tuple[int | None, int, int, bytes]]:
        for doc_id, text, contexts in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["contexts"].to_pylist()):
            for c in contexts:
                if c["kinds"] <= most_kinds:
                    yield c["anchor"], doc_id, c["start"], text[c["start"]:c["start"] + c["strings"] - 1 + LENGTH]
                    continue
                for start in range(c["start"], c["start"] + c["strings"]):
                    yield None, doc_id, start, hashlib.blake2b(text[start:start + LENGTH], digest_size=16).digest()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("anchor", "doc_id", "start", "string")
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            found = rows(batch)
            while some := list(islice(found, CUT_ROWS)):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), types)], names)
    return cut


def _later_strings(strings: DataFrame) -> DataFrame:
    """Of single strings: those that have an earlier place.

    First places are found before the shuffle as far as a task can tell. They are
    stored, as only a join of two plain tables is dealt anew where a string is
    in very many documents."""
    place = F.struct("doc_id", "start")
    first = strings.groupBy("string").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    first = materialize(strings.sparkSession, first.select("string", "first"), "first-strings")
    later = strings.join(first, "string").where(place > F.col("first"))
    return later.select("doc_id", "start", F.lit(1).cast("long").alias("strings")).distinct()  # rows may share a doc_id


def _match_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a partition by anchor: the strings that have an earlier place."""
    table = joined_rows(batches)
    if table is None:
        return
    anchor, doc_id, start = (table[name].to_numpy() for name in ("anchor", "doc_id", "start"))
    strings = np.array(table["string"].to_pylist() + [None], object)[:-1]
    by_anchor = np.argsort(anchor, kind="stable")
    borders = np.flatnonzero(np.diff(anchor[by_anchor], prepend=anchor[by_anchor[0]] - 1, append=anchor[by_anchor[-1]] + 1))
    begin = 0
    while begin < len(anchor):
        # Whole anchors, as many as make up INDEX_STRINGS.
        end = borders[min(np.searchsorted(borders, begin + INDEX_STRINGS), len(borders) - 1)]
        rows = by_anchor[begin:end]
        begin = end
        rows = rows[np.lexsort((start[rows], doc_id[rows]))]
        rows = rows[(np.diff(doc_id[rows], prepend=doc_id[rows[0]] - 1) != 0) | (np.diff(start[rows], prepend=-1) != 0)]
        own = strings[rows].tolist()
        index = RunIndex(own, LENGTH + LENGTH - GRAM)
        length, place = index.matching_statistics(own)
        who, back = np.nonzero(length >= LENGTH)
        at = np.array([len(s) for s in own])[who] - 1 - back
        # The strings lie in the index in the order of the corpus.
        later = index.earliest(LENGTH)[place[who, back]] < index.starts[who] + at
        who, at = rows[who[later]], at[later]
        yield pa.record_batch({"doc_id": doc_id[who], "start": start[who] + at, "strings": np.ones(len(who), np.int64)})


def repeated_strings(docs: DataFrame, most_kinds: int = 20_000) -> DataFrame:
    """Strings of ``LENGTH`` bytes that start earlier too: doc_id, start, and how
    many such strings follow each other. ``docs`` has doc_id, never null, and text."""
    spark = docs.sparkSession
    found = docs.mapInArrow(_find_contexts, "doc_id long, anchor long, digest long, start long, strings long, gone boolean")
    # What has gone needs no company, and so is dealt by its place.
    dealt = found.repartition(F.when(F.col("gone"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor")))
    compared = materialize(spark, dealt.mapInArrow(_compare_contexts, "doc_id long, anchor long, start long, strings long, kinds long"), "repeated-contexts")
    open_ = (compared.where("kinds > 1").groupBy("doc_id")
             .agg(F.collect_list(F.struct("anchor", "start", "strings", "kinds")).alias("contexts")))  # as many as a text has room for
    texts = docs.join(open_, "doc_id").select("doc_id", "text", "contexts").mapInArrow(
        _cut_contexts(most_kinds), "anchor long, doc_id long, start long, string binary")
    repeated = compared.where("kinds = 0").select("doc_id", "start", "strings")
    if not compared.where(F.col("kinds") > most_kinds).isEmpty():
        texts = materialize(spark, texts, "cut-contexts")
        repeated = repeated.union(_later_strings(texts.where("anchor is null")))
    matched = texts.where("anchor is not null").repartition("anchor").mapInArrow(_match_strings, "doc_id long, start long, strings long")
    return repeated.union(matched)


def _with_repeats(docs: DataFrame, gone: str) -> DataFrame:
    """``docs`` with a column ``gone``: the start and number of its repeated strings."""
    id_or_hash, key = F.coalesce("doc_id", F.xxhash64("text")), spare_name(docs, "_key")
    found = repeated_strings(docs.select(id_or_hash.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    strings = found.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list(F.struct("start", "strings")).alias(gone))
    return docs.withColumn(key, id_or_hash).join(strings, key, "left").drop(key)


def _removed_bytes(size: int, gone: pa.StructScalar) -> np.ndarray:
    """Which of a text's bytes lie in repeated strings."""
    if not gone.is_valid:
        return np.zeros(size, bool)
    start, strings = (gone.values.field(name).to_numpy() for name in ("start", "strings"))
    change = np.bincount(start, minlength=size + 1) - np.bincount(start + strings - 1 + LENGTH, minlength=size + 1)
    return np.cumsum(change[:-1]) > 0


def measure_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed,
    n_spans (removed runs) and kept_sha256 (of the remaining bytes, joined).

    A null text counts as empty. Rows that share a doc_id must share their text,
    and all get the same result; a row without doc_id is known by its text."""
    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, gone in zip(as_bytes(batch["text"]), batch["_gone"]):
            removed = _removed_bytes(len(text), gone)
            kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
            rows.append((len(text), int(removed.sum()), int((np.diff(removed, prepend=False) & removed).sum()), hashlib.sha256(kept).hexdigest()))
        size, removed, spans, digest = zip(*rows)
        return pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digest, pa.string())})

    return map_batches(_with_repeats(docs.select("doc_id", "text"), "_gone"), measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with what ``measure_repeats`` counts taken out of text. A character
    of which only a part goes is dropped as a whole; a null text stays null."""
    names, gone_name = docs.columns, spare_name(docs, "_gone")

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [None if text is None else np.frombuffer(text, np.uint8)[~_removed_bytes(len(text), gone)].tobytes().decode("utf-8", "ignore")
                 for text, gone in zip(batch["text"].cast(pa.binary()).to_pylist(), batch[gone_name])]
        columns = {name: batch[name] for name in names}
        return pa.record_batch(columns | {"text": pa.array(texts, pa.string())})

    return map_batches(_with_repeats(docs, gone_name), remove, docs.schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when repeated passages of 100 bytes are removed."""
    return measure_repeats(read_table(spark, folder, "documents"))
