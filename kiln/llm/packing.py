"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt at random into partitions, and each partition packs its own
by best-fit decreasing. Dual-feasible functions give a lower bound on the
sequences that the partition needs, so that most are certified to have used no
more than they must. Partitions with a gap put the documents of all sequences
that are not full back, certified ones those of their emptiest sequence; these
are dealt anew and packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import as_bytes, map_batches
from kiln.llm.tokens import shared_encoder
from kiln.sources.files import share_with_tasks
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

# Pieces that one task packs together.
PARTITION_ROWS = 20_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text; null counts as empty), add ``end_id`` to each
    document and cut those of more than ``capacity`` ids into pieces of that many,
    the first of which may be shorter.

    Returns doc_id, piece (from 0), start (ids of the document before it), length
    and ids_crc32 (of the ids as little-endian 32-bit numbers), and the ids
    themselves if ``with_ids``."""
    name = share_with_tasks(docs.sparkSession, tokenizer)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, rows, ids = shared_encoder(name), [], []
        for row, text in enumerate(as_bytes(batch["text"])):
            own = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
            bounds = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
            for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                rows.append((row, piece, a, b - a, zlib.crc32(own[a:b])))
                ids += [own[a:b].astype(np.int64)] if with_ids else []
        row, piece, start, length, crc = np.array(rows, np.int64).T
        out = {"doc_id": batch["doc_id"].take(pa.array(row)), "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": crc}
        return pa.record_batch(out | ({"ids": pa.array(ids, pa.list_(pa.int64()))} if with_ids else {}))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return map_batches(docs.select("doc_id", "text"), cut, schema)


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``sizes`` need.

    For each k up to half the capacity, sizes above capacity - k count as full,
    those below k as nothing and the rest as they are. No bin can hold more than
    its capacity so counted, so that the sum over the capacity is a bound."""
    count = np.bincount(sizes, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    k = np.arange(0, capacity // 2 + 1)
    below = np.where(k > 0, total[k - 1], 0)
    weight = capacity * (number[-1] - number[capacity - k]) + total[capacity - k] - below
    return int(-(-weight.max() // capacity))


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size and the room used before it. The largest comes first,
    and each goes where it leaves the least room."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # rooms: bit r is set if a bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - room
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, offsets


def _packer(capacity: int, turn: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs the pieces of one partition; ``final`` tells which sequences stay."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy()
        bins, offset = best_fit_decreasing(sizes, capacity)
        fill = np.bincount(bins, weights=sizes)
        final = np.ones(len(fill), bool)
        if not last and len(fill) == fewest_bins(sizes, capacity):
            final[fill.argmin()] = False
        elif not last:
            final = fill == capacity
        # Below 0, unlike the ids of full pieces; room for 2^32 partitions a round and 2^24 sequences in each.
        sequence = -1 - ((turn << 56) + (int(rows["_part"].iloc[0]) << 24) + bins)
        return rows.drop(columns="_part").assign(sequence_id=sequence, offset=offset, final=final[bins])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, max_rounds: int = 5) -> DataFrame:
    """Add sequence_id and offset (place in the sequence, without gaps from 0) to
    ``pieces``: doc_id, piece, length (1 to ``capacity``) and any other columns.

    Pieces of full length are sequences of their own. The rest is packed in at
    most ``max_rounds`` rounds; the last keeps all that it packs. ``pieces``
    should be a stored table, as several steps read it."""
    spark = pieces.sparkSession
    columns = pieces.columns
    packed = [pieces.where(F.col("length") == capacity)
              .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))]
    left = pieces.where(F.col("length") < capacity)
    for turn in range(max_rounds):
        parts = -(-left.count() // PARTITION_ROWS)
        last = parts <= 1 or turn == max_rounds - 1

        dealt = left.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(max(parts, 1))))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema) + ", sequence_id long, offset long, final boolean"
        done = materialize(spark, dealt.groupBy("_part").applyInPandas(_packer(capacity, turn, last), schema), "packed")
        packed.append(done.where("final").drop("final"))
        left = done.where("not final").select(columns)
        if last:
            break
    out = packed[0]
    for more in packed[1:]:
        out = out.union(more)
    return out


def document_sequences(spark: SparkSession, folder: str, capacity: int = 2048) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens. The
    tokenizer lies in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer, capacity)
    return pack_pieces(materialize(spark, pieces, "token-pieces"), capacity)
