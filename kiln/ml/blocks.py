"""Products of large matrices and their gradients, in dense blocks.

A matrix is a table of blocks: their numbers (bi, bj), the rows and columns that each holds,
and its cells row by row. Two matrices meet in a join on block numbers, a task multiplies
whole blocks, and partial blocks are added up in the task before they are shuffled.
Rows and columns that a matrix lacks count as zeros."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 512
BLOCKS = "bi long, bj long, rows array<long>, cols array<long>, cells array<double>"
Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # rows, columns and cells


def _table(blocks: dict[tuple[int, int], Block]) -> pa.Table:
    longs, doubles = pa.list_(pa.int64()), pa.list_(pa.float64())
    return pa.table({"bi": pa.array([i for i, _ in blocks], pa.int64()), "bj": pa.array([j for _, j in blocks], pa.int64()),
                     "rows": pa.array([b[0] for b in blocks.values()], longs), "cols": pa.array([b[1] for b in blocks.values()], longs),
                     "cells": pa.array([b[2].ravel() for b in blocks.values()], doubles)})


def _add(a: Block | None, b: Block) -> Block:
    if a is None:
        return b
    if np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1]):
        return a[0], a[1], a[2] + b[2]
    rows, cols = np.union1d(a[0], b[0]), np.union1d(a[1], b[1])
    cells = np.zeros((len(rows), len(cols)))
    for r, c, v in (a, b):
        cells[np.ix_(np.searchsorted(rows, r), np.searchsorted(cols, c))] += v
    return rows, cols, cells


def blocks_of_rows(df: DataFrame, row: str, vector: str) -> DataFrame:
    """The matrix whose row ``row`` (distinct whole numbers from 0) is ``vector``; vectors are equally
    long and hold no nulls."""
    def build(table: pa.Table) -> pa.Table:
        rows = table["row"].to_numpy()
        order = np.argsort(rows)
        cells = np.stack(table["vector"].to_numpy())[order]
        parts = range(0, cells.shape[1], SIZE)
        return _table({(int(rows[0]) // SIZE, c // SIZE): (rows[order], np.arange(c, min(c + SIZE, cells.shape[1])), cells[:, c:c + SIZE]) for c in parts})

    rows = df.select(F.col(row).cast("long").alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.groupBy(F.floor(F.col("row") / SIZE).alias("block")).applyInArrow(build, BLOCKS)


def transposed(a: DataFrame) -> DataFrame:
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = {(r["bj"], r["bi"]): (r["cols"], r["rows"], np.reshape(r["cells"], (len(r["rows"]), -1)).T) for r in batch.to_pylist()}
            yield from _table(blocks).to_batches()

    return a.mapInArrow(turn, BLOCKS)


def block_product(a: DataFrame, b: DataFrame, trans_a: bool = False, trans_b: bool = False) -> DataFrame:
    """The product of ``a`` and ``b``, each transposed first if so asked."""
    def side(m: DataFrame, name: str, outer: str, shared: str) -> DataFrame:
        return m.select(F.col(shared).alias("k"), F.col(outer).alias(name), F.struct("rows", "cols", "cells").alias(f"block_{name}"))

    def unpack(block: dict, turn: bool) -> Block:
        rows, cols = np.array(block["rows"]), np.array(block["cols"])
        cells = np.reshape(block["cells"], (len(rows), len(cols)))
        return (cols, rows, cells.T) if turn else (rows, cols, cells)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], Block] = {}
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch[c][r].as_py() for c in batch.schema.names}
                rows, inner, left = unpack(row["block_i"], trans_a)
                other, cols, right = unpack(row["block_j"], trans_b)
                _, at, to = np.intersect1d(inner, other, return_indices=True)
                key = row["i"], row["j"]
                sums[key] = _add(sums.get(key), (rows, cols, left[:, at] @ right[to]))
                if len(sums) >= 64:  # bounded memory; what is left is added after the shuffle
                    yield from _table(sums).to_batches()
                    sums = {}
        if sums:
            yield from _table(sums).to_batches()

    def total(table: pa.Table) -> pa.Table:
        block = None
        for r in range(table.num_rows):
            block = _add(block, unpack({c: table[c][r].as_py() for c in ("rows", "cols", "cells")}, False))
        return _table({(table["bi"][0].as_py(), table["bj"][0].as_py()): block})

    left = side(a, "i", *(("bj", "bi") if trans_a else ("bi", "bj")))
    right = side(b, "j", *(("bi", "bj") if trans_b else ("bj", "bi")))
    return left.join(right, "k").mapInArrow(multiply, BLOCKS).groupBy("bi", "bj").applyInArrow(total, BLOCKS)


def product_gradients(a: DataFrame, b: DataFrame, upstream: DataFrame, trans_a: bool = False, trans_b: bool = False) -> tuple[DataFrame, DataFrame]:
    """The gradients of ``a`` and ``b``, in the form that they are stored in, when ``upstream`` is that of
    ``block_product(a, b, trans_a, trans_b)``."""
    of_a = block_product(b, upstream, trans_b, True) if trans_a else block_product(upstream, b, False, not trans_b)
    of_b = block_product(upstream, a, True, trans_a) if trans_b else block_product(a, upstream, not trans_a, False)
    return of_a, of_b


def elements(a: DataFrame, out: str = "value") -> DataFrame:
    """row, col and ``out`` for every cell."""
    width = F.size("cols")
    cells = a.select("rows", "cols", F.posexplode("cells").alias("at", out))
    return cells.select(F.get("rows", F.floor(F.col("at") / width).cast("int")).alias("row"), F.get("cols", F.col("at") % width).alias("col"), out)
