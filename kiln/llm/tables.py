"""Small table helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

# Rows that may be broadcast as keys: about 16 MB in memory.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join if it is counted to hold at most
    ``max_rows`` rows; a larger one is returned as it is and joins by shuffle.
    ``df`` should be a stored table of narrow rows, as it is read to count it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all
    columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null gives empty bytes."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def joined_rows(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition, or None if there are none."""
    table = pa.Table.from_batches(found) if (found := list(batches)) else None
    return table if table is not None and table.num_rows else None


def pieces(texts: list[bytes], max_bytes: int = 1 << 20, max_texts: int = 512) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``max_bytes``, so that working
    arrays stay small whatever the size of an Arrow batch. A text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > max_bytes or i - start >= max_texts):
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield fn(batch)
    return df.mapInArrow(run, schema)
