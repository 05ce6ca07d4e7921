"""Nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, and the pair of its
two nearest centroids is the vector's cell. A query takes cells in order of the
summed distances of their two centroids, found with a heap, until they hold a set
share of all entries; the entries of those cells are ranked by true distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.tables import map_batches
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

CHUNK_ENTRIES = 20_000
CHUNK_QUERIES = 2_000


@dataclass(frozen=True)
class Codebooks:
    """Centroids of the two halves of vectors of ``dims`` numbers."""

    dims: int
    halves: tuple[np.ndarray, np.ndarray]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each vector's halves to all centroids."""
        parts = vectors[:, :self.dims // 2], vectors[:, self.dims // 2:]
        return [(p ** 2).sum(1)[:, None] + (c ** 2).sum(1) - 2 * p @ c.T for p, c in zip(parts, self.halves)]


def _centroids(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """k-means from evenly spaced rows."""
    centers = np.unique(rows, axis=0)
    centers = centers[np.linspace(0, len(centers) - 1, min(k, len(centers))).astype(int)]
    for _ in range(steps):
        nearest = ((centers ** 2).sum(1) - 2 * rows @ centers.T).argmin(1)
        size = np.bincount(nearest, minlength=len(centers))
        order = np.argsort(nearest, kind="stable")
        sums = np.add.reduceat(rows[order], np.minimum(np.cumsum(size) - size, len(rows) - 1), axis=0)
        centers = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centers)
    return centers


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows whose vector has at least one number other than 0, and no null, NaN
    or infinite ones."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(~F.exists("embedding", odd)).where(F.exists("embedding", lambda x: x != 0)))


def train_codebooks(rows: DataFrame, centroids: int | None = None, max_rows: int = 20_000) -> Codebooks | None:
    """Fit both codebooks on at most ``max_rows`` usable rows, chosen by a hash of
    vec_id. By default there are as many centroids, up to 256, as give cells of
    50 entries. The commonest length of the sample's vectors is that of the index;
    without any row there are no codebooks."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_rows).select("embedding").toPandas()["embedding"]
    if sample.empty:
        return None
    dims = int(sample.map(len).mode()[0])
    vectors = np.array([v for v in sample if len(v) == dims], np.float64)
    k = centroids or int(np.clip(np.ceil((rows.count() / 50) ** 0.5), 2, 256))
    return Codebooks(dims, (_centroids(vectors[:, :dims // 2], k), _centroids(vectors[:, dims // 2:], k)))


def _cell_columns(batch: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.array(batch["embedding"].to_pylist(), np.float64)
    return tuple(d.argmin(1).astype(np.int32) for d in books.distances(vectors))


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Pairs of centroids by ascending sum of their distances, until the cells hold
    ``wanted`` entries. A heap holds, for each rank of the first half that was
    begun, the next rank of the second."""
    a, b = np.argsort(first), np.argsort(second)
    heap, found, cells = [(first[a[0]] + second[b[0]], 0, 0)], 0, []
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append((int(a[i]), int(b[j])))
        found += sizes[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def search(rows: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.8, books: Codebooks | None = None) -> DataFrame:
    """The ``k`` nearest rows of each query by Euclidean distance, itself left out:
    query_id, rank (from 1), vec_id and score (the distance). Ties go to the
    smaller vec_id. Both tables have vec_id and embedding; rows that
    ``usable_vectors`` leaves out, or of another length, take no part.

    A query reads cells until they hold ``share`` of all entries. Of equal vectors
    only the k + 1 smallest ids are entries, as no others can be among the k."""
    spark = rows.sparkSession
    rows, queries = (usable_vectors(t).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) for t in (rows, queries))
    books = books or train_codebooks(rows)
    if books is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == books.dims
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = _cell_columns(batch, books)
        return pa.record_batch({"vec_id": batch["vec_id"], "embedding": batch["embedding"], "a": a, "b": b})

    entries = rows.where(fits).distinct().withColumn("_place", place).where(F.col("_place") <= k + 1).drop("_place")
    entries = materialize(spark, map_batches(entries, assign, "vec_id long, embedding array<double>, a int, b int"), "vector-cells")
    sizes = np.zeros([len(h) for h in books.halves], np.int64)
    for a, b, n in entries.groupBy("a", "b").count().collect():  # one row a cell, 65,536 at most
        sizes[a, b] = n
    wanted = int(np.ceil(share * sizes.sum())) + k

    # Entries meet queries by their first centroid, in chunks of bounded size on either side.
    entry_chunks = np.maximum(1, -(-sizes.sum(axis=1) // CHUNK_ENTRIES)).tolist()
    queries = queries.where(fits).distinct()
    query_chunks = max(1, -(-queries.count() // CHUNK_QUERIES))

    def probe(batch: pa.RecordBatch) -> pa.RecordBatch:
        first, second = books.distances(np.array(batch["embedding"].to_pylist(), np.float64))
        owner, at, seen = [], [], []
        for i in range(batch.num_rows):
            mask = np.zeros(sizes.shape, bool)
            mask[tuple(np.array(nearest_cells(first[i], second[i], sizes, wanted)).T)] = True
            for a in np.flatnonzero((mask & (sizes > 0)).any(axis=1)):
                owner.append(i), at.append(a), seen.append(np.packbits(mask[a]).tobytes())
        return pa.record_batch({"query_id": batch["vec_id"].take(pa.array(owner, pa.int64())), "vector": batch["embedding"].take(pa.array(owner, pa.int64())),
                                "a": pa.array(at, pa.int32()), "seen": pa.array(seen, pa.binary())})

    probes = map_batches(queries, probe, "query_id long, vector array<double>, a int, seen binary")
    chunks_of_a = F.element_at(F.array(*map(F.lit, entry_chunks)), F.col("a") + 1)
    probes = (probes.withColumn("q", F.pmod(F.xxhash64("query_id"), F.lit(query_chunks)))
              .withColumn("e", F.explode(F.sequence(F.lit(0), (chunks_of_a - 1).cast("int")))))
    blocks = (entries.withColumn("e", F.pmod(F.xxhash64("vec_id"), chunks_of_a).cast("int"))
              .withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_chunks - 1).cast("long")))))

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids, cell = np.stack(held["embedding"]), held["vec_id"].to_numpy(), held["b"].to_numpy()
        order = np.argsort(ids)
        vectors, ids, cell = vectors[order], ids[order], cell[order]
        found = []
        for query, vector, seen in zip(asked["query_id"], asked["vector"], asked["seen"]):
            mine = np.flatnonzero(np.unpackbits(np.frombuffer(seen, np.uint8))[cell].astype(bool) & (ids != query))
            distance = np.sqrt(((vectors[mine] - vector) ** 2).sum(axis=1))
            best = np.argsort(distance, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[mine[best]], "score": distance[best]}))
        return pd.concat(found)

    keys = ["a", "e", "q"]
    near = (probes.groupBy(*keys).cogroup(blocks.groupBy(*keys))
            .applyInPandas(rank, "query_id long, vec_id long, score double"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    rows = read_table(spark, folder, "embeddings")
    return search(rows, rows.where("vec_id % 100 = 0"))
