"""Classes of documents whose word shingles are nearly the same.

A grouped prefix join, in three steps:

1. Collapse. The hashes of a document's distinct shingles are put in order, and
   those that come first are its prefix. Documents with the same prefix and the same
   number of shingles form a group, which takes part in the search as one.
2. Filter pairs of groups. The keys of a group are the runs of ``RUN`` neighbours in
   its prefix; similar documents have most neighbours in common, and so at least one
   key. A group stays under a key only if another one there is near enough in size.
   Single shingles make poor keys: a passage that many documents quote would bring
   them all together, while neighbours in hash order seldom come from one passage.
3. Expand and verify. Groups that are left are expanded to their different sets of
   shingles (equal sets count once), and links come from comparing those in full.

Sets that share keys may all be slightly changed copies of one text, of which each
pair would have to be compared. Instead, all are first compared with the one that has
most in common with the others. Only pairs that this leaves in different classes are
looked at one by one, on bitmaps whose number of different bits is never more than
the number of different shingles; few of them need to be verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.components import connected_components
from kiln.llm.ngrams import mix, split_words, word_windows
from kiln.llm.tables import as_bytes, broadcast_if_small, joined_rows, map_batches, pieces
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

RUN = 3

# Keys of a document. Of two sets with 85 % in common, ordered at random, the
# first 64 have no run of three in common once in 10^12 cases.
KEYS = 64

# Sets with one key that are compared in one task; more are dealt out in blocks.
BLOCK = 4000

_UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``words`` words, A-Z taken
    as a-z. A text with fewer words has one, of all its words; without any, none."""
    split = split_words([t.translate(_UPPER_TO_LOWER) for t in texts])
    single = split.spans.hash(split.start, split.end)
    first, hashes = word_windows(split, single, words)
    border = np.searchsorted(split.text[first], np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(border, border[1:])]
    size = np.bincount(split.text, minlength=len(texts))
    for i in np.flatnonzero((size > 0) & (size < words)):
        own = single[split.text == i]
        sets[i] = mix(np.array([sum(int(h) * 31 ** k for k, h in enumerate(own, 1)) % 2**64], np.uint64))
    return sets


def _prefix_shingles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """As many first shingles as leave fewer than two similar sets need in common, so
    that these are never without a common one among them."""
    return shingles[:len(shingles) - -(-percent * len(shingles) // 100) + 1].view(np.int64)


def _prefix_runs(shingles: np.ndarray) -> np.ndarray:
    """Keys of a set. From 80 % in common on, only sets of five and four shingles can
    be similar without a common run: the fifth may stand in the middle. So sets of
    four are also known as a whole, and sets of five by each four of theirs."""
    runs = max(min(KEYS, len(shingles) - RUN + 1), 0)
    parts = [np.stack([shingles[k:k + runs] for k in range(RUN)])] if runs else []
    if len(shingles) == 4:
        parts.append(shingles[:, None])
    elif len(shingles) == 5:
        parts.append(np.stack([np.delete(shingles, k) for k in range(5)], axis=1))
    keys = [np.zeros(0, np.uint64)]
    for part in parts:
        key = np.zeros(part.shape[1], np.uint64)
        for row in part:
            key = key * np.uint64(0x9E3779B97F4A7C15) + row
        keys.append(key)
    return mix(np.concatenate(keys)).view(np.int64)


def _digest(hashes: np.ndarray) -> bytes:
    """128 bits that tell sets of hashes apart."""
    hashes = hashes.view(np.uint64)
    return (int(mix(hashes).sum()) ^ int(mix(hashes ^ np.uint64(0xA5A5A5A5)).sum()) << 64).to_bytes(16, "little")


def _bitmap(shingles: np.ndarray) -> bytes:
    """Four to eight bits a shingle; each is 1 if an odd number of hashes fall on it."""
    bits = max(64, 1 << int(4 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def _signatures(words: int, percent: int, exact: bool):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = as_bytes(batch["text"])
        sets = [s for a, b in pieces(texts) for s in shingle_sets(texts[a:b], words)]
        keys = [_prefix_shingles(s, percent) if exact else _prefix_runs(s) for s in sets]
        return pa.record_batch({
            "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([_digest(s) for s in sets], pa.binary()),
            "prefix": pa.array([_digest(k) for k in keys], pa.binary()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
            "bitmap": pa.array([_bitmap(s) if len(s) else b"" for s in sets], pa.binary())})
    return run


def _near_groups(keyed: DataFrame, percent: int) -> DataFrame:
    """Of groups by key (key, head, n_shingles, sets): those that have something to be
    compared with under that key, and the number of sets there. In order of size, one
    of a group's neighbours is near enough if any group is."""
    of_key = Window.partitionBy("key")
    by_size = of_key.orderBy("n_shingles")
    size = F.col("n_shingles")
    near = (100 * F.lag(size).over(by_size) >= percent * size) | (100 * size >= percent * F.lead(size).over(by_size))
    return (keyed.withColumn("near", near).withColumn("rivals", F.sum("sets").over(of_key))
            .where(F.col("near") | (F.col("sets") > 1)).select("key", "head", "rivals"))


def _similar_bitmaps(percent: int):
    """Of a partition by key and pair of blocks: pairs of sets in different
    classes that may be similar."""
    def folded(bitmap: np.ndarray, width: int) -> np.ndarray:
        while len(bitmap) > width:
            bitmap = bitmap[:len(bitmap) // 2] ^ bitmap[len(bitmap) // 2:]
        return bitmap

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = joined_rows(batches)
        if table is None:
            return
        table = table.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending"), ("n_shingles", "ascending"), ("node", "ascending")])
        key, low, high, node, size, component, block = (table[c].to_numpy() for c in ("key", "low", "high", "node", "n_shingles", "component", "block"))
        bitmaps = [np.frombuffer(b, np.uint64) for b in table["bitmap"].to_pylist()]
        new = (np.diff(key, prepend=key[0]) != 0) | (np.diff(low, prepend=low[0]) != 0) | (np.diff(high, prepend=high[0]) != 0)
        start = np.concatenate([[0], np.flatnonzero(new)])
        found = []
        for a, b in zip(start, np.append(start[1:], len(key))):
            # Sizes ascend, and bitmaps with them; each row meets the larger ones within reach, folded to its own width.
            ends = a + np.searchsorted(size[a:b], size[a:b] * 100 // percent, "right")
            width, stack = 0, None
            for i, end in zip(range(a, b), ends):
                if len(bitmaps[i]) != width:
                    width = len(bitmaps[i])
                    reach = ends[np.searchsorted([len(x) for x in bitmaps[a:b]], width, "right") - 1]
                    base, stack = i, np.stack([folded(x, width) for x in bitmaps[i:max(reach, i + 1)]])
                others = np.arange(i + 1, end)
                others = others[(component[others] != component[i]) & ((low[a] == high[a]) | (block[others] != block[i]))]
                if len(others):
                    differ = np.bitwise_count(stack[others - base] ^ stack[i - base]).sum(axis=1, dtype=np.int64)
                    # With d different shingles, a union of u and sizes of s together, u is (s + d) / 2.
                    near = others[100 * differ <= (100 - percent) * (size[others] + size[i] + differ) / 2]
                    found += [(min(node[i], node[j]), max(node[i], node[j])) for j in near]
        pairs = np.array(sorted(set(found)), np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for a, b in zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist()):
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= percent * (len(both) - common))
        return batch.select(["a", "b"]).filter(pa.array(keep))

    full = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return map_batches(full.select("a", "b", "set_a", "set_b"), verify, "a long, b long")


def similar_classes(docs: DataFrame, words: int = 5, percent: int = 80, exact: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles (distinct runs
    of ``words`` words) and component_id, the smallest doc_id that links lead to.

    Two documents are linked if the shingles they share are at least ``percent`` (80 or
    more) in a hundred of all that either has. Texts without words are linked with
    nothing. A row without doc_id joins the class of equal texts, or has none.

    A link is overlooked once in 10^12 at the threshold, and less often above it. With
    ``exact``, and for any ``percent``, single shingles are keys and none can be; that
    takes far longer where many documents quote the same passages."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    signed = materialize(spark, map_batches(docs, _signatures(words, percent, exact),
                                            "doc_id long, n_shingles long, digest binary, prefix binary, keys array<long>, bitmap binary"), "signatures")
    own = signed.withColumnRenamed("doc_id", "node")

    # Aggregates are stored before they are joined, as only joins of plain tables are dealt anew where a key is frequent.
    sets = materialize(spark, signed.where("n_shingles > 0").groupBy("digest", "n_shingles", "prefix").agg(F.min("doc_id").alias("node")), "sets")
    grouped = sets.where("node is not null").groupBy("prefix", "n_shingles")
    groups = materialize(spark, grouped.agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("sets")), "groups")
    heads = sets.join(groups, ["prefix", "n_shingles"]).where("node = head").select("node", "digest", "sets")
    keyed = (own.select("node", "digest", "n_shingles", "keys").join(heads, ["node", "digest"]).dropDuplicates(["node", "digest"])
             .select(F.explode("keys").alias("key"), F.col("node").alias("head"), "n_shingles", "sets"))
    inside = sets.join(groups, ["prefix", "n_shingles"]).select("head", "node")
    shared = materialize(spark, _near_groups(keyed, percent).join(inside, "head").select("key", "node", "rivals"), "shared-keys")
    near = materialize(spark, shared.groupBy("node").agg(F.sum("rivals").alias("score")), "scores")
    near = materialize(spark, near.join(own.select("node", "n_shingles", "bitmap"), "node").dropDuplicates(["node"]), "near-sets")

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = as_bytes(batch["text"])
        sets = [s.tobytes() for a, b in pieces(texts) for s in shingle_sets(texts[a:b], words)]
        return pa.record_batch({"node": batch["doc_id"], "shingles": pa.array(sets, pa.binary())})

    texts = docs.join(broadcast_if_small(near.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
    full = materialize(spark, map_batches(texts, shingles, "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")

    # Each set with the one that has most in common with the others of its key.
    placed = shared.join(near.select("node", "score", "n_shingles"), "node")
    centre = materialize(spark, placed.groupBy("key").agg(F.max(F.struct("score", -F.col("node"), "n_shingles")).alias("centre")), "centres")
    stars = (placed.join(centre, "key").select("node", "n_shingles", (-F.col("centre.col2")).alias("hub"), F.col("centre.n_shingles").alias("hub_size"))
             .where((F.col("node") != F.col("hub")) & (100 * F.least("n_shingles", "hub_size") >= percent * F.greatest("n_shingles", "hub_size")))
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    links = materialize(spark, _links(stars, full, percent), "links")
    classes = connected_components(links)

    # Keys whose sets are still in different classes.
    placed = placed.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = placed.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    blocks = F.floor((F.col("rivals") - 1) / BLOCK) + 1
    rows = placed.join(materialize(spark, open_.select("key"), "open-keys"), "key").join(near.select("node", "bitmap"), "node")
    rows = (rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .select("key", "low", "high", "block", "node", "n_shingles", "component", "bitmap"))
    pairs = rows.repartition("key", "low", "high").mapInArrow(_similar_bitmaps(percent), "a long, b long").distinct()
    more = materialize(spark, _links(pairs, full, percent), "links")
    if more.limit(1).count():
        classes = connected_components(links.union(more))
    members = signed.select("doc_id", "n_shingles", "digest").join(sets.select("digest", "n_shingles", "node"), ["digest", "n_shingles"], "left")
    return (members.join(classes, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their runs of four words."""
    return similar_classes(read_table(spark, folder, "documents"), words=4, percent=85)
