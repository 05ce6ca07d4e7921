"""Token counts with a cache of counts by content and tokenizer.

The cache is a Parquet table of (tokenizer, digest, n_tokens): SHA-256 digests of
the tokenizer file and of the text. Only texts without a count are encoded, each
distinct one once, and their counts are appended for later runs.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import as_bytes, broadcast_if_small, map_batches
from kiln.llm.tokens import shared_encoder
from kiln.session import output_dir
from kiln.sources.files import path_exists, share_with_tasks
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes and n_tokens.

    ``tokenizer`` is the path of a file of the tokenizers library, ``cache`` that
    of the cache, which is made if it does not exist. A null text counts as empty.
    Counts that two runs appended at once do no harm."""
    spark = docs.sparkSession
    name = share_with_tasks(spark, tokenizer)
    with open(SparkFiles.get(name), "rb") as file:
        version = hashlib.file_digest(file, "sha256").hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    keyed = materialize(spark, texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")

    # Texts that need no encoding: counted before, or the same as that of a smaller doc_id.
    first = keyed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    known = first.where("rows > 1")
    if path_exists(spark, cache):
        stored = spark.read.parquet(cache).where(F.col("tokenizer") == version).select("digest").distinct()
        known = first.join(stored.withColumn("stored", F.lit(True)), "digest", "left").where("rows > 1 or stored")
    else:
        known = known.withColumn("stored", F.lit(None).cast("boolean"))
    done = keyed.join(known, "digest").where("stored or doc_id != first").select("doc_id", "digest").distinct()
    done = materialize(spark, done, "counted-texts")

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = shared_encoder(name)
        return pa.record_batch({"digest": batch["digest"], "n_tokens": pa.array([len(encoder.encode(t)) for t in as_bytes(batch["text"])], pa.int64())})

    missing = texts.join(broadcast_if_small(done), ["doc_id", "digest"], "left_anti").select("digest", "text")
    (map_batches(missing, encode, "digest string, n_tokens long").dropDuplicates(["digest"])
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache))
    counts = spark.read.parquet(cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, folder: str, context: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``context``.
    The tokenizer lies in the folder that TOKENIZER_DIR names; the cache is new."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer, output_dir(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)
