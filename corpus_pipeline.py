"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and applies one
operator of ``kiln.llm`` to all of them; the last packs what is left.

A null text counts as empty. A document without doc_id is known by its text.
Further columns, whatever their names, stay as they are. Without documents,
every stage returns a table without rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.mixing import mix_sources
from kiln.llm.packing import pack_pieces, token_pieces
from kiln.llm.quality import keep_good_documents, train_quality_model
from kiln.llm.repeats import remove_repeats
from kiln.llm.similar_documents import similar_classes
from kiln.llm.tables import WORD_PATTERN, broadcast_if_small, spare_name
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the fixed rules or the quality classifier reject."""
    return keep_good_documents(docs, train_quality_model(docs, read_table(spark, folder, "labels")))


def _identity() -> Column:
    """doc_id or, where it is null, a hash of the text above all usual ids."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates:
    four fifths of their runs of five words in common. Repeated rows become one."""
    key = spare_name(docs, "_identity")
    known = docs.withColumn(key, _identity())
    classes = materialize(spark, similar_classes(known.select(F.col(key).alias("doc_id"), "text"), words=5, percent=80), "classes")
    dropped = classes.where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    kept = known.join(broadcast_if_small(dropped), key, "left_anti")
    repeated = classes.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return (kept.dropDuplicates([key]) if repeated else kept).drop(key)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that came before, and drop documents of
    which no word is left."""
    return (remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .where(F.col("text").rlike(WORD_PATTERN)))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have weights 5, 2, 1 in turn.
    A document that is taken several times is as many rows. Rows that share a
    doc_id are taken alike."""
    key, copies, copy = (spare_name(docs, name) for name in ("_identity", "_copies", "_copy"))
    known = docs.withColumn(key, _identity())
    mix = mix_sources(known.select(F.col(key).alias("doc_id"), "text", "source"))
    taken = mix.groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies)).where(F.col(copies) > 0)
    return (known.join(broadcast_if_small(materialize(spark, taken, "copies")), key)
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(materialize(spark, token_pieces(docs, tokenizer, 2048), "token-pieces"), 2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result but the last is
    stored and read by the next stage."""
    docs = read_table(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = materialize(spark, docs, name.replace(" ", "-"))
    return docs
