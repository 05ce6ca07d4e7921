"""Text weighting over the document table: smoothed TF-IDF, L2-normalised.

Terms are lower-cased runs of two or more Unicode word characters. Texts are
dealt out by document before they are cut into terms, as they are smaller than their terms. Term
counts are one aggregate per (document, term); document frequencies one
aggregate per term; both are combined with a shuffle join on the term, and
each document's norm comes from a window over that document's own terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.strings import word_terms
from kiln.sources.tables import read_table


def term_counts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, term, count) of every term in every document."""
    return docs.select(key, text).repartition(key).select(key, F.explode(word_terms(text)).alias("term")) \
        .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def smoothed_tfidf(counts: DataFrame, key: str, n_docs: int) -> DataFrame:
    """Add idf = ln((1+n)/(1+df)) + 1 and weight = count*idf / L2 norm per document."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("_df"))) + 1.0
    weighted = counts.join(df, "term").withColumn("idf", idf) \
        .withColumn("_w", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return weighted.select(key, "term", "count", "idf", (F.col("_w") / norm).alias("weight"))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, term, count, idf, weight) over all documents."""
    docs = read_table(spark, folder, "documents")
    n = docs.count()
    return smoothed_tfidf(term_counts(docs, "doc_id", "text"), "doc_id", n)


TFIDF_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(lower(text),
             '[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}\p{Nl}]{2,}')) AS term FROM documents),
c AS (SELECT doc_id, term, count(*) AS count FROM t GROUP BY doc_id, term),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
w AS (SELECT c.doc_id, c.term, c.count, ln((1 + (SELECT count(*) FROM documents)) / (1 + d.df)) + 1 AS idf
      FROM c JOIN d USING (term))
SELECT doc_id, term, count, idf, count * idf / sqrt(sum((count * idf) ^ 2) OVER (PARTITION BY doc_id)) AS weight
FROM w
"""
