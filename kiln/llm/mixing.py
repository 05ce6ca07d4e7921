"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash. A source that may give ``target`` words takes
whole copies of all its documents, as often as they fit, and then one more copy
of those whose hash lies below a threshold. The threshold comes from histograms:
words are summed by source and leading hash bits, the bucket in which the budget
runs out is cut into finer buckets, and so on, until it holds a single hash.
Nothing is sorted, and a larger budget always takes a superset of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.tables import WORD_PATTERN
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

# Hash bits that one histogram resolves; four of them cover the 60 bits used.
LEVEL_BITS = 15
LEVELS = 4


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_copies: int) -> DataFrame:
    """Add ``target`` to one row a source (source, weight, source_size): its share
    by weight of all words, but at most ``most_copies`` times its own.

    What a capped source cannot take goes to the others by weight. Sorted by
    cap over weight, the capped sources come first: one is capped if its fair
    share of what those before it left exceeds its cap."""
    cap = F.col("source_size") * F.lit(float(most_copies))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = lambda total, part: total - F.coalesce(F.sum(part).over(before), F.lit(0.0))
    shares = (sources.withColumn("_cap", cap)
              .withColumn("_words", F.sum("source_size").over(everything).cast("double"))
              .withColumn("_weights", F.sum("weight").over(everything).cast("double"))
              .withColumn("_level", left(F.col("_words"), "_cap") / left(F.col("_weights"), F.col("weight").cast("double")))
              .withColumn("_capped", F.col("_cap") <= F.col("_level") * F.col("weight")))
    level = F.min(F.when(~F.col("_capped"), F.struct(F.col("_cap") / F.col("weight"), F.col("_level")))).over(everything)["_level"]
    return (shares.withColumn("target", F.when(F.col("_capped"), F.col("_cap")).otherwise(level * F.col("weight")))
            .select("source", "weight", "source_size", "target"))


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which its documents hold about ``rest`` words.

    ``sized`` has source, size and hash; ``budgets`` has source and rest. The
    result adds ``threshold``. Where the last single hash could fall on either
    side, the side nearer to the budget wins."""
    at = budgets.select("source", F.lit(0).cast("long").alias("prefix"), F.col("rest").cast("double").alias("rest"))
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        bucket = F.shiftright("hash", shift)
        parts = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")) if level == 0 else (
            sized.alias("d").join(at.alias("a"), F.col("d.source").eqNullSafe(F.col("a.source"))
                                  & (F.shiftright("d.hash", shift + LEVEL_BITS) == F.col("a.prefix")))
            .groupBy("d.source", bucket.alias("bucket")).agg(F.sum("d.size").alias("words")))
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = parts.withColumn("_upto", F.sum("words").over(upto))
        # The first bucket with which the words exceed the budget; none if all fit.
        sums = (sums.alias("p").join(at.select("source", "rest").alias("a"), F.col("p.source").eqNullSafe(F.col("a.source")))
                .where(F.col("_upto") > F.col("rest"))
                .groupBy("p.source").agg(F.min(F.struct("bucket", "words", (F.col("rest") - F.col("_upto") + F.col("words")).alias("rest"))).alias("cut")))
        at = materialize(sized.sparkSession, sums.select("source", F.col("cut.bucket").alias("prefix"), F.col("cut.rest").alias("rest"),
                                                         F.col("cut.words").alias("words")), "mix-cut")
    return at.select("source", (F.col("prefix") + (F.col("rest") * 2 >= F.col("words")).cast("long")).alias("threshold"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, cycle: tuple[int, ...] = (5, 2, 1),
                most_copies: int = 3) -> DataFrame:
    """How often to take each document so that sources meet their weights.

    ``docs`` has doc_id, text and source; null is a source of its own.
    ``weights`` has source and a positive weight; without it, sources in code
    point order, null last, get the weights of ``cycle`` again and again.
    Returns doc_id, source, size (words), source_size, target (words that the
    source should give) and copies (0 to ``most_copies``). Rows with the same
    doc_id and size are taken alike, and so count as one in how near the target
    a source comes. Sizes are stored once; all other steps read those rows."""
    spark = docs.sparkSession
    sized = materialize(spark, docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    sized = sized.withColumn("hash", F.xxhash64("doc_id", "size").bitwiseAND(F.lit((1 << LEVEL_BITS * LEVELS) - 1)))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row a source
        weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))
    else:
        weighted = sources.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    targets = materialize(spark, source_targets(weighted, most_copies).withColumn("whole", whole)
                          .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    cuts = hash_thresholds(sized, targets)
    plan = materialize(spark, targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
                       .select("t.*", F.coalesce("c.threshold", F.lit(0)).alias("threshold")), "mix-plan")
    return (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("d.doc_id", "d.source", "d.size", "p.source_size", "p.target",
                    F.least(F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long"), F.lit(most_copies)).alias("copies")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources at weights 5, 2, 1."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.withColumn("taken", F.col("copies") * F.col("size"))
