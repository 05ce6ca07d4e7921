"""Matrix products over all embeddings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.ml.blocks import block_product, blocks_of_rows, elements, product_gradients, transposed
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

WIDTH = 64


def matrix_product_gradients(spark: SparkSession, folder: str) -> DataFrame:
    """How half the squared length of all projected embeddings changes with every number of the
    embeddings (A) and of the projection (B), whether these are stored plain or transposed.
    Embeddings that are not ``WIDTH`` finite numbers are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = read_table(spark, folder, "embeddings").where((F.size("embedding") == WIDTH) & finite)
    a = materialize(spark, blocks_of_rows(rows, "vec_id", "embedding"), "embedding-blocks")
    projection = spark.range(WIDTH).select("id", F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda j: (F.col("id") - 2 * j) / WIDTH).alias("row"))
    b = materialize(spark, blocks_of_rows(projection, "id", "row"), "projection-blocks")
    upstream = materialize(spark, block_product(a, b), "projected-blocks")  # the loss changes with Y by Y itself
    stored_a, stored_b = ({False: m, True: materialize(spark, transposed(m), "transposed-blocks")} for m in (a, b))
    parts = []
    for trans_a in (False, True):
        for trans_b in (False, True):
            for factor, gradient in zip("AB", product_gradients(stored_a[trans_a], stored_b[trans_b], upstream, trans_a, trans_b)):
                parts.append(elements(gradient, "gradient").select(
                    F.lit(trans_a).alias("trans_a"), F.lit(trans_b).alias("trans_b"), F.lit(factor).alias("factor"), "row", "col", "gradient"))
    return reduce(DataFrame.unionByName, parts)
