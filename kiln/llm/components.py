"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.parquet_io import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with: node
    and component.

    Every round takes the least label among a node and its neighbours, and then
    the label of that label, so that paths shrink by more than half. A stored table
    ends each round."""
    spark = edges.sparkSession
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a")).distinct()
    both = materialize(spark, both, "edges")
    labels = materialize(spark, both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")), "labels")
    while True:
        reached = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearer = labels.join(reached, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        new = nearer.join(onward, "via").select("node", F.least("via", "beyond").alias("component"), (F.least("via", "beyond") < F.col("was")).alias("moved"))
        new = materialize(spark, new, "labels")
        labels = new.drop("moved")
        if not new.where("moved").limit(1).count():
            return labels
