"""Cases that once went wrong, and label rates of sparse ids."""

import math

import pandas as pd
import pytest
from kiln.operators import stats
from kiln.streaming.logs import table_stream


def test_constant_on_shared_rows_has_no_correlation(spark):
    rows = [(0.1 * i, 0.3 if i % 3 else None, 0.7) for i in range(1, 40)] + [(None, 5.0, 0.7)]
    got = {(r.a, r.b): r.corr for r in stats.corr_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert got["a", "b"] is None and got["a", "c"] is None and got["b", "b"] is not None


def test_streams_read_folders_by_address(spark, tmp_path):
    spark.range(20).repartition(3).write.parquet(f"{tmp_path}/numbers.parquet")
    stream = table_stream(spark, f"file://{tmp_path}", "numbers", "id long")
    query = stream.writeStream.format("memory").queryName("numbers").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("numbers").count() == 20
