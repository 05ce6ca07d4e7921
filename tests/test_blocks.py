"""Blocked matrix products and gradients against numpy."""

import itertools

import numpy as np
import pytest

from kiln.ml import blocks
from kiln.plans.embedding_products import matrix_product_gradients


def as_blocks(spark, m):
    return blocks.blocks_of_rows(spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(m)], "i long, v array<double>"), "i", "v")


def as_array(df):
    rows = blocks.elements(df).toPandas()
    out = np.full((rows["row"].max() + 1, rows["col"].max() + 1), np.nan)
    out[rows["row"], rows["col"]] = rows["value"]
    return out


@pytest.mark.parametrize("trans_a, trans_b", list(itertools.product([False, True], repeat=2)))
def test_products_and_gradients(spark, trans_a, trans_b):
    a, b, g = np.array([[1, 2], [3, 4], [5, 6.0]]), np.array([[7, 8, 9], [10, 11, 12.0]]), np.ones((3, 3))
    stored = [as_blocks(spark, m.T if turn else m) for m, turn in ((a, trans_a), (b, trans_b))]
    assert np.allclose(as_array(blocks.block_product(*stored, trans_a, trans_b)), a @ b)
    of_a, of_b = (as_array(m) for m in blocks.product_gradients(*stored, as_blocks(spark, g), trans_a, trans_b))
    assert np.array_equal(of_a.T if trans_a else of_a, [[24, 33]] * 3)
    assert np.array_equal(of_b.T if trans_b else of_b, [[9] * 3, [12] * 3])


def test_many_blocks(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(1100, 600)), rng.normal(size=(600, 30))
    assert np.allclose(as_array(blocks.block_product(as_blocks(spark, a), as_blocks(spark, b))), a @ b)


def test_gradients_over_all_embeddings(spark, sf001):
    got = matrix_product_gradients(spark, sf001).toPandas()
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas().set_index("vec_id")["embedding"]
    x = np.stack(rows).astype(float)
    z = (np.arange(64)[:, None] - 2 * np.arange(64)) / 64
    place = {v: i for i, v in enumerate(rows.index)}
    want = {"A": x @ z @ z.T, "B": x.T @ x @ z}
    assert len(got) == 4 * (x.size + z.size)
    for (trans_a, trans_b, factor), part in got.groupby(["trans_a", "trans_b", "factor"]):
        i, j = (part["col"], part["row"]) if (trans_a if factor == "A" else trans_b) else (part["row"], part["col"])
        assert np.allclose(want[factor][i.map(place) if factor == "A" else i, j], part["gradient"])
