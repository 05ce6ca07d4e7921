"""Correlations between attributes in rows, and sample files read as vectors, against plain Python."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pytest

from kiln.functions.values import normalize_value, number_value
from kiln.operators.attribute_links import attribute_links
from kiln.plans import screening
from kiln.sources.tables import read_table


def plain_links(rows):
    """The links of (entity, attribute, value) rows, pair by pair, with exact means of the decimal values."""
    values = {}
    for entity, attribute, value in rows:
        values.setdefault(attribute, {}).setdefault(entity, []).append(Fraction(repr(value)))
    means = {a: {e: sum(v) / len(v) for e, v in own.items()} for a, own in values.items()}
    links = {}
    for a, b in itertools.combinations(sorted(means), 2):
        both = sorted(means[a].keys() & means[b].keys())
        if len(both) > 1:
            x, y = ([means[k][e] for e in both] for k in (a, b))
            varied = len(set(x)) > 1 and len(set(y)) > 1
            # Differences from the first are taken before rounding, so that large values lose no digits.
            x, y = (np.array([float(v - own[0]) for v in own]) for own in (x, y))
            links[a, b] = len(both), float(np.corrcoef(x, y)[0, 1]) if varied else None
    return links


def assert_links(found, expected):
    assert {(r.a, r.b): r.n for r in found} == {k: n for k, (n, _) in expected.items()} and len(found) == len(expected)
    for r in found:
        corr = expected[r.a, r.b][1]
        assert r.corr == pytest.approx(corr, abs=1e-9) if corr is not None else r.corr is None, r


def test_links_of_odd_rows(spark):
    rows = [(str(e), "up", float(e)) for e in range(20)] + [(str(e), "down", -3.0 * e) for e in range(5, 25)]
    rows += [(str(e), "same", 0.1) for e in range(20) for _ in range(e % 4 + 1)]  # its mean is 0.1 for all, however often it was measured
    rows += [("1", "near", 1.64), ("2", "near", 1.72), ("2", "near", 1.56)]  # both have the mean 1.64, one of them rounded
    rows += [("7", "up", 100.0), ("1", "Up", 1.0), ("01", "up", 5.0), ("2", "once", 4.0), ("8", "far", 1e9), ("9", "far", 1e9 + 1), ("10", "far", 1e9 + 3)]
    table = spark.createDataFrame(rows + [(None, "up", 1.0), ("3", None, 1.0), ("3", "down", None)], "entity string, attribute string, value double")
    assert_links(attribute_links(table.repartition(5)).collect(), plain_links(rows))
    assert attribute_links(table.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_links_of_all_attributes(spark, data_root, size):
    folder = f"{data_root}/{size}"
    tables = [read_table(spark, folder, name) for name in ("exam_results", "screening_results")]
    numbers = tables[0].unionByName(tables[1]).select("vid", "table_id", number_value(normalize_value("field_results"))).collect()
    rows = [tuple(r) for r in numbers if None not in tuple(r) and math.isfinite(r[2])]
    assert_links(screening.health_attribute_links(spark, folder).collect(), plain_links(rows))


GOOD = {"1 qid:7 1:2 5:0.5": (1.0, 7, [1, 5], [2.0, 0.5]), "0": (0.0, None, [], []), "-1.5\t3:1e2  10:-4 ": (-1.5, None, [3, 10], [100.0, -4.0])}
BAD = ["", "x 1:2", "1 qid:x 1:2", "1 1:", "1 0:1", "1 11:1", "1 2:1 2:1", "1 3:1 2:1", "1 -1:1", "1 99999999999:1", "1 1:2 ", "1 1:nan"]
