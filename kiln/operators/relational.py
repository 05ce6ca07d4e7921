"""Relational operators: copies, projections, filters, joins, unions and slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, key: str, order_col: str | None = None) -> DataFrame:
    """One row per ``key`` where rows equal in ``key`` are copies of each other.

    With ``order_col`` the surviving row carries the smallest order value (the
    first copy's file position). One hash aggregate with map-side partial
    aggregation, so a key with many copies is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    aggs = [F.first(c).alias(c) for c in others]
    if order_col:
        aggs.append(F.min(order_col).alias(order_col))
    collapsed = df.groupBy(key).agg(*aggs)
    return collapsed.select(*df.columns)
