"""Keeping the first or n-th row per key under a total order.

``row_number() = n`` over a key-partitioned window lets Spark insert a
``WindowGroupLimit`` on both sides of the shuffle, so every map task ships
at most ``n`` rows per key; a hot key with a third of the rows costs the
same shuffle as any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank"


def ranked(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], name: str = _RANK) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def nth_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int = 1) -> DataFrame:
    """The row ranked ``n`` per key; keys with fewer rows give none. NULL keys group together."""
    return ranked(df, keys, order).where(F.col(_RANK) == n).drop(_RANK)


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    return nth_per_key(df, keys, order, 1)
