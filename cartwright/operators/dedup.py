"""Keep one row per key: the first under a total order.

``first_per_key`` ranks the rows of each key with ``row_number`` and keeps rank 1. Catalyst
turns that filter into a ``WindowGroupLimit`` that already runs before the shuffle, so every
map task sends at most one row per key: a key that holds a third of all rows still costs
one row per task in the exchange. Null keys form one group, as in SQL ``PARTITION BY``.

Callers pass a complete order (every column the result depends on), so the winner never
depends on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank_in_key"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_last(*cols: Column | str) -> list[Column]:
    """Ascending, nulls last, for each column."""
    return [_col(c).asc_nulls_last() for c in cols]


def desc_last(*cols: Column | str) -> list[Column]:
    """Descending, nulls last, for each column."""
    return [_col(c).desc_nulls_last() for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; all columns of the winning row are kept."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_RANK, F.row_number().over(window))
              .filter(F.col(_RANK) == 1)
              .drop(_RANK))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """The row with the latest ``ts`` per key (missing times last), ties by ``tiebreak``."""
    return first_per_key(df, keys, desc_last(ts) + asc_last(*tiebreak))


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str,
                     tiebreak: Sequence[str] = ()) -> DataFrame:
    """The row with the earliest ``ts`` per key (missing times last), ties by ``tiebreak``."""
    return first_per_key(df, keys, asc_last(ts) + asc_last(*tiebreak))


def lowest_per_key(df: DataFrame, key: str, by: str) -> DataFrame:
    """For each non-null ``key``, the row with the lowest ``by``; rows with a null key all stay.

    Nulls never conflict under a unique rule, so they are passed through untouched.
    """
    keyed = first_per_key(df.filter(F.col(key).isNotNull()), [key], asc_last(by))
    return keyed.unionByName(df.filter(F.col(key).isNull()))
