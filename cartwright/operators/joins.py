"""Lookup joins that stay balanced when one key holds a large share of the rows.

A lookup join attaches to each fact row the one dimension row with its key. With a plain
shuffle join every row of a key goes to one task, so a key holding a third of the facts, or
missing in them, makes one task do that share of the work. ``lookup_join`` deals each fact a
salt, looks the dimension up once per distinct (key, salt), and joins the facts to that result
on both columns. A key then spreads over as many tasks as there are salts, however many keys
are busy, and rows without a key spread the same way. It is one plan for every size: nothing
runs while it is built, and Spark still broadcasts a side that it measures as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

SALT = "_salt"


def lookup_join(facts: DataFrame, dims: DataFrame, key: str, how: str = "left",
                salts: int | None = None) -> DataFrame:
    """``facts.join(dims, key, how)`` for ``dims`` unique per key, with every key spread.

    ``how`` is 'left' or 'inner'. ``salts`` defaults to the session's shuffle partitions. A null
    key matches nothing, as in a plain join.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how}")
    if salts is None:
        salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = [f.name for f in facts.schema if not isinstance(f.dataType, (MapType, VariantType))]
    salted = facts.withColumn(SALT, F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in dealt)), F.lit(salts)))
    found = salted.select(key, SALT).distinct().join(dims, key)
    return salted.join(found, [key, SALT], how).drop(SALT)
