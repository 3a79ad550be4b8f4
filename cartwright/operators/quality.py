"""Data-quality checks that stand in for database constraints.

Parquet tables cannot enforce keys, so each check returns the violating values or rows and
the caller raises, reports or quarantines. Every check aggregates per key first (partial
aggregation on the map side), so a key repeated across a third of the table still sends
one row per map task; orphan checks join the already-aggregated child values, not the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.json_fields import is_valid_json
from cartwright.functions.text import char_length


def key_as_text(col: Column | str) -> Column:
    """A key rendered as text (decimal digits for integers), null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that a primary key rejects: the null key, and repeated values.

    Columns: key_value (text), rows, problem ('null' or 'repeated').
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.filter(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(key_as_text(key).alias("key_value"), "rows",
                      F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("repeated"))
                       .alias("problem"))


def unique_violations(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Non-null values of ``key`` held by two or more rows, with the lowest ``id_col``.

    Nulls never conflict under a unique rule. Columns: key, rows, kept_id.
    """
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows"), F.min(id_col).alias("kept_id"))
              .filter(F.col("rows") >= 2))


def assert_unique(df: DataFrame, key: str, id_col: str) -> None:
    """Raise when a non-null ``key`` is held twice (one small aggregate job)."""
    if not unique_violations(df, key, id_col).isEmpty():
        raise ValueError(f"{key} is not unique")


def orphan_values(child: DataFrame, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null ``ref`` values of ``child`` with no ``parent_key`` in ``parent``.

    Child references are counted per value before the anti-join, so the join moves one row
    per distinct value. Columns: missing_value (text), rows.
    """
    refs = (child.filter(F.col(ref).isNotNull())
                 .groupBy(F.col(ref).alias("_ref"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(parent_key).alias("_ref")).filter(F.col("_ref").isNotNull())
    return (refs.join(keys, "_ref", "left_anti")
                .select(key_as_text("_ref").alias("missing_value"), "rows"))


def duplicate_surplus(df: DataFrame, key: str) -> DataFrame:
    """Rows with a non-null key, distinct keys, and the surplus a dedup step removes."""
    per_key = (df.filter(F.col(key).isNotNull())
                 .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    return per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("keyed_rows"),
                       F.count(F.lit(1)).alias("distinct_keys")).select(
        "keyed_rows", "distinct_keys", (F.col("keyed_rows") - F.col("distinct_keys")).alias("surplus"))


def limit_violations(df: DataFrame, id_col: str, max_lengths: dict[str, int],
                     json_columns: Sequence[str] = ()) -> DataFrame:
    """One row per row and column that breaks its declared limit.

    Text longer than its limit (in Unicode characters) is 'too_long'; text that is not valid
    JSON in a JSON column is 'invalid_json'. Nulls never violate. All columns are checked
    in one pass: each row emits an array of its problems, exploded only where non-empty.
    Columns: id, column_name, problem, length.
    """
    checks = []
    for column, limit in max_lengths.items():
        n = char_length(column)
        checks.append(F.when(n > limit, F.struct(F.lit(column).alias("column_name"),
                                                 F.lit("too_long").alias("problem"),
                                                 n.alias("length"))))
    for column in json_columns:
        checks.append(F.when(~is_valid_json(column),
                             F.struct(F.lit(column).alias("column_name"),
                                      F.lit("invalid_json").alias("problem"),
                                      char_length(column).alias("length"))))
    problems = F.filter(F.array(*checks), lambda p: p.isNotNull())
    return (df.select(F.col(id_col).alias("id"), problems.alias("_p"))
              .filter(F.size("_p") > 0)
              .select("id", F.inline("_p")))
