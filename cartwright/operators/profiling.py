"""Table profiles: row counts, exact repeats, and per-column null/blank/distinct counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions.text import is_blank


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, rows)`` row per table, as one union plan run in a single job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (all columns equal, nulls equal) and repeated rows of a table.

    Grouping on every column collapses identical rows with partial aggregation; a second
    one-row aggregate counts them.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (copies.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
                  .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blanks (text only) and distinct non-null values.

    The table is unpivoted once into (column, value-as-text) pairs, grouped on both (a
    partial aggregate collapses repeated values per task), then counted per column. Casting
    to text keeps values distinct for the types in these tables.
    """
    text_columns = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in text_columns).alias("is_text"))
        for c in df.columns])
    per_value = (df.select(F.inline(cells))
                   .groupBy("column_name", "value", "is_text")
                   .agg(F.count(F.lit(1)).alias("_n")))
    value = F.col("value")
    blank = F.col("is_text") & value.isNotNull() & is_blank(value)
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("_n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count(value).alias("distinct_values"))
