"""Load audits: keys, uniqueness, references, column limits, repeats and column profiles.

Each job reads only the columns it checks (the scans prune to them) and unions its
per-table parts into one plan, so all tables are audited in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright import schemas
from cartwright.operators import profiling, quality
from cartwright.sources.tables import read_table

# Keys a primary key would enforce, per table.
PRIMARY_KEYS = {
    "orders_raw": "order_id",
    "products_raw": "product_id",
    "src_customers": "id",
    "src_orders": "id",
    "src_feedback": "id",
}
# References between tables: (relation name, child table, child column, parent table, parent key).
RELATIONS = (
    ("src_orders.customer_id", "src_orders", "customer_id", "src_customers", "id"),
    ("src_feedback.order_id", "src_feedback", "order_id", "src_orders", "id"),
    ("orders_raw.customer_id", "orders_raw", "customer_id", "customers_raw", "customer_id"),
    ("orders_raw.product_id", "orders_raw", "product_id", "products_raw", "product_id"),
)
# Declared text limits (characters) and JSON columns of the source tables.
TEXT_LIMITS = {
    "src_customers": {"first_name": 100, "last_name": 100, "email": 255},
    "src_orders": {"status": 50},
}
JSON_COLUMNS = {"src_customers": ("address",)}
# Keys whose repeats a dedup step removes.
DEDUP_KEYS = {"src_feedback": "order_id", "orders_raw": "order_id", "customers_raw": "customer_id"}
AUDITED_TABLES = ("orders_raw", "customers_raw", "products_raw", "country_dim",
                  "src_customers", "src_orders", "src_feedback", "change_feed")
REPEAT_TABLES = ("orders_raw", "customers_raw", "country_dim", "change_feed")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated key values per table: the rows a primary key would reject."""
    return _union([
        quality.primary_key_violations(read_table(spark, root, table), key)
               .select(F.lit(table).alias("table_name"), "key_value", "rows", "problem")
        for table, key in PRIMARY_KEYS.items()])


def feedback_unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Orders holding more than one feedback row, with the id a repair keeps."""
    return quality.unique_violations(read_table(spark, root, "src_feedback"), "order_id", "id")


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """References to parents that do not exist, per relation and missing value."""
    return _union([
        quality.orphan_values(read_table(spark, root, child), col, read_table(spark, root, parent), key)
               .select(F.lit(name).alias("relation"), "missing_value", "rows")
        for name, child, col, parent, key in RELATIONS])


def column_type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared column, and addresses that are not JSON."""
    return _union([
        quality.limit_violations(read_table(spark, root, table), "id", limits,
                                 JSON_COLUMNS.get(table, ()))
               .select(F.lit(table).alias("table_name"), "id", "column_name", "problem", "length")
        for table, limits in TEXT_LIMITS.items()])


def duplicate_surplus_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond one per key, per keyed table."""
    return _union([
        quality.duplicate_surplus(read_table(spark, root, table), key)
               .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                       "keyed_rows", "distinct_keys", "surplus")
        for table, key in DEDUP_KEYS.items()])


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row count per table, all tables in one job."""
    return profiling.row_counts({t: read_table(spark, root, t) for t in AUDITED_TABLES})


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated in every column, per table."""
    return _union([
        profiling.exact_duplicates(read_table(spark, root, t))
                 .select(F.lit(t).alias("table_name"), "rows", "distinct_rows", "repeated_rows")
        for t in REPEAT_TABLES])


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blank text and distinct values of every column of every table."""
    return _union([
        profiling.column_profile(read_table(spark, root, t))
                 .select(F.lit(t).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                         "distinct_values")
        for t in AUDITED_TABLES])


# Reference SQL (DuckDB dialect) for the audits; tests compare each job with it.
PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS rows,
               CASE WHEN {k} IS NULL THEN 'null' ELSE 'repeated' END AS problem
        FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k in PRIMARY_KEYS.items())

FEEDBACK_UNIQUE_VIOLATIONS_SQL = """
SELECT order_id, count(*) AS rows, min(id) AS kept_id FROM src_feedback
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation, CAST(c.{col} AS VARCHAR) AS missing_value, count(*) AS rows
        FROM {child} c WHERE c.{col} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})
        GROUP BY c.{col}"""
    for name, child, col, parent, key in RELATIONS)

COLUMN_TYPE_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, id, '{c}' AS column_name, 'too_long' AS problem,
                CAST(length({c}) AS INTEGER) AS length
         FROM {t} WHERE length({c}) > {n}"""
     for t, limits in TEXT_LIMITS.items() for c, n in limits.items()]
    + ["""SELECT 'src_customers', id, 'address', 'invalid_json', CAST(length(address) AS INTEGER)
          FROM src_customers WHERE address IS NOT NULL AND NOT json_valid(address)"""])

DUPLICATE_SURPLUS_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count({k}) AS keyed_rows,
               count(DISTINCT {k}) AS distinct_keys, count({k}) - count(DISTINCT {k}) AS surplus
        FROM {t}"""
    for t, k in DEDUP_KEYS.items())

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in AUDITED_TABLES)

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
               (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"""
    for t in REPEAT_TABLES)

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows,
               count(*) - count({f.name}) AS nulls,
               {"count(*) FILTER (WHERE regexp_full_match(" + f.name + ", '[ \\t\\r\\n]*'))"
                if f.dataType.typeName() == "string" else "0"} AS blanks,
               count(DISTINCT {f.name}) AS distinct_values
        FROM {t}"""
    for t in AUDITED_TABLES for f in schemas.TABLES[t])
