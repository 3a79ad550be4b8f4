"""Historical load straight from the shop database over JDBC.

A table is read with ``partitions`` parallel range queries on a numeric key, bounded by the
key's minimum and maximum (one small query), so the copy runs on all executors instead of
one connection. Each table is then published as a whole version, like the file snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators.profiling import row_counts
from cartwright.sources.versioned import VersionedTable


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest ``key`` of ``table`` (one one-row query)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return (row["lo"] or 0, row["hi"] or 0)


def read_partitioned(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """``table`` read with ``partitions`` parallel range queries on the numeric ``key``."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=props)


def snapshot_from_database(spark: SparkSession, url: str, tables: Mapping[str, str], dest: str,
                           partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Copy each table (name to key column) to ``dest`` and report the rows copied."""
    copies = {}
    for name, key in tables.items():
        table = VersionedTable(spark, dest, name)
        table.publish(read_partitioned(spark, url, name, key, partitions, properties))
        copies[name] = table.read()
    return row_counts(copies)
