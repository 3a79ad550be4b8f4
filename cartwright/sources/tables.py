"""Typed scans of the shop's tables.

A table ``name`` lives at ``{root}/{name}.parquet`` (one file or a folder of files). The
declared schema is always passed, so Spark neither infers nor samples, and column pruning
and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from cartwright import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` below ``root`` under its declared schema."""
    declared = schema if schema is not None else schemas.TABLES[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


def read_if_written(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet rows at ``path``, or None while nothing has been written there."""
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` as a stream of arriving files, under its declared schema.

    The path is given as a glob that matches this table alone, whether it is one file or a
    folder of files; ``max_files_per_trigger`` bounds each micro-batch.
    """
    declared = schema if schema is not None else schemas.TABLES[name]
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name)[:-1] + "[t]")
