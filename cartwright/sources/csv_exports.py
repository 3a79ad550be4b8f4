"""CSV exports of the shop database: writing stand-in files and loading them under schemas.

The files carry a header; fields that hold commas, quotes or line breaks are quoted, with
quotes doubled; an unquoted empty field is null and a quoted empty field is empty text.
Loading uses declared schemas and fails on any record that does not parse to them.

Records may span lines, so each file is read whole by one task (``multiLine``); the load
scales with the number of files, which is how exports are delivered at volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A token that never occurs in the data; only unquoted empty fields then read as null.
_NULL_TOKEN = "\u0001"


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, doubled quotes and whitespace kept exactly."""
    (df.write
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("encoding", "UTF-8")
       .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType,
                    multiline: bool = True) -> DataFrame:
    """Read CSV files under ``schema``; a record that does not parse fails the job."""
    return (spark.read.schema(schema)
                 .option("header", True)
                 .option("multiLine", multiline)
                 .option("escape", '"')
                 .option("nullValue", _NULL_TOKEN)
                 .option("encoding", "UTF-8")
                 .option("enforceSchema", False)
                 .option("mode", "FAILFAST")
                 .csv(path))
