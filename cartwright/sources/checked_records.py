"""Load files under a declared schema and set records aside that break it, with the reasons.

Files are read as text, and every rule follows from the declared type of its column, so all fields
of a record are checked in one pass and a broken one neither stops the load nor turns into a null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators.profiling import row_counts
from cartwright.sources.csv_exports import read_csv_export
from cartwright.sources.table_group import TableGroup

PROBLEMS = "_problems"
TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def problem(text: Column, kind: T.DataType, most_chars: int | None = None) -> Column:
    """Why ``text`` is no value of ``kind``, or null if it is one; a null always is."""
    fits = text.try_cast(kind).isNotNull()
    if isinstance(kind, T.IntegralType):
        reason = F.when(~(text.rlike(r"^[+-]?\d+$") & fits), "not_integer")
    elif isinstance(kind, T.DecimalType):
        reason = (F.when(~text.rlike(r"^[+-]?\d+(\.\d*)?$"), "not_a_number")
                  .when(F.char_length(F.regexp_extract(text, r"\.(\d*)$", 1)) > kind.scale, "too_precise")
                  .when(~fits, "too_large"))
    elif isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        reason = F.when(~(text.rlike(TIME) & fits), "bad_time")
    elif isinstance(kind, T.StringType):
        reason = F.when(F.char_length(text) > most_chars, "too_long") if most_chars is not None else F.lit(None)
    else:
        reason = F.when(~fits, f"not_{kind.simpleString()}")
    return F.when(text.isNotNull(), reason.cast("string"))


def with_problems(records: DataFrame, schema: T.StructType, most_chars: Mapping[str, int]) -> DataFrame:
    """``records`` (all text) with a list of their broken fields: column_name, value and reason."""
    checks = [F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value"),
                       problem(F.col(f.name), f.dataType, most_chars.get(f.name)).alias("reason")) for f in schema]
    return records.withColumn(PROBLEMS, F.filter(F.array(*checks), lambda check: check["reason"].isNotNull()))


def load_checked(spark: SparkSession, path: str, schema: T.StructType, most_chars: Mapping[str, int], dest: str,
                 name: str) -> DataFrame:
    """Load CSV files into the typed table ``name``, and broken records whole into ``{name}_rejects``.

    Both tables replace their earlier contents in one commit. Returns the rows in each.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    checked = with_problems(read_csv_export(spark, path, text), schema, most_chars)
    broken = F.size(PROBLEMS) > 0
    tables = TableGroup(spark, dest)
    change = tables.change()
    change.replace(f"{name}_rejects", checked.filter(broken))
    change.replace(name, checked.filter(~broken).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]))
    change.commit()
    return row_counts({table: tables.read(table) for table in (name, f"{name}_rejects")})
