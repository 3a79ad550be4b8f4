"""Each declared type tells its broken texts apart; all texts are made up."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.sources.checked_records import problem


@pytest.mark.parametrize("kind, most_chars, reasons", [
    (T.IntegerType(), None, {"12": None, "-3": None, "1.0": "not_integer", "": "not_integer", " 1": "not_integer",
                             "3000000000": "not_integer"}),
    (T.DecimalType(5, 2), None, {"1": None, "-1.25": None, "1.255": "too_precise", "1e2": "not_a_number",
                                 "12345.1": "too_large"}),
    (T.TimestampNTZType(), None, {"2025-02-28 10:00:00": None, "2025-02-28T10:00:00.5": None, "2025": "bad_time",
                                  "2025-02-30 10:00:00": "bad_time"}),
    (T.StringType(), 3, {"": None, "漢字😀": None, "long": "too_long"}),
    (T.BooleanType(), None, {"true": None, "maybe": "not_boolean"}),
])
def test_reasons(spark, kind, most_chars, reasons):
    rows = spark.createDataFrame([(text,) for text in [*reasons, None]], "text string")
    got = {r.text: r.reason for r in rows.select("text", problem(F.col("text"), kind, most_chars).alias("reason")).collect()}
    assert got == {**reasons, None: None}
