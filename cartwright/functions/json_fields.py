"""JSON text columns: validity and top-level fields, parsed natively as VARIANT.

``try_parse_json`` gives NULL for text that is not JSON instead of failing the task, and
``variant_get`` reads a top-level key as text, keeping leading zeros, commas and quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_text(text: Column | str) -> Column:
    """The text as a VARIANT, or null when it is null or not valid JSON.

    The parser stops after the first value, so the text is parsed as a member between two
    others: anything after it then breaks the object or adds a key. Repeated keys are valid
    JSON, which the session has to be told.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = F.concat(F.lit('{"v":'), _col(text), F.lit(',"end":1}'))
    alone = F.size(F.json_object_keys(framed)) == 2
    return F.when(alone & F.try_variant_get(F.try_parse_json(framed), "$.end", "int").isNotNull(),
                  F.try_parse_json(_col(text)))


def is_valid_json(text: Column | str) -> Column:
    """True for valid JSON text, false for invalid, null for null."""
    text = _col(text)
    return F.when(text.isNotNull(), parse_json_text(text).isNotNull())


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object; false otherwise; null for null."""
    text = _col(text)
    starts_as_object = F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))
    return F.when(text.isNotNull(), parse_json_text(text).isNotNull() & starts_as_object)


def json_text_field(parsed: Column, key: str) -> Column:
    """Top-level ``key`` of a parsed JSON object as text; null when missing or JSON null."""
    return F.try_variant_get(parsed, f"$.{key}", "string")
