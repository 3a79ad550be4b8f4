"""Declared schemas of the shop's tables and of the published models.

Readers always pass these schemas: no inference, and a file that disagrees fails loudly.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(kind: str) -> T.DataType:
    decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
    if decimal:
        return T.DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _SIMPLE_TYPES[kind]


def _schema(columns: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type"`` text."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(kind.strip()), True))
    return T.StructType(fields)


# Raw inputs of the cleaning models.
ORDERS_RAW = _schema(
    "order_id bigint, customer_id bigint, product_id string, amount decimal(10,2), "
    "created_at timestamp_ntz, currency string")
CUSTOMERS_RAW = _schema(
    "customer_id bigint, email string, phone string, country_code string, "
    "updated_at timestamp_ntz, created_at timestamp_ntz")
PRODUCTS_RAW = _schema("product_id string, product_name string, category string, active_flag string")
COUNTRY_DIM = _schema("country_name string, iso_code string")

# Exports of the shop database (feedback keeps its file column order).
SRC_CUSTOMERS = _schema("id bigint, first_name string, last_name string, email string, address string")
SRC_ORDERS = _schema("id bigint, customer_id bigint, status string")
SRC_FEEDBACK = _schema("id bigint, order_id bigint, feedback_comment string, rating int")

# Decoded row changes of the shop database.
CHANGE_FEED = _schema(
    "lsn bigint, tx_id bigint, committed_at timestamp_ntz, table_name string, op string, "
    "payload string, batch_no int")
# The outlet shop's changes: a database of its own, with unrelated ids and log positions.
OUTLET_FEED = CHANGE_FEED

TABLES: dict[str, T.StructType] = {
    "orders_raw": ORDERS_RAW,
    "customers_raw": CUSTOMERS_RAW,
    "products_raw": PRODUCTS_RAW,
    "country_dim": COUNTRY_DIM,
    "src_customers": SRC_CUSTOMERS,
    "src_orders": SRC_ORDERS,
    "src_feedback": SRC_FEEDBACK,
    "change_feed": CHANGE_FEED,
    "outlet_feed": OUTLET_FEED,
}

# Destination shapes of the replicated source tables.
CUSTOMERS = _schema("id bigint, first_name string, last_name string, email string, address string")
ORDERS = _schema("id bigint, customer_id bigint, status string")
FEEDBACK = _schema("id bigint, order_id bigint, rating int, comments string")

# Published models.
CLEANED_CUSTOMERS = _schema(
    "customer_id bigint, latest_updated timestamp_ntz, cleaned_email string, "
    "cleaned_phone string, cleaned_country_code string")
CLEANED_ORDERS = _schema(
    "order_id bigint, customer_id bigint, product_id string, cleaned_amount decimal(10,2), "
    "created_at timestamp_ntz, cleaned_currency string, amount_in_usd decimal(18,6)")
CLEANED_PRODUCTS = _schema(
    "product_id string, cleaned_product_name string, cleaned_category string, product_status string")
CLEANED_FINAL_RESULT = _schema(
    "order_id bigint, customer_id bigint, product_id string, amount decimal(10,2), currency string, "
    "amount_in_usd decimal(18,6), created_at timestamp_ntz, category string, country string")
