"""The four cleaning models: customers, orders, products, and the order-level final table.

* ``cleaned_customers``: each customer's latest version with standardised email, phone and
  country. Invalid customers are labelled, never dropped.
* ``cleaned_orders``: each order's earliest row with a non-negative amount, an upper-case
  currency and its value in US dollars at fixed rates.
* ``cleaned_products``: tidy names and categories; products flagged 'N' are discontinued.
* ``cleaned_final_result``: one row per cleaned order with its category and customer country.

Plan shape: the two deduplications each shuffle once on their key, with a partial top-1
before the exchange; products need no shuffle. The final joins are left joins on the order
side (``lookup_join``), which spread every customer's and product's orders, and those without
one, over many tasks. Spark broadcasts a dimension when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions import cleaning as R
from cartwright.operators.dedup import asc_last, desc_last, first_per_key
from cartwright.operators.joins import lookup_join
from cartwright.sources.tables import read_table

# Order that picks a customer's kept version: latest update first, then the other columns.
CUSTOMER_VERSION_ORDER = ("updated_at", "email", "phone", "country_code", "created_at")
# Order that picks an order's kept row: earliest creation first, then the other columns.
ORDER_ROW_ORDER = ("created_at", "customer_id", "product_id", "amount", "currency")


def customer_version_order():
    return desc_last("updated_at") + asc_last(*CUSTOMER_VERSION_ORDER[1:])


def order_row_order():
    return asc_last(*ORDER_ROW_ORDER)


def latest_customer_versions(customers_raw: DataFrame) -> DataFrame:
    """The winning raw row of each customer_id (null ids form one group)."""
    return first_per_key(customers_raw, ["customer_id"], customer_version_order())


def earliest_order_rows(orders_raw: DataFrame) -> DataFrame:
    """The winning raw row of each order_id (null ids form one group)."""
    return first_per_key(orders_raw, ["order_id"], order_row_order())


def clean_customer_columns(rows: DataFrame) -> DataFrame:
    """Apply the contact rules to already-deduplicated customer rows."""
    country = R.normalize_country("country_code")
    return (rows.withColumn("cleaned_country_code", country)
                .select(
                    "customer_id",
                    R.default_timestamp("updated_at").alias("latest_updated"),
                    R.clean_email("email").alias("cleaned_email"),
                    R.clean_phone("phone", "cleaned_country_code").alias("cleaned_phone"),
                    "cleaned_country_code"))


def clean_order_columns(rows: DataFrame) -> DataFrame:
    """Apply the money rules to already-deduplicated order rows."""
    return (rows.withColumn("cleaned_amount", R.clean_amount("amount"))
                .withColumn("cleaned_currency", R.normalize_currency("currency"))
                .select("order_id", "customer_id", "product_id", "cleaned_amount", "created_at",
                        "cleaned_currency",
                        R.convert_to_usd("cleaned_amount", "cleaned_currency").alias("amount_in_usd")))


def clean_customers(customers_raw: DataFrame) -> DataFrame:
    return clean_customer_columns(latest_customer_versions(customers_raw))


def clean_orders(orders_raw: DataFrame) -> DataFrame:
    return clean_order_columns(earliest_order_rows(orders_raw))


def clean_products(products_raw: DataFrame) -> DataFrame:
    """One row per catalog row; no shuffle."""
    return products_raw.select(
        "product_id",
        R.clean_label("product_name").alias("cleaned_product_name"),
        R.clean_label("category").alias("cleaned_category"),
        R.product_status("active_flag").alias("product_status"))


def final_result(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Join cleaned orders to their customer's country and product's category.

    Only the two needed dimension columns travel through the joins. Null keys match nothing,
    and a missed match or a null attribute both read as unknown.
    """
    countries = customers.select("customer_id", F.col("cleaned_country_code").alias("_country"))
    categories = products.select("product_id", F.col("cleaned_category").alias("_category"))
    joined = lookup_join(lookup_join(orders, countries, "customer_id"), categories, "product_id")
    return joined.select(
        "order_id", "customer_id", "product_id",
        F.col("cleaned_amount").alias("amount"),
        F.col("cleaned_currency").alias("currency"),
        "amount_in_usd", "created_at",
        R.fill_unknown("_category", R.UNKNOWN_CATEGORY).alias("category"),
        R.fill_unknown("_country", R.UNKNOWN_COUNTRY).alias("country"))


def cleaned_customers(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each customer with standardised email, phone and country."""
    return clean_customers(read_table(spark, root, "customers_raw"))


def cleaned_orders(spark: SparkSession, root: str) -> DataFrame:
    """Earliest row of each order with cleaned amount and currency, valued in US dollars."""
    return clean_orders(read_table(spark, root, "orders_raw"))


def cleaned_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows with tidy labels and a discontinued status."""
    return clean_products(read_table(spark, root, "products_raw"))


def cleaned_final_result(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned order with its dollar value, product category and customer country."""
    return final_result(cleaned_orders(spark, root), cleaned_customers(spark, root),
                        cleaned_products(spark, root))


# Reference SQL (DuckDB dialect) stating each model's result by brute force; tests compare
# the Spark jobs with it over the same tables. DuckDB's lower() lacks Unicode's final-sigma
# rule, so the email expression spells it out.
CLEANED_CUSTOMERS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY updated_at DESC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
               country_code ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
  FROM customers_raw),
winners AS (
  SELECT customer_id, updated_at, email, phone,
         upper(trim(country_code, ' ')) AS c,
         regexp_replace(phone, '[^0-9]', '', 'g') AS d
  FROM ranked WHERE rn = 1),
coded AS (
  SELECT *, CASE WHEN c IN ('US', 'USA', 'UNITEDSTATES') THEN 'US'
                 WHEN c IN ('IN', 'IND', 'INDIA') THEN 'IN'
                 WHEN c IN ('SG', 'SINGAPORE') THEN 'SG'
                 ELSE c END AS cc
  FROM winners)
SELECT customer_id,
       coalesce(updated_at, TIMESTAMP '1900-01-01 00:00:00') AS latest_updated,
       CASE WHEN email IS NULL OR trim(email, ' ') = '' THEN 'Invalid Customer'
            ELSE regexp_replace(lower(trim(email, ' ')), '(\pL)σ(\PL|$)', '\1ς\2', 'g')
            END AS cleaned_email,
       CASE WHEN phone IS NULL OR length(d) < 10 THEN 'Unknown'
            WHEN cc = 'IN' THEN '+91' || d
            WHEN cc = 'US' THEN '+1' || d
            WHEN cc = 'SG' THEN '+65' || d
            ELSE d END AS cleaned_phone,
       cc AS cleaned_country_code
FROM coded
"""

CLEANED_ORDERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY created_at ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
               amount ASC NULLS LAST, currency ASC NULLS LAST) AS rn
  FROM orders_raw),
winners AS (
  SELECT order_id, customer_id, product_id, created_at,
         CAST(CASE WHEN amount >= 0 THEN amount ELSE 0 END AS DECIMAL(10,2)) AS cleaned_amount,
         upper(currency) AS cleaned_currency
  FROM ranked WHERE rn = 1)
SELECT order_id, customer_id, product_id, cleaned_amount, created_at, cleaned_currency,
       CAST(cleaned_amount * CASE cleaned_currency WHEN 'USD' THEN 1.0 WHEN 'EUR' THEN 1.1
                                  WHEN 'INR' THEN 0.0111 WHEN 'SGD' THEN 0.78 ELSE 1.0 END
            AS DECIMAL(18,6)) AS amount_in_usd
FROM winners
"""

CLEANED_PRODUCTS_SQL = """
WITH t AS (
  SELECT product_id, trim(product_name, ' ') AS n, trim(category, ' ') AS c, active_flag
  FROM products_raw)
SELECT product_id,
       CASE WHEN n IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(n), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') END AS cleaned_product_name,
       CASE WHEN c IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(c), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') END AS cleaned_category,
       CASE WHEN active_flag = 'N' THEN 'Discontinued Product' ELSE active_flag END AS product_status
FROM t
"""

CLEANED_FINAL_RESULT_SQL = f"""
WITH o AS ({CLEANED_ORDERS_SQL}),
     c AS ({CLEANED_CUSTOMERS_SQL}),
     p AS ({CLEANED_PRODUCTS_SQL})
SELECT o.order_id, o.customer_id, o.product_id, o.cleaned_amount AS amount,
       o.cleaned_currency AS currency, o.amount_in_usd, o.created_at,
       coalesce(p.cleaned_category, 'unknown category') AS category,
       coalesce(c.cleaned_country_code, 'unknown country') AS country
FROM o
LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN p ON o.product_id = p.product_id
"""
