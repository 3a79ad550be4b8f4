"""Reports over the cleaning models: revenue, currency mix, top lists, coverage and contact
quality.

Every report is a grouped aggregate over a model, so Spark aggregates partially on the map
side before the one shuffle on the report's keys: a country or currency that holds a third
of all orders still sends one partial row per map task. Totals used as denominators are
scalar subqueries (a one-row global aggregate), never a single-partition window or a cross
join. Top-k lists use ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions import cleaning as R
from cartwright.operators.components import connected_components
from cartwright.operators.dedup import asc_last, first_per_key
from cartwright.operators.joins import lookup_join
from cartwright.operators.sequences import ordered_neighbours
from cartwright.plans import models as M
from cartwright.sources.tables import read_table

MONEY_SUM = "decimal(28,6)"
AMOUNT_SUM = "decimal(20,2)"
SUPPORTED_CURRENCIES = tuple(R.USD_RATES)


def _usd_sum() -> F.Column:
    return F.sum("amount_in_usd").cast(MONEY_SUM).alias("amount_in_usd")


def revenue_by_country_category(final: DataFrame) -> DataFrame:
    return (final.groupBy("country", "category")
                 .agg(F.count(F.lit(1)).alias("orders"), _usd_sum()))


def revenue_usd_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Dollar value and orders per customer country and product category."""
    return revenue_by_country_category(M.cleaned_final_result(spark, root))


def daily_revenue(final: DataFrame) -> DataFrame:
    return (final.groupBy(F.to_date("created_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.count_distinct("customer_id").alias("customers"),
                      _usd_sum()))


def daily_revenue_usd(spark: SparkSession, root: str) -> DataFrame:
    """Orders, distinct customers and dollar value per day of order creation."""
    return daily_revenue(M.cleaned_final_result(spark, root))


def monthly_revenue(final: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return (final.groupBy(month, "country")
                 .agg(F.count(F.lit(1)).alias("orders"), _usd_sum()))


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Orders and dollar value per month of order creation and customer country."""
    return monthly_revenue(M.cleaned_final_result(spark, root))


def currency_totals(orders: DataFrame) -> DataFrame:
    """Orders, original amount and dollar value per cleaned currency (null as its own row)."""
    return (orders.groupBy("cleaned_currency")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.sum("cleaned_amount").cast(AMOUNT_SUM).alias("amount"),
                       _usd_sum()))


def currency_mix_of(orders: DataFrame) -> DataFrame:
    total = orders.select(F.sum("amount_in_usd")).scalar()
    share = (F.when(total == 0, F.lit(0.0))
              .otherwise(F.col("amount_in_usd").cast("double") / total.cast("double")))
    return currency_totals(orders).withColumn("share", F.coalesce(share, F.lit(0.0)))


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much value each cleaned currency carries, and its share of the dollar total."""
    return currency_mix_of(M.cleaned_orders(spark, root))


def unsupported_currencies(orders: DataFrame) -> DataFrame:
    unsupported = (~F.col("cleaned_currency").isin(*SUPPORTED_CURRENCIES)
                   | F.col("cleaned_currency").isNull())
    return currency_totals(orders.filter(unsupported))


def unsupported_currency_orders(spark: SparkSession, root: str) -> DataFrame:
    """Currency values the cleaning values at rate 1, with the orders and money involved."""
    return unsupported_currencies(M.cleaned_orders(spark, root))


def _ranked_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k (a per-partition top-k merge)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_customers(final: DataFrame, k: int = 100) -> DataFrame:
    per_customer = (final.filter(F.col("customer_id").isNotNull())
                         .groupBy("customer_id")
                         .agg(F.max("country").alias("country"),
                              F.count(F.lit(1)).alias("orders"), _usd_sum()))
    top = _ranked_top(per_customer, k, [F.col("amount_in_usd").desc(), F.col("customer_id").asc()])
    return top.select("rank", "customer_id", "country", "orders", "amount_in_usd")


def top_customers_by_usd(spark: SparkSession, root: str) -> DataFrame:
    """The 100 customers with the highest total dollar value, with their country."""
    return top_customers(M.cleaned_final_result(spark, root))


def top_products(orders: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """Aggregate orders per product id first, then attach the catalog row (ids are unique)."""
    per_product = (orders.filter(F.col("product_id").isNotNull())
                         .groupBy("product_id")
                         .agg(F.count(F.lit(1)).alias("orders"), _usd_sum()))
    matched = per_product.join(products, "product_id", "inner")
    top = _ranked_top(matched, k, [F.col("amount_in_usd").desc(), F.col("product_id").asc()])
    return top.select("rank", "product_id", "cleaned_product_name", "cleaned_category",
                      "product_status", "orders", "amount_in_usd")


def top_products_by_usd(spark: SparkSession, root: str) -> DataFrame:
    """The 50 products with the highest total dollar value, with name, category and status."""
    return top_products(M.cleaned_orders(spark, root), M.cleaned_products(spark, root))


def unknown_dimensions(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Why final rows read 'unknown': null keys, keys without a match, or null attributes."""
    prods = products.select("product_id", F.lit(True).alias("_p_hit"),
                            F.col("cleaned_category").alias("_category"))
    custs = customers.select("customer_id", F.lit(True).alias("_c_hit"),
                             F.col("cleaned_country_code").alias("_country"))
    joined = lookup_join(lookup_join(orders, custs, "customer_id"), prods, "product_id")
    p_hit, c_hit = F.col("_p_hit").isNotNull(), F.col("_c_hit").isNotNull()
    unknown_cat, unknown_cty = F.col("_category").isNull(), F.col("_country").isNull()

    def n(cond):
        return F.count(F.when(cond, 1))

    return joined.agg(
        F.count(F.lit(1)).alias("orders"),
        n(F.col("product_id").isNull()).alias("null_product"),
        n(F.col("product_id").isNotNull() & ~p_hit).alias("missing_product"),
        n(p_hit & unknown_cat).alias("null_category"),
        n(F.col("customer_id").isNull()).alias("null_customer"),
        n(F.col("customer_id").isNotNull() & ~c_hit).alias("missing_customer"),
        n(c_hit & unknown_cty).alias("null_country"),
        n(unknown_cat).alias("unknown_category"),
        n(unknown_cty).alias("unknown_country"),
        n(unknown_cat & unknown_cty).alias("both_unknown"))


def unknown_dimension_share(spark: SparkSession, root: str) -> DataFrame:
    """Quality figure of the final model: how many orders lack a category or country, and why."""
    return unknown_dimensions(M.cleaned_orders(spark, root), M.cleaned_customers(spark, root),
                              M.cleaned_products(spark, root))


def discontinued_orders(final: DataFrame, products: DataFrame) -> DataFrame:
    discontinued = (products.filter(F.col("product_status") == R.DISCONTINUED)
                            .select("product_id", "cleaned_product_name"))
    return (lookup_join(final, discontinued, "product_id", how="inner")
                 .groupBy("product_id", "cleaned_product_name")
                 .agg(F.count(F.lit(1)).alias("orders"), _usd_sum(),
                      F.min("created_at").alias("first_order"),
                      F.max("created_at").alias("last_order")))


def discontinued_product_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders still placed for discontinued products, per product, with their dollar value."""
    return discontinued_orders(M.cleaned_final_result(spark, root), M.cleaned_products(spark, root))


def customer_orders(final: DataFrame) -> DataFrame:
    return (final.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.max("country").alias("country"),
                      F.count(F.lit(1)).alias("orders"), _usd_sum(),
                      F.min("created_at").alias("first_order_at"),
                      F.max("created_at").alias("last_order_at")))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, dollar value, and first and last order time."""
    return customer_orders(M.cleaned_final_result(spark, root))


def contact_quality(customers: DataFrame) -> DataFrame:
    invalid = F.col("cleaned_email") == R.INVALID_CUSTOMER
    unknown = F.col("cleaned_phone") == R.UNKNOWN_PHONE
    return (customers.groupBy("cleaned_country_code")
                     .agg(F.count(F.lit(1)).alias("customers"),
                          F.count(F.when(invalid, 1)).alias("invalid_email"),
                          F.count(F.when(unknown, 1)).alias("unknown_phone"),
                          F.count(F.when(~invalid & ~unknown, 1)).alias("usable")))


def contact_quality_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned country: customers whose email or phone is unusable after cleaning."""
    return contact_quality(M.cleaned_customers(spark, root))


def email_domains(customers: DataFrame) -> DataFrame:
    email = F.col("cleaned_email")
    domain = F.when(F.instr(email, "@") > 0, F.substring_index(email, "@", -1))
    return (customers.filter(email != R.INVALID_CUSTOMER)
                     .groupBy(domain.alias("domain"))
                     .agg(F.count(F.lit(1)).alias("customers")))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per email domain (text after the last '@') after cleaning."""
    return email_domains(M.cleaned_customers(spark, root))


def customers_without(customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return (customers.filter(F.col("customer_id").isNotNull())
                     .join(buyers, "customer_id", "left_anti")
                     .select("customer_id", "cleaned_email", "cleaned_country_code"))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers that no cleaned order refers to."""
    return customers_without(M.cleaned_customers(spark, root), M.cleaned_orders(spark, root))


def shared_emails(customers: DataFrame) -> DataFrame:
    return (customers.filter(F.col("customer_id").isNotNull()
                             & (F.col("cleaned_email") != R.INVALID_CUSTOMER))
                     .groupBy("cleaned_email")
                     .agg(F.count(F.lit(1)).alias("customers"),
                          F.min("customer_id").alias("first_customer_id"))
                     .filter(F.col("customers") >= 2))


def duplicate_email_groups(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned emails shared by several customers: likely duplicate accounts."""
    return shared_emails(M.cleaned_customers(spark, root))


def status_by_category(products: DataFrame) -> DataFrame:
    return (products.groupBy("cleaned_category", "product_status")
                    .agg(F.count(F.lit(1)).alias("products")))


def product_status_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Products per cleaned category and status: how much of each category is discontinued."""
    return status_by_category(M.cleaned_products(spark, root))


def amount_audit(orders_raw: DataFrame) -> DataFrame:
    """Reasons the kept rows' raw amounts were changed (or not), one row per reason.

    One aggregate computes all four reasons, then ``stack`` turns its columns into rows, so
    every reason appears even without orders.
    """
    winners = M.earliest_order_rows(orders_raw)
    amount = F.col("amount")
    reasons = {"null": amount.isNull(), "negative": amount < 0, "zero": amount == 0,
               "positive": amount > 0}
    aggs = []
    for name, cond in reasons.items():
        aggs.append(F.count(F.when(cond, 1)).alias(f"n_{name}"))
        money = F.lit(None).cast(AMOUNT_SUM) if name == "null" else F.sum(F.when(cond, amount))
        aggs.append(money.cast(AMOUNT_SUM).alias(f"s_{name}"))
    stacked = ", ".join(f"'{name}', n_{name}, s_{name}" for name in reasons)
    return (winners.agg(*aggs)
                   .select(F.expr(f"stack({len(reasons)}, {stacked}) AS (reason, orders, raw_amount)")))


def amount_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Kept orders whose raw amount was null, negative or zero, and the money set to zero."""
    return amount_audit(read_table(spark, root, "orders_raw"))


def version_history(customers_raw: DataFrame) -> DataFrame:
    """Validity intervals of each customer's versions, one per distinct update time.

    Rows sharing a time are first reduced to the one that wins under the model's tie order
    (a partial top-1 before the shuffle); positions and next times then come from
    ``ordered_neighbours``, which cuts a customer with very many versions into pieces
    instead of sorting all of them in one task.
    """
    timed = customers_raw.filter(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    per_time = first_per_key(timed, ["customer_id", "updated_at"],
                             asc_last(*M.CUSTOMER_VERSION_ORDER[1:]))
    ordered = ordered_neighbours(per_time, ["customer_id"], "updated_at", ["updated_at"])
    nxt = F.col("_next_updated_at")
    return ordered.select(
        "customer_id",
        F.col("_pos").cast("int").alias("version"),
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        R.clean_email("email").alias("cleaned_email"))


def customer_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's versions as validity intervals, with the email valid in each."""
    return version_history(read_table(spark, root, "customers_raw"))


def revision_audit(orders_raw: DataFrame) -> DataFrame:
    """Per order: rows, distinct rows (nulls equal), repeats, and whether values differ.

    Two grouped aggregates instead of a distinct count: the first collapses identical rows
    (grouping treats nulls as equal), the second counts them per order. Both aggregate
    partially before their shuffle.
    """
    cols = [f.name for f in orders_raw.schema]
    distinct_rows = (orders_raw.filter(F.col("order_id").isNotNull())
                               .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    return (distinct_rows.groupBy("order_id")
                         .agg(F.sum("_copies").alias("raw_rows"),
                              F.count(F.lit(1)).alias("distinct_rows"),
                              F.min("created_at").alias("first_created_at"),
                              F.max("created_at").alias("last_created_at"))
                         .select("order_id", "raw_rows", "distinct_rows",
                                 (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeats"),
                                 (F.col("distinct_rows") > 1).alias("revised"),
                                 "first_created_at", "last_created_at"))


def order_revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw order: rows, exact repeats, and whether it was revised with other values."""
    return revision_audit(read_table(spark, root, "orders_raw"))


# Approximate distinct counts use DataSketches HLL sketches: a small group keeps its hashed
# ids in an exact list, a large one switches to 2^LG_K registers (about 0.8% relative error
# at 14), and sketches merge across partitions, so each group costs at most a few kilobytes
# per task whatever the data size.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 100_000
QUANTILES = (0.5, 0.9, 0.99)


def _estimated_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_customers_by_country(final: DataFrame) -> DataFrame:
    return (final.groupBy("country")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      _estimated_distinct("customer_id")
                       .alias("estimated_customers")))


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering customers per country over the final table."""
    return approx_customers_by_country(M.cleaned_final_result(spark, root))


def approx_daily_customers(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("created_at").isNotNull())
                  .groupBy(F.to_date("created_at").alias("day"))
                  .agg(F.count(F.lit(1)).alias("orders"),
                       _estimated_distinct("customer_id")
                        .alias("estimated_customers")))


def approx_daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers ordering per day over the cleaned orders."""
    return approx_daily_customers(M.cleaned_orders(spark, root))


def usd_quantiles(orders: DataFrame) -> DataFrame:
    estimate = F.percentile_approx(F.col("amount_in_usd").cast("double"), list(QUANTILES),
                                   QUANTILE_ACCURACY)
    levels = F.array(*[F.lit(q) for q in QUANTILES])
    return (orders.agg(estimate.alias("values"))
                  .select(F.inline(F.arrays_zip(levels.alias("quantile"),
                                                F.col("values").alias("value")))))


def approx_usd_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the cleaned orders' dollar value."""
    return usd_quantiles(M.cleaned_orders(spark, root))


# Reference SQL (DuckDB dialect) for the exact reports, over the models' reference SQL;
# tests compare each report with it.
MODELS_SQL = f"""
WITH cleaned_orders AS ({M.CLEANED_ORDERS_SQL}),
     cleaned_customers AS ({M.CLEANED_CUSTOMERS_SQL}),
     cleaned_products AS ({M.CLEANED_PRODUCTS_SQL}),
     cleaned_final_result AS ({M.CLEANED_FINAL_RESULT_SQL}),
     raw_order_winners AS (
       SELECT * FROM (SELECT *, row_number() OVER (
           PARTITION BY order_id
           ORDER BY created_at ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                    amount ASC NULLS LAST, currency ASC NULLS LAST) AS rn FROM orders_raw)
       WHERE rn = 1)
"""

REVENUE_USD_BY_COUNTRY_CATEGORY_SQL = MODELS_SQL + """
SELECT country, category, count(*) AS orders, CAST(sum(amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd
FROM cleaned_final_result GROUP BY country, category
"""

DAILY_REVENUE_USD_SQL = MODELS_SQL + """
SELECT CAST(created_at AS DATE) AS day, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd
FROM cleaned_final_result GROUP BY 1
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = MODELS_SQL + """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, country, count(*) AS orders,
       CAST(sum(amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd
FROM cleaned_final_result GROUP BY 1, 2
"""

CURRENCY_MIX_SQL = MODELS_SQL + """
, total AS (SELECT sum(amount_in_usd) AS t FROM cleaned_orders)
SELECT cleaned_currency, count(*) AS orders, CAST(sum(cleaned_amount) AS DECIMAL(20,2)) AS amount,
       CAST(sum(amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd,
       CASE WHEN (SELECT t FROM total) = 0 THEN 0.0
            ELSE CAST(sum(amount_in_usd) AS DOUBLE) / CAST((SELECT t FROM total) AS DOUBLE) END AS share
FROM cleaned_orders GROUP BY cleaned_currency
"""

UNSUPPORTED_CURRENCY_ORDERS_SQL = MODELS_SQL + """
SELECT cleaned_currency, count(*) AS orders, CAST(sum(cleaned_amount) AS DECIMAL(20,2)) AS amount,
       CAST(sum(amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd
FROM cleaned_orders
WHERE cleaned_currency IS NULL OR cleaned_currency NOT IN ('USD', 'EUR', 'INR', 'SGD')
GROUP BY cleaned_currency
"""

TOP_CUSTOMERS_BY_USD_SQL = MODELS_SQL + """
, per AS (SELECT customer_id, max(country) AS country, count(*) AS orders,
                 CAST(sum(amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd
          FROM cleaned_final_result WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY amount_in_usd DESC, customer_id ASC) AS rank,
         customer_id, country, orders, amount_in_usd FROM per)
WHERE rank <= 100
"""

TOP_PRODUCTS_BY_USD_SQL = MODELS_SQL + """
, per AS (SELECT p.product_id, p.cleaned_product_name, p.cleaned_category, p.product_status,
                 count(*) AS orders, CAST(sum(o.amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd
          FROM cleaned_orders o JOIN cleaned_products p ON o.product_id = p.product_id
          GROUP BY ALL)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY amount_in_usd DESC, product_id ASC) AS rank,
         product_id, cleaned_product_name, cleaned_category, product_status, orders, amount_in_usd
  FROM per)
WHERE rank <= 50
"""

UNKNOWN_DIMENSION_SHARE_SQL = MODELS_SQL + """
, j AS (
  SELECT o.product_id, o.customer_id,
         p.product_id IS NOT NULL AS p_hit, p.cleaned_category AS cat,
         c.customer_id IS NOT NULL AS c_hit, c.cleaned_country_code AS cty
  FROM cleaned_orders o
  LEFT JOIN cleaned_products p ON o.product_id = p.product_id
  LEFT JOIN cleaned_customers c ON o.customer_id = c.customer_id)
SELECT count(*) AS orders,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product,
       count(*) FILTER (WHERE product_id IS NOT NULL AND NOT p_hit) AS missing_product,
       count(*) FILTER (WHERE p_hit AND cat IS NULL) AS null_category,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT c_hit) AS missing_customer,
       count(*) FILTER (WHERE c_hit AND cty IS NULL) AS null_country,
       count(*) FILTER (WHERE cat IS NULL) AS unknown_category,
       count(*) FILTER (WHERE cty IS NULL) AS unknown_country,
       count(*) FILTER (WHERE cat IS NULL AND cty IS NULL) AS both_unknown
FROM j
"""

DISCONTINUED_PRODUCT_ORDERS_SQL = MODELS_SQL + """
SELECT f.product_id, p.cleaned_product_name, count(*) AS orders,
       CAST(sum(f.amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd,
       min(f.created_at) AS first_order, max(f.created_at) AS last_order
FROM cleaned_final_result f JOIN cleaned_products p ON f.product_id = p.product_id
WHERE p.product_status = 'Discontinued Product'
GROUP BY f.product_id, p.cleaned_product_name
"""

CUSTOMER_ORDER_SUMMARY_SQL = MODELS_SQL + """
SELECT customer_id, max(country) AS country, count(*) AS orders,
       CAST(sum(amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM cleaned_final_result WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CONTACT_QUALITY_BY_COUNTRY_SQL = MODELS_SQL + """
SELECT cleaned_country_code, count(*) AS customers,
       count(*) FILTER (WHERE cleaned_email = 'Invalid Customer') AS invalid_email,
       count(*) FILTER (WHERE cleaned_phone = 'Unknown') AS unknown_phone,
       count(*) FILTER (WHERE cleaned_email <> 'Invalid Customer' AND cleaned_phone <> 'Unknown') AS usable
FROM cleaned_customers GROUP BY cleaned_country_code
"""

EMAIL_DOMAIN_COUNTS_SQL = MODELS_SQL + """
SELECT CASE WHEN strpos(cleaned_email, '@') > 0 THEN regexp_extract(cleaned_email, '@([^@]*)$', 1) END AS domain,
       count(*) AS customers
FROM cleaned_customers WHERE cleaned_email <> 'Invalid Customer' GROUP BY 1
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = MODELS_SQL + """
SELECT customer_id, cleaned_email, cleaned_country_code FROM cleaned_customers c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cleaned_orders o WHERE o.customer_id = c.customer_id)
"""

DUPLICATE_EMAIL_GROUPS_SQL = MODELS_SQL + """
SELECT cleaned_email, count(*) AS customers, min(customer_id) AS first_customer_id
FROM cleaned_customers
WHERE customer_id IS NOT NULL AND cleaned_email <> 'Invalid Customer'
GROUP BY cleaned_email HAVING count(*) >= 2
"""

PRODUCT_STATUS_BY_CATEGORY_SQL = MODELS_SQL + """
SELECT cleaned_category, product_status, count(*) AS products
FROM cleaned_products GROUP BY cleaned_category, product_status
"""

AMOUNT_CLEANING_AUDIT_SQL = MODELS_SQL + """
SELECT 'null' AS reason, count(*) FILTER (WHERE amount IS NULL) AS orders,
       CAST(NULL AS DECIMAL(20,2)) AS raw_amount FROM raw_order_winners
UNION ALL
SELECT 'negative', count(*) FILTER (WHERE amount < 0),
       CAST(sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(20,2)) FROM raw_order_winners
UNION ALL
SELECT 'zero', count(*) FILTER (WHERE amount = 0),
       CAST(sum(amount) FILTER (WHERE amount = 0) AS DECIMAL(20,2)) FROM raw_order_winners
UNION ALL
SELECT 'positive', count(*) FILTER (WHERE amount > 0),
       CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(20,2)) FROM raw_order_winners
"""

CUSTOMER_VERSION_HISTORY_SQL = r"""
WITH timed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY email ASC NULLS LAST, phone ASC NULLS LAST, country_code ASC NULLS LAST,
                 created_at ASC NULLS LAST) AS rn
    FROM customers_raw WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL)
  WHERE rn = 1)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) AS version,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current,
       CASE WHEN email IS NULL OR trim(email, ' ') = '' THEN 'Invalid Customer'
            ELSE regexp_replace(lower(trim(email, ' ')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') END AS cleaned_email
FROM timed
"""

ORDER_REVISION_AUDIT_SQL = """
SELECT order_id, count(*) AS raw_rows,
       count(DISTINCT row(customer_id, product_id, amount, created_at, currency)) AS distinct_rows,
       count(*) - count(DISTINCT row(customer_id, product_id, amount, created_at, currency)) AS exact_repeats,
       count(DISTINCT row(customer_id, product_id, amount, created_at, currency)) > 1 AS revised,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM orders_raw WHERE order_id IS NOT NULL GROUP BY order_id
"""


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers that share a usable cleaned email or phone, directly or through chains.

    Each shared value links its holders to the group's smallest customer id (a star, not
    all pairs), and connected components join the stars into clusters.
    """
    nodes = customers.filter(F.col("customer_id").isNotNull())
    by_email = (nodes.filter(F.col("cleaned_email") != R.INVALID_CUSTOMER)
                     .select("customer_id", F.concat(F.lit("e:"), "cleaned_email").alias("_value")))
    by_phone = (nodes.filter(F.col("cleaned_phone") != R.UNKNOWN_PHONE)
                     .select("customer_id", F.concat(F.lit("p:"), "cleaned_phone").alias("_value")))
    holders = by_email.unionByName(by_phone)
    first_holder = holders.groupBy("_value").agg(F.min("customer_id").alias("_first"))
    edges = (lookup_join(holders, first_holder, "_value", how="inner")
                    .filter(F.col("customer_id") != F.col("_first"))
                    .select(F.col("customer_id").alias("src"), F.col("_first").alias("dst")))
    components = connected_components(edges)
    labelled = (nodes.select("customer_id")
                     .join(components.withColumnRenamed("node", "customer_id"), "customer_id", "left")
                     .select("customer_id",
                             F.coalesce("component", "customer_id").alias("cluster_id")))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (lookup_join(labelled, sizes, "cluster_id", how="inner")
            .select("customer_id", "cluster_id", "cluster_size"))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of customer ids likely to be one person, with the cluster's smallest id."""
    return identity_clusters(M.cleaned_customers(spark, root))


def master_records(customers: DataFrame, orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster: the newest usable contact data of its members, and all their orders.

    Email, phone and country each come from the member with the latest update that has one, ties
    to the smaller customer id.
    """
    members = customers.filter(F.col("customer_id").isNotNull()).join(
        clusters.select("customer_id", "cluster_id"), "customer_id")
    newest = F.struct("latest_updated", -F.col("customer_id"))

    def latest(column: str, usable: F.Column) -> F.Column:
        return F.max_by(column, F.when(usable, newest))

    contacts = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("customers"),
        latest("cleaned_email", F.col("cleaned_email") != R.INVALID_CUSTOMER).alias("email"),
        latest("cleaned_phone", F.col("cleaned_phone") != R.UNKNOWN_PHONE).alias("phone"),
        latest("cleaned_country_code", F.col("cleaned_country_code") != "").alias("country"))
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), _usd_sum())
    value = (per_customer.join(clusters, "customer_id").groupBy("cluster_id")
             .agg(F.sum("orders").alias("orders"), _usd_sum()))
    return contacts.join(value, "cluster_id", "left").select(
        *contacts.columns, F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("amount_in_usd", F.lit(0).cast(MONEY_SUM)).alias("amount_in_usd"))


def customer_master_records(spark: SparkSession, root: str) -> DataFrame:
    """One master record per likely person, over all of their accounts."""
    customers = M.cleaned_customers(spark, root)
    return master_records(customers, M.cleaned_orders(spark, root), identity_clusters(customers))


def country_coverage(customers: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Customers per cleaned country code, and whether the country table knows the code.

    The cleaning maps only a few spellings to codes; this shows which codes customers end up
    with and which of them the country table (trimmed, upper-cased ISO codes) does not know.
    """
    known = (country_dim.select(F.upper(F.trim("iso_code")).alias("cleaned_country_code"))
                        .filter(F.col("cleaned_country_code").isNotNull())
                        .distinct()
                        .withColumn("in_country_dim", F.lit(True)))
    per_code = (customers.groupBy("cleaned_country_code")
                         .agg(F.count(F.lit(1)).alias("customers")))
    return (per_code.join(known, "cleaned_country_code", "left")
                    .select("cleaned_country_code", "customers",
                            F.coalesce("in_country_dim", F.lit(False)).alias("in_country_dim")))


def country_code_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned country codes with their customers, flagged when the country table lacks them."""
    return country_coverage(M.cleaned_customers(spark, root), read_table(spark, root, "country_dim"))


COUNTRY_CODE_COVERAGE_SQL = MODELS_SQL + """
, known AS (SELECT DISTINCT upper(trim(iso_code, ' ')) AS code FROM country_dim WHERE iso_code IS NOT NULL)
SELECT cleaned_country_code, count(*) AS customers,
       coalesce(max(CASE WHEN known.code IS NOT NULL THEN true END), false) AS in_country_dim
FROM cleaned_customers LEFT JOIN known ON known.code = cleaned_country_code
GROUP BY cleaned_country_code
"""


def lifetime_value(final: DataFrame) -> DataFrame:
    """Per customer and month since their first order: orders, dollar value, running total.

    The first order month is an aggregate per customer, attached with ``lookup_join`` (a
    customer holding many orders is split off); the running total is a window per customer
    over at most one row per month, so its size follows the calendar, not the orders.
    """
    dated = (final.filter(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
                  .select("customer_id", "amount_in_usd",
                          F.trunc(F.to_date("created_at"), "month").alias("_month")))
    first = dated.groupBy("customer_id").agg(F.min("_month").alias("_first_month"))
    offset = F.months_between("_month", "_first_month").cast("int")
    per_month = (lookup_join(dated, first, "customer_id", how="inner")
                 .groupBy("customer_id", offset.alias("months_since_first"))
                 .agg(F.count(F.lit(1)).alias("orders"), _usd_sum()))
    running = (Window.partitionBy("customer_id").orderBy("months_since_first")
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_month.withColumn("cumulative_usd",
                                F.sum("amount_in_usd").over(running).cast(MONEY_SUM))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's dollar value by month since their first order, with a running total."""
    return lifetime_value(M.cleaned_final_result(spark, root))


CUSTOMER_LIFETIME_VALUE_SQL = MODELS_SQL + """
, dated AS (
  SELECT customer_id, amount_in_usd, CAST(date_trunc('month', created_at) AS DATE) AS m
  FROM cleaned_final_result WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
first AS (SELECT customer_id, min(m) AS f FROM dated GROUP BY customer_id),
per AS (
  SELECT d.customer_id, CAST(date_diff('month', first.f, d.m) AS INTEGER) AS months_since_first,
         count(*) AS orders, CAST(sum(d.amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd
  FROM dated d JOIN first USING (customer_id) GROUP BY 1, 2)
SELECT *, CAST(sum(amount_in_usd) OVER (PARTITION BY customer_id ORDER BY months_since_first
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS DECIMAL(28,6)) AS cumulative_usd
FROM per
"""


REPEAT_WINDOWS_DAYS = (30, 60, 90)


def repeat_purchases(final: DataFrame) -> DataFrame:
    """Per month of first order: customers, and the share ordering again within 30/60/90 days.

    A customer's first and second order times are two aggregates (the second over orders
    after the first, attached with ``lookup_join``), so no customer's orders are ever sorted
    in one task.
    """
    timed = (final.filter(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
                  .select("customer_id", "created_at"))
    first = timed.groupBy("customer_id").agg(F.min("created_at").alias("_first"))
    second = (lookup_join(timed, first, "customer_id", how="inner")
              .filter(F.col("created_at") > F.col("_first"))
              .groupBy("customer_id").agg(F.min("created_at").alias("_second")))
    gap_days = F.timestamp_diff("SECOND", F.col("_first"), F.col("_second")) / 86400.0
    per_customer = first.join(second, "customer_id", "left")

    def within(days):
        return F.avg(F.when(gap_days <= days, 1.0).otherwise(0.0)).alias(f"repeat_{days}d")

    return (per_customer.groupBy(F.trunc(F.to_date("_first"), "month").alias("first_month"))
                        .agg(F.count(F.lit(1)).alias("customers"),
                             *[within(d) for d in REPEAT_WINDOWS_DAYS]))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-order cohort that orders again within 30, 60 and 90 days."""
    return repeat_purchases(M.cleaned_final_result(spark, root))


REPEAT_PURCHASE_RATE_SQL = MODELS_SQL + """
, timed AS (SELECT customer_id, created_at FROM cleaned_final_result
            WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
first AS (SELECT customer_id, min(created_at) AS f FROM timed GROUP BY customer_id),
second AS (SELECT t.customer_id, min(t.created_at) AS s FROM timed t JOIN first USING (customer_id)
           WHERE t.created_at > first.f GROUP BY t.customer_id),
per AS (SELECT first.customer_id, f, s, epoch(s - f) / 86400.0 AS gap
        FROM first LEFT JOIN second USING (customer_id))
SELECT CAST(date_trunc('month', f) AS DATE) AS first_month, count(*) AS customers,
       avg(CASE WHEN gap <= 30 THEN 1.0 ELSE 0.0 END) AS repeat_30d,
       avg(CASE WHEN gap <= 60 THEN 1.0 ELSE 0.0 END) AS repeat_60d,
       avg(CASE WHEN gap <= 90 THEN 1.0 ELSE 0.0 END) AS repeat_90d
FROM per GROUP BY 1
"""


# Lower edges (US dollars) of the order-value bands; each band runs to the next edge.
VALUE_BAND_EDGES = (0, 10, 50, 100, 500, 1000)


def value_bands(final: DataFrame, edges: tuple = VALUE_BAND_EDGES) -> DataFrame:
    """Orders and dollar value per customer country and band of order value.

    The band of each order is one native expression (no lookup table), so the report is a
    single grouped aggregate.
    """
    value = F.col("amount_in_usd")
    low = None
    high = None
    for i, edge in enumerate(edges):
        nxt = edges[i + 1] if i + 1 < len(edges) else None
        cond = value >= edge if nxt is None else (value >= edge) & (value < nxt)
        lo, hi = F.lit(edge).cast("decimal(18,6)"), F.lit(nxt).cast("decimal(18,6)")
        low = F.when(cond, lo) if low is None else low.when(cond, lo)
        high = F.when(cond, hi) if high is None else high.when(cond, hi)
    return (final.groupBy("country", low.alias("band_low"), high.alias("band_high"))
                 .agg(F.count(F.lit(1)).alias("orders"), _usd_sum()))


def order_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """How orders spread over value bands in each customer country."""
    return value_bands(M.cleaned_final_result(spark, root))


ORDER_VALUE_BANDS_SQL = MODELS_SQL + """
, banded AS (
  SELECT country, amount_in_usd,
         CASE WHEN amount_in_usd >= 1000 THEN 1000 WHEN amount_in_usd >= 500 THEN 500
              WHEN amount_in_usd >= 100 THEN 100 WHEN amount_in_usd >= 50 THEN 50
              WHEN amount_in_usd >= 10 THEN 10 WHEN amount_in_usd >= 0 THEN 0 END AS lo
  FROM cleaned_final_result)
SELECT country, CAST(lo AS DECIMAL(18,6)) AS band_low,
       CAST(CASE lo WHEN 0 THEN 10 WHEN 10 THEN 50 WHEN 50 THEN 100 WHEN 100 THEN 500
                    WHEN 500 THEN 1000 END AS DECIMAL(18,6)) AS band_high,
       count(*) AS orders, CAST(sum(amount_in_usd) AS DECIMAL(28,6)) AS amount_in_usd
FROM banded GROUP BY 1, 2, 3
"""
