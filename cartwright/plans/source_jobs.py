"""Jobs over the shop database's exports: repair, enrichment, events, loading and publishing.

Jobs that write take a destination folder; without one they write to a fresh folder below
the session's shared folder (``spark.checkpoint.dir``). They return their report lazily,
read back from what they wrote, so the result reflects the published data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright import schemas
from cartwright.functions.json_fields import is_json_object, json_text_field, parse_json_text
from cartwright.functions.text import derive_username
from cartwright.operators import quality
from cartwright.operators.dedup import lowest_per_key
from cartwright.operators.joins import lookup_join
from cartwright.operators.profiling import row_counts
from cartwright.plans import models as M
from cartwright.plans.audits import TEXT_LIMITS
from cartwright.plans.reports import MODELS_SQL as REPORT_MODELS_SQL
from cartwright.session import new_run_dir
from cartwright.sources.csv_exports import read_csv_export
from cartwright.sources.tables import read_table
from cartwright.sources.table_group import TableGroup
from cartwright.sources.versioned import VersionedTable

# The moment the three exports were taken; events derived from them are stamped with it.
EXPORT_TAKEN_AT = "2025-07-01 00:00:00"
FEEDBACK_COLUMNS = ("id", "order_id", "rating", "comments")


def _dest(spark: SparkSession, dest: str | None, job: str) -> str:
    return dest if dest else new_run_dir(spark, job)


# --- feedback repair -------------------------------------------------------------------

def repair_feedback(feedback: DataFrame) -> DataFrame:
    """Lowest id per non-null order_id; rows without an order all stay; comment renamed."""
    if "feedback_comment" in feedback.columns:
        feedback = feedback.withColumnRenamed("feedback_comment", "comments")
    return lowest_per_key(feedback, "order_id", "id").select(*FEEDBACK_COLUMNS)


def repaired_feedback(spark: SparkSession, root: str) -> DataFrame:
    return repair_feedback(read_table(spark, root, "src_feedback"))


def repair_feedback_unique(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Keep one feedback row per order, verify order_id is unique, publish the table."""
    repaired = repaired_feedback(spark, root)
    table = VersionedTable(spark, _dest(spark, dest, "repair_feedback_unique"), "feedback")
    table.publish(repaired, check=lambda rows: quality.assert_unique(rows, "order_id", "id"))
    return table.read()


# --- usernames ---------------------------------------------------------------------------

def with_username(customers: DataFrame) -> DataFrame:
    return customers.withColumn("username", derive_username("email"))


def derive_customer_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Every customer row with its username: the email text before the first '@'."""
    return with_username(read_table(spark, root, "src_customers"))


def customers_with_username(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose username could be derived."""
    return (derive_customer_usernames(spark, root)
            .filter(F.col("username").isNotNull())
            .select("id", "email", "username"))


# --- order events --------------------------------------------------------------------------

def status_events(orders: DataFrame, ingested_at: str) -> DataFrame:
    """One 'order_<status>' event per order row with a status, status text as stored."""
    return (orders.filter(F.col("status").isNotNull())
                  .select(F.col("id").alias("order_id"), "customer_id",
                          F.concat(F.lit("order_"), F.col("status")).alias("event_type"),
                          F.lit(ingested_at).cast("timestamp_ntz").alias("_ingested_at")))


def order_status_events(spark: SparkSession, root: str, dest: str | None = None,
                        ingested_at: str = EXPORT_TAKEN_AT) -> DataFrame:
    """Append one event per order with a status to the ``order_events`` table."""
    path = f"{_dest(spark, dest, 'order_status_events')}/order_events"
    status_events(read_table(spark, root, "src_orders"), ingested_at).write.mode("append").parquet(path)
    return spark.read.schema(
        "order_id bigint, customer_id bigint, event_type string, _ingested_at timestamp_ntz").parquet(path)


# --- addresses ---------------------------------------------------------------------------

ADDRESS_FIELDS = ("street", "city", "state", "zip")


def address_fields(customers: DataFrame) -> DataFrame:
    """Street, city, state and zip of each JSON address, and whether it is a JSON object."""
    valid = is_json_object("address")
    parsed = F.when(valid, parse_json_text("address"))
    return customers.select(
        "id", valid.alias("address_valid"),
        *[json_text_field(parsed, key).alias(key) for key in ADDRESS_FIELDS])


def customer_address_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's address fields, with invalid addresses flagged."""
    return address_fields(read_table(spark, root, "src_customers"))


# --- summaries over the loaded and repaired exports ------------------------------------

def _rated(col: str = "rating") -> F.Column:
    return F.when(F.col(col).between(1, 5), F.col(col))


def order_feedback_summary(customers: DataFrame, orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per customer: orders, repaired feedback on them, and the mean valid rating.

    Orders and feedback are aggregated per customer before meeting the customer table, so
    the final join moves one row per customer.
    """
    order_owner = orders.select(F.col("id").alias("order_id"), "customer_id")
    per_orders = (orders.filter(F.col("customer_id").isNotNull())
                        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")))
    per_feedback = (feedback.join(order_owner, "order_id", "inner")
                            .filter(F.col("customer_id").isNotNull())
                            .groupBy("customer_id")
                            .agg(F.count(F.lit(1)).alias("feedbacks"),
                                 F.avg(_rated()).alias("avg_rating")))
    return (customers.select(F.col("id").alias("customer_id"))
                     .join(per_orders, "customer_id", "left")
                     .join(per_feedback, "customer_id", "left")
                     .select("customer_id",
                             F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                             F.coalesce("feedbacks", F.lit(0)).cast("bigint").alias("feedbacks"),
                             "avg_rating"))


def customer_order_feedback_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source customer: orders, feedback and average valid rating."""
    return order_feedback_summary(read_table(spark, root, "src_customers"),
                                  read_table(spark, root, "src_orders"),
                                  repaired_feedback(spark, root))


def rating_by_status(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    statuses = orders.select(F.col("id").alias("order_id"), "status")
    rating = F.col("rating")
    return (feedback.join(statuses, "order_id", "inner")
                    .groupBy("status")
                    .agg(F.count(F.lit(1)).alias("feedbacks"),
                         F.count(_rated()).alias("rated"),
                         F.avg(_rated()).alias("avg_rating"),
                         F.count(F.when(rating.isin(1, 2), 1)).alias("low_ratings")))


def feedback_rating_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Average rating and low ratings per order status, over repaired feedback."""
    return rating_by_status(read_table(spark, root, "src_orders"), repaired_feedback(spark, root))


# --- quarantine ----------------------------------------------------------------------------

def _reasons(df: DataFrame, checks: Mapping[str, F.Column]) -> DataFrame:
    """(id, reason) for every row and failed check, from one projection of the table."""
    flagged = F.filter(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks.items()]),
                       lambda r: r.isNotNull())
    return (df.select("id", flagged.alias("_reasons"))
              .select("id", F.explode("_reasons").alias("reason")))


def quarantined_rows(customers: DataFrame, orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """(table_name, id, reason) for every source row and rule it breaks.

    Acceptance runs parents first: an order is an orphan unless its customer was accepted,
    and feedback unless its order was accepted. Reference checks join against the accepted
    parent keys; the repeated sub-plans are computed once (Spark reuses the exchanges).
    """
    cust_checks = {
        "too_long": _too_long(TEXT_LIMITS["src_customers"]),
        "invalid_json": F.col("address").isNotNull() & parse_json_text("address").isNull(),
    }
    cust_bad = _reasons(customers, cust_checks)
    cust_ok = customers.select("id").join(cust_bad.select("id"), "id", "left_anti")

    accepted_customer = cust_ok.select(F.col("id").alias("customer_id"), F.lit(True).alias("_ok"))
    orders_k = lookup_join(orders, accepted_customer, "customer_id")
    order_checks = {
        "too_long": _too_long(TEXT_LIMITS["src_orders"]),
        "orphan": F.col("customer_id").isNotNull() & F.col("_ok").isNull(),
    }
    order_bad = _reasons(orders_k, order_checks)
    order_ok = orders.select("id").join(order_bad.select("id"), "id", "left_anti")

    accepted_order = order_ok.select(F.col("id").alias("order_id"), F.lit(True).alias("_ok"))
    first_per_order = (feedback.filter(F.col("order_id").isNotNull())
                               .groupBy("order_id").agg(F.min("id").alias("_kept")))
    feedback_k = lookup_join(lookup_join(feedback, accepted_order, "order_id"),
                             first_per_order, "order_id")
    feedback_checks = {
        "duplicate_order": F.col("order_id").isNotNull() & (F.col("id") > F.col("_kept")),
        "orphan": F.col("order_id").isNotNull() & F.col("_ok").isNull(),
    }
    feedback_bad = _reasons(feedback_k, feedback_checks)
    return (cust_bad.select(F.lit("customers").alias("table_name"), "id", "reason")
            .unionByName(order_bad.select(F.lit("orders").alias("table_name"), "id", "reason"))
            .unionByName(feedback_bad.select(F.lit("feedback").alias("table_name"), "id", "reason")))


def accepted_rows(rows: DataFrame, quarantined: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` with no quarantine reason."""
    bad = quarantined.filter(F.col("table_name") == table).select("id")
    return rows.join(bad, "id", "left_anti")


def _too_long(limits: Mapping[str, int]) -> F.Column:
    cond = F.lit(False)
    for column, limit in limits.items():
        cond = cond | F.coalesce(F.char_length(column) > limit, F.lit(False))
    return cond


def quarantine_source_rows(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the quarantined rows with reasons, then the accepted customers, orders, feedback.

    The quarantine list is computed once and published first; the accepted tables are the
    sources minus the published list, so the checks never run twice.
    """
    out = _dest(spark, dest, "quarantine_source_rows")
    sources = {
        "customers": read_table(spark, root, "src_customers"),
        "orders": read_table(spark, root, "src_orders"),
        "feedback": read_table(spark, root, "src_feedback")
        .withColumnRenamed("feedback_comment", "comments").select(*FEEDBACK_COLUMNS),
    }
    quarantine = VersionedTable(spark, out, "quarantine")
    quarantine.publish(quarantined_rows(sources["customers"], sources["orders"], sources["feedback"]))
    published = quarantine.read()
    for name, rows in sources.items():
        VersionedTable(spark, out, name).publish(accepted_rows(rows, published, name))
    return published


# --- loading -------------------------------------------------------------------------------

# Export files in load order: parents before children.
EXPORT_LOAD_ORDER = (
    ("customers", schemas.SRC_CUSTOMERS),
    ("orders", schemas.SRC_ORDERS),
    ("feedback", schemas.SRC_FEEDBACK),
)


def load_exports(spark: SparkSession, files: Mapping[str, str], dest: str) -> DataFrame:
    """Load the customers, orders and feedback CSV exports into typed tables.

    ``files`` maps each table to its CSV path. Tables load parents first, and one commit puts all
    of them in place of their earlier contents: a load that stops halfway leaves the old tables,
    so no orders ever stand beside customers of another export. Feedback is read in file column
    order, its comment column renamed, and stored as id, order_id, rating, comments. Returns the
    rows loaded per table, counted from the published tables, which ``TableGroup(spark, dest)`` reads.
    """
    tables = TableGroup(spark, dest)
    change = tables.change()
    for name, schema in EXPORT_LOAD_ORDER:
        df = read_csv_export(spark, files[name], schema)
        if name == "feedback":
            df = df.withColumnRenamed("feedback_comment", "comments").select(*FEEDBACK_COLUMNS)
        change.replace(name, df)
    change.commit()
    return row_counts({name: tables.read(name) for name, _ in EXPORT_LOAD_ORDER})


def load_csv_exports(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load ``customers.csv``, ``orders.csv`` and ``feedback.csv`` of folder ``root``; rows per table."""
    files = {name: f"{root}/{name}.csv" for name, _ in EXPORT_LOAD_ORDER}
    return load_exports(spark, files, _dest(spark, dest, "load_csv_exports"))


def snapshot_tables(spark: SparkSession, root: str, tables: tuple[str, ...], dest: str) -> DataFrame:
    """Copy each table unchanged to ``dest`` and report the rows copied."""
    copies = {}
    for name in tables:
        table = VersionedTable(spark, dest, name)
        table.publish(read_table(spark, root, name))
        copies[name] = table.read()
    return row_counts(copies)


RAW_TABLES = ("customers_raw", "orders_raw", "products_raw", "country_dim")


def snapshot_raw_tables(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Historical load of the raw tables as they stand, with the rows copied per table."""
    return snapshot_tables(spark, root, RAW_TABLES, _dest(spark, dest, "snapshot_raw_tables"))


MODEL_NAMES = ("cleaned_customers", "cleaned_orders", "cleaned_products", "cleaned_final_result")


def publish_models(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Build and publish the four models in order; the final model reads the published three.

    Each table is replaced whole by a new version only once that version is written.
    Returns the row count of each published table.
    """
    out = _dest(spark, dest, "publish_models")
    tables = {name: VersionedTable(spark, out, name, view=name) for name in MODEL_NAMES}
    tables["cleaned_customers"].publish(M.cleaned_customers(spark, root))
    tables["cleaned_orders"].publish(M.cleaned_orders(spark, root))
    tables["cleaned_products"].publish(M.cleaned_products(spark, root))
    tables["cleaned_final_result"].publish(M.final_result(
        tables["cleaned_orders"].read(), tables["cleaned_customers"].read(),
        tables["cleaned_products"].read()))
    counts = row_counts({name: t.read() for name, t in tables.items()})
    return counts.withColumnRenamed("table_name", "model")


# Reference SQL (DuckDB dialect) for these jobs; tests compare each job with it.
REPAIRED_FEEDBACK_SQL = """
SELECT id, order_id, rating, feedback_comment AS comments FROM src_feedback f
WHERE order_id IS NULL OR id = (SELECT min(id) FROM src_feedback g WHERE g.order_id = f.order_id)
"""

REPAIR_FEEDBACK_UNIQUE_SQL = REPAIRED_FEEDBACK_SQL

DERIVE_CUSTOMER_USERNAMES_SQL = """
SELECT *, CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 1) END AS username
FROM src_customers
"""

CUSTOMERS_WITH_USERNAME_SQL = """
SELECT id, email, split_part(email, '@', 1) AS username FROM src_customers WHERE strpos(email, '@') > 0
"""

ORDER_STATUS_EVENTS_SQL = """
SELECT id AS order_id, customer_id, 'order_' || status AS event_type,
       TIMESTAMP '2025-07-01 00:00:00' AS _ingested_at
FROM src_orders WHERE status IS NOT NULL
"""

CUSTOMER_ADDRESS_FIELDS_SQL = """
WITH j AS (
  SELECT id, address, CASE WHEN json_valid(address) THEN address END AS js FROM src_customers),
t AS (
  SELECT id, address, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM j)
SELECT id, CASE WHEN address IS NULL THEN NULL ELSE obj IS NOT NULL END AS address_valid,
       json_extract_string(obj, '$.street') AS street,
       json_extract_string(obj, '$.city') AS city,
       json_extract_string(obj, '$.state') AS state,
       json_extract_string(obj, '$.zip') AS zip
FROM t
"""

CUSTOMER_ORDER_FEEDBACK_SUMMARY_SQL = f"""
WITH fb AS ({REPAIRED_FEEDBACK_SQL}),
     per_fb AS (SELECT o.customer_id, count(*) AS feedbacks,
                       avg(CASE WHEN fb.rating BETWEEN 1 AND 5 THEN fb.rating END) AS avg_rating
                FROM fb JOIN src_orders o ON fb.order_id = o.id GROUP BY o.customer_id),
     per_o AS (SELECT customer_id, count(*) AS orders FROM src_orders GROUP BY customer_id)
SELECT c.id AS customer_id, coalesce(per_o.orders, 0) AS orders,
       coalesce(per_fb.feedbacks, 0) AS feedbacks, per_fb.avg_rating
FROM src_customers c
LEFT JOIN per_o ON per_o.customer_id = c.id
LEFT JOIN per_fb ON per_fb.customer_id = c.id
"""

FEEDBACK_RATING_BY_STATUS_SQL = f"""
WITH fb AS ({REPAIRED_FEEDBACK_SQL})
SELECT o.status, count(*) AS feedbacks,
       count(*) FILTER (WHERE fb.rating BETWEEN 1 AND 5) AS rated,
       avg(CASE WHEN fb.rating BETWEEN 1 AND 5 THEN fb.rating END) AS avg_rating,
       count(*) FILTER (WHERE fb.rating IN (1, 2)) AS low_ratings
FROM fb JOIN src_orders o ON fb.order_id = o.id
GROUP BY o.status
"""

QUARANTINE_SOURCE_ROWS_SQL = """
WITH cust_bad AS (
  SELECT id, 'too_long' AS reason FROM src_customers
  WHERE length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255
  UNION ALL
  SELECT id, 'invalid_json' FROM src_customers WHERE address IS NOT NULL AND NOT json_valid(address)),
cust_ok AS (SELECT id FROM src_customers WHERE id NOT IN (SELECT id FROM cust_bad)),
ord_bad AS (
  SELECT id, 'too_long' AS reason FROM src_orders WHERE length(status) > 50
  UNION ALL
  SELECT id, 'orphan' FROM src_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM cust_ok)),
ord_ok AS (SELECT id FROM src_orders WHERE id NOT IN (SELECT id FROM ord_bad)),
fb_bad AS (
  SELECT id, 'duplicate_order' AS reason FROM src_feedback f
  WHERE order_id IS NOT NULL AND id > (SELECT min(id) FROM src_feedback g WHERE g.order_id = f.order_id)
  UNION ALL
  SELECT id, 'orphan' FROM src_feedback
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM ord_ok))
SELECT 'customers' AS table_name, id, reason FROM cust_bad
UNION ALL SELECT 'orders', id, reason FROM ord_bad
UNION ALL SELECT 'feedback', id, reason FROM fb_bad
"""

SNAPSHOT_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES)

PUBLISH_MODELS_SQL = REPORT_MODELS_SQL + " UNION ALL ".join(
    f"SELECT '{m}' AS model, count(*) AS rows FROM {m}" for m in MODEL_NAMES)
