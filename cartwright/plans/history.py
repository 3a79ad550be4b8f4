"""What was true at a time: as-of lookups, daily states and audit trails over versions and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions import cleaning
from cartwright.functions.json_fields import is_json_object, json_text_field, parse_json_text
from cartwright.operators import changes as C
from cartwright.operators.asof import VERSION, join_as_of
from cartwright.operators.dedup import first_per_key
from cartwright.operators.joins import lookup_join
from cartwright.operators.sequences import ordered_neighbours
from cartwright.plans import models
from cartwright.plans import replication as R
from cartwright.plans.source_jobs import ADDRESS_FIELDS
from cartwright.session import new_run_dir
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import VersionedTable

NAME_FIELDS = ("first_name", "last_name", "email", "marketing_opt_in")


def country_at_purchase(orders: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Cleaned ``orders`` with the country their customer had at the time, and since when."""
    versions = first_per_key(customers_raw.filter(F.col("updated_at").isNotNull()), ["customer_id", "updated_at"],
                             models.customer_version_order())
    versions = versions.select("customer_id", "updated_at", cleaning.normalize_country("country_code").alias("country"))
    facts = orders.select("order_id", "customer_id", "created_at", "amount_in_usd")
    return join_as_of(facts, versions, "customer_id", "created_at", "updated_at").select(
        *facts.columns, F.col(f"{VERSION}.updated_at").alias("version_at"),
        cleaning.fill_unknown(F.col(f"{VERSION}.country"), cleaning.UNKNOWN_COUNTRY).alias("country"))


def orders_by_country_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned order with the country that its customer had when ordering."""
    return country_at_purchase(models.cleaned_orders(spark, root), read_table(spark, root, "customers_raw"))


def backlog_by_day(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Orders per status at the end of each day, from the days on which an order changed its status.

    Each change of state takes the order out of one status and puts it into another; running sums
    of these per status give the counts, so no order is repeated for every day.
    """
    changes = C.decode(feed.filter(F.col("table_name") == "orders"), "orders").withColumn("day", F.to_date("committed_at"))
    bounds = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    per_day = first_per_key(changes, ["id", "day"], [F.col("lsn").desc()])
    # One row per order and day at most; a day whose changes are all older than an earlier day's alters nothing.
    days = Window.partitionBy("id").orderBy("day")
    moves = (per_day.withColumn("_newest", F.max("lsn").over(days)).filter(F.col("lsn") == F.col("_newest"))
             .withColumn("_before", F.lag(F.struct("op", "status")).over(days)))
    old = snapshot.select("id", F.struct(F.lit("S").alias("op"), "status").alias("_old"))
    moves = moves.join(old, "id", "left").withColumn("_before", F.coalesce("_before", "_old"))
    one = F.lit(1).cast("long")
    deltas = (snapshot.select(F.lit(bounds["first"]).cast("date").alias("day"), "status", one.alias("orders"))
              .unionByName(moves.filter("op != 'D'").select("day", "status", one.alias("orders")))
              .unionByName(moves.filter("_before.op != 'D'").select("day", "_before.status", (-one).alias("orders"))))
    steps = deltas.filter(F.col("day").isNotNull()).groupBy("day", "status").agg(F.sum("orders").alias("orders"))
    of_status = Window.partitionBy("status").orderBy("day")
    last = F.lit(bounds["last"]).cast("date")
    until = F.coalesce(F.date_sub(F.lead("day").over(of_status), 1), last)
    return (steps.select("status", F.sum("orders").over(of_status).alias("orders"), "day", until.alias("until"))
            .filter("orders > 0")
            .select(F.explode(F.sequence("day", "until")).alias("day"), "status", "orders"))


def order_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How many orders stood in each status at the end of every day of the change feed."""
    return backlog_by_day(read_table(spark, root, "src_orders"), R.feed(spark, root))


def customer_texts(rows: DataFrame) -> F.Column:
    """The audited fields of customer rows as texts; a missing field is null."""
    parsed = F.when(is_json_object("address"), parse_json_text("address"))
    return F.struct(*[(F.col(name) if name in rows.columns else F.lit(None)).cast("string").alias(name)
                      for name in NAME_FIELDS], *[json_text_field(parsed, name).alias(name) for name in ADDRESS_FIELDS])


def field_changes(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per customer update and field that it changed, with the value before and after."""
    changes = C.decode(C.first_deliveries(feed.filter(F.col("table_name") == "customers")), "customers")
    changes = changes.select("id", "lsn", "op", "committed_at", customer_texts(changes).alias("texts"))
    chained = ordered_neighbours(changes, ["id"], "lsn", ["op", "texts"]).filter("op = 'U'")
    old = snapshot.select("id", customer_texts(snapshot).alias("_snapshot"))
    before = (F.when(F.col("_prev_op").isNull(), F.col("_snapshot"))
              .when(F.col("_prev_op") != "D", F.col("_prev_texts")))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col("_before")[name].alias("old_value"),
                                F.col("texts")[name].alias("new_value")) for name in (*NAME_FIELDS, *ADDRESS_FIELDS)])
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return (lookup_join(chained, old, "id").withColumn("_before", before)
            .select("lsn", "id", "committed_at", F.inline(changed)))


def customer_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of customer data: which field each update changed, from what to what."""
    return field_changes(read_table(spark, root, "src_customers"), R.feed(spark, root))


def erased_history(feed: DataFrame) -> DataFrame:
    """``feed`` with the payloads of deleted customers cut down to their id."""
    gone = R.tombstones(feed.filter(F.col("table_name") == "customers")).select(F.col("id").alias("_id"), F.lit(True).alias("_gone"))
    own_id = F.when(F.col("table_name") == "customers", C.payload_id())
    bare = F.concat(F.lit('{"id":'), F.col("_id").cast("string"), F.lit("}"))
    marked = lookup_join(feed.withColumn("_id", own_id), gone, "_id")
    return marked.withColumn("payload", F.when(F.col("_gone"), bare).otherwise(F.col("payload"))).select(*feed.columns)


def erase_deleted_customers(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Publish the change history without names, emails and addresses of deleted customers.

    The history in ``root`` stays as it is; remove it once its readers have moved to the new one.
    """
    table = VersionedTable(spark, dest or new_run_dir(spark, "erase_deleted_customers"), "change_feed")
    table.publish(erased_history(R.feed(spark, root)))
    return table.read()


def compacted_history(feed: DataFrame, before: str) -> DataFrame:
    """Changes committed since ``before``, and of older ones the last per row; each in its first delivery."""
    changes = C.first_deliveries(feed)
    old = F.col("committed_at") < F.lit(before).cast("timestamp_ntz")
    last = first_per_key(changes.filter(old).withColumn("_id", C.payload_id()), ["table_name", "_id"],
                         [F.col("lsn").desc()]).drop("_id")
    return changes.filter(~old).unionByName(last)


def compact_change_history(spark: SparkSession, root: str, dest: str | None = None,
                           before: str = "2025-10-01 00:00:00") -> DataFrame:
    """Publish a shorter change history from which a replay builds the same tables."""
    table = VersionedTable(spark, dest or new_run_dir(spark, "compact_change_history"), "change_feed")
    table.publish(compacted_history(R.feed(spark, root), before))
    return table.read()


def feedback_delays(feed: DataFrame) -> DataFrame:
    """Hours from an order's delivery to its first feedback, both by log position."""
    given = C.decode(feed.filter(F.col("table_name") == "feedback"), "feedback").filter(
        F.col("op").isin("I", "U") & F.col("order_id").isNotNull())
    given = given.groupBy("order_id").agg(F.min_by("committed_at", "lsn").alias("feedback_at"),
                                          F.min_by("rating", "lsn").alias("rating"))
    delivered = C.decode(feed.filter(F.col("table_name") == "orders"), "orders").filter(
        F.col("op").isin("I", "U") & (F.col("status") == "delivered"))
    delivered = delivered.groupBy(F.col("id").alias("order_id")).agg(F.min_by("committed_at", "lsn").alias("delivered_at"))
    hours = F.timestamp_diff("MICROSECOND", F.col("delivered_at"), F.col("feedback_at")) / 3.6e9
    return given.join(delivered, "order_id", "left").select(
        "order_id", "delivered_at", "feedback_at", hours.cast("double").alias("hours_to_feedback"), "rating")


def feedback_after_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per order with feedback in the change feed: how long after delivery it came, and its rating."""
    return feedback_delays(R.feed(spark, root))



def deleted_customers(feed: DataFrame) -> DataFrame:
    """Deleted customers with the orders, value and last rating they had before their deletion.

    An order counts for each customer that one of its changes names, at its last value under that
    customer, even if the closing of the account cut the tie.
    """
    gone = R.tombstones(feed.filter(F.col("table_name") == "customers")).select(
        F.col("id").alias("customer_id"), F.col("lsn").alias("_deleted"), F.col("committed_at").alias("deleted_at"))
    text = lambda name: F.get_json_object("payload", f"$.{name}")
    orders = feed.filter((F.col("table_name") == "orders") & F.col("op").isin("I", "U")).select(
        "lsn", C.payload_id().alias("order_id"), text("customer_id").cast("long").alias("customer_id"),
        text("amount").cast("decimal(10,2)").alias("amount"), text("currency").alias("currency"))
    named = lookup_join(orders.filter(F.col("customer_id").isNotNull()), gone, "customer_id", "inner")
    owned = first_per_key(named.filter(F.col("lsn") < F.col("_deleted")), ["customer_id", "order_id"], [F.col("lsn").desc()])
    ratings = C.decode(feed.filter(F.col("table_name") == "feedback"), "feedback").filter(
        F.col("op").isin("I", "U") & F.col("order_id").isNotNull()).select("order_id", "rating", F.col("lsn").alias("_rated"))
    rated = (owned.select("customer_id", "order_id", "_deleted").join(ratings, "order_id")
             .filter(F.col("_rated") < F.col("_deleted"))
             .groupBy("customer_id").agg(F.max_by("rating", "_rated").alias("last_rating")))
    usd = cleaning.convert_to_usd(cleaning.clean_amount("amount"), cleaning.normalize_currency("currency"))
    value = owned.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum(usd).cast("decimal(28,6)").alias("usd"))
    return gone.join(value, "customer_id", "left").join(rated, "customer_id", "left").select(
        "customer_id", "deleted_at", F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("usd", F.lit(0).cast("decimal(28,6)")).alias("amount_in_usd"), "last_rating")


def deleted_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """What the outlet shop's deleted customers had ordered, and how they last rated it."""
    return deleted_customers(read_table(spark, root, "outlet_feed"))


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose ``key`` is missing in ``old`` ('I') or whose other columns differ ('U')."""
    names = [c for c in new.columns if c != key]
    before = old.select(F.col(key).alias("_key"), F.struct(*names).alias("_old"))
    joined = new.join(before, F.col(key).eqNullSafe(F.col("_key")), "left")
    change = F.when(F.col("_old").isNull(), F.lit("I")).when(~F.col("_old").eqNullSafe(F.struct(*names)), F.lit("U"))
    return joined.select(key, change.alias("change"), *names).filter(F.col("change").isNotNull())


def final_result_changes(spark: SparkSession, root: str, since: str = "2025-10-01 00:00:00") -> DataFrame:
    """Orders whose row in the final table is new or differs from what was known before ``since``."""
    orders, customers = (read_table(spark, root, name) for name in ("orders_raw", "customers_raw"))
    products = models.cleaned_products(spark, root)

    def known(rows: DataFrame, time: str) -> DataFrame:
        return rows.filter(F.col(time).isNull() | (F.col(time) < F.lit(since).cast("timestamp_ntz")))

    old = models.final_result(models.clean_orders(known(orders, "created_at")),
                              models.clean_customers(known(customers, "updated_at")), products)
    return changed_rows(old, models.cleaned_final_result(spark, root), "order_id")


ORDERS_BY_COUNTRY_AT_PURCHASE_SQL = f"""
WITH o AS ({models.CLEANED_ORDERS_SQL}),
v AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY email NULLS LAST, phone NULLS LAST,
                               country_code NULLS LAST, created_at NULLS LAST) AS rn
  FROM customers_raw WHERE updated_at IS NOT NULL) WHERE rn = 1),
c AS (SELECT customer_id, updated_at, upper(trim(country_code, ' ')) AS c FROM v)
SELECT o.order_id, o.customer_id, o.created_at, o.amount_in_usd, c.updated_at AS version_at,
       coalesce(CASE WHEN c IN ('US', 'USA', 'UNITEDSTATES') THEN 'US' WHEN c IN ('IN', 'IND', 'INDIA') THEN 'IN'
                     WHEN c IN ('SG', 'SINGAPORE') THEN 'SG' ELSE c END, 'unknown country') AS country
FROM o ASOF LEFT JOIN c ON o.customer_id = c.customer_id AND o.created_at >= c.updated_at
"""

ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH {R.FIRST_DELIVERIES_SQL},
ch AS (SELECT id, lsn, op, json_extract_string(payload, '$.status') AS status, CAST(committed_at AS DATE) AS d
       FROM first_deliveries WHERE table_name = 'orders'),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM ch),
last_of_day AS (SELECT day, id, arg_max(op, lsn) AS op, arg_max({{'s': status}}, lsn).s AS status
                FROM days JOIN ch ON d <= day GROUP BY day, id)
SELECT day, status, count(*) AS orders FROM (
  SELECT day, status FROM last_of_day WHERE op <> 'D'
  UNION ALL SELECT day, s.status FROM days, src_orders s
  WHERE NOT EXISTS (SELECT 1 FROM last_of_day l WHERE l.day = days.day AND l.id = s.id))
GROUP BY day, status
"""


def _customer_texts_sql(address: str) -> str:
    parsed = f"CASE WHEN json_valid({address}) THEN CASE WHEN json_type({address}) = 'OBJECT' THEN {address} END END"
    return ", ".join(f"json_extract_string({parsed}, '$.{name}') AS {name}" for name in ADDRESS_FIELDS)


CUSTOMER_FIELD_CHANGES_SQL = f"""
WITH {R.FIRST_DELIVERIES_SQL},
raw AS (
  SELECT id, -1 AS lsn, 'S' AS op, NULL::TIMESTAMP AS committed_at, first_name, last_name, email,
         NULL AS marketing_opt_in, address FROM src_customers
  UNION ALL
  SELECT id, lsn, op, committed_at, json_extract_string(payload, '$.first_name'), json_extract_string(payload, '$.last_name'),
         json_extract_string(payload, '$.email'), json_extract_string(payload, '$.marketing_opt_in'),
         json_extract_string(payload, '$.address')
  FROM first_deliveries WHERE table_name = 'customers'),
texts AS (SELECT id, lsn, op, committed_at, first_name, last_name, email, marketing_opt_in, {_customer_texts_sql("address")} FROM raw),
chained AS (SELECT *, lag(op) OVER w AS prev_op,
            {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in (*NAME_FIELDS, *ADDRESS_FIELDS))}
            FROM texts WINDOW w AS (PARTITION BY id ORDER BY lsn))
{" UNION ALL ".join(f'''
SELECT lsn, id, committed_at, '{c}' AS field, CASE WHEN prev_op <> 'D' THEN prev_{c} END AS old_value, {c} AS new_value
FROM chained WHERE op = 'U' AND CASE WHEN prev_op <> 'D' THEN prev_{c} END IS DISTINCT FROM {c}'''
                    for c in (*NAME_FIELDS, *ADDRESS_FIELDS))}
"""

ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH {R.FIRST_DELIVERIES_SQL},
gone AS (SELECT id FROM last_changes WHERE table_name = 'customers' AND op = 'D')
SELECT lsn, tx_id, committed_at, table_name, op,
       CASE WHEN table_name = 'customers' AND CAST(json_extract_string(payload, '$.id') AS BIGINT) IN (SELECT id FROM gone)
            THEN '{{"id":' || json_extract_string(payload, '$.id') || '}}' ELSE payload END AS payload, batch_no
FROM change_feed
"""

COMPACT_CHANGE_HISTORY_SQL = f"""
WITH {R.FIRST_DELIVERIES_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, id, committed_at < '2025-10-01' ORDER BY lsn DESC) AS rn
           FROM first_deliveries)
SELECT lsn, tx_id, committed_at, table_name, op, payload, batch_no FROM ranked WHERE committed_at >= '2025-10-01' OR rn = 1
"""

FEEDBACK_AFTER_DELIVERY_SQL = f"""
WITH {R.FIRST_DELIVERIES_SQL},
f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY lsn) AS rn FROM (
        SELECT CAST(json_extract_string(payload, '$.order_id') AS BIGINT) AS order_id, lsn, committed_at,
               CAST(json_extract_string(payload, '$.rating') AS INTEGER) AS rating
        FROM first_deliveries WHERE table_name = 'feedback' AND op <> 'D') WHERE order_id IS NOT NULL),
d AS (SELECT id, arg_min(committed_at, lsn) AS delivered_at FROM first_deliveries
      WHERE table_name = 'orders' AND op <> 'D' AND json_extract_string(payload, '$.status') = 'delivered' GROUP BY id)
SELECT order_id, delivered_at, committed_at AS feedback_at,
       date_diff('microsecond', delivered_at, committed_at) / 3.6e9 AS hours_to_feedback, rating
FROM f LEFT JOIN d ON d.id = f.order_id WHERE rn = 1
"""

DELETED_CUSTOMER_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT lsn, op, table_name, committed_at, payload, CAST(json_extract_string(payload, '$.id') AS BIGINT) AS id
           FROM outlet_feed),
gone AS (SELECT id AS customer_id, max(lsn) AS deleted, max(committed_at) AS deleted_at FROM c
         WHERE table_name = 'customers' GROUP BY id HAVING arg_max(op, lsn) = 'D'),
o AS (SELECT g.customer_id, g.deleted, c.id AS order_id, arg_max(c.payload, c.lsn) AS payload
      FROM gone g JOIN c ON c.table_name = 'orders' AND c.op <> 'D' AND c.lsn < g.deleted
                         AND CAST(json_extract_string(c.payload, '$.customer_id') AS BIGINT) = g.customer_id
      GROUP BY ALL),
v AS (SELECT customer_id, order_id, deleted, upper(json_extract_string(payload, '$.currency')) AS currency,
             greatest(coalesce(CAST(json_extract_string(payload, '$.amount') AS DECIMAL(10,2)), 0), 0) AS amount FROM o),
r AS (SELECT v.customer_id, arg_max({'r': CAST(json_extract_string(c.payload, '$.rating') AS INTEGER)}, c.lsn).r AS last_rating
      FROM v JOIN c ON c.table_name = 'feedback' AND c.op <> 'D' AND c.lsn < v.deleted
                   AND CAST(json_extract_string(c.payload, '$.order_id') AS BIGINT) = v.order_id GROUP BY ALL)
SELECT g.customer_id, g.deleted_at, count(v.order_id) AS orders,
       coalesce(sum(CAST(amount * CASE currency WHEN 'EUR' THEN 1.1 WHEN 'INR' THEN 0.0111 WHEN 'SGD' THEN 0.78 ELSE 1.0 END
                    AS DECIMAL(18,6))), 0) AS amount_in_usd, any_value(r.last_rating) AS last_rating
FROM gone g LEFT JOIN v ON v.customer_id = g.customer_id LEFT JOIN r ON r.customer_id = g.customer_id
GROUP BY g.customer_id, g.deleted_at
"""

_KNOWN_BEFORE_SQL = (models.CLEANED_FINAL_RESULT_SQL
                     .replace("FROM orders_raw", "FROM orders_raw WHERE created_at IS NULL OR created_at < '2025-10-01'")
                     .replace("FROM customers_raw", "FROM customers_raw WHERE updated_at IS NULL OR updated_at < '2025-10-01'"))
FINAL_RESULT_CHANGES_SQL = f"""
WITH old AS ({_KNOWN_BEFORE_SQL}), new AS ({models.CLEANED_FINAL_RESULT_SQL})
SELECT order_id, CASE WHEN EXISTS (SELECT 1 FROM old o WHERE o.order_id IS NOT DISTINCT FROM n.order_id) THEN 'U' ELSE 'I' END AS change,
       customer_id, product_id, amount, currency, amount_in_usd, created_at, category, country
FROM (SELECT * FROM new EXCEPT SELECT * FROM old) n
"""
