"""Replication of the shop database's change feed, and reports over the feed.

The replica of a table is its snapshot with, per row key, the change of highest lsn applied
(see ``operators.changes``). These batch forms state each result over the whole feed; the
streaming jobs in ``cartwright.streaming.replication`` maintain the same tables batch by
batch and must end equal to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.text import derive_username
from cartwright.operators import changes as C
from cartwright.operators.dedup import first_per_key
from cartwright.operators.sequences import ordered_neighbours
from cartwright.plans.source_jobs import repaired_feedback
from cartwright.sources.tables import read_table

REPLICATED_COLUMNS = {
    "customers": ("id", "first_name", "last_name", "email", "address", "marketing_opt_in"),
    "orders": ("id", "customer_id", "status"),
    "feedback": ("id", "order_id", "rating", "comments"),
    "gift_cards": ("id", "customer_id", "balance", "issued_at"),
}
NET_CHANGE_TABLES = ("customers", "orders", "feedback", "gift_cards")


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_feed")


def snapshot_of(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The export a table's replica starts from (feedback repaired); None for new tables."""
    if table == "customers":
        return read_table(spark, root, "src_customers")
    if table == "orders":
        return read_table(spark, root, "src_orders")
    if table == "feedback":
        return repaired_feedback(spark, root)
    return None


def finish_columns(df: DataFrame, table: str) -> DataFrame:
    """Destination columns and types of a replicated table."""
    cols = []
    for name in REPLICATED_COLUMNS[table]:
        c = F.col(name) if name in df.columns else F.lit(None)
        if table == "gift_cards" and name == "issued_at":
            c = F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss"))
        kind = C.PAYLOAD_FIELDS[table][name] if name != "issued_at" else "timestamp_ntz"
        cols.append(c.cast(kind).alias(name))
    return df.select(*cols)


def replica(snapshot: DataFrame | None, feed_df: DataFrame, table: str) -> DataFrame:
    """Live rows of ``table`` after the whole feed."""
    changes = C.decode(feed_df, table)
    if snapshot is None:
        return finish_columns(C.live_rows(C.last_change_per_key(changes)), table)
    return finish_columns(C.apply_changes(snapshot, changes), table)


def replicated_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return replica(snapshot_of(spark, root, table), feed(spark, root), table)


def customer_count(spark: SparkSession, root: str) -> DataFrame:
    """Customers held in the replica after the snapshot and all changes."""
    return replicated_table(spark, root, "customers").agg(F.count(F.lit(1)).alias("rows"))


def tombstones(feed_df: DataFrame) -> DataFrame:
    """Rows whose last change is a delete, with that delete's lsn and commit time."""
    keyed = feed_df.select("table_name", C.payload_id().alias("id"), "lsn", "op", "committed_at")
    last = first_per_key(keyed, ["table_name", "id"], [F.col("lsn").desc()])
    return last.filter(F.col("op") == "D").select("table_name", "id", "lsn", "committed_at")


def replica_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """The deleted rows the replica keeps so that late older changes cannot revive them."""
    return tombstones(feed(spark, root))


def net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows the feed inserted, updated, deleted, and snapshot rows it left alone.

    One full outer join per table between the snapshot ids and each id's last change.
    """
    feed_df = feed(spark, root)
    parts = []
    for table in NET_CHANGE_TABLES:
        last = (C.last_change_per_key(C.decode(feed_df, table, {"id": C.PAYLOAD_FIELDS[table]["id"]}))
                 .select("id", "op"))
        snap = snapshot_of(spark, root, table)
        snap_ids = (snap.select("id") if snap is not None
                    else spark.createDataFrame([], "id bigint")).withColumn("_in_snapshot", F.lit(True))
        both = snap_ids.join(last, "id", "full_outer")
        in_snap = F.col("_in_snapshot").isNotNull()
        changed = F.col("op").isNotNull()
        live = F.col("op") != "D"
        parts.append(both.agg(
            F.count(F.when(~in_snap & changed & live, 1)).alias("inserted"),
            F.count(F.when(in_snap & changed & live, 1)).alias("updated"),
            F.count(F.when(in_snap & changed & ~live, 1)).alias("deleted"),
            F.count(F.when(in_snap & ~changed, 1)).alias("unchanged"))
            .select(F.lit(table).alias("table_name"), "inserted", "updated", "deleted", "unchanged"))
    return reduce(DataFrame.unionByName, parts)


def replication_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated, deleted and untouched rows per replicated table."""
    return net_changes(spark, root)


def op_counts(feed_df: DataFrame) -> DataFrame:
    return (feed_df.groupBy("table_name", "op")
                   .agg(F.count(F.lit(1)).alias("deliveries"),
                        F.count_distinct("lsn").alias("changes"),
                        F.count_distinct(C.payload_id()).alias("keys"))
                   .withColumn("redelivered", F.col("deliveries") - F.col("changes")))


def change_feed_op_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, distinct changes and touched rows per table and operation."""
    return op_counts(feed(spark, root))


def daily_volume(feed_df: DataFrame) -> DataFrame:
    return (feed_df.groupBy(F.to_date("committed_at").alias("day"), "table_name")
                   .agg(F.count_distinct("lsn").alias("changes"),
                        F.count_distinct("tx_id").alias("transactions"),
                        F.count_distinct(F.when(F.col("op") == "D", F.col("lsn"))).alias("deletes")))


def daily_change_volume(spark: SparkSession, root: str) -> DataFrame:
    """Changes, transactions and deletes per commit day and table."""
    return daily_volume(feed(spark, root))


def late_changes(feed_df: DataFrame) -> DataFrame:
    """Changes delivered after a newer change to the same row had already arrived.

    A change first delivered in batch b is late when an earlier batch carried a higher lsn
    for the same row. The newest lsn per (row, batch) is aggregated first, so a row changed
    millions of times shrinks to one value per delivery batch before any ordering; a running
    maximum over those batches then gives, for each (row, batch), the newest lsn delivered
    before it, and each change looks it up by (row, batch), which spreads a busy row's
    changes over its batches.
    """
    firsts = C.first_deliveries(feed_df).select(
        "lsn", "table_name", C.payload_id().alias("id"), "batch_no")
    per_batch = (firsts.groupBy("table_name", "id", "batch_no")
                       .agg(F.max("lsn").alias("_newest")))
    earlier = (Window.partitionBy("table_name", "id").orderBy("batch_no")
                     .rowsBetween(Window.unboundedPreceding, -1))
    before = per_batch.select("table_name", "id", "batch_no",
                              F.max("_newest").over(earlier).alias("_newest_before"))
    return (firsts.join(before, ["table_name", "id", "batch_no"])
                  .filter(F.col("_newest_before") > F.col("lsn"))
                  .select("lsn", "table_name", "id", "batch_no"))


def late_change_records(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived after a newer change to the same row."""
    return late_changes(feed(spark, root))


def order_events(feed_df: DataFrame) -> DataFrame:
    """One event per distinct orders insert/update with a status, at its first delivery."""
    orders = C.decode(C.first_deliveries(feed_df.filter(F.col("table_name") == "orders")), "orders")
    return (orders.filter(F.col("op").isin("I", "U") & F.col("status").isNotNull())
                  .select("lsn", F.col("id").alias("order_id"), "customer_id",
                          F.concat(F.lit("order_"), F.col("status")).alias("event_type"),
                          "batch_no"))


def recent_events(events: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` newest events by (batch_no, lsn), ranked from 1 for the newest."""
    order = [F.col("batch_no").desc(), F.col("lsn").desc()]
    top = events.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "lsn", "order_id", "event_type", "batch_no")


def recent_order_events(spark: SparkSession, root: str) -> DataFrame:
    """The newest 200 order events, newest first by delivery."""
    return recent_events(order_events(feed(spark, root)))


def status_transitions(snapshot_orders: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Counts of (status before a change, status it sets) over each order's change chain.

    The previous change of each change comes from ``ordered_neighbours``, so an order with
    very many changes is spread over several tasks.
    """
    changes = C.decode(C.first_deliveries(feed_df.filter(F.col("table_name") == "orders")), "orders").select("id", "lsn", "op", "status")
    chained = ordered_neighbours(changes, ["id"], "lsn", ["op", "status"])
    with_snapshot = chained.join(
        snapshot_orders.select("id", F.col("status").alias("_snap_status")), "id", "left")
    from_status = (F.when(F.col("op") == "I", F.lit(None).cast("string"))
                    .when(F.col("_prev_op").isNull(), F.col("_snap_status"))
                    .when(F.col("_prev_op") == "D", F.lit(None).cast("string"))
                    .otherwise(F.col("_prev_status")))
    return (with_snapshot.filter(F.col("op").isin("I", "U"))
                         .groupBy(from_status.alias("from_status"), F.col("status").alias("to_status"))
                         .agg(F.count(F.lit(1)).alias("transitions")))


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status transitions of orders over the snapshot and the orders change stream."""
    return status_transitions(read_table(spark, root, "src_orders"), feed(spark, root))


def fulfilment_times(feed_df: DataFrame) -> DataFrame:
    """Placement, shipping, delivery and cancellation times of orders inserted in the feed."""
    orders = C.decode(C.first_deliveries(feed_df.filter(F.col("table_name") == "orders")), "orders").select("id", "lsn", "op", "status",
                                                                    "committed_at")

    def first_time(cond):
        return F.min_by("committed_at", F.when(cond, F.col("lsn")))

    per_order = (orders.groupBy("id")
                       .agg(first_time(F.col("op") == "I").alias("placed_at"),
                            first_time(F.col("status") == "shipped").alias("shipped_at"),
                            first_time(F.col("status") == "delivered").alias("delivered_at"),
                            first_time(F.col("status") == "cancelled").alias("cancelled_at"))
                       .filter(F.col("placed_at").isNotNull()))
    hours = F.timestamp_diff("MICROSECOND", F.col("placed_at"), F.col("delivered_at")) / 3.6e9
    return per_order.select(F.col("id").alias("order_id"), "placed_at", "shipped_at",
                            "delivered_at", "cancelled_at", hours.cast("double").alias("hours_to_delivery"))


def order_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    """For orders placed during the feed: when placed, shipped, delivered, cancelled."""
    return fulfilment_times(feed(spark, root))


def username_changes(feed_df: DataFrame) -> DataFrame:
    """Customer inserts and updates, once per lsn, with the username derived from the email."""
    customers = C.decode(C.first_deliveries(feed_df.filter(F.col("table_name") == "customers")), "customers", {"id": C.PAYLOAD_FIELDS["customers"]["id"],
                                                                    "email": C.PAYLOAD_FIELDS["customers"]["email"]})
    return (customers.filter(F.col("op").isin("I", "U"))
                     .select("lsn", "id", "email", derive_username("email").alias("username")))


# Reference SQL (DuckDB dialect) for the replication jobs; tests compare each job with it.
FIRST_DELIVERIES_SQL = """
first_deliveries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(json_extract_string(payload, '$.id') AS BIGINT) AS id,
           row_number() OVER (PARTITION BY lsn ORDER BY batch_no) AS rn
    FROM change_feed)
  WHERE rn = 1),
last_changes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY lsn DESC) AS rn
    FROM first_deliveries)
  WHERE rn = 1)
"""


def replica_sql(table: str, snapshot_sql: str | None, payload_cols: str) -> str:
    snap = "" if snapshot_sql is None else f"""
SELECT * FROM ({snapshot_sql}) s
WHERE s.id NOT IN (SELECT id FROM last_changes WHERE table_name = '{table}')
UNION ALL"""
    return f"""
WITH {FIRST_DELIVERIES_SQL}
{snap}
SELECT id, {payload_cols} FROM last_changes WHERE table_name = '{table}' AND op <> 'D'
"""


REPLICATE_CUSTOMERS_SQL = replica_sql(
    "customers",
    "SELECT id, first_name, last_name, email, address, CAST(NULL AS BOOLEAN) AS marketing_opt_in "
    "FROM src_customers",
    "json_extract_string(payload, '$.first_name') AS first_name, "
    "json_extract_string(payload, '$.last_name') AS last_name, "
    "json_extract_string(payload, '$.email') AS email, "
    "json_extract_string(payload, '$.address') AS address, "
    "CAST(json_extract(payload, '$.marketing_opt_in') AS BOOLEAN) AS marketing_opt_in")

REPLICATE_ORDERS_SQL = replica_sql(
    "orders", "SELECT id, customer_id, status FROM src_orders",
    "CAST(json_extract_string(payload, '$.customer_id') AS BIGINT) AS customer_id, "
    "json_extract_string(payload, '$.status') AS status")

REPAIRED_FEEDBACK_SNAPSHOT_SQL = """
SELECT id, order_id, rating, feedback_comment AS comments FROM src_feedback f
WHERE order_id IS NULL OR id = (SELECT min(id) FROM src_feedback g WHERE g.order_id = f.order_id)
"""

REPLICATE_FEEDBACK_SQL = replica_sql(
    "feedback", REPAIRED_FEEDBACK_SNAPSHOT_SQL,
    "CAST(json_extract_string(payload, '$.order_id') AS BIGINT) AS order_id, "
    "CAST(json_extract_string(payload, '$.rating') AS INTEGER) AS rating, "
    "json_extract_string(payload, '$.comments') AS comments")

REPLICATE_NEW_TABLES_SQL = replica_sql(
    "gift_cards", None,
    "CAST(json_extract_string(payload, '$.customer_id') AS BIGINT) AS customer_id, "
    "CAST(json_extract(payload, '$.balance') AS DOUBLE) AS balance, "
    "CAST(json_extract_string(payload, '$.issued_at') AS TIMESTAMP) AS issued_at")

CUSTOMER_COUNT_SQL = f"SELECT count(*) AS rows FROM ({REPLICATE_CUSTOMERS_SQL})"

REPLICA_TOMBSTONES_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT table_name, id, lsn, committed_at FROM last_changes WHERE op = 'D'
"""

REPLICATION_NET_CHANGES_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
snap AS (
  SELECT 'customers' AS table_name, id FROM src_customers
  UNION ALL SELECT 'orders', id FROM src_orders
  UNION ALL SELECT 'feedback', id FROM ({REPAIRED_FEEDBACK_SNAPSHOT_SQL})),
tables AS (SELECT * FROM (VALUES ('customers'), ('orders'), ('feedback'), ('gift_cards')) t(table_name)),
j AS (
  SELECT coalesce(s.table_name, l.table_name) AS table_name, s.id IS NOT NULL AS in_snap, l.op
  FROM snap s FULL OUTER JOIN (SELECT * FROM last_changes) l
    ON s.table_name = l.table_name AND s.id = l.id)
SELECT t.table_name,
       count(j.table_name) FILTER (WHERE NOT in_snap AND op IS NOT NULL AND op <> 'D') AS inserted,
       count(j.table_name) FILTER (WHERE in_snap AND op IS NOT NULL AND op <> 'D') AS updated,
       count(j.table_name) FILTER (WHERE in_snap AND op = 'D') AS deleted,
       count(j.table_name) FILTER (WHERE in_snap AND op IS NULL) AS unchanged
FROM tables t LEFT JOIN j ON j.table_name = t.table_name
GROUP BY t.table_name
"""

CHANGE_FEED_OP_COUNTS_SQL = """
SELECT table_name, op, count(*) AS deliveries, count(DISTINCT lsn) AS changes,
       count(DISTINCT CAST(json_extract_string(payload, '$.id') AS BIGINT)) AS keys,
       count(*) - count(DISTINCT lsn) AS redelivered
FROM change_feed GROUP BY table_name, op
"""

DAILY_CHANGE_VOLUME_SQL = """
SELECT CAST(committed_at AS DATE) AS day, table_name, count(DISTINCT lsn) AS changes,
       count(DISTINCT tx_id) AS transactions, count(DISTINCT lsn) FILTER (WHERE op = 'D') AS deletes
FROM change_feed GROUP BY 1, 2
"""

LATE_CHANGE_RECORDS_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT a.lsn, a.table_name, a.id, a.batch_no FROM first_deliveries a
WHERE EXISTS (SELECT 1 FROM first_deliveries b
              WHERE b.table_name = a.table_name AND b.id = a.id AND b.lsn > a.lsn
                AND b.batch_no < a.batch_no)
"""

ORDER_EVENTS_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT lsn, id AS order_id, CAST(json_extract_string(payload, '$.customer_id') AS BIGINT) AS customer_id,
       'order_' || json_extract_string(payload, '$.status') AS event_type, batch_no
FROM first_deliveries
WHERE table_name = 'orders' AND op IN ('I', 'U') AND json_extract_string(payload, '$.status') IS NOT NULL
"""

RECENT_ORDER_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY batch_no DESC, lsn DESC) AS rank, lsn, order_id, event_type, batch_no
  FROM ({ORDER_EVENTS_SQL}))
WHERE rank <= 200
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
ch AS (
  SELECT id, lsn, op, json_extract_string(payload, '$.status') AS status,
         lag(op) OVER (PARTITION BY id ORDER BY lsn) AS prev_op,
         lag(json_extract_string(payload, '$.status')) OVER (PARTITION BY id ORDER BY lsn) AS prev_status
  FROM first_deliveries WHERE table_name = 'orders')
SELECT CASE WHEN ch.op = 'I' THEN NULL
            WHEN prev_op IS NULL THEN s.status
            WHEN prev_op = 'D' THEN NULL
            ELSE prev_status END AS from_status,
       ch.status AS to_status, count(*) AS transitions
FROM ch LEFT JOIN src_orders s ON s.id = ch.id
WHERE ch.op IN ('I', 'U')
GROUP BY 1, 2
"""

ORDER_FULFILMENT_TIMES_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
o AS (SELECT id, lsn, op, committed_at, json_extract_string(payload, '$.status') AS status
      FROM first_deliveries WHERE table_name = 'orders'),
per AS (
  SELECT id AS order_id,
         arg_min(committed_at, lsn) FILTER (WHERE op = 'I') AS placed_at,
         arg_min(committed_at, lsn) FILTER (WHERE status = 'shipped') AS shipped_at,
         arg_min(committed_at, lsn) FILTER (WHERE status = 'delivered') AS delivered_at,
         arg_min(committed_at, lsn) FILTER (WHERE status = 'cancelled') AS cancelled_at
  FROM o GROUP BY id)
SELECT *, epoch_us(delivered_at - placed_at) / 3600000000.0 AS hours_to_delivery
FROM per WHERE placed_at IS NOT NULL
"""

USERNAME_CHANGES_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT lsn, id, json_extract_string(payload, '$.email') AS email,
       CASE WHEN strpos(json_extract_string(payload, '$.email'), '@') > 0
            THEN split_part(json_extract_string(payload, '$.email'), '@', 1) END AS username
FROM first_deliveries WHERE table_name = 'customers' AND op IN ('I', 'U')
"""

ORDER_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS orders FROM ({REPLICATE_ORDERS_SQL}) GROUP BY status
"""

REPLAY_USERNAME_BACKFILL_SQL = f"""
SELECT id, email, CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 1) END AS username
FROM ({REPLICATE_CUSTOMERS_SQL})
"""

ROUTE_CHANGE_FEED_SQL = """
WITH keys AS (
  SELECT table_name, count(DISTINCT k) AS fields
  FROM (SELECT table_name, unnest(json_keys(payload)) AS k FROM change_feed WHERE op IN ('I', 'U'))
  GROUP BY table_name)
SELECT f.table_name, count(DISTINCT lsn) AS changes,
       count(DISTINCT CAST(json_extract_string(payload, '$.id') AS BIGINT)) AS keys,
       CAST(coalesce(max(keys.fields), 1) AS INTEGER) AS fields
FROM change_feed f LEFT JOIN keys ON keys.table_name = f.table_name
GROUP BY f.table_name
"""


def gift_card_balances_of(gift_cards: DataFrame) -> DataFrame:
    """Live gift cards per customer: cards, total balance, first and last issue time."""
    return (gift_cards.groupBy("customer_id")
                      .agg(F.count(F.lit(1)).alias("cards"),
                           F.sum("balance").alias("balance"),
                           F.min("issued_at").alias("first_issued_at"),
                           F.max("issued_at").alias("last_issued_at")))


def gift_card_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the live replicated gift cards and their total balance."""
    return gift_card_balances_of(replicated_table(spark, root, "gift_cards"))


def batch_lag(feed_df: DataFrame) -> DataFrame:
    """Per delivery batch: changes first delivered in it, redeliveries, and commit-time spread.

    ``lag_hours`` is the time from the oldest commit first delivered in the batch to the
    newest: how far behind the batch's oldest change was delivered.
    """
    firsts = C.first_deliveries(feed_df).select("lsn", F.col("batch_no").alias("_first"))
    marked = feed_df.join(firsts, "lsn").withColumn("_is_first", F.col("batch_no") == F.col("_first"))
    oldest = F.min(F.when(F.col("_is_first"), F.col("committed_at")))
    newest = F.max(F.when(F.col("_is_first"), F.col("committed_at")))
    return (marked.groupBy("batch_no")
                  .agg(F.count_distinct(F.when(F.col("_is_first"), F.col("lsn"))).alias("changes"),
                       F.count(F.lit(1)).alias("_rows"),
                       oldest.alias("oldest_commit"), newest.alias("newest_commit"))
                  .select("batch_no", "changes", (F.col("_rows") - F.col("changes")).alias("redeliveries"),
                          "oldest_commit", "newest_commit")
                  .withColumn("lag_hours",
                              F.timestamp_diff("MICROSECOND", F.col("oldest_commit"),
                                               F.col("newest_commit")) / 3.6e9))


def replication_batch_lag(spark: SparkSession, root: str) -> DataFrame:
    """How much each delivery batch carried and how old its oldest change was."""
    return batch_lag(feed(spark, root))


GIFT_CARD_BALANCES_SQL = f"""
SELECT customer_id, count(*) AS cards, sum(balance) AS balance,
       min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at
FROM ({REPLICATE_NEW_TABLES_SQL}) GROUP BY customer_id
"""

REPLICATION_BATCH_LAG_SQL = """
WITH firsts AS (SELECT lsn, min(batch_no) AS first_batch FROM change_feed GROUP BY lsn),
marked AS (
  SELECT f.*, f.batch_no = firsts.first_batch AS is_first
  FROM change_feed f JOIN firsts USING (lsn))
SELECT batch_no,
       count(DISTINCT lsn) FILTER (WHERE is_first) AS changes,
       count(*) - count(DISTINCT lsn) FILTER (WHERE is_first) AS redeliveries,
       min(committed_at) FILTER (WHERE is_first) AS oldest_commit,
       max(committed_at) FILTER (WHERE is_first) AS newest_commit,
       epoch_us(max(committed_at) FILTER (WHERE is_first) - min(committed_at) FILTER (WHERE is_first))
         / 3600000000.0 AS lag_hours
FROM marked GROUP BY batch_no
"""


DWELL_QUANTILES = (0.5, 0.9)
DWELL_ACCURACY = 10_000


def dwell_times(feed_df: DataFrame) -> DataFrame:
    """Per order status: how long orders stayed in it before their next change.

    Each insert or update sets a status; its dwell is the time to the order's next change
    (found with ``ordered_neighbours``, so a busy order is spread over tasks). Changes with no
    later change are still open and not counted. Percentiles come from mergeable sketches,
    so no status collects its values in one place.
    """
    orders = C.decode(C.first_deliveries(feed_df.filter(F.col("table_name") == "orders")), "orders").select(
        "id", "lsn", "op", "status", "committed_at")
    chained = ordered_neighbours(orders, ["id"], "lsn", ["committed_at"])
    hours = F.timestamp_diff("MICROSECOND", F.col("committed_at"), F.col("_next_committed_at")) / 3.6e9
    spans = (chained.filter(F.col("op").isin("I", "U") & F.col("_next_committed_at").isNotNull())
                    .select("status", hours.alias("hours")))
    quantiles = F.percentile_approx("hours", list(DWELL_QUANTILES), DWELL_ACCURACY)
    return (spans.groupBy("status")
                 .agg(F.count(F.lit(1)).alias("spans"), F.avg("hours").alias("mean_hours"),
                      quantiles.alias("_q"))
                 .select("status", "spans", "mean_hours",
                         F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours")))


def status_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """How long replicated orders stay in each status between changes."""
    return dwell_times(feed(spark, root))
