"""Replicate a whole database through one user transform that may also write to other tables.

Snapshot rows and changes take the same way: a transform turns each into records. A record for the
row's own table updates the replica, where the highest lsn decides. A record for another table is
added there once per source row and lsn, so redeliveries, replayed batches and a later replay of
history add nothing twice. All tables of a micro-batch are published by one commit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.operators import changes as C
from cartwright.operators.dedup import first_per_key
from cartwright.plans import replication as R
from cartwright.plans.event_transforms import fan_out, pass_through, record, username_and_order_events
from cartwright.session import new_run_dir
from cartwright.sources.table_group import BUCKETS, GroupChange, TableGroup, bucket_of, touched_buckets, union
from cartwright.sources.tables import stream_table
from cartwright.streaming.replication import payload_fields
from cartwright.streaming.runner import run_available, start_stream

Transform = Callable[[DataFrame], DataFrame]
SNAPSHOT_TABLES = ("customers", "orders", "feedback")
RECORD_KEY = ("source_table", "source_id", "lsn", "nth")


def snapshot_changes(rows: DataFrame, table: str) -> DataFrame:
    """Snapshot rows in the form of changes that came before every lsn."""
    return rows.select(F.lit(None).cast("long").alias("lsn"), F.lit("I").alias("op"),
                       F.lit(None).cast("int").alias("batch_no"), F.lit(table).alias("table_name"),
                       F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("payload"))


def deployed_after(batch_no: int, transform: Transform) -> Transform:
    """``transform`` for changes delivered after ``batch_no``; earlier ones pass unchanged."""
    def run(changes: DataFrame) -> DataFrame:
        later = F.coalesce(F.col("batch_no") > batch_no, F.lit(False))
        return transform(changes.filter(later)).unionByName(pass_through(changes.filter(~later)))
    return run


def targets_of(records: DataFrame, own: Column) -> list[Row]:
    """The tables that ``records`` go to, each with its payload keys and range of lsns, in one pass.

    Records for the row's own table and those from other tables count as two targets. The keys are
    those of inserts and updates, a small bounded set.
    """
    keys = F.when(F.col("op").isin("I", "U"), F.json_object_keys("payload"))
    return (records.select("table_name", own.alias("own"), "lsn", F.explode_outer(keys).alias("key"))
            .groupBy("table_name", "own")
            .agg(F.collect_set("key").alias("payload_keys"), F.min("lsn").alias("first_lsn"),
                 F.max("lsn").alias("last_lsn"), F.max(F.isnull("lsn")).alias("has_snapshot")).collect())


class DatabaseSink:
    """``foreachBatch`` handler for changes of many tables; ``wanted`` may narrow these down.

    ``buckets`` is the number of parts that each replicated table is kept in. A batch rewrites the
    parts that its rows fall into, so large tables want many.
    """

    def __init__(self, spark: SparkSession, dest: str, transform: Transform = pass_through,
                 wanted: Iterable[str] | None = None, buckets: int = BUCKETS):
        self.group = TableGroup(spark, f"{dest}/tables")
        self.transform = transform
        self.wanted = None if wanted is None else list(wanted)
        self.buckets = buckets

    def load_snapshots(self, snapshots: dict[str, DataFrame]) -> None:
        """Send the tables as they stood before the first change through the transform."""
        if self.group.version < 0:
            self.apply(union([snapshot_changes(rows, table) for table, rows in snapshots.items()]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.group.applied(batch_id):
            return
        if self.wanted is not None:
            batch = batch.filter(F.col("table_name").isin(self.wanted))
        self.apply(C.first_deliveries(batch), batch_id)

    def apply(self, changes: DataFrame, batch_id: int | None = None, transform: Transform | None = None) -> None:
        """Write the records of ``changes`` to all their tables and publish these together."""
        records = (transform or self.transform)(changes).persist()
        change = self.group.change()
        own = F.col("table_name") == F.col("source_table")
        try:
            for target in sorted(targets_of(records, own), key=lambda t: (t.table_name, t.own)):
                write = self.merge if target.own else self.add_once
                write(change, target, records.filter(own if target.own else ~own))
            change.commit(batch_id)
        finally:
            records.unpersist()

    def merge(self, change: GroupChange, target: Row, records: DataFrame) -> None:
        """Update the buckets that hold the changed rows; of equal lsns the newest record wins."""
        table = target.table_name
        fields, spellings = payload_fields(records, table, keys=target.payload_keys)
        rows = (C.decode(records, table, fields, ("lsn", "op", "batch_no"), spellings)
                .withColumn(C.INGESTED_AT, F.localtimestamp()))
        bucket = bucket_of("id", self.buckets)
        old = self.group.read(table, touched_buckets(rows, bucket)) if table in self.group.tables else None
        both = union([rows.withColumn("_new", F.lit(1)), None if old is None else old.withColumn("_new", F.lit(0))])
        last = first_per_key(both, ["id"], [F.col("lsn").desc_nulls_last(), F.col("_new").desc()])
        change.write(table, last.drop("_new"), bucket, replace=True)

    def add_once(self, change: GroupChange, target: Row, records: DataFrame) -> None:
        """Add the records that no earlier batch or replay has added.

        Each batch is kept together, and only files that hold lsns of its range are compared with it.
        """
        table = target.table_name
        fields, spellings = payload_fields(records, table, keys=target.payload_keys)
        of_change = Window.partitionBy("source_table", "source_id", "lsn").orderBy("payload")
        numbered = records.filter(F.col("table_name") == table).withColumn("nth", F.row_number().over(of_change))
        rows = (C.decode(numbered, table, fields, RECORD_KEY, spellings)
                .withColumn(C.INGESTED_AT, F.localtimestamp()))
        old = self.group.read(table)
        if old is not None:
            near = F.col("lsn").between(target.first_lsn, target.last_lsn)
            old = old.filter(near | F.isnull("lsn") if target.has_snapshot else near)
            rows = rows.join(old, C.null_safe_on(rows, old, RECORD_KEY), "left_anti")
        change.write(table, rows, F.lit(0), replace=False)

    def table(self, name: str) -> DataFrame:
        """The rows of a table without tombstones; none, with an id alone, before any arrived."""
        rows = self.group.read(name)
        if rows is None:
            return self.group.spark.createDataFrame([], "id long")
        return C.live_rows(rows) if "op" in rows.columns else rows


def shop_snapshots(spark: SparkSession, root: str, tables: Iterable[str] = SNAPSHOT_TABLES) -> dict[str, DataFrame]:
    found = {table: R.snapshot_of(spark, root, table) for table in tables}
    return {table: rows for table, rows in found.items() if rows is not None}


def follow_shop(spark: SparkSession, root: str, dest: str, every: float,
                transform: Transform = username_and_order_events) -> StreamingQuery:
    """Keep a replica of the shop database in ``dest`` current until the query is stopped.

    ``every`` is the time between two looks for new changes, in seconds.
    """
    sink = DatabaseSink(spark, dest, transform)
    sink.load_snapshots(shop_snapshots(spark, root))
    return start_stream(stream_table(spark, root, "change_feed"), sink, f"{dest}/_checkpoints/shop", every=every)


def replicate_shop_with_transform(spark: SparkSession, root: str, dest: str | None = None,
                                  transform: Transform = username_and_order_events,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Replicate every table through one transform; one row per row of every destination table.

    The transform given by default adds usernames to customers and emits an event per order status.
    A second run with the same ``dest`` goes on where the first one stopped, and ``follow_shop``
    does so without end.
    """
    dest = dest or new_run_dir(spark, "replicate_shop")
    sink = DatabaseSink(spark, dest, transform)
    sink.load_snapshots(shop_snapshots(spark, root))
    run_available(stream_table(spark, root, "change_feed", max_files_per_trigger), sink, f"{dest}/_checkpoints/shop")
    nothing = F.lit(None)
    parts = [spark.createDataFrame([], "table_name string, id long, lsn long, username string, event_type string")]
    for name in sorted(sink.group.tables):
        rows = sink.table(name)
        event, with_name = name == "order_events", name == "customers" and "username" in rows.columns
        parts.append(rows.select(
            F.lit(name).alias("table_name"), F.col("order_id" if event else "source_id" if "source_id" in rows.columns
                                                   else "id").alias("id"),
            (F.col("lsn") if "source_id" in rows.columns else nothing.cast("long")).alias("lsn"),
            (F.col("username") if with_name else nothing.cast("string")).alias("username"),
            (F.col("event_type") if event else nothing.cast("string")).alias("event_type")))
    return union(parts)


def order_event_records(changes: DataFrame) -> DataFrame:
    """The transform that emits an event for each order inserted or updated with a status."""
    status = F.get_json_object("payload", "$.status")
    event = F.to_json(F.struct(
        C.payload_id().alias("order_id"), F.get_json_object("payload", "$.customer_id").cast("long").alias("customer_id"),
        F.concat(F.lit("order_"), status).alias("event_type")), {"ignoreNullFields": "false"})
    is_event = (F.col("table_name") == "orders") & F.col("op").isin("I", "U") & status.isNotNull()
    return fan_out(changes, [record(F.col("table_name"), F.col("payload")),
                             F.when(is_event, record("order_events", event))])


def backfill(spark: SparkSession, root: str, sink: DatabaseSink, table: str, transform: Transform,
             deploy_batch: int) -> None:
    """Replay the snapshot of ``table`` and its changes up to ``deploy_batch`` through ``transform``.

    Records that the stream or an earlier replay has written are not added again, and rows changed
    since stay as they are. The result is published whole.
    """
    earlier = R.feed(spark, root).filter((F.col("table_name") == table) & (F.col("batch_no") <= deploy_batch))
    changes = C.first_deliveries(earlier).select("lsn", "op", "batch_no", "table_name", "payload")
    snapshots = shop_snapshots(spark, root, [table])
    sink.apply(union([changes, *(snapshot_changes(rows, table) for rows in snapshots.values())]), transform=transform)


def backfill_replicated_table(spark: SparkSession, root: str, dest: str | None = None, table: str = "orders",
                              transform: Transform = order_event_records, deploy_batch: int | None = None,
                              emitted: str = "order_events") -> DataFrame:
    """Deploy ``transform`` on a running replica of ``table``, then send its history through it.

    Until batch ``deploy_batch`` (default: half of the feed's batches) changes pass unchanged.
    Returns the table ``emitted``, the same for every deploy batch.
    """
    dest = dest or new_run_dir(spark, "backfill_replicated_table")
    if deploy_batch is None:
        bounds = R.feed(spark, root).agg(F.min("batch_no"), F.max("batch_no")).first()
        deploy_batch = ((bounds[0] or 0) + (bounds[1] or 0)) // 2
    sink = DatabaseSink(spark, dest, wanted=[table])
    sink.load_snapshots(shop_snapshots(spark, root, [table]))
    sink.transform = deployed_after(deploy_batch, transform)
    run_available(stream_table(spark, root, "change_feed"), sink, f"{dest}/_checkpoints/{table}")
    backfill(spark, root, sink, table, transform, deploy_batch)
    rows = sink.table(emitted)
    names = C.PAYLOAD_FIELDS.get(emitted) or [c for c in rows.columns if c not in (*RECORD_KEY, C.INGESTED_AT)]
    return rows.select("lsn", *names)


SHOP_WITH_TRANSFORM_SQL = f"""
SELECT 'customers' AS table_name, id, NULL::BIGINT AS lsn,
       CASE WHEN contains(email, '@') THEN split_part(email, '@', 1) END AS username, NULL::VARCHAR AS event_type
FROM ({R.REPLICATE_CUSTOMERS_SQL})
UNION ALL SELECT 'orders', id, NULL, NULL, NULL FROM ({R.REPLICATE_ORDERS_SQL})
UNION ALL SELECT 'feedback', id, NULL, NULL, NULL FROM ({R.REPLICATE_FEEDBACK_SQL})
UNION ALL SELECT 'gift_cards', id, NULL, NULL, NULL FROM ({R.REPLICATE_NEW_TABLES_SQL})
UNION ALL SELECT 'order_events', order_id, lsn, NULL, event_type FROM ({R.ORDER_EVENTS_SQL})
UNION ALL SELECT 'order_events', id, NULL, NULL, 'order_' || status FROM src_orders WHERE status IS NOT NULL
"""

BACKFILLED_ORDER_EVENTS_SQL = f"""
SELECT lsn, order_id, customer_id, event_type FROM ({R.ORDER_EVENTS_SQL})
UNION ALL SELECT NULL, id, customer_id, 'order_' || status FROM src_orders WHERE status IS NOT NULL
"""
