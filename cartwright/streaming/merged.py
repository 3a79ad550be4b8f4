"""Replicate several databases into one destination that merges their tables of the same name.

Ids and log positions of different databases have nothing to do with each other, so each row is
known by its database and id, and only changes of its own database can touch it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import changes as C
from cartwright.operators.dedup import first_per_key
from cartwright.plans import replication as R
from cartwright.session import new_run_dir
from cartwright.sources.table_group import BUCKETS, TableGroup, bucket_of, touched_buckets, union
from cartwright.sources.tables import stream_table
from cartwright.streaming.replication import payload_fields
from cartwright.streaming.runner import run_available
from cartwright.streaming.shop import shop_snapshots

SOURCE = "source_database"
# What the merged listing shows of each table besides its id.
SHOWN = {
    "customers": {"email": "string"},
    "orders": {"customer_id": "long", "status": "string", "amount": "decimal(10,2)", "currency": "string"},
    "feedback": {"order_id": "long", "rating": "int"},
    "gift_cards": {"customer_id": "long"},
}


class MergedSink:
    """``foreachBatch`` handler for changes of several databases, told apart by ``source_database``.

    Each table has the columns of all databases; those that a database lacks are null in its rows.
    All tables of a micro-batch are published by one commit.
    """

    def __init__(self, spark: SparkSession, dest: str, buckets: int = BUCKETS):
        self.group = TableGroup(spark, dest)
        self.bucket = bucket_of("id", buckets)

    def load_snapshots(self, source: str, snapshots: dict[str, DataFrame]) -> None:
        """The tables of ``source`` as they stood before its first change; once per destination."""
        if self.group.version >= 0:
            return
        change = self.group.change()
        for table, rows in snapshots.items():
            change.write(table, C.snapshot_state(rows).withColumn(SOURCE, F.lit(source)), self.bucket, replace=True)
        change.commit()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.group.applied(batch_id):
            return
        batch, change = batch.persist(), self.group.change()
        try:
            for table in sorted(r[0] for r in batch.select("table_name").distinct().collect()):
                fields, spellings = payload_fields(batch, table)
                changes = C.decode(batch, table, fields, (*C.CHANGE_META, SOURCE), spellings)
                old = self.group.read(table, touched_buckets(changes, self.bucket))
                last = first_per_key(union([old, changes]), [SOURCE, "id"], [F.col("lsn").desc_nulls_last()])
                change.write(table, last, self.bucket, replace=True)
            change.commit(batch_id)
        finally:
            batch.unpersist()

    def live(self, table: str) -> DataFrame:
        """The rows of a merged table that their database has not deleted."""
        return C.live_rows(self.group.read(table))


def merge_source_databases(spark: SparkSession, root: str, dest: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the shop's and the outlet's database; one row per live row of every merged table.

    A second run with the same ``dest`` goes on where the first one stopped.
    """
    dest = dest or new_run_dir(spark, "merge_source_databases")
    sink = MergedSink(spark, f"{dest}/tables")
    sink.load_snapshots("shop", shop_snapshots(spark, root))
    feeds = [stream_table(spark, root, feed, max_files_per_trigger).withColumn(SOURCE, F.lit(source))
             for feed, source in (("change_feed", "shop"), ("outlet_feed", "outlet"))]
    run_available(union(feeds), sink, f"{dest}/_checkpoints/merged")
    columns = {name: kind for shown in SHOWN.values() for name, kind in shown.items()}
    names = ("email", "customer_id", "status", "amount", "currency", "order_id", "rating")
    parts = []
    for table in sorted(sink.group.tables):
        rows = sink.live(table)
        known = [name for name in SHOWN.get(table, ()) if name in rows.columns]
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col(SOURCE).alias("source"), "id", *[
            (F.col(name) if name in known else F.lit(None)).cast(columns[name]).alias(name) for name in names]))
    return union(parts)


def _text(name: str, kind: str = "VARCHAR") -> str:
    return f"CAST(json_extract_string(payload, '$.{name}') AS {kind}) AS {name}"


def _outlet_sql(table: str, columns: str) -> str:
    return R.replica_sql(table, None, columns).replace("FROM change_feed", "FROM outlet_feed")


MERGE_SOURCE_DATABASES_SQL = f"""
SELECT 'customers' AS table_name, 'shop' AS source, id, email, NULL::BIGINT AS customer_id, NULL::VARCHAR AS status,
       NULL::DECIMAL(10,2) AS amount, NULL::VARCHAR AS currency, NULL::BIGINT AS order_id, NULL::INTEGER AS rating
FROM ({R.REPLICATE_CUSTOMERS_SQL})
UNION ALL SELECT 'orders', 'shop', id, NULL, customer_id, status, NULL, NULL, NULL, NULL FROM ({R.REPLICATE_ORDERS_SQL})
UNION ALL SELECT 'feedback', 'shop', id, NULL, NULL, NULL, NULL, NULL, order_id, rating FROM ({R.REPLICATE_FEEDBACK_SQL})
UNION ALL SELECT 'gift_cards', 'shop', id, NULL, customer_id, NULL, NULL, NULL, NULL, NULL FROM ({R.REPLICATE_NEW_TABLES_SQL})
UNION ALL SELECT 'customers', 'outlet', id, email, NULL, NULL, NULL, NULL, NULL, NULL
FROM ({_outlet_sql("customers", _text("email"))})
UNION ALL SELECT 'orders', 'outlet', id, NULL, customer_id, status, amount, currency, NULL, NULL
FROM ({_outlet_sql("orders", ", ".join([_text("customer_id", "BIGINT"), _text("status"), _text("amount", "DECIMAL(10,2)"),
                                        _text("currency")]))})
UNION ALL SELECT 'feedback', 'outlet', id, NULL, NULL, NULL, NULL, NULL, order_id, rating
FROM ({_outlet_sql("feedback", ", ".join([_text("order_id", "BIGINT"), _text("rating", "INTEGER")]))})
"""
