"""User-written per-record transforms over the replicated change feed.

A transform receives the feed's changes (one row per lsn, first delivery) and may alter a
record or return several records, possibly for other tables. Each output row is a record
``(table_name, payload)`` with the change's lsn, op, batch_no and row id carried along.

Two ways to write one:

* ``fan_out`` with Column expressions: each change yields the non-null records among a list
  of struct Columns, exploded with ``inline``. Everything stays in the JVM.
* ``python_record_transform`` for arbitrary Python: a function from one record (a dict) to a
  list of records, run with ``mapInPandas`` on Arrow batches of each partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.text import derive_username
from cartwright.operators.changes import first_deliveries, payload_id
from cartwright.sources.tables import read_table

RECORD_COLUMNS = ("lsn", "op", "batch_no", "source_table", "source_id", "table_name", "payload")
RECORD_SCHEMA = ("lsn bigint, op string, batch_no int, source_table string, source_id bigint, table_name string, "
                 "payload string")
PAYLOAD_MAP = "map<string, variant>"


def record(table: Column | str, payload: Column) -> Column:
    """One output record: destination table name and JSON payload text."""
    name = F.lit(table) if isinstance(table, str) else table
    return F.struct(name.alias("table_name"), payload.alias("payload"))


def fan_out(changes: DataFrame, records: list[Column]) -> DataFrame:
    """Each change becomes its non-null records (null entries drop the record)."""
    kept = F.filter(F.array(*records), lambda r: r.isNotNull())
    return changes.select("lsn", "op", "batch_no", F.col("table_name").alias("source_table"),
                          payload_id().alias("source_id"), F.inline(kept))


def with_payload_field(payload: Column, name: str, value: Column) -> Column:
    """The JSON object text with top-level field ``name`` set; nested values keep their shape."""
    fields = F.map_filter(F.from_json(payload, PAYLOAD_MAP), lambda key, _: key != name)
    extra = F.from_json(F.to_json(F.struct(value.alias(name)), {"ignoreNullFields": "false"}),
                        PAYLOAD_MAP)
    return F.to_json(F.map_concat(fields, extra))


def username_and_order_events(changes: DataFrame) -> DataFrame:
    """Example transform: usernames on customer records, and an event record per order status.

    Customer inserts and updates are altered to carry ``username``; order inserts and
    updates with a status also emit an ``order_events`` record; every other change passes
    through unchanged.
    """
    table, op = F.col("table_name"), F.col("op")
    email = F.get_json_object("payload", "$.email")
    status = F.get_json_object("payload", "$.status")
    is_customer_upsert = (table == "customers") & op.isin("I", "U")
    is_order_status = (table == "orders") & op.isin("I", "U") & status.isNotNull()
    altered = F.when(is_customer_upsert,
                     with_payload_field(F.col("payload"), "username", derive_username(email)))
    event = F.to_json(F.struct(F.get_json_object("payload", "$.id").cast("bigint").alias("order_id"),
                               F.get_json_object("payload", "$.customer_id").cast("bigint")
                                .alias("customer_id"),
                               F.concat(F.lit("order_"), status).alias("event_type")),
                     {"ignoreNullFields": "false"})
    return fan_out(changes, [
        record(table, F.coalesce(altered, F.col("payload"))),
        F.when(is_order_status, record("order_events", event)),
    ])


def pass_through(changes: DataFrame) -> DataFrame:
    """The transform that leaves every change as it is."""
    return fan_out(changes, [record(F.col("table_name"), F.col("payload"))])


def python_record_transform(fn: Callable[[dict], list[dict]]) -> Callable[[DataFrame], DataFrame]:
    """Wrap a per-record Python function as a transform run with ``mapInPandas``.

    ``fn`` gets ``{"table_name", "op", "lsn", "batch_no", "payload": dict}`` and returns a
    list of ``{"table_name", "payload": dict}`` records (empty to drop the change).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                change = {"table_name": row.table_name, "op": row.op, "lsn": row.lsn,
                          "batch_no": row.batch_no, "payload": json.loads(row.payload)}
                source_id = change["payload"].get("id")
                for rec in fn(change):
                    out.append((row.lsn, row.op, row.batch_no, row.table_name, source_id, rec["table_name"],
                                json.dumps(rec["payload"], ensure_ascii=False, separators=(",", ":"))))
            records = pd.DataFrame(out, columns=list(RECORD_COLUMNS))
            # Snapshot rows have no lsn or batch_no, so these stay integers that may be missing.
            yield records.astype({"lsn": "Int64", "batch_no": "Int32", "source_id": "Int64"})

    def transform(changes: DataFrame) -> DataFrame:
        return changes.select("lsn", "op", "batch_no", "table_name", "payload").mapInPandas(run, RECORD_SCHEMA)

    return transform


def apply_transform(feed: DataFrame, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``transform`` on every change of the feed, once per lsn."""
    return transform(first_deliveries(feed))


def custom_event_transform(spark: SparkSession, root: str) -> DataFrame:
    """Every replicated change through the example user transform, one row per record."""
    return apply_transform(read_table(spark, root, "change_feed"), username_and_order_events)
