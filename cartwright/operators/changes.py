"""Change-feed building blocks: decode payloads, drop redeliveries, merge onto a snapshot.

A change row carries its table, op ('I', 'U', 'D'), a log position ``lsn`` (higher is later
for one row key), the delivery ``batch_no`` and a JSON ``payload``. For each row key the
change with the highest lsn decides: a delete removes the row, an insert or update sets it
to the payload. Snapshot rows are older than every change. Because the decision depends only
on lsn, redelivered and late changes cannot alter the result, whatever the batching.

Every "winner per key" step is a ``row_number`` top-1, which Spark pre-reduces before the
shuffle, so a row updated millions of times still costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators.dedup import asc_last, desc_last, first_per_key

# Declared payload fields of each replicated table, in destination column order.
PAYLOAD_FIELDS: dict[str, dict[str, T.DataType]] = {
    "customers": {"id": T.LongType(), "first_name": T.StringType(), "last_name": T.StringType(),
                  "email": T.StringType(), "address": T.StringType(),
                  "marketing_opt_in": T.BooleanType()},
    "orders": {"id": T.LongType(), "customer_id": T.LongType(), "status": T.StringType()},
    "feedback": {"id": T.LongType(), "order_id": T.LongType(), "rating": T.IntegerType(),
                 "comments": T.StringType()},
    "gift_cards": {"id": T.LongType(), "customer_id": T.LongType(), "balance": T.DoubleType(),
                   "issued_at": T.StringType()},
    "order_events": {"order_id": T.LongType(), "customer_id": T.LongType(), "event_type": T.StringType()},
}
KNOWN_TABLES = ("customers", "orders", "feedback")
CHANGE_META = ("lsn", "op", "batch_no", "committed_at", "tx_id")
INGESTED_AT = "_ingested_at"


def payload_id(payload: Column | str = "payload") -> Column:
    """The row key (``id``) of a change payload."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.get_json_object(p, "$.id").cast("bigint")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per lsn: its first delivery (lowest batch_no); redeliveries are dropped."""
    return first_per_key(feed, ["lsn"], asc_last("batch_no"))


def payload_schema(fields: Mapping[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields.items()])


def payload_column(field: str) -> str:
    """The column of a payload field: its name, or ``payload_<name>`` if that names metadata."""
    return f"payload_{field}" if field.lower() in (*CHANGE_META, INGESTED_AT) else field


def decode(feed: DataFrame, table: str, fields: Mapping[str, T.DataType] | None = None,
           meta: Sequence[str] = CHANGE_META,
           spellings: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Changes of ``table`` with the payload's fields as typed columns.

    A nested object read as a string field keeps its JSON text; a key missing from the
    payload gives null. ``spellings`` lists other keys that give a field's value where its own
    key is missing, for keys that differ only in case.
    """
    fields = fields if fields is not None else PAYLOAD_FIELDS[table]
    parsed = F.from_json("payload", payload_schema(fields))
    spellings = spellings or {}

    def value(name: str) -> Column:
        others = [F.get_json_object("payload", f"$['{key}']").cast(fields[name])
                  for key in spellings.get(name, ())]
        return F.coalesce(F.col("_p")[name], *others).alias(payload_column(name))

    return (feed.filter(F.col("table_name") == table)
                .select(*meta, "payload", parsed.alias("_p"))
                .select(*meta, *[value(name) for name in fields]))


def last_change_per_key(changes: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """The change with the highest lsn per key (deletes included)."""
    return first_per_key(changes, list(keys), desc_last("lsn"))


def merge_changes(state: DataFrame, changes: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """The new state: for each key the row with the highest lsn among state and changes.

    ``state`` rows carry ``lsn`` and ``op`` like changes (snapshot rows have a null lsn, so
    any change beats them); deletes stay as tombstones so a late older change cannot revive
    the row. Columns absent on one side are null.
    """
    both = state.unionByName(changes, allowMissingColumns=True)
    return last_change_per_key(both, keys)


def live_rows(state: DataFrame) -> DataFrame:
    """The rows of a state that are not tombstones."""
    return state.filter(F.col("op").isNull() | (F.col("op") != "D"))


def snapshot_state(snapshot: DataFrame) -> DataFrame:
    """A snapshot as state rows: older than every change (null lsn), not deleted."""
    return snapshot.select("*", F.lit(None).cast("bigint").alias("lsn"),
                           F.lit(None).cast("string").alias("op"))


def apply_changes(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Live rows after applying ``changes`` to ``snapshot`` (highest lsn per key decides)."""
    return live_rows(merge_changes(snapshot_state(snapshot), changes, keys))


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(state: DataFrame, batch: DataFrame, keys: Sequence[str],
           pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The new state after a batch: rows of untouched keys pass through, touched keys re-pick.

    Only keys present in ``batch`` can change, so the state is split by them: rows of other
    keys are copied as they are (a filter on each state partition, without a shuffle of the
    state, when Spark measures the batch's keys as small enough to broadcast), and ``pick`` chooses among the touched keys' old and new rows. Keys compare null-safely,
    so a null key is one group, as in the batch models.
    """
    touched = batch.select(*keys).distinct()
    untouched = state.join(touched, null_safe_on(state, touched, keys), "left_anti")
    old = state.join(touched, null_safe_on(state, touched, keys), "left_semi")
    contenders = old.unionByName(batch, allowMissingColumns=True)
    return untouched.unionByName(pick(contenders), allowMissingColumns=True)
