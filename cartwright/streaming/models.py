"""The cleaning models kept current while raw rows arrive as streams.

Each sink keeps the winning raw row per key (the same total order as the batch model), so
an arriving row replaces the kept one only when it wins; the cleaned table is derived from
that state and published as a new whole version after every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators.changes import null_safe_on, upsert
from cartwright.operators.dedup import asc_last, first_per_key, lowest_per_key
from cartwright.plans import models as M
from cartwright.plans.source_jobs import FEEDBACK_COLUMNS
from cartwright.schemas import CUSTOMERS_RAW, ORDERS_RAW
from cartwright.session import new_run_dir
from cartwright.sources.tables import read_table, stream_table
from cartwright.sources.versioned import VersionedTable
from cartwright.streaming.runner import run_available


class WinnerSink:
    """``foreachBatch`` handler: merge a batch into the kept rows, publish the cleaned table.

    Only the batch's keys are re-picked; kept rows of other keys are copied unchanged.
    """

    def __init__(self, spark: SparkSession, dest: str, state_name: str, output_name: str,
                 pick, clean, prepare=None, keys=()):
        self.prepare = prepare
        self.keys = list(keys)
        self.state = VersionedTable(spark, dest, state_name)
        self.output = VersionedTable(spark, dest, output_name)
        self.pick = pick
        self.clean = clean

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.applied(batch_id):
            return
        if self.prepare is not None:
            batch = self.prepare(batch)
        if self.state.exists():
            kept = upsert(self.state.read(), batch, self.keys, self.pick)
        else:
            kept = self.pick(batch)
        self.output.publish(self.clean(kept), batch_id)
        self.state.publish(kept, batch_id)


def _run_winner_stream(spark, root, table, dest, job, pick, clean, max_files_per_trigger,
                       prepare=None, keys=()):
    dest = dest or new_run_dir(spark, job)
    sink = WinnerSink(spark, dest, f"{table}_kept", job, pick, clean, prepare, keys)
    run_available(stream_table(spark, root, table, max_files_per_trigger), sink,
                  f"{dest}/_checkpoints/{job}")
    return sink.output.read()


def stream_cleaned_customers(spark: SparkSession, root: str, dest: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """cleaned_customers maintained while customers_raw rows arrive."""
    return _run_winner_stream(spark, root, "customers_raw", dest, "cleaned_customers",
                              M.latest_customer_versions, M.clean_customer_columns,
                              max_files_per_trigger, keys=["customer_id"])


def stream_cleaned_orders(spark: SparkSession, root: str, dest: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """cleaned_orders maintained while orders_raw rows arrive, late rows included."""
    return _run_winner_stream(spark, root, "orders_raw", dest, "cleaned_orders",
                              M.earliest_order_rows, M.clean_order_columns, max_files_per_trigger,
                              keys=["order_id"])


def _feedback_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("feedback_comment", "comments").select(*FEEDBACK_COLUMNS)


def _feedback_pick(rows: DataFrame) -> DataFrame:
    one_per_id = first_per_key(rows, ["id"], asc_last("order_id"))
    return lowest_per_key(one_per_id, "order_id", "id")


def stream_feedback_dedup(spark: SparkSession, root: str, dest: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """One feedback row per order, enforced at every micro-batch of arriving feedback."""
    return _run_winner_stream(spark, root, "src_feedback", dest, "feedback", _feedback_pick,
                              lambda kept: kept, max_files_per_trigger, _feedback_columns,
                              keys=["order_id"])


_CUSTOMER_PREFIX = "c_"


def _tagged(stream: DataFrame, source: str, columns: list[str]) -> DataFrame:
    return stream.select(F.lit(source).alias("_source"), *[F.col(c) for c in columns])


class FinalResultSink:
    """``foreachBatch`` handler for a stream carrying both order and customer rows.

    Each batch updates the kept order rows and kept customer versions (re-picking only the
    batch's keys), then rebuilds only the final rows it can change: orders in the batch and
    orders of customers in the batch. Other final rows are copied through. So an order
    shows its country as soon as its customer arrives and follows the customer's newest
    version, while the joins per batch cover the affected orders only.

    The kept rows are published before the final table is built from them, so that each row is
    picked once. A batch is complete when all three tables hold it: one replayed after a stop
    between two publishes skips the tables that do and completes the others.
    """

    def __init__(self, spark: SparkSession, dest: str, products: DataFrame):
        self.orders = VersionedTable(spark, dest, "orders_kept")
        self.customers = VersionedTable(spark, dest, "customers_kept")
        self.output = VersionedTable(spark, dest, "cleaned_final_result")
        self.products = products

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if all(table.applied(batch_id) for table in (self.orders, self.customers, self.output)):
            return
        with ExitStack() as stored:
            def once(rows: DataFrame) -> DataFrame:
                stored.callback(rows.persist().unpersist)
                return rows

            self._merge(once(batch), batch_id, once)

    def _merge(self, batch: DataFrame, batch_id: int, once: Callable[[DataFrame], DataFrame]) -> None:
        """Publish the tables after ``batch``; ``once`` stores rows that several steps use."""
        orders = (batch.filter(F.col("_source") == "orders")
                       .select(*[F.col(f.name) for f in ORDERS_RAW]))
        customers = (batch.filter(F.col("_source") == "customers")
                          .select(*[F.col(_CUSTOMER_PREFIX + f.name).alias(f.name) for f in CUSTOMERS_RAW]))
        first = not self.output.exists()
        kept_orders = (M.earliest_order_rows(orders) if not self.orders.exists() else
                       upsert(self.orders.read(), orders, ["order_id"], M.earliest_order_rows))
        kept_customers = (M.latest_customer_versions(customers) if not self.customers.exists() else
                          upsert(self.customers.read(), customers, ["customer_id"],
                                 M.latest_customer_versions))
        if first:  # all kept rows are from this batch, and all go into the final table
            kept_orders, kept_customers = once(kept_orders), once(kept_customers)
        self.orders.publish(kept_orders, batch_id)
        self.customers.publish(kept_customers, batch_id)
        if first:
            batch.unpersist()
            final = M.final_result(M.clean_order_columns(kept_orders),
                                   M.clean_customer_columns(kept_customers), self.products)
        else:
            final = self._changed_final(orders, customers, once)
        self.output.publish(final, batch_id)

    def _changed_final(self, orders: DataFrame, customers: DataFrame,
                       once: Callable[[DataFrame], DataFrame]) -> DataFrame:
        kept_orders, kept_customers = self.orders.read(), self.customers.read()
        order_ids = orders.select("order_id").distinct()
        customer_ids = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
        affected = once(kept_orders.join(order_ids, null_safe_on(kept_orders, order_ids, ["order_id"]),
                                         "left_semi")
                        .unionByName(kept_orders.join(customer_ids, "customer_id", "left_semi"))
                        .distinct())
        affected_customers = kept_customers.join(
            affected.select("customer_id").distinct(), "customer_id", "left_semi")
        rebuilt = M.final_result(M.clean_order_columns(affected),
                                 M.clean_customer_columns(affected_customers), self.products)
        previous = self.output.read()
        keys = affected.select("order_id").distinct()
        kept = previous.join(keys, null_safe_on(previous, keys, ["order_id"]), "left_anti")
        return kept.unionByName(rebuilt)


def stream_final_result(spark: SparkSession, root: str, dest: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """cleaned_final_result kept current as order and customer rows arrive."""
    dest = dest or new_run_dir(spark, "stream_final_result")
    order_cols = [f.name for f in ORDERS_RAW]
    cust_cols = [f.name for f in CUSTOMERS_RAW]
    orders = stream_table(spark, root, "orders_raw", max_files_per_trigger)
    customers = stream_table(spark, root, "customers_raw", max_files_per_trigger)
    wide_orders = orders.select(F.lit("orders").alias("_source"), *order_cols,
                                *[F.lit(None).cast(f.dataType).alias(_CUSTOMER_PREFIX + f.name)
                                  for f in CUSTOMERS_RAW])
    wide_customers = customers.select(F.lit("customers").alias("_source"),
                                      *[F.lit(None).cast(f.dataType).alias(f.name) for f in ORDERS_RAW],
                                      *[F.col(c).alias(_CUSTOMER_PREFIX + c) for c in cust_cols])
    sink = FinalResultSink(spark, dest, M.clean_products(read_table(spark, root, "products_raw")))
    run_available(wide_orders.unionByName(wide_customers), sink,
                  f"{dest}/_checkpoints/stream_final_result")
    return sink.output.read()
