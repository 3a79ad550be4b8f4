"""Histories and as-of lookups against reference SQL, and with one key holding most rows."""

import pytest
from pyspark.sql import functions as F

from cartwright import schemas
from cartwright.operators.asof import join_as_of
from cartwright.plans import history as H
from cartwright.plans import replication as R
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (H.orders_by_country_at_purchase, H.ORDERS_BY_COUNTRY_AT_PURCHASE_SQL),
    (H.order_backlog_by_day, H.ORDER_BACKLOG_BY_DAY_SQL),
    (H.customer_field_changes, H.CUSTOMER_FIELD_CHANGES_SQL),
    (H.erase_deleted_customers, H.ERASE_DELETED_CUSTOMERS_SQL),
    (H.compact_change_history, H.COMPACT_CHANGE_HISTORY_SQL),
    (H.feedback_after_delivery, H.FEEDBACK_AFTER_DELIVERY_SQL),
    (H.deleted_customer_history, H.DELETED_CUSTOMER_HISTORY_SQL),
    (H.final_result_changes, H.FINAL_RESULT_CHANGES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_history_equals_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


def test_a_busy_key_is_joined_in_pieces_by_several_tasks(spark):
    # Made-up facts: nearly all belong to key 1, whose versions are far apart.
    facts = spark.range(40_000).select(F.when(F.col("id") % 50 == 0, F.col("id") % 3).otherwise(1).alias("k"),
                                       F.col("id").alias("t"))
    versions = spark.createDataFrame([(1, 5, "a"), (1, 30_000, "b"), (2, 39_000, "c")], "k long, at long, v string")
    joined = join_as_of(facts, versions, "k", "t", "at", partitions=8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    got = {(r.k, r.v): r["count"] for r in joined.groupBy("k", F.col("_version.v").alias("v")).count().collect()}
    expected = {}
    for i in range(40_000):
        k = i % 3 if i % 50 == 0 else 1
        v = {1: "b" if i >= 30_000 else "a" if i >= 5 else None, 2: "c" if i >= 39_000 else None}.get(k)
        expected[k, v] = expected.get((k, v), 0) + 1
    assert got == expected
    assert len(sizes) >= 2 and max(sizes) < 30_000


def test_replaying_an_erased_or_compacted_history_gives_the_same_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    feed = R.feed(spark, root)
    for shorten in (H.erased_history, lambda rows: H.compacted_history(rows, "2025-10-01")):
        once = spark.createDataFrame(shorten(feed).collect(), schemas.CHANGE_FEED)
        again = shorten(once)
        assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()
        for table in R.NET_CHANGE_TABLES:
            snapshot = R.snapshot_of(spark, root, table)
            got, expected = (R.replica(snapshot, rows, table) for rows in (once, feed))
            assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    early_first = H.compacted_history(H.compacted_history(feed, "2025-08-01"), "2025-10-01")
    assert early_first.exceptAll(H.compacted_history(feed, "2025-10-01")).isEmpty()
