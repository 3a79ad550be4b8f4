"""The whole database through one transform: stops, replays and backfills change nothing twice."""

import glob
import time

import pytest
from pyspark.sql import functions as F

from cartwright.plans import event_transforms as E
from cartwright.sources.table_group import GroupChange, TableGroup
from cartwright.sources.tables import table_path
from cartwright.streaming import shop
from tests.compare import assert_same_rows, duckdb_over
from tests.test_stream_recovery import Stopped, changes


def small_shop(spark, root, batches):
    """A made-up shop: two customers and orders, and changes in as many files as ``batches``."""
    spark.createDataFrame([(1, "Ann", "Lee", "ann@x.test", '{"zip": "01"}'), (2, None, "Bo", None, None)],
                          "id long, first_name string, last_name string, email string, address string"
                          ).write.parquet(table_path(root, "src_customers"))
    spark.createDataFrame([(1, 1, "placed"), (2, 2, None)], "id long, customer_id long, status string"
                          ).write.parquet(table_path(root, "src_orders"))
    spark.createDataFrame([(1, 1, "fine", 5), (2, 1, "again", 1)],
                          "id long, order_id long, feedback_comment string, rating int"
                          ).write.parquet(table_path(root, "src_feedback"))
    for rows in batches:
        changes(spark, rows).coalesce(1).write.mode("append").parquet(table_path(root, "change_feed"))


BATCHES = [
    [(1, "orders", "U", {"id": 1, "customer_id": 1, "status": "shipped"}, 0),
     (2, "customers", "D", {"id": 2}, 0), (3, "gift_cards", "I", {"id": 9, "balance": 3}, 0)],
    [(1, "orders", "U", {"id": 1, "customer_id": 1, "status": "shipped"}, 1),
     (5, "customers", "U", {"id": 1, "email": "ann@y.test", "Tier": "gold"}, 1),
     (4, "customers", "U", {"id": 1, "email": "late@y.test"}, 1)],
]
EXPECTED = sorted([
    ("customers", 1, None, "ann", None), ("orders", 1, None, None, None), ("orders", 2, None, None, None),
    ("feedback", 1, None, None, None), ("gift_cards", 9, None, None, None),
    ("order_events", 1, None, None, "order_placed"), ("order_events", 1, 1, None, "order_shipped")], key=str)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job, sql", [
    (shop.replicate_shop_with_transform, shop.SHOP_WITH_TRANSFORM_SQL),
    (shop.backfill_replicated_table, shop.BACKFILLED_ORDER_EVENTS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


@pytest.mark.parametrize("stopped_write", [2, 5, 7, 10, 13])
def test_a_stop_between_any_two_writes_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, stopped_write):
    root, dest, calls = str(tmp_path / "in"), str(tmp_path / "out"), []
    small_shop(spark, root, BATCHES)

    def counted(original):
        def run(self, *args, **kwargs):
            calls.append(original)
            if len(calls) == stopped_write:
                raise Stopped
            return original(self, *args, **kwargs)
        return run

    with monkeypatch.context() as patch:
        patch.setattr(GroupChange, "write", counted(GroupChange.write))
        patch.setattr(GroupChange, "commit", counted(GroupChange.commit))
        with pytest.raises(Exception, match="Stopped|^$"):
            shop.replicate_shop_with_transform(spark, root, dest, max_files_per_trigger=1)
    cached = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    assert rows_of(shop.replicate_shop_with_transform(spark, root, dest, max_files_per_trigger=1)) == EXPECTED
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == cached
    customers = shop.DatabaseSink(spark, dest).table("customers").collect()
    assert [(r.email, r.Tier, r.address) for r in customers] == [("ann@y.test", "gold", None)]


def test_backfill_is_the_same_for_every_deploy_batch_and_adds_nothing_twice(spark, tmp_path):
    root = str(tmp_path / "in")
    small_shop(spark, root, BATCHES)
    expected = [(1, 1, 1, "order_shipped"), (None, 1, 1, "order_placed")]
    for deployed in (-1, 0, 1):
        dest = str(tmp_path / f"out{deployed}")
        for _ in range(2):
            assert rows_of(shop.backfill_replicated_table(spark, root, dest, deploy_batch=deployed)) == expected
    changes(spark, [(8, "orders", "I", {"id": 3, "status": "placed"}, 2)]).write.mode("append").parquet(
        table_path(root, "change_feed"))
    got = rows_of(shop.backfill_replicated_table(spark, root, dest, deploy_batch=1))
    assert got == sorted([*expected, (8, 3, None, "order_placed")], key=str)


def test_backfill_of_another_table_through_plain_python(spark, tmp_path):
    root = str(tmp_path / "in")
    small_shop(spark, root, BATCHES)

    def contacts(change):
        email = change["payload"].get("email")
        return [{"table_name": change["table_name"], "payload": change["payload"]},
                *([{"table_name": "contacts", "payload": {"email": email}}] * 2 if email else [])]

    got = shop.backfill_replicated_table(spark, root, str(tmp_path / "out"), "customers",
                                         E.python_record_transform(contacts), 0, "contacts")
    assert rows_of(got.select("lsn", "email")) == sorted([(lsn, email) for lsn, email in (
        (None, "ann@x.test"), (4, "late@y.test"), (5, "ann@y.test")) for _ in range(2)], key=str)


def test_one_changed_row_writes_one_bucket_and_old_versions_stay_readable(spark, tmp_path):
    sink = shop.DatabaseSink(spark, str(tmp_path))
    rows = spark.range(500).select("id", F.lit(1).alias("customer_id"), F.lit("placed").alias("status"))
    sink.load_snapshots({"orders": rows})
    before, files = TableGroup(spark, f"{tmp_path}/tables"), set(glob.glob(f"{tmp_path}/tables/orders/*/*"))
    sink(changes(spark, [(1, "orders", "U", {"id": 7, "status": "gone"}, 0)]), 0)
    buckets = [f for f in set(glob.glob(f"{tmp_path}/tables/orders/*/*")) - files if "_bucket=" in f]
    assert len(buckets) == 1
    assert sink.table("orders").where("status = 'gone'").count() == 1 and sink.table("orders").count() == 500
    assert before.read("orders").where("status = 'gone'").isEmpty() and before.read("orders").count() == 500


def test_events_of_distant_lsns_share_a_folder_and_are_added_once(spark, tmp_path):
    sink = shop.DatabaseSink(spark, str(tmp_path), E.username_and_order_events)
    sink.load_snapshots({"orders": spark.range(3).select("id", F.lit(1).alias("customer_id"), F.lit("placed").alias("status"))})
    rows = [(n << 24, "orders", "U", {"id": n, "status": "shipped"}, 0) for n in range(40)]
    sink(changes(spark, rows[:30]), 0)
    sink(changes(spark, rows[20:]), 1)
    folders = [f for kept in sink.group.tables["order_events"]["buckets"].values() for f in kept]
    assert len(folders) == 3
    assert sorted(r.lsn for r in sink.table("order_events").where("lsn is not null").collect()) == [r[0] for r in rows]
    assert sink.table("order_events").count() == 43


def test_snapshots_of_all_tables_are_looked_through_once(spark, tmp_path, monkeypatch):
    root, kind, passes = str(tmp_path / "in"), type(spark.range(1)), []
    small_shop(spark, root, BATCHES[:1])
    sink, collect = shop.DatabaseSink(spark, str(tmp_path / "out"), E.username_and_order_events), kind.collect
    monkeypatch.setattr(kind, "collect", lambda rows: passes.append(rows) or collect(rows))
    sink.load_snapshots(shop.shop_snapshots(spark, root))
    assert len(passes) == 1
    assert set(sink.group.tables) == {"customers", "feedback", "order_events", "orders"}


def test_a_backfill_looks_through_its_history_twice_before_writing(spark, tmp_path, monkeypatch):
    # Once for the tables, fields and lsns it holds, once for the parts of the replicated table to rewrite.
    root, kind, passes = str(tmp_path / "in"), type(spark.range(1)), []
    small_shop(spark, root, BATCHES)
    sink, collect = shop.DatabaseSink(spark, str(tmp_path / "out"), shop.order_event_records), kind.collect
    sink.load_snapshots(shop.shop_snapshots(spark, root, ["orders"]))
    monkeypatch.setattr(kind, "collect", lambda rows: passes.append(rows) or collect(rows))
    shop.backfill(spark, root, sink, "orders", shop.order_event_records, 1)
    assert len(passes) == 2
    assert rows_of(sink.table("order_events").select("lsn", "event_type")) == [(1, "order_shipped"), (None, "order_placed")]


def test_changes_without_id_or_payload_and_tables_with_deletes_alone(spark, tmp_path):
    sink = shop.DatabaseSink(spark, str(tmp_path), E.username_and_order_events)
    sink(changes(spark, [(1, "orders", "I", {"status": "placed"}, 0), (2, "orders", "U", None, 0),
                         (3, "gift_cards", "D", {"id": 4, "Note": "x"}, 0), (4, "extra", "I", {}, 0),
                         (5, "extra", "I", {"ID": 6, "note": "a", "Note": "b"}, 0)]), 0)
    assert [(r.id, r.lsn, r.status) for r in sink.table("orders").collect()] == [(None, 2, None)]
    assert [(r.order_id, r.lsn) for r in sink.table("order_events").collect()] == [(None, 1)]
    assert sink.table("gift_cards").count() == 0 and "Note" not in sink.group.read("gift_cards").columns
    assert rows_of(sink.table("extra").select("id", "lsn", "Note")) == [(6, 5, "b"), (None, 4, None)]


def test_a_running_replica_takes_up_new_changes(spark, tmp_path):
    root, dest = str(tmp_path / "in"), str(tmp_path / "out")
    small_shop(spark, root, BATCHES[:1])
    query = shop.follow_shop(spark, root, dest, every=0.2)
    try:
        query.processAllAvailable()
        changes(spark, [(7, "gift_cards", "I", {"id": 10}, 2)]).write.mode("append").parquet(table_path(root, "change_feed"))
        end = time.time() + 60
        while TableGroup(spark, f"{dest}/tables").batch_id != 1 and time.time() < end:
            time.sleep(0.2)
        assert shop.DatabaseSink(spark, dest).table("gift_cards").count() == 2
    finally:
        query.stop()
