"""Streams end equal to the batch results for any batching, and resume after a stop."""

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwright import schemas
from cartwright.plans import models as M
from cartwright.plans import source_jobs as S
from cartwright.sources.tables import read_table, table_path
from cartwright.sources.versioned import VersionedTable
from cartwright.streaming import models as SM


def stage(spark, src_root, dest_root, name, slices, order=None, seed=7):
    """Write table ``name`` as a folder of files, one per slice, appended in slice order.

    Without ``order`` rows are dealt to slices at random, so arrival order is arbitrary.
    Returns the slices so callers can stage them in two steps.
    """
    df = read_table(spark, src_root, name)
    if order is None:
        key = F.floor(F.rand(seed) * slices)
    else:
        key = F.ntile(slices).over(Window.orderBy(order)) - 1
    tagged = df.withColumn("_slice", key).cache()
    return [tagged.filter(F.col("_slice") == i).drop("_slice") for i in range(slices)]


def append_slices(parts, dest_root, name):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(table_path(dest_root, name))


def copy_tables(spark, src_root, dest_root, names):
    for name in names:
        read_table(spark, src_root, name).write.parquet(table_path(dest_root, name))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job,table,batch", [
    (SM.stream_cleaned_customers, "customers_raw", M.cleaned_customers),
    (SM.stream_cleaned_orders, "orders_raw", M.cleaned_orders),
    (SM.stream_feedback_dedup, "src_feedback", S.repaired_feedback),
])
def test_model_stream_any_batching_equals_batch(spark, small, tmp_path, job, table, batch):
    root = str(tmp_path / "in")
    parts = stage(spark, small, root, table, 5)
    append_slices(parts[:2], root, table)
    dest = str(tmp_path / "out")
    first = job(spark, root, dest=dest, max_files_per_trigger=1)
    if table == "src_feedback":
        assert first.filter(F.col("order_id").isNotNull()).groupBy("order_id").count() \
                    .filter("count > 1").isEmpty()
    append_slices(parts[2:], root, table)
    got = job(spark, root, dest=dest, max_files_per_trigger=1)
    assert same(got, batch(spark, small))


def test_final_result_stream_sees_late_customers(spark, small, tmp_path):
    root = str(tmp_path / "in")
    copy_tables(spark, small, root, ["products_raw"])
    orders = stage(spark, small, root, "orders_raw", 2)
    customers = stage(spark, small, root, "customers_raw", 2)
    append_slices(orders, root, "orders_raw")
    append_slices(customers[:1], root, "customers_raw")
    dest = str(tmp_path / "out")
    SM.stream_final_result(spark, root, dest=dest, max_files_per_trigger=1)
    append_slices(customers[1:], root, "customers_raw")
    got = SM.stream_final_result(spark, root, dest=dest, max_files_per_trigger=1)
    assert same(got, M.cleaned_final_result(spark, small))


def test_final_result_stream_with_interleaved_arrivals(spark, small, tmp_path):
    root = str(tmp_path / "in")
    copy_tables(spark, small, root, ["products_raw"])
    orders = stage(spark, small, root, "orders_raw", 3, seed=11)
    customers = stage(spark, small, root, "customers_raw", 3, seed=13)
    dest = str(tmp_path / "out")
    for i in range(3):
        append_slices([customers[2 - i]], root, "customers_raw")
        append_slices([orders[i]], root, "orders_raw")
        got = SM.stream_final_result(spark, root, dest=dest, max_files_per_trigger=1)
    assert same(got, M.cleaned_final_result(spark, small))


def test_final_result_stream_picks_each_row_once(spark, tmp_path, monkeypatch):
    # Made-up rows: missing ids, an order that comes again, and a customer who moves.
    root, day, plans, publish = str(tmp_path / "in"), datetime(2025, 8, 1), [], VersionedTable.publish
    batches = {
        "orders_raw": [[(1, 7, "p", day, "USD"), (None, None, "p", day, None), (2, 8, None, None, "EUR")],
                       [(1, 8, "p", day, "USD"), (None, 7, "q", day, "INR"), (3, 7, "p", day, "SGD")]],
        "customers_raw": [[(7, day, "US"), (None, day, "SG")], [(7, datetime(2025, 8, 2), "IN"), (8, None, None)]]}
    columns = {"orders_raw": ["order_id", "customer_id", "product_id", "created_at", "currency"],
               "customers_raw": ["customer_id", "updated_at", "country_code"], "products_raw": ["product_id", "category"]}

    def add(table, rows):
        schema = schemas.TABLES[table]
        full = [tuple(dict(zip(columns[table], row, strict=True)).get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(table_path(root, table))

    def seen(self, rows, *args):
        plans.append((self.name, rows._jdf.queryExecution().analyzed().toString()))
        return publish(self, rows, *args)

    add("products_raw", [("p", "toys")])
    monkeypatch.setattr(VersionedTable, "publish", seen)
    cached = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    for nth in range(2):
        for table, parts in batches.items():
            add(table, parts[nth])
        got = SM.stream_final_result(spark, root, dest=str(tmp_path / "out"))
        assert same(got, M.cleaned_final_result(spark, root))
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == cached
    final = [plan for name, plan in plans if name == "cleaned_final_result"]
    assert len(final) == 2 and "Window" not in final[1]
