import glob
import os

import pytest
from pyspark.sql import functions as F

from cartwright.plans import source_jobs
from cartwright.sources.csv_exports import read_csv_export, write_csv_export
from cartwright.sources.table_group import GroupChange, TableGroup
from cartwright.sources.versioned import VersionedTable

SCHEMA = "id bigint, name string, address string, rating int"


def test_csv_round_trip_keeps_quotes_newlines_unicode_and_null_vs_empty(spark, scratch):
    # Made-up records for the test, with the awkward cases an export holds.
    rows = [
        (1, None, '{"street": "1 Main St, Apt \\"B\\"", "zip": "01234"}', 5),
        (2, "", "line one\nline two", None),
        (3, " padded ", "tab\there", 3),
        (4, "Zoë 😀", "", 1),
        (5, '"quoted"', "a,b,c", 0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv_export(df, f"{scratch}/x")
    back = read_csv_export(spark, f"{scratch}/x", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_load_fails_on_a_record_of_the_wrong_type(spark, scratch):
    bad = spark.createDataFrame([("1", "x"), ("two", "y")], "id string, name string")
    write_csv_export(bad, f"{scratch}/bad")
    with pytest.raises(Exception):
        read_csv_export(spark, f"{scratch}/bad", spark.createDataFrame([], "id bigint, name string").schema).collect()


def test_versions_are_whole_and_replays_are_no_ops(spark, scratch):
    table = VersionedTable(spark, scratch, "t", view="published_t")
    assert table.current_version() is None
    table.publish(spark.range(3))
    old = table.read()
    table.publish(spark.range(10, 15))
    assert sorted(r.id for r in table.read().collect()) == [10, 11, 12, 13, 14]
    # The earlier version stays readable through an already-built DataFrame.
    assert sorted(r.id for r in old.collect()) == [0, 1, 2]
    assert table.publish(spark.range(6), batch_id=0) == 2
    assert table.publish(spark.range(100), batch_id=0) == 2
    assert table.read().count() == 6
    # A version from no batch in between, such as a backfill, hides no later batch.
    assert table.publish(spark.range(8)) == 3
    assert table.publish(spark.range(100), batch_id=0) == 3
    assert table.publish(spark.range(7), batch_id=1) == 4
    assert table.read().count() == 7
    assert spark.table("published_t").count() == 7


def test_a_failed_check_leaves_the_current_version(spark, scratch):
    table = VersionedTable(spark, scratch, "checked")
    table.publish(spark.range(2))

    def refuse(rows):
        raise ValueError(rows.count())

    with pytest.raises(ValueError, match="9"):
        table.publish(spark.range(9), check=refuse)
    assert VersionedTable(spark, scratch, "checked").read().count() == 2


def test_empty_versions_read_back_with_their_schema(spark, scratch):
    table = VersionedTable(spark, scratch, "empty")
    table.publish(spark.createDataFrame([], "a bigint, b string"))
    assert table.read().columns == ["a", "b"] and table.read().count() == 0


def test_append_publishes_old_and_new_rows_together(spark, scratch):
    table = VersionedTable(spark, scratch, "events")
    table.append(spark.createDataFrame([(1, "a")], "id bigint, kind string"))
    table.append(spark.createDataFrame([(2, "b", None), (3, None, "x")], "id bigint, kind string, note string"))
    rows = sorted(table.read().collect())
    assert [tuple(r) for r in rows] == [(1, "a", None), (2, "b", None), (3, None, "x")]
    assert table.current_version() == 1


def test_append_writes_only_the_new_rows(spark, scratch):
    table = VersionedTable(spark, scratch, "events")
    table.append(spark.range(1000).withColumn("kind", F.lit("a")))
    before = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{scratch}/events/v*/*.parquet")}
    table.append(spark.createDataFrame([(1000, "b")], "id int, kind string"))
    added = set(glob.glob(f"{scratch}/events/v*/*.parquet")) - set(before)
    assert sum(spark.read.parquet(path).count() for path in added) == 1
    assert VersionedTable(spark, scratch, "events").read().count() == 1001


def test_a_reload_that_stops_halfway_leaves_the_old_tables(spark, scratch, monkeypatch):
    # Made-up exports; the second one has other customers and orders.
    files = {}
    for name, rows in (("customers", "id,first_name,last_name,email,address\n{n},Ann,,,\n"),
                       ("orders", "id,customer_id,status\n1,{n},placed\n"),
                       ("feedback", "id,order_id,feedback_comment,rating\n1,1,fine,5\n")):
        for n in (1, 2):
            files[name, n] = f"{scratch}/{name}{n}.csv"
            with open(files[name, n], "w", encoding="utf-8") as file:
                file.write(rows.format(n=n))

    def load(n):
        return source_jobs.load_exports(spark, {name: path for (name, m), path in files.items() if m == n}, f"{scratch}/t")

    def parents():
        tables = TableGroup(spark, f"{scratch}/t")
        return tables.read("customers").first().id, tables.read("orders").first().customer_id

    load(1)
    replace = GroupChange.replace
    with monkeypatch.context() as patch:
        patch.setattr(GroupChange, "replace", lambda self, name, rows: 1 / 0 if name == "orders" else replace(self, name, rows))
        with pytest.raises(ZeroDivisionError):
            load(2)
    assert parents() == (1, 1)
    load(2)
    assert parents() == (2, 2)
