"""Copies of a table's ranges between changes, from a made-up source."""

from pyspark.sql import functions as F

from cartwright.streaming.resync import ResyncSink
from tests.test_stream_recovery import changes


def test_late_changes_neither_undo_a_copy_nor_bring_back_deleted_rows(spark, tmp_path):
    # The source has deleted order 2 at position 8 and shipped order 1 at 7; both old changes arrive late.
    source = {1: "shipped", 11: "placed"}

    def copy(low, high, after_batch):
        rows = [(i, s) for i, s in source.items() if (low is None or i >= low) and (high is None or i < high)]
        return spark.createDataFrame(rows, "id long, status string"), 9

    def order(lsn, i, status, batch):
        return lsn, "orders", "U", {"id": i, "status": status}, batch

    sink = ResyncSink(spark, str(tmp_path), "orders", [10], [0, 1], copy)
    sink(changes(spark, [order(9, 11, "damaged", 0)]), 0)
    files_of_copy = {f for f in sink.group.tables["orders"]["buckets"]["0"]}
    sink(changes(spark, [order(5, 1, "placed", 1), order(4, 2, "placed", 1), order(12, 11, "lost", 1)]), 1)
    sink.finish()
    assert sorted((r.id, r.status) for r in sink.live().select("id", "status").collect()) == [(1, "shipped"), (11, "lost")]
    assert files_of_copy == set(sink.group.tables["orders"]["buckets"]["0"])
    again = ResyncSink(spark, str(tmp_path), "orders", [10], [0, 1], copy)
    assert again.marks == {0: 9, 1: 9} and again.live().filter(F.col("id") == 2).isEmpty()
