"""Copy a replicated table from its source again, range by range, while changes keep arriving.

Every range of ids is one bucket of the table, so a copy replaces that bucket alone and the rest
stays readable and current. The source tells the log position at which it was read. The position is
kept as the range's mark: changes up to it are part of the copy already, so one that arrives late
can neither undo the copy nor bring back a row that the source had deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import changes as C
from cartwright.sources.table_group import TableGroup, touched_buckets
from cartwright.streaming.replication import payload_fields

# copy(low, high, after_batch): the source's rows with low <= id < high, and its log position.
# Open ends are None.
Copy = Callable[[int | None, int | None, int], tuple[DataFrame, int]]


class ResyncSink:
    """``foreachBatch`` handler that applies changes of ``table`` and copies its ranges in between.

    ``splits`` are the ids at which ranges begin, after the first; ``copy_after`` gives for each
    range the delivery batch after which it is copied. Ranges whose batch never comes are copied
    by ``finish``. Copies and batches that a stopped run has published are not made again.
    """

    def __init__(self, spark: SparkSession, dest: str, table: str, splits: Sequence[int],
                 copy_after: Sequence[int], copy: Copy):
        if len(copy_after) != len(splits) + 1:
            raise ValueError("copy_after needs one batch per range")
        self.group = TableGroup(spark, dest)
        self.name, self.splits, self.copy_after, self.copy = table, sorted(splits), list(copy_after), copy
        marks = self.group.read("marks")
        self.marks = {} if marks is None else {r.range: r.lsn for r in marks.collect()}

    def range_of_id(self) -> Column:
        found = F.lit(0)
        for split in self.splits:
            found = found + F.when(F.col("id") >= split, 1).otherwise(0)
        return found

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.group.applied(batch_id):
            return
        batch = batch.filter(F.col("table_name") == self.name).persist()
        try:
            newest = batch.agg(F.max("batch_no")).first()[0]
            due = sorted({b for b in self.copy_after if newest is not None and b <= newest})
            for low, high in zip([None, *due], [*due, None]):
                part = batch if low is None else batch.filter(F.col("batch_no") > low)
                self.apply(part if high is None else part.filter(F.col("batch_no") <= high),
                           batch_id if high is None else None)
                if high is not None:
                    self.copy_ranges(high)
        finally:
            batch.unpersist()

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        """Merge the changes that no copy holds yet."""
        fields, spellings = payload_fields(batch, self.name)
        changes = C.decode(batch, self.name, fields, spellings=spellings)
        for number, mark in self.marks.items():
            changes = changes.filter((self.range_of_id() != number) | (F.col("lsn") > mark))
        old = self.group.read(self.name, touched_buckets(changes, self.range_of_id()))
        merged = C.last_change_per_key(changes) if old is None else C.merge_changes(old, changes)
        change = self.group.change()
        change.write(self.name, merged, self.range_of_id(), replace=True)
        change.commit(batch_id)

    def copy_ranges(self, after_batch: int) -> None:
        """Copy each range due by now that has no mark yet; each copy is published on its own."""
        ends = [None, *self.splits, None]
        for number, due in enumerate(self.copy_after):
            if due > after_batch or number in self.marks:
                continue
            rows, lsn = self.copy(ends[number], ends[number + 1], after_batch)
            copied = rows.withColumn("lsn", F.lit(lsn).cast("long")).withColumn("op", F.lit("S"))
            old = self.group.read(self.name, [number])
            if old is not None:
                # Older rows may be gone from the source, so only newer ones stay beside the copy.
                copied = C.merge_changes(old.filter(F.col("lsn") > lsn), copied)
            marks = self.marks | {number: lsn}
            change = self.group.change()
            change.empty(self.name, number)
            change.write(self.name, copied, F.lit(number), replace=True)
            change.replace("marks", self.group.spark.createDataFrame(list(marks.items()), "range int, lsn long"))
            change.commit()
            self.marks = marks

    def finish(self) -> None:
        """Copy the ranges that are left."""
        self.copy_ranges(max(self.copy_after))

    def live(self) -> DataFrame:
        """The table's rows as of now."""
        rows = self.group.read(self.name)
        return self.group.spark.createDataFrame([], "id long") if rows is None else C.live_rows(rows)
