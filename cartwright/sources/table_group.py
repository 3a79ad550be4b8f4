"""Tables that change together: one commit publishes new versions of all of them.

Each table is cut into buckets, and a version lists the folders of each bucket. A change writes new
folders for the buckets it touches and leaves the others' files alone, so its cost follows the
change and not the table. Nothing written is visible before the commit, a single small row for the
whole group: a stop between any two writes leaves every table at the version before, and readers
of that version keep its files.

Streams commit with their micro-batch id, so that a batch replayed after a restart has no second
effect. A group has one writer.
"""

from __future__ import annotations

import datetime
import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.sources.tables import read_if_written

BUCKET = "_bucket"
BUCKETS = 16
COMMITS = "version long, batch_id long, committed_at timestamp_ntz, tables string"


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The bucket of a row by a hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    """The buckets that ``rows`` fall into: a short list, whatever the number of rows."""
    return [r[0] for r in rows.select(bucket).distinct().collect()]


class TableGroup:
    """The tables below ``root`` as of their newest common version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version, self.batch_id, self.tables = -1, None, {}
        commits = read_if_written(spark.read.schema(COMMITS), f"{self.root}/_commits")
        newest = None if commits is None else commits.orderBy(F.col("version").desc()).limit(1).first()
        if newest is not None:
            self.version, self.batch_id, self.tables = newest.version, newest.batch_id, json.loads(newest.tables)

    def applied(self, batch_id: int) -> bool:
        """Whether the newest version already holds micro-batch ``batch_id``."""
        return self.batch_id is not None and self.batch_id >= batch_id

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """All rows of a table, or those of some ``buckets``; None where nothing was written."""
        table = self.tables.get(name)
        if table is None:
            return None
        wanted = table["buckets"] if buckets is None else map(str, buckets)
        folders = [folder for bucket in wanted for folder in table["buckets"].get(bucket, ())]
        schema = T.StructType.fromJson(table["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else None

    def change(self) -> GroupChange:
        return GroupChange(self)


class GroupChange:
    """New versions of some tables of a group, written but not visible until ``commit``."""

    def __init__(self, group: TableGroup):
        self.group = group
        self.tables = json.loads(json.dumps(group.tables))

    def write(self, name: str, rows: DataFrame, bucket: Column, replace: bool) -> None:
        """Store ``rows`` by ``bucket``: in place of what these buckets held, or beside it.

        Columns new to the table are null in its older rows.
        """
        rows = rows.withColumn(BUCKET, bucket)
        folder = self.new_folder(name)
        rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        # The files lie in one folder per bucket, so their names tell the buckets without reading a row.
        files = self.group.spark.read.schema(rows.schema).parquet(folder).inputFiles()
        touched = {file.rsplit("/", 2)[1].removeprefix(f"{BUCKET}=") for file in files}
        table = self.tables.setdefault(name, {"schema": T.StructType().jsonValue(), "buckets": {}})
        known = {field["name"].lower() for field in table["schema"]["fields"]}
        table["schema"]["fields"] += [field.jsonValue() for field in rows.schema
                                      if field.name.lower() not in known | {BUCKET}]
        for number in sorted(touched):
            kept = [] if replace else table["buckets"].get(number, [])
            table["buckets"][number] = [*kept, f"{folder}/{BUCKET}={number}"]

    def empty(self, name: str, bucket: int) -> None:
        """Take all rows out of a bucket."""
        self.tables.get(name, {"buckets": {}})["buckets"].pop(str(bucket), None)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table, in place of all that it held."""
        folder = self.new_folder(name)
        rows.write.parquet(folder)
        self.tables[name] = {"schema": rows.schema.jsonValue(), "buckets": {"0": [folder]}}

    def new_folder(self, name: str) -> str:
        return f"{self.group.root}/{name}/{uuid.uuid4().hex}"

    def commit(self, batch_id: int | None = None) -> None:
        """Publish everything written. Without a batch, the last one applied is kept."""
        group = self.group
        batch_id = group.batch_id if batch_id is None else batch_id
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        row = (group.version + 1, batch_id, now, json.dumps(self.tables))
        group.spark.createDataFrame([row], COMMITS).coalesce(1).write.mode("append").parquet(f"{group.root}/_commits")
        group.version, group.batch_id, group.tables = group.version + 1, batch_id, self.tables


def union(parts: list[DataFrame | None]) -> DataFrame:
    """The rows of all ``parts`` that exist, matched by name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [p for p in parts if p is not None])
