"""Publish tables as whole versions on plain Parquet.

A table named ``name`` below ``root`` writes each version to its own folder
(``{root}/{name}/v{version}-{random}``), or adds one to those of the version before, and a commit log (``{root}/{name}/_commits``) with one small
row per published version. A version becomes visible only when its commit row is written,
after its data is complete, so readers see either the old or the new table whole and the
old version stays readable until then. Nothing is overwritten in place: Spark cannot
overwrite a path it is reading, and a failed overwrite would leave the table empty.

Streaming jobs publish with the micro-batch id. The commit keeps the last batch applied, so a
batch replayed after a restart is a no-op, also after versions that came from no batch (a
snapshot, a backfill).

Each table has one writer. The object that publishes a version remembers its commit, so it
does not re-read the log; a new object (another job, or a restart) reads the log once.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.sources.tables import read_if_written

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("location", T.StringType(), False),
    T.StructField("schema_json", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("batch_id", T.LongType(), True),
])


BETWEEN = "\n"  # between the folders of a version


class VersionedTable:
    """A named table published as whole versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str, view: str | None = None):
        """``view``: also register each published version as a session view of that name."""
        self.spark = spark
        self.name = name
        self.view = view
        self.path = f"{root.rstrip('/')}/{name}"
        self.commits_path = f"{self.path}/_commits"
        self._latest = None

    def _commits(self) -> DataFrame | None:
        return read_if_written(self.spark.read.schema(COMMIT_SCHEMA), self.commits_path)

    def latest_commit(self):
        """The newest commit row, or None before the first publish (reads one row)."""
        if self._latest is not None:
            return self._latest
        commits = self._commits()
        if commits is None:
            return None
        self._latest = commits.orderBy(F.col("version").desc()).limit(1).first()
        return self._latest

    def current_version(self) -> int | None:
        commit = self.latest_commit()
        return None if commit is None else commit.version

    def applied(self, batch_id: int) -> bool:
        """Whether the newest version already holds micro-batch ``batch_id``."""
        commit = self.latest_commit()
        return commit is not None and commit.batch_id is not None and commit.batch_id >= batch_id

    def exists(self) -> bool:
        return self.latest_commit() is not None

    def read(self) -> DataFrame:
        """The newest published version, under the schema it was written with."""
        commit = self.latest_commit()
        if commit is None:
            raise FileNotFoundError(f"table {self.name} has no published version")
        schema = T.StructType.fromJson(json.loads(commit.schema_json))
        return self.spark.read.schema(schema).parquet(*commit.location.split(BETWEEN))

    def publish(self, df: DataFrame, batch_id: int | None = None,
                check: Callable[[DataFrame], None] | None = None) -> int:
        """Write ``df`` as a new complete version, then commit it; returns the version.

        With a ``batch_id`` that is already applied, nothing is written, so a replayed
        streaming batch has no second effect. ``check`` sees the written rows before the
        commit; if it raises, the current version stays.
        """
        last = self.latest_commit()
        if batch_id is not None and self.applied(batch_id):
            return last.version
        location = self._write(df)
        if check is not None:
            check(self.spark.read.schema(df.schema).parquet(location))
        return self._commit(location, df.schema, batch_id)

    def _next(self) -> int:
        last = self.latest_commit()
        return 0 if last is None else last.version + 1

    def _write(self, df: DataFrame) -> str:
        location = f"{self.path}/v{self._next():012d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(location)
        return location

    def _commit(self, location: str, schema: T.StructType, batch_id: int | None = None) -> int:
        last, version = self.latest_commit(), self._next()
        if batch_id is None and last is not None:
            batch_id = last.batch_id
        row = (version, location, schema.json(), datetime.datetime.now(datetime.UTC).replace(tzinfo=None), batch_id)
        commit = self.spark.createDataFrame([row], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        self._latest = Row(**dict(zip(COMMIT_SCHEMA.names, row)))
        if self.view:
            self.read().createOrReplaceTempView(self.view)
        return version

    def append(self, rows: DataFrame) -> int:
        """Publish a new version holding the current rows plus ``rows`` (matched by name).

        Only the new rows are written. Columns missing on either side are null, so an append may
        add columns; a column that both have keeps its type.
        """
        last = self.latest_commit()
        if last is None:
            return self.publish(rows)
        schema = T.StructType.fromJson(json.loads(last.schema_json))
        kinds = {field.name.lower(): field.dataType for field in schema}
        rows = rows.select(*[F.col(f"`{f.name}`").cast(kinds.get(f.name.lower(), f.dataType)).alias(f.name)
                             for f in rows.schema])
        schema = T.StructType([*schema, *[f for f in rows.schema if f.name.lower() not in kinds]])
        return self._commit(last.location + BETWEEN + self._write(rows), schema)
