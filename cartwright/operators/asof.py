"""As-of joins: the version of a key that was valid when a fact happened.

Facts and versions of a key are ordered by time together and cut into ranges, so a key with a
third of all facts spreads over many tasks. Within a range each fact takes the last version before
it; only the last version of each range travels on to the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.session import ensure_checkpoint_dir

VERSION = "_version"


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, time: str, version_time: str,
               partitions: int | None = None) -> DataFrame:
    """``facts`` with ``_version``: the row of ``versions`` with their key and the greatest time not after theirs.

    ``versions`` has one row per key and time. The column is a struct of its columns, null where
    no version is old enough or the fact has no key or time. The ranges are written once to the
    shared checkpoint folder, so the call runs a job.
    """
    spark = facts.sparkSession
    ensure_checkpoint_dir(spark)
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    dated = versions.filter(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    events = (facts.filter(known).select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct("*").alias("_fact"))
              .unionByName(dated.select(F.col(key).alias("_key"), F.col(version_time).alias("_time"),
                                        F.struct("*").alias(VERSION)), allowMissingColumns=True))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = (events.repartitionByRange(parts, "_key", "_time").withColumn("_part", F.spark_partition_id())
              .checkpoint())

    so_far = (Window.partitionBy("_part", "_key").orderBy("_time", F.col("_fact").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = ranges.withColumn("_within", F.last(VERSION, ignorenulls=True).over(so_far))
    is_version = F.col(VERSION).isNotNull()
    ends = ranges.groupBy("_part", "_key").agg(F.max_by(VERSION, F.when(is_version, F.col("_time"))).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_part", "_key", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = (within.join(ends, ["_part", "_key"]).filter(F.col("_fact").isNotNull())
             .select("_fact.*", F.coalesce("_within", "_before").alias(VERSION)))
    return found.unionByName(facts.filter(~known), allowMissingColumns=True)
