"""Link embeddings that point almost the same way, found by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is the nearest
corner of the cross-polytope, the coordinate with the largest magnitude and its sign. Several
tables of two hashes each, probed at the next-nearest corners too, bring close vectors into one
bucket. Every candidate pair is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators.components import connected_components
from cartwright.session import new_run_dir

LEAST_COSINE = 0.95
TABLES = 12
PROBES = 3
BLOCK_ROWS = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = rows.shape[1], 1
    while step < width:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows = rows.reshape(len(rows), width)
        step *= 2
    return rows


def corners(units: np.ndarray, table: int, part: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest corners of each unit vector, nearest first."""
    width = 1 << max(1, int(units.shape[1] - 1).bit_length())
    signs = np.random.default_rng([table, part, width]).choice([-1.0, 1.0], (3, width))
    turned = np.zeros((len(units), width))
    turned[:, :units.shape[1]] = units
    for flip in signs:
        turned = hadamard(turned * flip)
    order = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
    return 2 * order + (np.take_along_axis(turned, order, axis=1) < 0)


def bucket_keys(units: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Buckets of each vector, tables by probes: both nearest corners, or one next-nearest."""
    keys = np.zeros((len(units), tables, 2 * probes - 1), dtype=np.int64)
    for table in range(tables):
        first, second = (corners(units, table, part, probes).astype(np.int64) for part in (0, 1))
        pairs = [(0, 0), *((i, 0) for i in range(1, first.shape[1])), *((0, i) for i in range(1, first.shape[1]))]
        for at in range(keys.shape[2]):
            a, b = pairs[at] if at < len(pairs) else (0, 0)
            keys[:, table, at] = table << 48 | first[:, a] << 24 | second[:, b]
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _keyed(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and the distinct buckets of each vector."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):  # vectors of different lengths never meet
                rows = batch.filter(pa.array(sizes == size))
                values = _matrix(rows.column(1))
                units = values / np.abs(values).max(axis=1, keepdims=True)
                keys = bucket_keys(units / np.linalg.norm(units, axis=1, keepdims=True)).reshape(len(rows), -1)
                keys = [np.unique(k) * 31 + int(size) for k in keys]
                offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys)))],
                    names=["vec_id", "embedding", "keys"])

    return vectors.mapInArrow(build, "vec_id long, embedding array<double>, keys array<long>")


def close_pairs(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Pairs (src, dst) of distinct ``vectors`` (vec_id, embedding) with cosine ``least`` or more.

    Buckets are cut into blocks, and each pair of blocks is compared by itself, so that a large
    bucket spreads over many tasks.
    """
    rows = _keyed(vectors).select("vec_id", "embedding", F.explode("keys").alias("key"))
    blocks = (rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    dealt = (rows.join(blocks, "key")
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).withColumn("other", other)
             .groupBy("key", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
             .agg(F.collect_list(F.struct("vec_id", "block", "embedding")).alias("members")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids, block, values = members.values.flatten()
                ids, block, values = np.asarray(ids), np.asarray(block), _matrix(values)
                values = values / np.abs(values).max(axis=1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
                i, j = np.nonzero(values[left] @ values[right].T >= least)
                pair = np.stack([ids[left[i]], ids[right[j]]], axis=1)
                found.append(np.sort(pair[pair[:, 0] < pair[:, 1]] if a == b else pair, axis=1))
            if found:
                pairs = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

    return dealt.select("a", "b", "members").mapInArrow(compare, "src long, dst long").distinct()


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of each row of ``vectors`` (vec_id, embedding).

    Equal vectors are compared once and counted with their copies. Vectors that are null, empty,
    zero, or hold null or non-finite components link with nothing.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "embeddings")
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    sound = vectors.where(usable)
    distinct = sound.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    close_pairs(distinct.select(F.col("node").alias("vec_id"), "embedding"), least).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    both = pairs.union(pairs.select("dst", "src"))
    links = (both.join(distinct.select(F.col("node").alias("dst"), "copies"), "dst")
             .groupBy(F.col("src").alias("node")).agg(F.sum("copies").alias("others")))
    nodes = (distinct.join(links, "node", "left").join(connected_components(pairs), "node", "left")
             .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.withColumn("embedding", F.when(usable, F.col("embedding"))).join(nodes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
