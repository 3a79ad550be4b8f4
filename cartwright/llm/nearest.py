"""Exact top-k search by inner product with a Voronoi join.

Pivots cut the data into cells. From each cell's size and radius follow bounds on the score that
a query can reach there; a query is sent only to cells that may still hold one of its best k,
and is solved there block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 128
BLOCK_ROWS = 4096
BEST = 5
SCALE = 256


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _lists(ids: np.ndarray, cells: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(cells.astype(np.int32)), rows.column(0).take(pa.array(ids)), rows.column(1).take(pa.array(ids))],
        names=["cell", "vec_id", "v"])


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows of each cell in blocks of about BLOCK_ROWS."""
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    return (rows.join(sizes, "cell").groupBy("cell", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("vec_id", "v")).alias(name)).drop("block"))


def top_products(queries: DataFrame, data: DataFrame, best: int = BEST, pivots: int = PIVOTS) -> DataFrame:
    """The ``best`` rows of ``data`` for each of ``queries``, both (vec_id, v) with whole numbers.

    Returns query_id, rank, vec_id and score; equal scores go to the smaller vec_id, and a row
    is no candidate for a query with its own vec_id. All vectors have one length.
    """
    spark = data.sparkSession
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").collect()
    result = "query_id long, rank int, vec_id long, score long"
    if not chosen:
        return spark.createDataFrame([], result)
    centres = np.array([row["v"] for row in chosen], dtype=np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = _matrix(batch.column(1))
                far = (centres ** 2).sum(axis=1) - 2 * values @ centres.T
                cell = far.argmin(axis=1)
                radius = np.linalg.norm(values - centres[cell], axis=1)
                placed = _lists(np.arange(len(batch)), cell, batch)
                yield pa.RecordBatch.from_arrays([*placed.columns, pa.array(radius)],
                                                 names=["cell", "vec_id", "v", "radius"])

    placed = data.mapInArrow(assign, "cell int, vec_id long, v array<double>, radius double")
    sizes, radii = np.zeros(len(centres)), np.zeros(len(centres))
    for row in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("r")).collect():
        sizes[row["cell"]], radii[row["cell"]] = row["n"], row["r"] * (1 + 1e-9) + 1e-6

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = _matrix(batch.column(1))
                middle = values @ centres.T
                reach = np.linalg.norm(values, axis=1)[:, None] * radii
                order = np.argsort(-(middle - reach), axis=1)
                # One more than asked for, as the query's own row may be among them.
                enough = np.cumsum(sizes[order], axis=1) >= best + 1
                at = np.where(enough.any(axis=1), enough.argmax(axis=1), len(centres) - 1)
                sure = np.take_along_axis(middle - reach, np.take_along_axis(order, at[:, None], 1), 1)
                sure[~enough.any(axis=1)] = -np.inf
                query, cell = np.nonzero((middle + reach >= sure) & (sizes > 0))
                yield _lists(query, cell, batch)

    routed = queries.mapInArrow(route, "cell int, vec_id long, v array<double>")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for asked, rows in zip(batch.column(0), batch.column(1)):
                query_ids, query_values = asked.values.flatten()
                ids, values = rows.values.flatten()
                ids, order = np.sort(np.asarray(ids)), np.argsort(np.asarray(ids))
                scores = _matrix(query_values) @ _matrix(values)[order].T
                query_ids = np.asarray(query_ids)
                scores[query_ids[:, None] == ids] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :best]
                found.append((np.repeat(query_ids, top.shape[1]), ids[top].ravel(),
                              np.take_along_axis(scores, top, 1).ravel()))
            if found:
                query, vec, score = (np.concatenate(c) for c in zip(*found))
                real = np.isfinite(score)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[real]), pa.array(vec[real]), pa.array(score[real].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    pairs = _blocks(routed, "asked").join(_blocks(placed.drop("radius"), "rows"), "cell").select("asked", "rows")
    scored = pairs.mapInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x); vectors with null or non-finite components go."""
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return (vectors.where(sound & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda e: F.floor(e * scale).cast("double")).alias("v")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, against all others."""
    data = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_products(data.where("vec_id % 50 = 0"), data)
