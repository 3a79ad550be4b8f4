"""Merkle manifest of a dataset: one digest that changes with any value of any row.

Rows are leaves of one tree per source, sixteen children to a node, and the sources' roots are
leaves of one more tree. Trees are stored as aligned blocks of up to 4096 leaves in van Emde Boas
order: a block is cut at half its height into a top and the subtrees below it, each laid out the
same way, so that a path from leaf to root touches few places however large a memory page is.
Places follow from arithmetic alone, without pointers. Roots of blocks are the leaves of the next
layer of blocks, up to one root per tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.session import new_run_dir

ARITY = 16
BLOCK_LEVELS = 4  # levels of nodes in a block
BLOCK_LEAVES = ARITY ** (BLOCK_LEVELS - 1)
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCKS = "tree string, block long, total long, nodes binary"
PATHS = "tree string, block long, path array<string>"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def parents(count, levels: int = 1):
    """How many nodes stand ``levels`` above ``count`` neighbours."""
    return -(-count // ARITY ** levels)


def node_count(levels: int, leaves):
    """Nodes of a tree of so many levels over ``leaves`` leaves (a number or an array)."""
    return sum(parents(leaves, up) for up in range(levels))


def addresses(levels: int, leaves, depth: int, index: np.ndarray) -> np.ndarray:
    """Place of each node ``index`` of the level ``depth`` (0: root) in van Emde Boas order.

    Trees fill from the left, so only the last subtree of each cut can lack nodes, and none of
    the missing ones takes up a place.
    """
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    bottom = levels - top
    if depth < top:
        return addresses(top, parents(leaves, bottom), depth, index)
    full = ARITY ** (bottom - 1)
    subtree, within = np.divmod(index, ARITY ** (depth - top))
    return (node_count(top, parents(leaves, bottom)) + subtree * node_count(bottom, full)
            + addresses(bottom, np.minimum(full, leaves - subtree * full), depth - top, within))


def block_shape(total: int, block: int) -> tuple[int, int]:
    """Levels and leaves of a block, in a layer where its tree has ``total`` nodes."""
    levels = BLOCK_LEVELS
    if total <= BLOCK_LEAVES:
        levels = next(n for n in range(1, BLOCK_LEVELS + 1) if ARITY ** (n - 1) >= total)
    return levels, min(BLOCK_LEAVES, total - block * BLOCK_LEAVES)


def lay_out(leaves: Sequence[str], levels: int) -> bytes:
    """All nodes over ``leaves`` (hex digests in order) as one block of 32-byte digests."""
    places = np.empty(node_count(levels, len(leaves)), dtype="V32")
    nodes = list(leaves)
    for depth in range(levels - 1, -1, -1):
        at = addresses(levels, len(leaves), depth, np.arange(len(nodes)))
        places[at] = np.frombuffer(bytes.fromhex("".join(nodes)), dtype="V32")
        nodes = [digest("".join(nodes[i:i + ARITY])) for i in range(0, len(nodes), ARITY)]
    return places.tobytes()


def leaf_paths(nodes: bytes, levels: int, leaves: int, above: list[str]) -> Iterator[list[str]]:
    """For each leaf of a block in order, its siblings level by level up to the tree's end.

    A path holds two texts per level: the digests left and right of the node in its run.
    ``above`` is the path of the block's root.
    """
    places = np.frombuffer(nodes, dtype="V32")
    paths = [above]
    for depth in range(1, levels):
        count = parents(leaves, levels - 1 - depth)
        level = places[addresses(levels, leaves, depth, np.arange(count))].tobytes().hex()
        runs = [level[i:i + 64 * ARITY] for i in range(0, len(level), 64 * ARITY)]
        paths = [[run[:i], run[i + 64:], *paths[parent]]
                 for parent, run in enumerate(runs) for i in range(0, len(run), 64)]
    return iter(paths)


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its path."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = digest(left + leaf + right)
    return leaf


def block_root() -> Column:
    """A block's root: the top of a tree comes first in its block."""
    return F.lower(F.hex(F.substring("nodes", 1, 32)))


def build_layers(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Store every tree over ``leaves`` (tree, position, total, digest), one table per layer.

    ``total`` is the number of leaves of the tree. Layers end when each tree has a single block.
    """
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        tree, block, total = (rows[c][0].as_py() for c in ("tree", "block", "total"))
        levels, _ = block_shape(total, block)
        return pa.table({"tree": pa.array([tree], pa.string()), "block": pa.array([block]),
                         "total": pa.array([total]),
                         "nodes": pa.array([lay_out(rows["digest"].to_pylist(), levels)], pa.binary())})

    layers = []
    while not layers or not leaves.isEmpty():
        path = f"{folder}/layer{len(layers)}"
        (leaves.select("tree", F.floor(F.col("position") / BLOCK_LEAVES).alias("block"), "total", "position", "digest")
         .groupBy("tree", "block").applyInArrow(build, BLOCKS).write.parquet(path))
        layers.append(leaves.sparkSession.read.parquet(path))
        leaves = layers[-1].where(F.col("total") > BLOCK_LEAVES).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK_LEAVES).alias("total"),
            block_root().alias("digest"))
    return layers


def tree_roots(layers: list[DataFrame]) -> DataFrame:
    """Each tree and its root: that of the only block in its last layer."""
    tops = [layer.where(F.col("total") <= BLOCK_LEAVES).select("tree", block_root().alias("digest"))
            for layer in layers]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    return roots


def child_paths(blocks: DataFrame) -> DataFrame:
    """The path of every leaf of ``blocks``; a leaf's position is the number of the block below it."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels, leaves = block_shape(row["total"], row["block"])
                paths = list(leaf_paths(row["nodes"], levels, leaves, row["path"]))
                first = row["block"] * BLOCK_LEAVES
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * leaves, pa.string()), pa.array(range(first, first + leaves), pa.int64()),
                     pa.array(paths, pa.list_(pa.string()))], names=["tree", "block", "path"])

    return blocks.mapInArrow(climb, PATHS)


def blocks_with_paths(layers: list[DataFrame], root_paths: DataFrame) -> DataFrame:
    """The lowest blocks with the path of their root; ``root_paths`` (tree, path) leads on from there."""
    below = None
    for layer in reversed(layers):
        tops = (layer.where(F.col("total") <= BLOCK_LEAVES).join(root_paths, "tree")
                .select("tree", "block", "total", "nodes", "path"))
        found = tops if below is None else tops.unionByName(layer.join(below, ["tree", "block"]))
        below = child_paths(found)
    return found


def number_leaves(leaves: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """``leaves`` with their position in, and the total of, their ``tree``, by ascending ``order``.

    A large tree is cut into ranges, written once so that their bounds stay as drawn, and only
    counts per range are put in order over a whole tree.
    """
    spark = leaves.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    leaves.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    trees = Window.partitionBy("tree")
    before = F.sum("count").over(trees.orderBy("part")) - F.col("count")
    counts = ranges.groupBy("tree", "part").count().select(
        "tree", "part", before.alias("before"), F.sum("count").over(trees).alias("total"))
    nth = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return (ranges.withColumn("nth", nth).join(counts, ["tree", "part"])
            .select(*leaves.columns, (F.col("before") + F.col("nth")).alias("position"), "total"))


def row_digest(fields: Sequence[str] = FIELDS, **changed: Column) -> Column:
    """sha256 over the length and value of each field, ``-`` for a null; ``changed`` replaces fields."""
    values = [changed.get(name, F.col(f"`{name}`")).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def prove(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and fold every claimed leaf up to a root.

    ``rows`` has source, doc_id, leaf (the row's digest) and claimed (the digest that somebody
    presents for it). Returns doc_id, leaf, subroot (root of the source's tree), root,
    proof_sha256 (digest of the siblings on the way to the root) and folded_root, which equals
    root exactly if the claimed digest is the right one. Null sources form a tree, null and
    repeated ids keep a leaf per row, and no rows give no rows.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "manifest")
    # A name that is never null and sorts as sources do, missing ones first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    (rows.select(tree.alias("tree"), F.col("doc_id").cast("long"), "leaf", "claimed")
     .write.parquet(f"{folder}/leaves"))
    leaves = spark.read.parquet(f"{folder}/leaves")
    number_leaves(leaves, ["doc_id", "leaf", "claimed"], f"{folder}/ranges").write.parquet(f"{folder}/numbered")
    leaves = spark.read.parquet(f"{folder}/numbered")
    layers = build_layers(leaves.withColumnRenamed("leaf", "digest"), f"{folder}/sources")

    # The sources' roots are leaves of one more tree, numbered in the same way.
    subroots = tree_roots(layers).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    numbered = number_leaves(subroots, ["name"], f"{folder}/subroots")
    upper = build_layers(numbered, f"{folder}/root")
    root = tree_roots(upper).first()
    no_path = F.array().cast("array<string>").alias("path")
    subroot_paths = child_paths(blocks_with_paths(upper, tree_roots(upper).select("tree", no_path)))
    known = (numbered.join(subroot_paths.select(F.col("block").alias("position"), "path"), "position")
             .select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot")))
    blocks = blocks_with_paths(layers, known.select("tree", "path")).join(known.select("tree", "subroot"), "tree")

    def answer(leaves: pa.Table, block: pa.Table) -> pa.Table:
        block, leaves = block.to_pylist()[0], leaves.sort_by("position")
        shape = block_shape(block["total"], block["block"])
        found, claimed = leaves["leaf"].to_pylist(), leaves["claimed"].to_pylist()
        paths = list(leaf_paths(block["nodes"], *shape, block["path"]))
        return pa.table({
            "doc_id": leaves["doc_id"], "leaf": pa.array(found, pa.string()),
            "subroot": pa.array([block["subroot"]] * len(found), pa.string()),
            "root": pa.array([root["digest"]] * len(found), pa.string()),
            "proof_sha256": pa.array([digest("".join(path)) for path in paths], pa.string()),
            "folded_root": pa.array([fold(leaf, path) for leaf, path in zip(claimed, paths)], pa.string())})

    return (leaves.withColumn("block", F.floor(F.col("position") / BLOCK_LEAVES)).groupBy("tree", "block")
            .cogroup(blocks.groupBy("tree", "block")).applyInArrow(answer, PROOFS))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof, and whether a copy of it passes.

    The copy of about a fifth of the documents has its capital letters A-Z made small, which only
    goes unnoticed where a text has none.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = row_digest(text=F.translate("text", capitals, capitals.lower()))
    leaf = row_digest()
    proofs = prove(docs.select("source", "doc_id", leaf.alias("leaf"),
                               F.when(altered, lowered).otherwise(leaf).alias("claimed")))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
