"""Join documents whose word n-gram sets overlap, through parity sketches.

A set's parity sketch XORs the hashes of its members into blocks, each member into one block.
Two sets that differ in at most d members differ in at most d blocks, so of d + 1 blocks one at
least agrees: sets are joined on equal blocks, with d taken from the size band of the pair.
A short sketch of parity bits, whose Hamming distance never exceeds the number of differing
members, then drops most false candidates, and the sets themselves decide.

Joining all pairs within a group of near copies would grow with the square of the group.
Instead every block first has one leader, the set with most blocks in common with others, and
each round compares the other sets of a block with its leader alone. Sets that linked are one
component from then on, blocks within one component are done, and a leader leaves its blocks
when all of them have been compared with it. Sets that still are apart when rounds find few links
are joined on their rarest members instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm import tokens
from cartwright.operators.components import connected_components
from cartwright.operators.joins import lookup_join
from cartwright.session import new_run_dir

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# Of two sets at the threshold, each block agrees with a chance of 1/e or more, so this many
# blocks all miss such a pair in less than one case of a million. None joins every block.
JOINED_BLOCKS = 32
LEAST_YIELD = 100  # a further round with leaders is worth its cost from one link in so many rows on


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Lower edges of size bands: a set links only within its own band or the next."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    return np.array([*edges, -(-edges[-1] * 100 // percent) + 1])


def most_differences(percent: int, sizes: np.ndarray | int) -> np.ndarray | int:
    """Most members by which two linked sets with ``sizes`` members together can differ."""
    return sizes * (100 - percent) // (100 + percent)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words; of all words together, if there are fewer."""
    width = min(width, len(words))
    if not width:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        hashes = tokens.mixed(hashes ^ words[i:i + len(hashes)])
    return np.unique(hashes)


def block_keys(members: np.ndarray, percent: int, bands: np.ndarray,
               joined_blocks: int | None = JOINED_BLOCKS) -> np.ndarray:
    """Join keys of a set: its sketch blocks in its own size band and in the one below.

    Blocks without a member make no key. Where a band has few blocks the members are dealt out
    anew several times, so that an agreeing block is not just an empty one. With ``joined_blocks``
    None all blocks make a key, empty ones too, and no linked pair can be without a common key.
    """
    own = int(np.searchsorted(bands, len(members), side="right")) - 1
    keys = []
    for band in (own, own - 1):
        if band < 0:
            continue
        blocks = int(most_differences(percent, int(bands[band + 1] + bands[band + 2]) - 2)) + 1
        if blocks == 1:
            continue  # only equal sets link, and these are one node already
        for deal in range(-(-12 // blocks)):
            at = (tokens.mixed(members, 7 + deal) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            kept = np.flatnonzero(at < (joined_blocks or blocks))
            kept = kept[np.argsort(at[kept], kind="stable")]
            if not len(kept):
                continue
            block = at[kept]
            first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            parity, block = np.bitwise_xor.reduceat(members[kept], first), block[first]
            if joined_blocks is None and not deal:
                empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block)
                parity, block = np.append(parity, np.zeros_like(empty)), np.append(block, empty)
            keys.append(tokens.mixed(parity ^ tokens.mixed(block + np.uint64(band << 40 | deal << 32), 3)))
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """One parity bit a member or more, in 64-bit words whose number is a power of two.

    XOR of its two halves gives the sketch of half the length, so all lengths can be compared.
    """
    bits = 64 << max(0, (len(members) - 1) // 64).bit_length()
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for rows, data, offsets in tokens.text_slices(batches):
        words, firsts = tokens.word_hashes(data, offsets, fold=True)
        yield rows, [shingle_set(words[a:b], width) for a, b in zip(firsts[:-1], firsts[1:])]


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(np.array([tokens.mixed(s, 5).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64))


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read again.

    A lookup join holds the plan of its facts twice, so a chain of joins on rows that are not
    stored doubles its plan with every join, and planning it fills the driver's memory.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def document_sets(docs: DataFrame, width: int, percent: int, joined_blocks: int | None = JOINED_BLOCKS) -> DataFrame:
    """Per row of ``docs`` (row, doc_id, text) its set's size, digest (node) and join keys."""
    bands = size_bands(percent, 1 << 32)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _shingle_sets(batches, width):
            keys = [block_keys(s, percent, bands, joined_blocks).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([len(s) for s in sets], pa.int64()), _digests(sets),
                 _lists(keys, pa.int64())], names=["row", "doc_id", "n_shingles", "node", "keys"])

    return docs.select("row", "doc_id", "text").mapInArrow(
        build, "row long, doc_id long, n_shingles long, node long, keys array<long>")


def set_members(docs: DataFrame, width: int) -> DataFrame:
    """The set of each row of ``docs`` (text): its digest (node), size, sketch and members."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _shingle_sets(batches, width):
            yield pa.RecordBatch.from_arrays(
                [_digests(sets), pa.array([len(s) for s in sets], pa.int64()),
                 _lists([parity_sketch(s) for s in sets], pa.int64()),
                 _lists([s.view(np.int64) for s in sets], pa.int64())], names=["node", "n", "sketch", "members"])

    return docs.select("text").mapInArrow(build, "node long, n long, sketch array<long>, members array<long>")


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches (n, sketch and n_, sketch_) leave room for a link."""
    def folded(longer: str, other: str) -> Column:
        half = F.size(other)
        return F.when(F.size(longer) > half, F.zip_with(
            F.slice(longer, F.lit(1), half), F.slice(longer, half + 1, half), lambda a, b: a.bitwiseXOR(b))
        ).otherwise(F.col(longer))

    differing = F.aggregate(F.zip_with(folded("sketch", "sketch_"), folded("sketch_", "sketch"),
                                       lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    # Sketches more than one doubling apart stay unequal in length, give null, and decide nothing.
    return ((100 * F.least("n", "n_") >= percent * F.greatest("n", "n_"))
            & (F.coalesce(differing, F.lit(0)) * (100 + percent) <= (F.col("n") + F.col("n_")) * (100 - percent)))


def verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of nodes (src, dst) whose sets link, with all their columns."""
    left = members.select(F.col("node").alias("src"), F.col("n").alias("_n"), F.col("members").alias("_m"))
    right = members.select(F.col("node").alias("dst"), F.col("n").alias("_k"), F.col("members").alias("_o"))
    shared = F.size(F.array_intersect("_m", "_o"))
    return (lookup_join(pairs, right, "dst", "inner").join(left, "src")
            .where(100 * shared >= percent * (F.col("_n") + F.col("_k") - shared)).select(*pairs.columns))


def _compared_with_leaders(placed: DataFrame) -> DataFrame:
    """Rows of blocks with several components, each with the leader of its block."""
    leaders = (placed.groupBy("key").agg(F.max(F.struct("blocks", "node", "component")).alias("leader"),
                                         F.min("component").alias("_a"), F.max("component").alias("_b"))
               .where("_a < _b").select("key", "leader"))
    return lookup_join(placed, leaders, "key", "inner")


def _sharing_rare_members(placed: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that may link, by the rarest members they share.

    Members are ordered by how many sets hold them. The members from the first shared one on must
    suffice for a link, so it is among the rarest few of both sets. Near copies that do not link
    with their leader differ from it in members of their own, so they meet few other sets here.
    """
    blocks = placed.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b")
    folder = new_run_dir(placed.sparkSession, "rare_members")
    apart = stored(lookup_join(placed.select("key", "node", "component"), blocks, "key", "inner")
                   .select("node", "component").distinct(), f"{folder}/apart")
    held = apart.join(members.select("node", "n", "members"), "node").select(
        "node", "component", "n", F.explode("members").alias("member"))
    ordered = lookup_join(held, held.groupBy("member").agg(F.count("*").alias("sets")), "member", "inner").withColumn(
        "rest", F.col("n") + 1 - F.row_number().over(Window.partitionBy("node").orderBy("sets", "member")))
    rare = stored(ordered.where((100 * F.col("rest") >= percent * F.col("n")) & (F.col("sets") > 1)).drop("sets"),
                  f"{folder}/rare")
    other = rare.select("member", *[F.col(c).alias(f"{c}_") for c in rare.columns if c != "member"])
    enough = (100 + percent) * F.least("rest", "rest_") >= percent * (F.col("n") + F.col("n_"))
    return (rare.join(other, "member").where((F.col("node") < F.col("node_")) & (F.col("component") != F.col("component_")) & enough)
            .select(F.col("node").alias("src"), F.col("node_").alias("dst"), "component", "component_").distinct())


def linked_components(shared: DataFrame, members: DataFrame, percent: int, folder: str) -> DataFrame:
    """(node, component) of every node that links with another.

    ``shared`` holds the blocks (key) that each node has in common with others, and how many
    sets these blocks hold (blocks). Rounds end when one finds few links for the rows it compares.
    """
    sketches = members.select("node", "n", "sketch")

    def write_links(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{folder}/pairs_{name}")
        near = (lookup_join(pairs, sketches.toDF("dst", "n_", "sketch_"), "dst", "inner")
                .join(sketches.toDF("src", "n", "sketch"), "src").where(_may_link(percent)).select(*pairs.columns))
        found = verified(stored(near, f"{folder}/near_{name}"), members, percent)
        return stored(found.select(F.col("component").alias("src"), F.col("component_").alias("dst")).distinct(),
                      f"{folder}/{name}")

    placed, links, turn = shared.withColumn("component", F.col("node")), None, 0
    while True:
        turn += 1
        blocks = stored(_compared_with_leaders(placed), f"{folder}/blocks_{turn}")
        pairs = (blocks.where("component <> leader.component")
                 .select(F.col("node").alias("src"), F.col("leader.node").alias("dst"), "component",
                         F.col("leader.component").alias("component_")).distinct())
        found = write_links(pairs, f"links_{turn}")
        links = found if links is None else links.unionByName(found)
        placed = blocks.where("node <> leader.node").drop("leader")
        if found.count() * LEAST_YIELD <= blocks.count():
            break
        joined = connected_components(found).toDF("component", "joined")
        placed = stored(lookup_join(placed, joined, "component").select(
            "key", "node", "blocks", F.coalesce("joined", "component").alias("component")), f"{folder}/placed_{turn}")

    return connected_components(links.unionByName(write_links(_sharing_rare_members(placed, members, percent), "last_links")))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT,
                    joined_blocks: int | None = JOINED_BLOCKS) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``width``-word shingles, A-Z taken as a-z, overlap by
    ``percent`` or more (Jaccard). A component is named by its smallest doc_id. Texts that are
    null or without words link with nothing; those with fewer words are one shingle.
    ``joined_blocks`` None joins all blocks of the sketches, at a higher cost.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard")
    # doc_id may be missing or repeated, so rows are found again by what they hold.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    document_sets(texts, width, percent, joined_blocks).write.parquet(f"{folder}/sets")
    documents = spark.read.parquet(f"{folder}/sets")
    # Equal sets are one node, whatever the number of copies.
    nodes = (documents.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.first("keys").alias("keys")))
    keyed = nodes.select("node", "row", F.explode("keys").alias("key"))
    common = keyed.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    keyed.join(common, "key").write.parquet(f"{folder}/common")
    common = spark.read.parquet(f"{folder}/common")
    involved = common.groupBy("node").agg(F.min("row").alias("row"), F.sum("sets").alias("blocks"))

    (set_members(texts.join(involved.select("row"), "row", "left_semi"), width)
     .dropDuplicates(["node"]).write.parquet(f"{folder}/members"))
    shared = common.select("key", "node").join(involved.select("node", "blocks"), "node")
    groups = linked_components(shared, spark.read.parquet(f"{folder}/members"), percent, folder)

    named = stored(nodes.select("node", "first_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), f"{folder}/named")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = lookup_join(named, smallest, "component").select("node", "component_id")
    linked = F.when(F.col("n_shingles") > 0, F.col("node"))
    return (lookup_join(documents.select("doc_id", "n_shingles", linked.alias("node")), by_node, "node")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 % overlap."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), 4, 85)


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller doc_id.

    Rows with the same doc_id and text are one document, and one of them stays. Rows without a
    doc_id are documents too; they come after all others.
    """
    # Names a document by what it holds, as doc_id may be missing or used for several texts.
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = (docs.select(row.alias("_row"), "doc_id").distinct().join(groups, "_row")
            .groupBy("component_id").agg(first).select("first._row"))
    return (docs.withColumn("_row", row).dropDuplicates(["_row"])
            .join(kept, "_row", "left_semi").select(*docs.columns))
