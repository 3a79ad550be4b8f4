"""Pack tokenized documents into fixed-length training sequences by best fit.

The plan is made over counts of piece lengths, never over documents: at most ``capacity``
counts reach the driver, which fits the longest pieces first, each into the fullest sequences
that still take it. Documents then find their planned slot by a join on length and rank within
the length.
"""

from __future__ import annotations

import bisect
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.session import new_run_dir

CAPACITY = 2048
SEPARATOR_ID = 0
CACHED_CHUNKS = 250_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"

# White space as the byte-level vocabulary's split pattern knows it, and the pattern itself.
WHITE = "\t-\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
CHUNKS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file (``tokenizers`` JSON), as little-endian bytes.

    Texts are cut at white space, where tokens never cross, and each distinct chunk is encoded
    once while it stays in the cache. Names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        # Printable bytes stand for themselves in the file, the others for U+0100 onwards.
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()
                 if not token.startswith("<|")}
        self._encode = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids, four bytes each."""
        chunks = CHUNKS.findall(text)
        known = self._known
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            if len(known) > CACHED_CHUNKS:
                known.clear()
            for chunk in {c for c in chunks if c not in known}:
                known[chunk] = np.array(self._encode(chunk), dtype="<u4").tobytes()
            return b"".join([known[c] for c in chunks])


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer, and one cache, for all tasks that a worker process runs."""
    return ByteTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces: its ids and a closing id 0, cut only if longer than ``capacity``.

    A null text counts as empty. The first piece of a cut document takes the odd length, the
    others are full.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        end = SEPARATOR_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                total, doc = len(ids) // 4, doc_id.as_py()
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts: slots for ``counts[length]`` pieces of each length.

    One row (length, first_rank, last_rank, per_sequence, first_sequence, first_offset) places a
    run of ranks: ``per_sequence`` pieces side by side in each of a run of sequences.
    """
    slots, next_sequence = [], 0
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first sequence, count)
    rooms: list[int] = []  # the keys of open_runs, ascending

    def put_back(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in open_runs:
                bisect.insort(rooms, room)
                open_runs[room] = []
            open_runs[room].append((first, count))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                room, first = capacity, next_sequence
                count = -(-left // (capacity // length))
                next_sequence += count
            fits = room // length
            whole = min(count, left // fits)
            if whole:
                per, used = fits, whole
            else:
                per, used = left, 1
            slots.append((length, rank, rank + per * used, per, first, capacity - room))
            put_back(room - per * length, first, used)
            put_back(room, first + used, count - used)
            rank += per * used
            left -= per * used
    return slots


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place all pieces of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Repeated rows are
    packed each on their own, empty texts hold the closing id alone, an empty table gives no row.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    token_pieces(docs, tokenizer_path, capacity).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    # Ranks are dealt out within (length, part), so that a common length spreads over tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = (pieces
              .withColumn("place", F.row_number().over(
                  Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")))
              .join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("place") - 1))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(counts, capacity), SLOTS)
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(slots), "length")
            .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents below ``root`` packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
