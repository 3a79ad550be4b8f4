"""Align the tokens of two vocabularies over a corpus and score how firmly they belong together.

Where tokens of both end at the same byte, a text falls into groups; tokens whose bytes overlap are
linked. An inverted index keeps, for each pair of linked ids, compressed bitmaps of the documents
that hold it, one per block of documents, and planes of bits that tell how often. Counting the
bits gives a pair's weight in the corpus, and the postings carry it back to the documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.packing import SPLIT
from cartwright.operators.joins import lookup_join
from cartwright.session import new_run_dir

SECOND_BITS = 20  # a pair of ids is one number: the second in the lowest bits
BLOCK_DOCS = 1 << 16  # documents are numbered by 16 bits within a block
BLOCK_POSTINGS = 2_000_000  # a block ends once it holds so many
LINKED = "block string, doc int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTINGS = "pair long, holders int, links long, docs binary, planes binary"


class PairAligner:
    """Aligns texts under a byte-level vocabulary file (first) and a SentencePiece model (second).

    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, first_path: str, second_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(first_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # The file shows printable bytes as themselves and the others as U+0100 onwards.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if not token.startswith("<|")}
        self.first = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=second_path)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.first_sizes[list(ranks.values())] = list(map(len, ranks))
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        most = max(len(self.first_sizes), len(self.second_sizes))
        width = len(str(most))
        # Decimal digits of every id, with room for the sign that follows.
        self.digits = np.array([str(i).encode() for i in range(most)], dtype=f"S{width + 1}").view(np.uint8).reshape(most, -1)

    def align(self, text: str | None) -> tuple[int, int, int, np.ndarray, str]:
        """Tokens of both over a space and the text, groups, linked pairs, and the groups' digest.

        All are zero or empty without text, and where the second vocabulary loses bytes.
        """
        whole = f" {text or ''}"
        second = self.second.encode(whole[1:])
        if not text or b"".join(map(self.second_bytes.__getitem__, second)) != whole.encode():
            return 0, 0, 0, np.zeros(0, dtype=np.int64), ""
        first, second = self.first.encode_to_numpy(whole).astype(np.int64), np.array(second)
        first_ends, second_ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        ended = np.zeros((2, first_ends[-1] + 1), dtype=bool)
        ended[0, first_ends], ended[1, second_ends] = True, True
        # Between two neighbouring ends lie the common bytes of one token of each side.
        ended = ended[:, ended.any(axis=0)]
        first_at, second_at = np.cumsum(ended, axis=1) - ended
        both = np.flatnonzero(ended.all(axis=0))
        pairs = (first[first_at] << SECOND_BITS) + second[second_at]
        return (len(first), len(second), len(both), pairs,
                sha256(self.groups_text(first, second, first_at[both], second_at[both])).hexdigest())

    def groups_text(self, first: np.ndarray, second: np.ndarray, first_last: np.ndarray,
                    second_last: np.ndarray) -> bytes:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, whose last tokens are given."""
        first_counts, second_counts = np.diff(first_last, prepend=-1), np.diff(second_last, prepend=-1)
        first_places = np.arange(len(first)) + np.repeat(second_last + 1 - second_counts, first_counts)
        second_places = np.arange(len(second)) + np.repeat(first_last + 1, second_counts)
        shown = np.empty((len(first) + len(second), self.digits.shape[1]), dtype=np.uint8)
        shown[first_places], shown[second_places] = self.digits[first], self.digits[second]
        shown[:, -1] = ord(",")
        shown[first_places[first_last], -1] = ord("|")
        shown[second_places[second_last], -1] = ord(";")
        return shown[shown > 0].tobytes()[:-1]


@lru_cache(maxsize=1)
def shared_aligner(first_path: str, second_path: str) -> PairAligner:
    """One aligner for all tasks that a worker process runs."""
    return PairAligner(first_path, second_path)


def slices(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values lying one after the other in ``data``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def invert(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray, size: int) -> pa.RecordBatch:
    """One posting list per pair of a block: which of its ``size`` documents hold it, and how often.

    ``docs`` lists 16-bit numbers, or has a bit per document where that is shorter. ``planes``
    tells times - 1: plane k has bit k of it for each holder in order.
    """
    order = np.lexsort((docs, pairs))
    pairs, docs, more = pairs[order], docs[order], times[order] - 1
    firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
    holders = np.diff(np.append(firsts, len(pairs)))
    list_of = np.repeat(np.arange(len(firsts)), holders)
    nth = np.arange(len(pairs)) - firsts[list_of]

    bitmap = -(-size // 8)
    dense = 2 * holders > bitmap
    lengths = np.where(dense, bitmap, 2 * holders)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    out = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint8)
    few = ~dense[list_of]
    at = starts[list_of[few]] + 2 * nth[few]
    out[at], out[at + 1] = docs[few] & 255, docs[few] >> 8
    np.bitwise_or.at(out, starts[list_of[~few]] + docs[~few] // 8, (1 << docs[~few] % 8).astype(np.uint8))

    most = np.maximum.reduceat(more, firsts) if len(firsts) else np.zeros(0, dtype=np.int64)
    depth = np.ceil(np.log2(most + 1)).astype(np.int64)
    width = -(-holders // 8)
    plane_ends = np.cumsum(depth * width)
    planes = np.zeros(plane_ends[-1] if len(ends) else 0, dtype=np.uint8)
    base = plane_ends - depth * width
    for k in range(int(depth.max(initial=0))):
        held = np.flatnonzero(more >> k & 1)
        lists = list_of[held]
        np.bitwise_or.at(planes, base[lists] + k * width[lists] + nth[held] // 8, (1 << nth[held] % 8).astype(np.uint8))
    return pa.RecordBatch.from_arrays(
        [pa.array(pairs[firsts]), pa.array(holders.astype(np.int32)),
         pa.array(np.bincount(list_of, more, minlength=len(firsts)).astype(np.int64) + holders),
         slices(out, ends), slices(planes, plane_ends)], names=["pair", "holders", "links", "docs", "planes"])


def read_lists(holders: np.ndarray, docs: list[bytes], planes: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of all posting lists one after the other, and how often each holds its pair."""
    bitmap = -(-size // 8)
    lists, times = [], []
    for count, held, bits in zip(holders.tolist(), docs, planes):
        if 2 * count > bitmap:
            lists.append(np.flatnonzero(np.unpackbits(np.frombuffer(held, np.uint8), bitorder="little")))
        else:
            lists.append(np.frombuffer(held, "<u2"))
        often = np.ones(count, dtype=np.int64)
        if bits:
            table = np.unpackbits(np.frombuffer(bits, np.uint8).reshape(-1, -(-count // 8)), axis=1, bitorder="little")
            often += (1 << np.arange(len(table))) @ table[:, :count].astype(np.int64)
        times.append(often)
    return np.concatenate(lists or [np.zeros(0, np.int64)]), np.concatenate(times or [np.zeros(0, np.int64)])


def index_pairs(docs: DataFrame, first_path: str, second_path: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the inverted index of ``docs`` (doc_id, text): its documents and its posting lists.

    Blocks have names of their own, so that rows of one attempt at a task never meet those of
    another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(first_path, second_path)
        rows, found = [], []

        def close() -> Iterator[pa.RecordBatch]:
            if not rows:
                return
            block, size = os.urandom(12).hex(), len(rows)
            columns = [pa.array([block] * size), pa.array(range(size), pa.int32()),
                       *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.string()]))]
            numbers = np.repeat(np.arange(size), [len(pairs) for pairs, _ in found])
            lists = invert(*(np.concatenate(c) for c in ([p for p, _ in found], [numbers], [t for _, t in found])), size)
            nothing = [pa.nulls(size, field.type) for field in lists.schema]
            yield pa.RecordBatch.from_arrays([pa.array([size] * size, pa.int32()), *columns, *nothing], names=names)
            count = len(lists)
            missing = [pa.nulls(count, column.type) for column in columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * count, pa.int32()), pa.array([block] * count), *missing, *lists.columns], names=names)

        names = ["size", *(part.split()[0] for part in f"{LINKED}, {POSTINGS}".split(", "))]
        postings = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_a, n_b, n_groups, links, groups = aligner.align(text.as_py())
                pairs, times = np.unique(links, return_counts=True)
                rows.append((doc_id, n_a, n_b, n_groups, len(links), groups))
                found.append((pairs, times))
                postings += len(pairs)
                if postings >= BLOCK_POSTINGS or len(rows) == BLOCK_DOCS:
                    yield from close()
                    rows, found, postings = [], [], 0
        yield from close()

    schema = f"size int, {LINKED}, {POSTINGS}"
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
     .withColumn("kind", F.when(F.col("pair").isNull(), "documents").otherwise("postings"))
     .write.partitionBy("kind").parquet(folder))
    index = docs.sparkSession.read.schema(f"{schema}, kind string").parquet(folder)
    return (index.where("kind = 'documents'").select(*(p.split()[0] for p in LINKED.split(", "))),
            index.where("kind = 'postings'").select("block", "size", *(p.split()[0] for p in POSTINGS.split(", "))))


def pair_counts(postings: DataFrame) -> DataFrame:
    """Each linked pair (first, second) with its documents and links in the whole corpus.

    Blocks share no document, so the union of their bitmaps has as many bits as all of them.
    ``best`` tells that no other pair of the same first id is in more documents.
    """
    first = F.shiftright("pair", SECOND_BITS)
    counts = (postings.groupBy("pair").agg(F.sum("holders").alias("count"), F.sum("links").alias("links"))
              .select("pair", first.alias("first"), (F.col("pair") - F.shiftleft(first, SECOND_BITS)).alias("second"),
                      "count", "links"))
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    return counts.join(highest, "first").withColumn("best", F.col("count") == F.col("highest")).drop("highest")


def align_vocabularies(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in all of ``docs``.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose count is the highest of
    their first id), count_sum (over links) and groups_sha256. Null and empty texts, and texts
    whose bytes a vocabulary does not give back, have zeros. Repeated rows count each on their own.
    """
    folder = new_run_dir(docs.sparkSession, "alignment")
    documents, postings = index_pairs(docs, first_path, second_path, folder)

    def add_up(rows: pa.Table) -> pa.Table:
        size = rows["size"][0].as_py()
        holders = rows["holders"].to_numpy()
        numbers, times = read_lists(holders, rows["docs"].to_pylist(), rows["planes"].to_pylist(), size)
        best = np.repeat(rows["best"].to_numpy(), holders)
        counts = np.repeat(rows["count"].to_numpy(), holders)
        n_best, count_sum = np.zeros((2, size), dtype=np.int64)
        np.add.at(n_best, numbers, times * best)
        np.add.at(count_sum, numbers, times * counts)
        return pa.table({"block": pa.array([rows["block"][0].as_py()] * size), "doc": pa.array(range(size), pa.int32()),
                         "n_best": n_best, "count_sum": count_sum})

    weights = pair_counts(postings).select("pair", "count", "best")
    scores = (lookup_join(postings.drop("links"), weights, "pair", "inner")
              .groupBy("block").applyInArrow(add_up, "block string, doc int, n_best long, count_sum long"))
    nothing = F.lit(0).cast("long")
    return documents.join(scores, ["block", "doc"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", nothing).alias("n_best"),
        F.coalesce("count_sum", nothing).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document aligned between the byte-level and the SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_vocabularies(spark.read.parquet(f"{root}/documents.parquet"),
                              f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
