"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

Encoding merges the best-scored pair of neighbours first. Keyed hashes tell how many candidates
are merged before one is skipped: those of the first two skips are drawn anew wherever a word
occurs, from the seed, the document and the place, and those of later skips from the word and the
first two. Each seed gives another segmentation, every task gives the same one, and all of them
decode to the text.

Words do not affect each other, so many of about the same length are merged at once, as columns
of one array: each step takes the best candidate of every word.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import tokens

DROPOUT = 0.1
SPACE = "▁"
# Stands for a literal U+2581 while encoding; no valid text holds a lone surrogate.
LITERAL_SPACE_MARK = "\ud800"
CHARS_AT_ONCE = 1 << 19
CELLS = 1 << 15  # characters whose words are merged at once; their arrays fit a core's cache
WIDTHS = [4, 6, 8, 10, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512, 768, 1024, 1536, 2040]
FEWEST = 16  # fewer words of a width are quicker one by one
ROW_BITS = 11
NONE = (1 << 31) - (1 << ROW_BITS)  # rank of no candidate; real ones are lower
GONE = -1  # symbol of a character that was merged into an earlier one


class MergeTable:
    """Which piece two neighbouring symbols make, and its rank, for whole arrays of neighbours.

    Symbols are piece ids, then characters that are no piece. All pairs lie in one array: a pair's
    cell is its right symbol plus a shift that its left symbol has, and the cell names the left one.
    """

    def __init__(self, ids: dict[str, int], ranks: dict[str, float], size: int):
        single = sorted({c for piece in ids for c in piece} - ids.keys())
        symbols = ids | {c: size + i for i, c in enumerate(single)}
        self.other = size + len(single)  # any character outside the vocabulary
        self.symbol_of = np.full(0x110000, self.other, dtype=np.int32)
        for c in symbols:
            if len(c) == 1:
                self.symbol_of[ord(c)] = symbols[c]
        order = {rank: i << ROW_BITS for i, rank in enumerate(sorted(set(ranks.values())))}
        rows: dict[int, list[tuple[int, int, int]]] = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    rows.setdefault(left, []).append((right, order[ranks[piece]], i))
        self._shift = np.zeros(self.other + 1, dtype=np.int64)
        self._cells = np.full(max(8 * sum(map(len, rows.values())), 2 * self.other), -1, dtype=np.int64)
        self._pieces = np.zeros(len(self._cells), dtype=np.int32)
        for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
            right, rank, piece = np.array(row, dtype=np.int64).T
            self._shift[left] = shift = self._free_shift(left, right)
            self._cells[shift + right] = left << 32 | rank
            self._pieces[shift + right] = piece

    def _free_shift(self, left: int, right: np.ndarray) -> int:
        """A shift that brings ``right`` to free cells; the arrays grow if none is found soon."""
        last, window = len(self._cells) - self.other, min(4096, 16 * len(right))
        for attempt in range(1, 9):
            # Begun anywhere, so that rows spread evenly and few cells are taken.
            shifts = (left * 7919 * attempt + np.arange(window)) % last
            for neighbour in right.tolist():
                shifts = shifts[self._cells[shifts + neighbour] < 0]
                if not len(shifts):
                    break
            else:
                return int(shifts[0])
        end = len(self._cells)
        self._cells = np.append(self._cells, np.full(self.other + 1, -1, dtype=np.int64))
        self._pieces = np.append(self._pieces, np.zeros(self.other + 1, dtype=np.int32))
        return end

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks, above ROW_BITS free bits, of the pieces that neighbours make; NONE where they make none."""
        cells = self._cells[self._shift[left] + right]
        return np.where(cells >> 32 == left, cells & 0xFFFFFFFF, NONE).astype(np.int32)

    def pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces of neighbours that make one."""
        return self._pieces[self._shift[left] + right]


_TABLES: dict[str, MergeTable] = {}


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model file; ids are packed as four bytes."""

    def __init__(self, path: str, dropout: float = DROPOUT, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        model, self._path = SentencePieceProcessor(model_file=path), path
        ids = range(model.get_piece_size())
        bytes_of = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids}
        self._byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        bytes_of.update({i: bytes([b]) for b, i in self._byte_ids.items()})
        self._bytes_of = [bytes_of[i] for i in ids]
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._ids = {model.id_to_piece(i): i for i in usual}
        self._ranks = {model.id_to_piece(i): -model.get_score(i) for i in usual}
        self._seed, self._drops = seed, dropout > 0
        self._per_log = 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0

    @property
    def _table(self) -> MergeTable:
        """Built when a text is first encoded, as decoding needs none; codecs of one model share it."""
        if self._path not in _TABLES:
            _TABLES[self._path] = MergeTable(self._ids, self._ranks, len(self._bytes_of))
        return _TABLES[self._path]

    def _merges_before_skip(self, word: str, skips: list[int]) -> int:
        """Geometric, as if each candidate were skipped with the chance of ``dropout``."""
        key = b"%d,%d,%d;" % tuple(skips) + word.encode("utf-8", "surrogatepass")
        return int(math.log((xxhash.xxh64_intdigest(key, self._seed) + 1) / (1 << 64)) * self._per_log)

    def _segment(self, word: str, merges: int, later: int) -> list[str]:
        """Pieces of one word after all merges that are not skipped.

        ``merges`` come before the first skip, and ``later`` between it and the second.
        """
        ranks, size = self._ranks, len(word)
        ends = list(range(1, size + 1))  # end of the symbol that starts here; 0 once merged away
        before = list(range(-1, size - 1))
        agenda = [(ranks[p], i, i + 1, i + 2) for i in range(size - 1) if (p := word[i:i + 2]) in ranks]
        heapq.heapify(agenda)
        first, skips = merges, 0
        while agenda:
            _, left, middle, end = heapq.heappop(agenda)
            if ends[left] != middle or middle >= size or ends[middle] != end:
                continue
            if not merges:
                skips += 1
                merges = later if skips == 1 else self._merges_before_skip(word, [first, later, skips])
                continue
            merges -= 1
            ends[left], ends[middle] = end, 0
            if end < size:
                before[end] = left
                if (piece := word[left:ends[end]]) in ranks:
                    heapq.heappush(agenda, (ranks[piece], left, end, ends[end]))
            if left and (piece := word[before[left]:end]) in ranks:
                heapq.heappush(agenda, (ranks[piece], before[left], left, end))
        found, at = [], 0
        while at < size:
            found.append(word[at:ends[at]])
            at = ends[at]
        return found

    def _merge_together(self, text: str, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                        first: np.ndarray, later: np.ndarray) -> None:
        """Do in ``symbols`` what ``_segment`` does, for all words that start at ``starts``.

        A word is a column; rows before and after it hold characters that merge with nothing.
        """
        table, n, width = self._table, len(starts), int(sizes.max())
        rows = np.arange(width)[:, None]
        inside, places = rows < sizes, np.minimum(starts + rows, len(symbols) - 1)
        grid = np.full((width + 2, n), table.other, dtype=np.int32)
        grid[1:-1][inside] = symbols[places[inside]]
        agenda = np.full((width + 2, n), NONE, dtype=np.int32)
        agenda[1:-1] = table.ranks(grid[1:-1], grid[2:]) | (rows + 1).astype(np.int32)
        after = np.arange(n, grid.size + n, dtype=np.int32)
        before = after - 2 * np.int32(n)
        held, ranked = grid.reshape(-1), agenda.reshape(-1)
        merges, skips = first.copy(), np.zeros(n, dtype=np.int64)
        while True:
            best = agenda.min(axis=0)
            words = np.flatnonzero(best < NONE)
            if not len(words):
                break
            left = (best[words] & (1 << ROW_BITS) - 1) * n + words
            if self._drops and len(skipping := np.flatnonzero(merges[words] == 0)):
                ranked[left[skipping]] = NONE
                skipped = words[skipping]
                skips[skipped] += 1
                merges[skipped] = later[skipped]
                for i in skipped[skips[skipped] > 1].tolist():
                    word = text[starts[i]:starts[i] + sizes[i]]
                    merges[i] = self._merges_before_skip(word, [first[i], later[i], skips[i]])
                words, left = np.delete(words, skipping), np.delete(left, skipping)
            merges[words] -= 1
            middle = after[left]
            end, start = after[middle], before[left]
            piece = table.pieces(held[left], held[middle])
            held[left], held[middle], ranked[middle] = piece, GONE, NONE
            after[left], before[end] = end, left
            ranked[left] = table.ranks(piece, held[end]) | left // n
            ranked[start] = table.ranks(held[start], piece) | start // n
        symbols[places[inside]] = grid[1:-1][inside]

    def _merge(self, text: str, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
               first: np.ndarray, later: np.ndarray) -> None:
        """Merge the ``symbols`` of every word of ``text``; merged ones become GONE but for the first."""
        order = np.argsort(sizes, kind="stable")
        bounds = [0, *np.searchsorted(sizes[order], WIDTHS, "right").tolist()]
        alone = [order[bounds[-1]:]]
        for low, high, width in zip(bounds, bounds[1:], WIDTHS):
            if high - low < FEWEST:
                alone.append(order[low:high])
                continue
            for chosen in np.array_split(order[low:high], -(-(high - low) * width // CELLS)):
                self._merge_together(text, symbols, *(a[chosen] for a in (starts, sizes, first, later)))
        for i in np.concatenate(alone).tolist():
            at = int(starts[i])
            found = self._segment(text[at:at + int(sizes[i])], int(first[i]), int(later[i]))
            symbols[at:at + int(sizes[i])] = GONE
            for piece in found:
                symbols[at] = self._ids.get(piece, self._table.other)
                at += len(piece)

    def _skips(self, doc_ids: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word the merges before its first skip, and between it and the second.

        ``words`` has the number of words of each document, and ``sizes`` their characters. A word of n
        characters has n - 1 merges at most, so larger numbers mean the same.
        """
        if not self._drops:
            return sizes, sizes
        within = np.arange(len(sizes)) - np.repeat(np.cumsum(words) - words, words)
        places = np.repeat(tokens.mixed(doc_ids.view(np.uint64), self._seed), words) + within.astype(np.uint64)
        first, second = (np.log((tokens.mixed(places, draw) + 1.0) / 2.0 ** 64) * self._per_log for draw in (0, 1))
        first = np.minimum(first, sizes - 1).astype(np.int64)
        return first, np.minimum(second, sizes - 1 - first).astype(np.int64)

    def _encode_texts(self, texts: list[str], doc_ids: list[int]) -> list[bytes]:
        """The piece ids of each text; none is empty."""
        text = "".join(SPACE + t.replace(SPACE, LITERAL_SPACE_MARK).replace(" ", SPACE) for t in texts)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts])
        space = chars == ord(SPACE)
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[ends[:-1]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(chars))
        words = np.diff(np.searchsorted(starts, ends), prepend=0)
        symbols = self._table.symbol_of[chars]
        self._merge(text, symbols, starts, sizes, *self._skips(np.array(doc_ids, dtype=np.int64), words, sizes))

        left = np.flatnonzero(symbols != GONE)
        ids, chars = symbols[left], chars[left]
        counts = np.searchsorted(left, ends)
        spelt = ids >= len(self._bytes_of)  # characters without a piece are spelt in bytes
        if spelt.any():
            rare = np.where(chars[spelt] == ord(LITERAL_SPACE_MARK), np.uint32(ord(SPACE)), chars[spelt])
            widths = np.ones(len(ids), dtype=np.int64)
            widths[spelt] += (rare[:, None] > [0x7F, 0x7FF, 0xFFFF]).sum(axis=1)
            ids, counts = np.repeat(ids, widths), np.cumsum(widths)[counts - 1]
            raw = rare.tobytes().decode("utf-32-le").encode()
            ids[np.repeat(spelt, widths)] = [self._byte_ids[b] for b in raw]
        packed, cuts = ids.astype("<u4").tobytes(), [0, *(4 * counts).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_all(self, texts: list[str], doc_ids: list[int]) -> list[bytes]:
        """The piece ids of each text; an empty text has none."""
        found, chosen, size = [b""] * len(texts), [], 0
        for i, text in enumerate(texts):
            if text:
                chosen.append(i)
                size += len(text)
            if chosen and (size >= CHARS_AT_ONCE or i == len(texts) - 1):
                encoded = self._encode_texts([texts[j] for j in chosen], [doc_ids[j] for j in chosen])
                for j, ids in zip(chosen, encoded):
                    found[j] = ids
                chosen, size = [], 0
        return found

    def encode(self, text: str, doc_id: int = 0) -> bytes:
        """The piece ids of one text."""
        return self.encode_all([text], [doc_id])[0]

    def decode(self, ids: bytes) -> str:
        """The text that gave ``ids``, whatever was skipped."""
        return b"".join(map(self._bytes_of.__getitem__, memoryview(ids).cast("I")))[1:].decode("utf-8")


@lru_cache(maxsize=4)
def shared_codec(path: str, dropout: float, seed: int) -> PieceCodec:
    """One codec for all tasks that a worker process runs."""
    return PieceCodec(path, dropout, seed)


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """doc_id and piece_ids (four little-endian bytes each) of every row of ``docs``.

    Null texts count as empty and have no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model_path, dropout, seed)
        for batch in batches:
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            ids = codec.encode_all([text or "" for text in texts], [doc_id or 0 for doc_id in doc_ids])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())],
                                             names=["doc_id", "piece_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece_ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, piece_ids) followed by the decoded text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model_path, 0.0, 0)
        for batch in batches:
            texts = [codec.decode(ids.as_py()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, piece_ids binary, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of every document under merge dropout, and a digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), model)
    return decode_pieces(encoded, model).select(
        "doc_id", (F.length("piece_ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("piece_ids").alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256"))
