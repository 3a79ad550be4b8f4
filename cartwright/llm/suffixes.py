"""Remove byte strings that already occurred earlier in the corpus.

Strings that may repeat are laid side by side, aligned at the short gram they share. Their
suffixes are then sorted column by column from the right: each round inserts one symbol per
string, updating the order of the suffixes (the positional Burrows-Wheeler transform) and the
common prefix of neighbours. Neighbours that share a whole window are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import repeats, tokens

WINDOW_BYTES = 100
ANCHOR_BYTES = 24
RIVALS_PER_TASK = 5000
ROWS_AT_ONCE = 20_000


def repeated_columns(symbols: np.ndarray, places: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the aligned rows of ``symbols`` repeat ``window`` symbols of an earlier row.

    Rows are ranked by ``places``; -1 pads them, and windows with padding never count. Returns
    two tables of rows by columns: windows with an earlier equal, and complete windows without.
    """
    rows, width = symbols.shape
    order, common = np.arange(rows), np.zeros(rows + 1, dtype=np.int32)
    repeated, first = (np.zeros((rows, max(width - window + 1, 0)), dtype=bool) for _ in range(2))
    length = np.zeros(rows, dtype=np.int32)  # symbols from here to the row's end
    for column in range(width - 1, -1, -1):
        symbol = symbols[:, column]
        length = np.where(symbol >= 0, length + 1, 0)
        moved = np.argsort(symbol[order], kind="stable")
        # The common prefix of two rows is the least one between their former places.
        spans = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        least = np.minimum.reduceat(common, spans)[::2] if rows > 1 else common[:0]
        order = order[moved]
        same = symbol[order[1:]] == symbol[order[:-1]]
        common[1:-1] = np.where(same, np.minimum(least + 1, window), 0)
        common[0] = common[-1] = 0
        if column < repeated.shape[1]:
            groups = np.flatnonzero(common[:-1] < window)
            earliest = np.repeat(np.minimum.reduceat(places[order], groups), np.diff(np.append(groups, rows)))
            whole = length[order] >= window
            repeated[order, column] = whole & (places[order] > earliest)
            first[order, column] = whole & (places[order] == earliest)
    return repeated, first


def compared_strings(table: pa.Table, window: int) -> pa.RecordBatch:
    """Repeated windows among aligned strings, as runs; and, with a count of 0, the hashes of first
    windows whose anchor is also looked at elsewhere."""
    doc, start, lead, anchor, rivals = (np.asarray(table.column(i)) for i in range(5))
    middle = window  # the anchor's column
    symbols = np.full((len(doc), 2 * window), -1, dtype=np.int16)
    for row, (string, ahead) in enumerate(zip(table.column(5).to_pylist(), lead)):
        symbols[row, middle - ahead:middle - ahead + len(string)] = np.frombuffer(string, dtype=np.uint8)
    at = start + lead - middle  # where column 0 lies in the document
    # A row that was delivered again has the same place, so it is no repeat of itself.
    order = np.lexsort((at, doc))
    places = np.empty(len(doc), dtype=np.int64)
    places[order] = np.cumsum((np.diff(doc[order], prepend=doc[order[:1]]) != 0)
                              | (np.diff(at[order], prepend=at[order[:1]]) != 0))
    repeated, first = repeated_columns(symbols, places, window)
    edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0, append=0)
    (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    none = np.zeros(len(row), dtype=np.int64)
    found = [(doc[row], at[row] + begin, end - begin, none, none)]
    row, begin = np.nonzero(first & (rivals > RIVALS_PER_TASK)[:, None])
    for part in np.array_split(np.arange(len(row)), len(row) // ROWS_AT_ONCE + 1):
        r, b = row[part], begin[part]
        values = tokens.BYTE_VALUES[symbols[r[:, None], b[:, None] + np.arange(window)]]
        whole = tokens.mixed((values * tokens.powers(window)).sum(axis=1, dtype=np.uint64))
        found.append((doc[r], at[r] + b, np.zeros(len(r), dtype=np.int64), anchor[r], whole.view(np.int64)))
    doc, start, count, anchor, whole = (np.concatenate(c) for c in zip(*found))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor),
         pa.array(whole)], names=["doc_id", "start", "count", "anchor", "whole"])


def settle_columns(docs: DataFrame, runs: DataFrame, units: repeats.Units, window: int, keep_first: bool,
                   folder: str) -> DataFrame:
    """The windows (doc_id, start, count) of ``runs`` that occur earlier, found column by column.

    Runs with one anchor meet in one task. Where they are too many for it they are dealt to
    several, and the first windows of each are compared once more by their hashes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tokens.text_slices(batches):
            text, run = repeats.listed_runs(rows.column(2))
            if len(text):
                begin = offsets[text] + run["start"]
                strings = [data[a:b].tobytes() for a, b in zip(begin, begin + run["count"] - 1 + window)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text)), *(pa.array(run[c]) for c in ("start", "lead", "anchor", "rivals")),
                     pa.array(strings, pa.binary())],
                    names=["doc_id", "start", "lead", "anchor", "rivals", "string"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by("anchor").combine_chunks()
        anchors = np.asarray(table.column("anchor"))
        first = 0
        while first < len(table):  # strings with one anchor stay together
            last = int(np.searchsorted(anchors, anchors[min(first + ROWS_AT_ONCE, len(table)) - 1], side="right"))
            yield compared_strings(table.slice(first, last - first), window)
            first = last

    strings = repeats.with_runs(docs, runs).mapInArrow(
        cut, "doc_id long, start int, lead int, anchor long, rivals long, string binary")
    tasks = F.ceil(F.col("rivals") / RIVALS_PER_TASK)
    dealt = strings.repartition("anchor", F.pmod(F.xxhash64("doc_id", "start"), tasks))
    dealt.mapInArrow(compare, "doc_id long, start int, count int, anchor long, whole long").write.parquet(
        f"{folder}/windows")
    windows = docs.sparkSession.read.parquet(f"{folder}/windows")
    across = repeats.occurrences(windows.where("count = 0"), keep_first).withColumn("count", F.lit(1))
    return windows.where("count > 0").select("doc_id", "start", "count").unionByName(
        across.select("doc_id", "start", "count"))


def without_earlier_strings(docs: DataFrame, window: int = WINDOW_BYTES, as_text: bool = False) -> DataFrame:
    """``docs`` (with doc_id and text) followed by n_bytes, n_removed, n_spans and the kept bytes.

    With ``as_text`` kept is text; a character that lost some of its bytes goes as a whole.

    Each UTF-8 byte covered by a string of ``window`` bytes that also starts earlier (in a
    smaller doc_id, or before in the same document) goes. Null texts have no bytes.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    spans = repeats.repeated_spans(docs, repeats.byte_units, window, min(ANCHOR_BYTES, window), keep_first=True,
                                   settle=settle_columns)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, listed in zip(batch.column(names.index("text")), batch.column(len(names))):
                data = np.frombuffer((text.as_py() or "").encode("utf-8"), dtype=np.uint8)
                gone = repeats.covered(listed.values, len(data))
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(data[~gone].tobytes() if removed[-1] else data.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)),
                 pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text
                 else pa.array(kept, pa.binary())],
                names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])

    spans = spans.withColumnRenamed("doc_id", "_doc_id")
    joined = docs.join(spans, F.col("doc_id") == F.col("_doc_id"), "left").select(*names, "spans")
    return joined.mapInArrow(cut, tokens.wider_schema(
        docs, f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"))


def cut_earlier_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` with those strings cut from text, and n_chars, if there, counted anew."""
    cut = without_earlier_strings(docs, window, as_text=True).withColumn("text", F.col("kept"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def document_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without earlier strings of 100 bytes, as a digest."""
    cut = without_earlier_strings(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
