"""Find every window of a fixed length that occurs more than once in a whole corpus.

Comparing all windows would shuffle one row per byte or word. Instead each window is
represented by its anchor: the short gram inside it with the smallest hash. Equal windows have
equal anchors, and neighbouring windows mostly share one, so a run of windows becomes one row.

1. Runs whose anchor occurs once are dropped; nothing can repeat there.
2. Runs that are equal as a whole are settled by one aggregate over their hashes.
3. Where different runs share an anchor, one of each is opened into its windows; ``settle``
   compares these, by default with an aggregate over window hashes.

Every step is an aggregate with partial sums or a join, so no group has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm import tokens
from cartwright.session import new_run_dir

BLOCK = 1 << 19
PLACE_BITS = 20
# Hashes of a text's units (bytes or words), and the first unit of each text.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tokens.BYTE_VALUES[data], offsets


def window_runs(units: np.ndarray, firsts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: text, start in it, count, lead, anchor and whole hash.

    ``lead`` is how far the anchor lies behind the run's start.
    """
    found = []
    for begin in range(0, max(len(units) - window + 1, 0), BLOCK):
        part = units[begin:begin + BLOCK + window - 1]
        sums = tokens.prefix_sums(part)
        at = np.arange(len(part) - gram + 1)
        grams = tokens.span_hashes(sums, at, at + gram)
        # The place in the low bits makes the leftmost of equal grams the smallest.
        least = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | at.astype(np.uint64)
        span, wanted = 1, window - gram + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        text = np.searchsorted(firsts, np.arange(begin, begin + len(least)), side="right") - 1
        starts = np.flatnonzero(np.arange(begin, begin + len(least)) + window <= firsts[text + 1])
        if not len(starts):
            continue
        anchor = (least[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)))
        count = np.diff(np.append(new, len(starts)))
        head = starts[new]
        found.append((text[head], head + begin - firsts[text[head]], count, anchor[new] - head, grams[anchor[new]],
                      tokens.span_hashes(sums, head, head + count - 1 + window)))
    if not found:
        return tuple(np.zeros(0, dtype=t) for t in (int, int, int, int, np.uint64, np.uint64))
    return tuple(np.concatenate(c) for c in zip(*found))


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def corpus_runs(docs: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    """``window_runs`` of all ``docs`` (doc_id, text)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tokens.text_slices(batches):
            text, start, count, lead, anchor, whole = window_runs(*units(data, offsets), window, gram)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32)), _signed(anchor), _signed(whole)],
                names=["doc_id", "start", "count", "lead", "anchor", "whole"])

    return docs.mapInArrow(build, "doc_id long, start int, count int, lead int, anchor long, whole long")


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` followed by the list of their runs, null where there is none."""
    run = F.struct(*(c for c in runs.columns if c != "doc_id"))
    return docs.join(runs.groupBy("doc_id").agg(F.collect_list(run).alias("runs")), "doc_id", "left")


def listed_runs(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Each run's row in the batch, and the runs' fields."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    runs = column.flatten()
    return (np.repeat(np.arange(len(lengths)), lengths),
            {field.name: np.asarray(runs.field(field.name)) for field in runs.type})


def settle_windows(docs: DataFrame, runs: DataFrame, units: Units, window: int, keep_first: bool,
                   folder: str) -> DataFrame:
    """The repeated windows (doc_id, start, count) of ``runs``, one row per window."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tokens.text_slices(batches):
            text, run = listed_runs(rows.column(2))
            if not len(text):
                continue
            values, firsts = units(data, offsets)
            count = run["count"]
            text = np.repeat(text, count)
            places = np.repeat(run["start"], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = firsts[text] + places
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text)), pa.array(places.astype(np.int32)),
                 pa.array(np.repeat(run["anchor"], count)),
                 _signed(tokens.span_hashes(tokens.prefix_sums(values), at, at + window))],
                names=["doc_id", "start", "anchor", "whole"])

    (with_runs(docs, runs).mapInArrow(build, "doc_id long, start int, anchor long, whole long")
     .write.parquet(f"{folder}/windows"))
    windows = docs.sparkSession.read.parquet(f"{folder}/windows")
    return occurrences(windows, keep_first).select("doc_id", "start", F.lit(1).alias("count"))


def occurrences(rows: DataFrame, keep_first: bool) -> DataFrame:
    """``rows`` whose (anchor, whole) also occurs elsewhere; with ``keep_first``, earlier."""
    place = F.struct("doc_id", "start")
    groups = (rows.groupBy("anchor", "whole").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first < last"))
    joined = rows.join(groups, ["anchor", "whole"])
    return joined.where(place > F.col("first")) if keep_first else joined


def repeated_spans(docs: DataFrame, units: Units, window: int, gram: int, keep_first: bool,
                   settle: Callable[..., DataFrame] = settle_windows) -> DataFrame:
    """doc_id and spans, a list of (start, stop) in units covered by repeated windows.

    With ``keep_first`` the first occurrence of a window (by doc_id, then start) does not count
    as repeated. Spans of one document may overlap. Rows that share a doc_id and a text are one
    document.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = corpus_runs(docs, units, window, gram)
    common = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    runs.join(common, "anchor", "left_semi").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    settled = occurrences(runs, keep_first)

    distinct = runs.groupBy("anchor", "whole").agg(
        F.min(F.struct("doc_id", "start", "count", "lead")).alias("run"))
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    one_of_each = distinct.join(mixed, "anchor").select("anchor", "rivals", "run.*")
    opened = settle(docs, one_of_each, units, window, keep_first, folder)
    return (settled.select("doc_id", "start", "count").unionByName(opened)
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("count") - 1 + window).alias("stop")))
                 .alias("spans")))


def covered(spans: pa.Array, size: int) -> np.ndarray:
    """Which of ``size`` units the listed (start, stop) spans cover."""
    if not spans:
        return np.zeros(size, dtype=bool)
    start, stop = (np.asarray(c) for c in spans.flatten())
    steps = np.bincount(start, minlength=size + 1) - np.bincount(stop, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
