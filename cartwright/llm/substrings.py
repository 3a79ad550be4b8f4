"""Remove passages of words that occur more than once anywhere in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import repeats, tokens

WINDOW_WORDS = 35
ANCHOR_WORDS = 9


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row of ``docs`` (doc_id, text).

    Each word covered by a run of ``window`` words that also starts elsewhere goes, the first
    occurrence included. Kept words are joined by one space. Null texts have no words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spans = repeats.repeated_spans(docs, tokens.word_hashes, window, min(ANCHOR_WORDS, window), keep_first=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, listed in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode("utf-8").split()
                gone = repeats.covered(listed.values, len(words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words, as a digest."""
    cut = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
