"""Turn raw documents into packed training sequences, one operator after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.llm import jaccard, language, packing, suffixes, toxicity
from cartwright.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language the model tells; it learns from the documents' own lang."""
    return language.keep_identified(docs, language.train(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents under the toxicity threshold; the model learns from the labels table."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.keep_clean(docs, toxicity.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 80 % overlap."""
    return jaccard.keep_one_of_each(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut every string of 100 bytes that occurred earlier; documents stay, if only as a rest."""
    return suffixes.cut_earlier_strings(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every remaining document into sequences of 2048 tokens."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each reads what the one before wrote."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
