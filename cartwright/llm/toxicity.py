"""Toxicity by multiple-instance learning: documents carry labels, sentences carry the blame.

Each sentence gets a probability from its words; a document is toxic if at least one of its
sentences is (noisy-or). Training sees document labels only, and the sentence scores then show
where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm import tokens
from cartwright.llm.language import held_out

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
STEM_BYTES = 5
TEXTS_PER_LABEL = 2000  # bound of the sample that weights are fitted on
TOXIC_FROM = 0.5
LEAST_RATIO = 1.5  # log ratio of document frequencies from which a word is suspect
L1_TEXTS = 0.3  # a word is dropped unless it explains this many texts
PRIOR = -10.0  # log-odds of a sentence without known words; so low that thousands stay harmless
SUSPECT_FROM = 4.0  # standard errors by which a word's share of toxic texts must exceed that of others

NOT_IN_WORDS = np.ones(256, dtype=bool)  # ASCII other than letters and digits parts words
NOT_IN_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
SENTENCE_ENDS = np.zeros(256, dtype=bool)
SENTENCE_ENDS[[*b".!?\n"]] = True


def sentence_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct feature buckets per sentence, their sentences, and each text's first sentence.

    Features are whole words and their first bytes. Sentences are numbered over all texts; each
    text has one at least.
    """
    starts, ends, _ = tokens.word_spans(data, offsets, NOT_IN_WORDS)
    sums = tokens.prefix_sums(tokens.FOLDED_VALUES[data])
    whole = tokens.span_hashes(sums, starts, ends)
    stem = tokens.mixed(tokens.span_hashes(sums, starts, np.minimum(ends, starts + STEM_BYTES)), 1)
    ends_here = SENTENCE_ENDS[data]
    ends_here[:-1] &= ~ends_here[1:]  # "?!" ends one sentence
    breaks = np.concatenate([[0], np.cumsum(ends_here)])
    sentence = breaks[starts] + np.searchsorted(offsets, starts, side="right") - 1
    firsts = breaks[offsets] + np.arange(len(offsets))
    features = (np.concatenate([whole, stem]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    pairs = np.unique(np.concatenate([sentence, sentence]) * BUCKETS + features)
    return pairs % BUCKETS, pairs // BUCKETS, firsts


@dataclass
class ToxicityModel:
    """Weight of each feature bucket, and the score of a sentence without any known word."""

    weights: np.ndarray
    bias: float

    def sentence_chances(self, features: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        scores = np.bincount(sentence, self.weights[features], minlength=count) + self.bias
        return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Noisy-or of each text, all sentences' probabilities, and each text's first sentence."""
        features, sentence, firsts = sentence_features(data, offsets)
        chances = self.sentence_chances(features, sentence, firsts[-1])
        # Less the prior's share, or any text would turn toxic by its length alone.
        harmless = np.log1p(-1 / (1 + np.exp(-np.full(1, PRIOR))))
        clean = np.minimum(np.log1p(-chances) - harmless, 0)
        clean = np.add.reduceat(clean, firsts[:-1]) if len(firsts) > 1 else np.zeros(0)
        return -np.expm1(clean), chances, firsts


def suspects(features: np.ndarray, text_of_feature: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """First weights: log ratio of document frequencies where toxic texts clearly have a word more."""
    pairs = np.unique(text_of_feature.astype(np.int64) * BUCKETS + features)
    toxic = labels[pairs // BUCKETS] == 1
    ones, zeros = (labels == 1).sum(), (labels == 0).sum()
    among_ones = np.bincount(pairs[toxic] % BUCKETS, minlength=BUCKETS)
    among_zeros = np.bincount(pairs[~toxic] % BUCKETS, minlength=BUCKETS)
    share = (among_ones + among_zeros) / (ones + zeros)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / ones + 1 / zeros))
    clear = (among_ones / ones - among_zeros / zeros > SUSPECT_FROM * error) & (among_ones > 2)
    ratio = np.log((among_ones + 0.5) / (ones + 1)) - np.log((among_zeros + 0.5) / (zeros + 1))
    return np.where(clear & (ratio > LEAST_RATIO), ratio, 0.0)


def fit(texts: list[str | None], labels: np.ndarray, steps: int = 60, rate: float = 0.3) -> ToxicityModel:
    """Gradient steps on the noisy-or likelihood, from document frequencies as a start.

    Words can only accuse, never excuse, and an l1 penalty drops those that explain too
    little. Both labels weigh the same however the sample is mixed. Without texts of both
    labels every text scores near the one label seen.
    """
    model = ToxicityModel(np.zeros(BUCKETS), PRIOR)
    if len(set(labels.tolist())) < 2:
        model.bias = -PRIOR if len(labels) and labels[0] else PRIOR
        return model
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    parts, firsts = [], np.zeros(1, dtype=np.int64)
    for _, data, offsets in tokens.text_slices(iter([batch])):
        features, sentence, new = sentence_features(data, offsets)
        parts.append((features.astype(np.int32), (sentence + firsts[-1]).astype(np.int32)))
        firsts = np.append(firsts, new[1:] + firsts[-1])
    features, sentence = (np.concatenate(c) for c in zip(*parts))
    text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
    model.weights = suspects(features, text_of[sentence], labels)
    one_text = 0.5 / (labels == 1).sum()
    weight = np.where(labels == 1, one_text, 0.5 / (labels == 0).sum())
    squares = np.full(BUCKETS, (5 * one_text) ** 2)
    for _ in range(steps):
        chances = model.sentence_chances(features, sentence, firsts[-1])
        toxic = -np.expm1(np.add.reduceat(np.log1p(-np.minimum(chances, 1 - 1e-12)), firsts[:-1]))
        pull = np.where(labels == 1, -(1 - toxic) / np.maximum(toxic, 1e-9), 1.0) * weight
        slopes = chances * pull[text_of]
        gradient = np.bincount(features, slopes[sentence], minlength=BUCKETS)
        squares += gradient ** 2
        model.weights = np.maximum(model.weights - rate / np.sqrt(squares) * (gradient + L1_TEXTS * one_text), 0)
    return model


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``texts_per_label`` labelled documents of each kind are used, chosen by a hash of
    doc_id, so the list of them is small enough to broadcast.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").alias("label")).distinct()
              .withColumn("nth", F.row_number().over(
                  Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")))
              .where(F.col("nth") <= texts_per_label))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "label").select("text", "label").limit(2 * texts_per_label).collect())
    return fit([r["text"] for r in rows], np.array([r["label"] for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and worst_sentence, the place of the likeliest offender.

    Empty and null texts score as a sentence without words. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity", "worst_sentence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tokens.text_slices(batches):
            scores, chances, firsts = shared.value.score(data, offsets)
            worst = [int(chances[a:b].argmax()) for a, b in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(scores), pa.array(worst, pa.int32())],
                names=[*rows.schema.names, "toxicity", "worst_sentence"])

    return docs.mapInArrow(run, tokens.wider_schema(docs, "toxicity double, worst_sentence int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the documents are never learned."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    apart = held_out(5, 0)
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~apart))
    return score_toxicity(docs, model).select(
        "doc_id", apart.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "worst_sentence")


def keep_clean(docs: DataFrame, model: ToxicityModel, below: float = TOXIC_FROM) -> DataFrame:
    """The documents that score under ``below``."""
    return score_toxicity(docs, model).where(F.col("toxicity") < below).select(*docs.columns)
