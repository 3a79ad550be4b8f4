"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. Weights are trained with
follow-the-regularised-leader under an elastic-net penalty, which leaves most of them at zero,
and the scores are then calibrated with one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.tokens import wider_schema

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
TEXTS_PER_LANGUAGE = 800  # bound of the sample that weights are fitted on
UNKNOWN = "und"
REJECT_BELOW = 0.5


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed n-gram of letters and word ends occurs; None without any letter."""
    if not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    hashes, found = codes * np.uint32(0x9E3779B1), []
    for order in range(1, max(ORDERS) + 1):
        if order > 1:
            hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[order - 1:]
            hashes = hashes * np.uint32(0xC2B2AE35)
        if order in ORDERS and len(hashes):
            found.append(hashes >> np.uint32(17))
    return np.bincount(np.concatenate(found), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """Languages in order, inverse document frequencies, weights per bucket, and a temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> np.ndarray:
        found = counts * self.idf
        return found / max(np.sqrt(found @ found), 1e-12)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        powers = np.exp(scaled - scaled.max(axis=-1, keepdims=True))
        return powers / powers.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        counts = ngram_counts(text or "")
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        chances = self.probabilities(self.vector(counts) @ self.weights)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of all ``docs`` each bucket occurs, then the number of docs at the end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py() or "")
                if counts is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    rows = (docs.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(BUCKETS + 1)
    for row in rows:
        total[row["bucket"]] = row["n"]
    return total


def fit_leader(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 3,
               alpha: float = 2.0, l1: float = 0.02, l2: float = 0.001) -> np.ndarray:
    """Follow the regularised leader: per-coordinate steps, sparse by l1, shrunk by l2."""
    lead, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def current(at: np.ndarray) -> np.ndarray:
        z = lead[at]
        return np.where(np.abs(z) <= l1, 0.0,
                        -(z - np.sign(z) * l1) / ((1 + np.sqrt(squares[at])) / alpha + l2))

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(vectors)):
            at, values = vectors[i]
            weights = current(at)
            logits = values @ weights
            chances = np.exp(logits - logits.max())
            chances /= chances.sum()
            chances[labels[i]] -= 1
            slope = values[:, None] * chances
            grown = squares[at] + slope * slope
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * weights
            squares[at] = grown
    return current(np.arange(BUCKETS))


def train(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``docs`` (doc_id, text, lang) with a language.

    Document frequencies cover all of them. Weights use at most ``texts_per_language`` texts of
    each language, chosen by a hash of doc_id; every fifth of these only sets the temperature.
    Without any labelled text the model knows no language and answers ``und``.
    """
    known = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    frequencies = document_frequencies(known)
    # The sample is drawn from ids alone; its size is bounded, so it can be broadcast.
    chosen = (known.select("doc_id", "lang").distinct()
              .withColumn("nth", F.row_number().over(
                  Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
              .where(F.col("nth") <= texts_per_language))
    rows = known.join(F.broadcast(chosen), ["doc_id", "lang"]).orderBy("lang", "nth", "text")
    model = LanguageModel([], np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1, np.zeros((BUCKETS, 0)))
    vectors, langs = [], []
    for row in rows.select("lang", "text").collect():
        counts = ngram_counts(row["text"] or "")
        if counts is not None:
            vector = model.vector(counts)
            at = np.flatnonzero(vector)
            vectors.append((at.astype(np.int32), vector[at].astype(np.float32)))
            langs.append(row["lang"])
    languages = model.languages = sorted(set(langs))
    if not languages:
        return model
    labels = np.array([languages.index(lang) for lang in langs])
    aside = np.arange(len(langs)) % 5 == 4
    train_at = np.flatnonzero(~aside)
    model.weights = fit_leader([vectors[i] for i in train_at], labels[train_at], len(languages))
    if aside.any():
        logits = np.array([vectors[i][1] @ model.weights[vectors[i][0]] for i in np.flatnonzero(aside)])
        right = np.arange(len(logits)), labels[aside]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(np.maximum(model.probabilities(logits)[right], 1e-12)).mean()
        model.temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and lang_score, the calibrated probability of the prediction.

    Null texts and texts without a letter get ``und`` and 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            answers = [shared.value.predict(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([a[0] for a in answers], pa.string()),
                 pa.array([a[1] for a in answers], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, wider_schema(docs, "lang_pred string, lang_score double"))


def held_out(modulus: int, remainder: int) -> F.Column:
    """Rows kept from training: crc32 of doc_id as text leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    apart = held_out(4, 2)
    model = train(docs.where(~apart))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", apart.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = REJECT_BELOW) -> DataFrame:
    """The documents whose language is told with probability ``least`` or more."""
    told = identify(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= least))
    return told.select(*docs.columns)
