"""Text quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages. Each is encoded as a short vector from its words, the outline of
their characters, and words that repeat the one before. A gated attention weighs the passages, and
the weighted mean of their vectors is scored. The labels say nothing about passages: what to look
at is learned together with what to think of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import tokens
from cartwright.llm.language import held_out

PASSAGE_WORDS = 64
BUCKET_BITS = 16
REPEATED = 1 << BUCKET_BITS  # bucket of words that equal the one before
WIDTH = 16  # numbers in a passage's vector
GATES = 8
TEXTS_PER_LABEL = 800  # bound of the sample that weights are fitted on
TEXT_BYTES = 1 << 16  # longer texts are scored, but not learned from
LEAST_PASSAGES = 5  # features of fewer passages count as one rare feature
GOOD_FROM = 0.5

# The outline of a word: small letters, capitals and digits are one kind each, signs stand for themselves.
KINDS = np.arange(256)
KINDS[[*range(97, 123), *range(128, 256)]] = ord("a")
KINDS[65:91] = ord("A")
KINDS[48:58] = ord("0")


def outline_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word's outline, in which a run of one kind counts once."""
    kinds = KINDS[data]
    changes = np.ones(len(data), dtype=bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    changes[starts] = True
    kept = np.flatnonzero(changes)
    sums = tokens.prefix_sums(tokens.BYTE_VALUES[kinds[kept]])
    return tokens.span_hashes(sums, np.searchsorted(kept, starts), np.searchsorted(kept, ends))


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets by passage, the passage of each, and each text's first passage.

    Passages are runs of 64 words; a text without words has one passage without features.
    """
    starts, ends, firsts = tokens.word_spans(data, offsets)
    counts = np.diff(firsts)
    bases = np.concatenate([[0], np.cumsum(np.maximum(1, -(-counts // PASSAGE_WORDS)))])
    nth = np.arange(len(starts)) - np.repeat(firsts[:-1], counts)
    passage = np.repeat(bases[:-1], counts) + nth // PASSAGE_WORDS
    words = tokens.span_hashes(tokens.prefix_sums(tokens.FOLDED_VALUES[data]), starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (nth[1:] > 0)) + 1
    hashes = np.concatenate([words, tokens.mixed(outline_hashes(data, starts, ends), 1)])
    features = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    features = np.concatenate([features, np.full(len(again), REPEATED)])
    passage = np.concatenate([passage, passage, passage[again]])
    order = np.argsort(passage, kind="stable")
    return features[order], passage[order], bases


def sums_by(groups: np.ndarray, table: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """Sum per group of the columns ``at`` of ``table``, one row per group; ``groups`` ascend."""
    out = np.zeros((count, len(table)))
    if len(groups):
        firsts = np.flatnonzero(np.diff(groups, prepend=-1))
        for i, numbers in enumerate(table):
            out[groups[firsts], i] = np.add.reduceat(numbers.take(at), firsts)
    return out


def squashed(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Column of ``embedding`` per feature bucket, and the weights by name."""

    columns: np.ndarray
    weights: dict[str, np.ndarray]
    inner: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def score(self, features: np.ndarray, passage: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Quality of each text; the steps in between stay in ``inner``, attention among them."""
        w, count = self.weights, int(firsts[-1])
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        share = 1 / np.maximum(np.bincount(passage, minlength=count), 1)
        known = self.columns[features]
        code = np.tanh(sums_by(passage, w["embedding"], known, count) * share[:, None] + w["shift"])
        look, gate = np.tanh(code @ w["look"]), squashed(code @ w["gate"])
        pull = np.exp(np.clip((look * gate) @ w["pull"], -30, 30))
        attention = pull / np.bincount(text, pull, minlength=len(firsts) - 1)[text]
        whole = sums_by(text, (attention[:, None] * code).T, np.arange(count), len(firsts) - 1)
        self.inner = {"known": known, "text": text, "share": share, "code": code, "look": look, "gate": gate,
                      "attention": attention, "whole": whole}
        return squashed(whole @ w["judge"] + w["bias"])

    def slopes(self, passage: np.ndarray, by_column: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of every weight after ``score``, from each text's error.

        ``by_column`` puts the features in the order of their embedding's columns.
        """
        w, v = self.weights, self.inner
        text, code, look, gate, attention = v["text"], v["code"], v["look"], v["gate"], v["attention"]
        whole = (error[:, None] * w["judge"])[text]
        gain = attention * (code * whole).sum(axis=1)
        pull = gain - attention * np.bincount(text, gain, minlength=len(error))[text]
        gated = pull[:, None] * w["pull"]
        to_look, to_gate = gated * gate * (1 - look ** 2), gated * look * gate * (1 - gate)
        to_code = attention[:, None] * whole + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_code *= 1 - code ** 2
        return {"judge": v["whole"].T @ error, "bias": error.sum(keepdims=True), "pull": (look * gate).T @ pull,
                "look": code.T @ to_look, "gate": code.T @ to_gate, "shift": to_code.sum(axis=0),
                "embedding": sums_by(v["known"][by_column], (to_code * v["share"][:, None]).T.copy(),
                                     passage[by_column], w["embedding"].shape[1]).T}


def fit(features: np.ndarray, passage: np.ndarray, firsts: np.ndarray, labels: np.ndarray, steps: int = 40,
        rate: float = 0.08, shrink: float = 1e-3) -> QualityModel:
    """Learn encoder, attention and judgement together; both labels weigh the same.

    Without texts of both labels, every text scores near the one label seen, or 1 without any.
    """
    rng = np.random.default_rng(7)
    pairs = np.unique(passage.astype(np.int64) * (REPEATED + 1) + features) % (REPEATED + 1)
    frequent = np.flatnonzero(np.bincount(pairs, minlength=REPEATED + 1) >= LEAST_PASSAGES)
    columns = np.zeros(REPEATED + 1, dtype=np.int64)  # column 0: rare features
    columns[frequent] = np.arange(1, len(frequent) + 1)
    shapes = {"embedding": (WIDTH, len(frequent) + 1), "shift": (WIDTH,), "look": (WIDTH, GATES),
              "gate": (WIDTH, GATES), "pull": (GATES,), "judge": (WIDTH,), "bias": (1,)}
    model = QualityModel(columns, {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()})
    if len(set(labels.tolist())) < 2:
        model.weights["judge"][:] = 0
        model.weights["bias"][:] = -10.0 if len(labels) and labels[0] == 0 else 10.0
        return model
    by_column = np.argsort(columns[features], kind="stable")
    weight = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    mean = {name: np.zeros(shape) for name, shape in shapes.items()}
    square = {name: np.zeros(shape) for name, shape in shapes.items()}
    for step in range(1, steps + 1):
        error = (model.score(features, passage, firsts) - labels) * weight
        for name, slope in model.slopes(passage, by_column, error).items():
            slope = slope + shrink / len(labels) * model.weights[name]
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope ** 2 - square[name])
            model.weights[name] -= (rate * mean[name] / (1 - 0.9 ** step)
                                    / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8))
    model.inner = {}
    return model


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL,
          text_bytes: int = TEXT_BYTES) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``texts_per_label`` documents of each label are used, chosen by a hash of doc_id, and
    none of more than ``text_bytes``. Features are taken where the texts lie; only those of the
    sample reach the driver.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").alias("label")).distinct()
    one, other = (marks.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label)
                  for value in (0, 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tokens.text_slices(batches):
            features, passage, firsts = passage_features(data, offsets)
            cuts = np.searchsorted(passage, firsts)
            packed = [(features[a:b].astype(np.int32).tobytes(), (passage[a:b] - first).astype(np.int32).tobytes())
                      for a, b, first in zip(cuts[:-1], cuts[1:], firsts)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([p[0] for p in packed], pa.binary()),
                 pa.array([p[1] for p in packed], pa.binary()), pa.array(np.diff(firsts))],
                names=["doc_id", "label", "features", "passage", "passages"])

    rows = (docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= text_bytes).select("doc_id", "text")
            .join(F.broadcast(one.unionByName(other)), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text")
            .mapInArrow(encode, "doc_id long, label int, features binary, passage binary, passages long")
            .dropDuplicates(["doc_id", "label"]).orderBy("doc_id", "label").collect())
    firsts = np.concatenate([[0], np.cumsum([r["passages"] for r in rows], dtype=np.int64)])
    features = np.frombuffer(b"".join(r["features"] for r in rows), dtype=np.int32)
    passage = np.frombuffer(b"".join(r["passage"] for r in rows), dtype=np.int32)
    passage = passage + np.repeat(firsts[:-1], [len(r["passage"]) // 4 for r in rows])
    return fit(features, passage, firsts, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with quality_score (0 to 1) and telling_passage, the place of the most heeded passage.

    Null texts score as empty ones, a passage without words. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("quality_score", "telling_passage")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tokens.text_slices(batches):
            features, passage, firsts = passage_features(data, offsets)
            scores = shared.value.score(features, passage, firsts)
            attention = shared.value.inner["attention"]
            telling = [int(attention[a:b].argmax()) for a, b in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(scores), pa.array(telling, pa.int32())],
                names=[*rows.schema.names, "quality_score", "telling_passage"])

    return docs.mapInArrow(run, tokens.wider_schema(docs, "quality_score double, telling_passage int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; labels of a third of the documents are never learned."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    apart = held_out(3, 1)
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~apart))
    return score_quality(docs, model).select(
        "doc_id", apart.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"), "telling_passage")
