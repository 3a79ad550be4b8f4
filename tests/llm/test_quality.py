"""The quality model on made-up texts and on held-out labels of the given documents."""

import os
import random

import numpy as np
import pytest

from cartwright.llm import quality

WORDS = [f"{a}{b}" for a in ("lo", "mi", "ter", "san", "ke", "vu") for b in ("ra", "ned", "si", "ol", "pa", "tem")]


def made_up_rows(count, seed=4):
    """Plain prose, every third text with one passage of shouted junk somewhere in it."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = rng.choices(WORDS, k=rng.randint(150, 500))
        if i % 3 == 0:
            at = rng.randrange(len(words) - 80)
            words[at:at + 80] = [w.upper() + "!!" for w in words[at:at + 80]]
        rows.append((i, " ".join(words), int(i % 3 > 0)))
    return rows


def test_one_bad_passage_is_found_and_decides(spark):
    rows = made_up_rows(300)
    extra = [(900, None, None), (901, "", None), (902, " \n ", 1), (3, "again", 1), (903, "word " * 200_000, None)]
    docs = spark.createDataFrame([(i, t, "old") for i, t, _ in rows + extra], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (901, None), (5, 1)], "doc_id long, quality int")
    model = quality.train(docs.where("doc_id != 3"), labels.where("doc_id % 4 > 0"))
    got = {r.doc_id: r for r in quality.score_quality(docs.where("text is null or text != 'again'"), model).collect()}
    held_out = [(i, q) for i, _, q in rows if i % 4 == 0]
    assert np.mean([(got[i].quality_score >= 0.5) == q for i, q in held_out]) > 0.95
    assert got[900].quality_score == got[901].quality_score == got[902].quality_score
    assert len(got) == 304 and all(0 <= r.quality_score <= 1 for r in got.values())
    hits = 0
    for i, text, good in rows:
        if not good:
            shouted = [word.endswith("!!") for word in text.split()]
            at = got[i].telling_passage * quality.PASSAGE_WORDS
            hits += any(shouted[at:at + quality.PASSAGE_WORDS])
    assert hits > 90


@pytest.mark.parametrize("labels, score", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_without_texts_of_both_labels(spark, labels, score):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert all(round(r.quality_score) == score for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(docs.where("false"), model).count() == 0


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(0)
    passage = np.sort(rng.integers(0, 6, 60))
    features, firsts, labels = rng.integers(0, 9, 60), np.array([0, 1, 4, 6]), np.array([1, 0, 1])
    model = quality.fit(features, passage, firsts, labels, steps=2)

    def loss():
        scores = model.score(features, passage, firsts)
        return -np.log(np.where(labels == 1, scores, 1 - scores)).sum()

    before = loss()
    error = model.score(features, passage, firsts) - labels
    order = np.argsort(model.columns[features], kind="stable")
    for name, slope in model.slopes(passage, order, error).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.weights[name][at] += 1e-6
        assert (loss() - before) / 1e-6 == pytest.approx(slope[at], rel=1e-3)
        model.weights[name][at] -= 1e-6


def test_held_out_documents_are_judged_right(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = quality.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rows = got.where("held_out").select("predicted", "quality").collect()
    for label in (0, 1):
        assert np.mean([r.predicted == label for r in rows if r.quality == label]) >= 0.95
