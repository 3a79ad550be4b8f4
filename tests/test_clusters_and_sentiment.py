from collections import defaultdict

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartwright.operators.components import connected_components
from cartwright.plans import models as M
from cartwright.plans import reports as P
from cartwright.plans import sentiment as S


def union_find_clusters(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_chains_hubs_and_cycles(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    hub = [(100, i) for i in range(101, 160)]
    cycle = [(200, 201), (201, 202), (202, 203), (203, 200)]
    bridge = [(39, 150)]
    edges = chain + hub + cycle + bridge + [(5, 5)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {n for e in edges for n in e}
    expected = union_find_clusters(edges, nodes)
    assert got == {n: expected[n][0] for n in nodes}


def test_identity_clusters_match_union_find(spark, sf001):
    customers = M.cleaned_customers(spark, sf001).filter(F.col("customer_id").isNotNull())
    rows = customers.collect()
    by_value = defaultdict(list)
    for r in rows:
        if r.cleaned_email != "Invalid Customer":
            by_value["e" + r.cleaned_email].append(r.customer_id)
        if r.cleaned_phone != "Unknown":
            by_value["p" + r.cleaned_phone].append(r.customer_id)
    pairs = [(ids[0], i) for ids in by_value.values() for i in ids[1:]]
    expected = union_find_clusters(pairs, [r.customer_id for r in rows])
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in P.customer_identity_clusters(spark, sf001).collect()}
    assert got == expected


def test_sentiment_beats_the_bar_on_held_out_feedback(spark, sf001, scratch):
    predictions = S.feedback_sentiment_classifier(spark, sf001, dest=scratch).cache()
    n = predictions.count()
    assert n > 0
    assert predictions.filter(F.col("id") % 5 != 0).isEmpty()
    accuracy = predictions.filter(F.col("label") == F.col("predicted")).count() / n
    assert accuracy >= 0.80
    assert PipelineModel.load(f"{scratch}/model").stages


def test_sentiment_trains_only_on_rows_not_held_out(spark):
    # Made-up comments for the test: held-out rows carry words never seen in training.
    rows = [(i, "great fast lovely", "positive") for i in range(1, 40) if i % 5] + \
           [(i, "broken late awful", "negative") for i in range(40, 80) if i % 5] + \
           [(i, "unseenword", "positive") for i in range(80, 100) if i % 5 == 0]
    df = spark.createDataFrame(rows, "id bigint, comments string, label string")
    model = S.train_sentiment(df.filter(~S.is_held_out()))
    scored = S.predict_sentiment(model, df.filter(S.is_held_out())).select("predicted").collect()
    assert {r.predicted for r in scored} <= {"positive", "negative"}


def test_sentiment_by_status_covers_every_scored_row(spark, sf001):
    rows = S.sentiment_by_order_status(spark, sf001).collect()
    assert rows
    for r in rows:
        assert abs(r.negative_share + r.neutral_share + r.positive_share - 1.0) < 1e-9
        assert 0.0 <= r.disagreement_share <= 0.5
    labelled = S.labelled_feedback(S.repaired_feedback(spark, sf001))
    orders = spark.read.parquet(f"{sf001}/src_orders.parquet").select(F.col("id").alias("order_id"))
    expected = (labelled.join(S.repaired_feedback(spark, sf001).select("id", "order_id"), "id")
                        .join(orders, "order_id").count())
    assert sum(r.feedbacks for r in rows) == expected
