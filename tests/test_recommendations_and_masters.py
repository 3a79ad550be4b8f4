"""Product companions against reference SQL, and master records against plain Python."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.plans import models, recommendations, reports
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_bought_together(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(recommendations.products_bought_together(spark, root), duckdb_over(root),
                     recommendations.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_a_customer_with_thousands_of_products_is_counted_in_full(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAIRS_AT_ONCE", 5000)
    busy = spark.range(2000).select(F.lit(1).alias("customer_id"), F.format_string("p%04d", "id").alias("product_id"))
    second = spark.createDataFrame([(2, "p0007"), (2, "p1999"), (2, "p1999"), (None, "p0001"), (3, None)],
                                   "customer_id int, product_id string")
    got = recommendations.companions(busy.unionByName(second), top=3000).cache()
    assert got.count() == 2000 * 1999
    assert {(r.product_id, r.companion_id) for r in got.where("customers = 2").collect()} == {
        ("p0007", "p1999"), ("p1999", "p0007")}


def test_busy_customers_and_single_products_count_alike(spark, monkeypatch):
    # Orders made up for the test: three customers take most products, the others a few each.
    rng = random.Random(4)
    names = [f"p{i:03d}" for i in range(150)]
    bought = {c: set(rng.sample(names, 110 if c < 3 else rng.randint(1, 6))) for c in range(80)}
    common = Counter((a, b) for products in bought.values() for a in products for b in products if a != b)
    expected = set()
    for product in names:
        best = sorted((-n, b) for (a, b), n in common.items() if a == product)[:4]
        expected |= {(product, rank, b, -n) for rank, (n, b) in enumerate(best, 1)}
    orders = spark.createDataFrame([(c, p) for c, products in bought.items() for p in products],
                                   "customer_id long, product_id string")
    monkeypatch.setattr(recommendations, "PAIRS_AT_ONCE", 50)
    for busy_from in (100, 1000):
        monkeypatch.setattr(recommendations, "BUSY_PRODUCTS", busy_from)
        assert set(map(tuple, recommendations.companions(orders, top=4).collect())) == expected


def test_counting_needs_room_for_pairs_and_not_for_all_products():
    products = np.arange(300_000)
    first, second, totals = recommendations.best_of_square(
        products // 2, products, np.zeros_like(products), products >= 0, products >= 0, 10)
    assert (first == products).all() and (second == products ^ 1).all() and (totals == 1).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_master_records(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    customers = {r.customer_id: r for r in models.cleaned_customers(spark, root).collect() if r.customer_id is not None}
    orders = defaultdict(list)
    for r in models.cleaned_orders(spark, root).collect():
        orders[r.customer_id].append(r.amount_in_usd)
    clusters = defaultdict(list)
    for r in reports.customer_identity_clusters(spark, root).collect():
        clusters[r.cluster_id].append(customers[r.customer_id])

    def newest(members, name, unusable):
        found = [m for m in members if m[name] not in unusable]
        return max(found, key=lambda m: (m.latest_updated, -m.customer_id))[name] if found else None

    expected = {}
    for cluster, members in clusters.items():
        bought = [usd for m in members for usd in orders[m.customer_id]]
        expected[cluster] = (len(members), newest(members, "cleaned_email", ["Invalid Customer"]),
                             newest(members, "cleaned_phone", ["Unknown"]),
                             newest(members, "cleaned_country_code", [None, ""]), len(bought), sum(bought))
    got = {r.cluster_id: tuple(r)[1:] for r in reports.customer_master_records(spark, root).collect()}
    assert got == expected
