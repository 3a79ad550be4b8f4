"""Products that the same customers order.

Counting every pair of a customer's products would let one busy customer fill a task, so the table
of pairs is cut into squares: products fall into blocks, and each task counts the pairs between two
blocks. Its counts are final, so only the best companions of a product leave it.

The few busiest customers would still make pairs of nearly all products. Products are grouped by
which of these customers ordered them, and all products of such a group share their companions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.plans import models
from cartwright.session import new_run_dir
from cartwright.sources.tables import read_table

BLOCKS = 16
PAIRS_AT_ONCE = 4_000_000
BUSY_CUSTOMERS = 8  # 2 ** 8 groups of products at most
BUSY_PRODUCTS = 5000  # customers with fewer products are never taken as busy
COUNTED = "product_id string, companion_id string, customers long"


def best_of_square(customers: np.ndarray, products: np.ndarray, busy: np.ndarray, firsts: np.ndarray,
                   seconds: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` companions of each product: both products, and how many customers ordered both.

    ``firsts`` and ``seconds`` tell which rows may stand on either side; rows come by customer.
    ``busy`` has a bit for each busy customer who ordered the product as well.
    """
    width = int(products.max(initial=0)) + 1
    bits = np.zeros(width, dtype=np.int64)
    bits[products] = busy
    left, right = np.flatnonzero(firsts), np.flatnonzero(seconds)
    left = left[np.argsort(products[left], kind="stable")]
    begin = np.searchsorted(customers[right], customers[left], "left")
    partners = np.searchsorted(customers[right], customers[left], "right") - begin
    # Parts end where a product ends, so that its counts are complete.
    starts = np.flatnonzero(np.diff(products[left], prepend=-1))
    part_of = np.add.reduceat(partners, starts).cumsum() // PAIRS_AT_ONCE if len(starts) else starts
    cuts = starts[np.flatnonzero(np.diff(part_of)) + 1]
    found = []
    for part in np.split(np.arange(len(left)), cuts):
        many = partners[part]
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        second = right[np.repeat(begin[part], many) + nth]
        pairs, totals = np.unique(np.repeat(products[left[part]], many) * width + products[second], return_counts=True)
        first, second = pairs // width, pairs % width
        totals = totals + np.bitwise_count(bits[first] & bits[second])
        order = np.lexsort((second, -totals, first))
        order = order[first[order] != second[order]]
        _, start, size = np.unique(first[order], return_index=True, return_counts=True)
        best = order[np.arange(len(order)) - np.repeat(start, size) < top]
        found.append((first[best], second[best], totals[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _busy_companions(marked: DataFrame, top: int) -> DataFrame:
    """For each product its best companions by the busy customers alone (product_id, busy)."""
    by_id = Window.partitionBy("busy").orderBy("product_id")
    firsts = (marked.withColumn("nth", F.row_number().over(by_id)).filter(F.col("nth") <= top + 1)
              .select(F.col("busy").alias("other"), F.col("product_id").alias("companion_id")))
    common = F.bit_count(F.col("busy").bitwiseAND(F.col("other"))).cast("long")
    best = Window.partitionBy("busy").orderBy(F.col("customers").desc(), "companion_id")
    companions_of = (marked.select("busy").distinct().crossJoin(firsts).withColumn("customers", common)
                     .filter("customers > 0").withColumn("nth", F.row_number().over(best))
                     .filter(F.col("nth") <= top + 1).select("busy", "companion_id", "customers"))
    return (marked.join(companions_of, "busy").filter("product_id <> companion_id")
            .select("product_id", "companion_id", "customers"))


def companions(orders: DataFrame, top: int = 10, blocks: int = BLOCKS) -> DataFrame:
    """For each product of ``orders`` (customer_id, product_id) the ``top`` others with most common customers.

    Orders without customer or product count for nothing. Ties go to the smaller companion_id.
    """
    spark = orders.sparkSession
    folder = new_run_dir(spark, "companions")
    orders.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "customer_id", "product_id").distinct().write.parquet(folder)
    bought = spark.read.parquet(folder)
    busiest = [r.customer_id for r in bought.groupBy("customer_id").count().filter(F.col("count") >= BUSY_PRODUCTS)
               .orderBy(F.col("count").desc(), "customer_id").limit(BUSY_CUSTOMERS).collect()]
    bit = F.lit(0).cast("long")
    for nth, customer in enumerate(busiest):
        bit = F.when(F.col("customer_id") == customer, F.lit(1 << nth).cast("long")).otherwise(bit)
    marked = bought.filter(F.col("customer_id").isin(busiest)).groupBy("product_id").agg(F.bit_or(bit).alias("busy"))
    others = bought.filter(~F.col("customer_id").isin(busiest)).join(marked, "product_id", "left").fillna(0, ["busy"])

    squares = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)),
                          lambda other: F.struct(F.least(F.col("block"), other).alias("low"),
                                                 F.greatest(F.col("block"), other).alias("high")))
    dealt = (others.withColumn("block", F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int"))
             .select("*", F.inline(squares)))

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("customer_id")
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        names = rows["product_id"].unique()
        names = names.take(pc.sort_indices(names))
        products = pc.index_in(rows["product_id"], names).to_numpy().astype(np.int64)
        customers, busy, side = (rows[c].to_numpy() for c in ("customer_id", "busy", "block"))
        ways = [(low, high)] if low == high else [(low, high), (high, low)]
        first, second, totals = (np.concatenate(c) for c in zip(*[
            best_of_square(customers, products, busy, side == a, side == b, top) for a, b in ways]))
        return pa.table({"product_id": names.take(pa.array(first)), "companion_id": names.take(pa.array(second)),
                         "customers": totals.astype(np.int64)})

    counted = dealt.groupBy("low", "high").applyInArrow(count, COUNTED)
    if busiest:  # a pair that others ordered too has its whole count above
        counted = (counted.unionByName(_busy_companions(marked, top)).groupBy("product_id", "companion_id")
                   .agg(F.max("customers").alias("customers")))
    order = Window.partitionBy("product_id").orderBy(F.col("customers").desc(), "companion_id")
    return (counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("product_id", "rank", "companion_id", "customers"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten products most often ordered by the customers of each catalog product."""
    catalog = read_table(spark, root, "products_raw").select("product_id")
    return companions(models.cleaned_orders(spark, root).join(catalog, "product_id", "left_semi"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM ({models.CLEANED_ORDERS_SQL})
           WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM products_raw)),
p AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS customers
      FROM b a JOIN b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, companion_id) AS rank FROM p)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, customers FROM r WHERE rank <= 10
"""
