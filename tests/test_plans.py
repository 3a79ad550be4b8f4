"""Plan shape: pruned scans, pushed filters, no Python in the hot path, no forced broadcast,
and jobs whose invariants depend on what they publish."""

from pyspark.sql import functions as F

from cartwright.operators.joins import lookup_join
from cartwright.plans import audits, models, reports, source_jobs
from cartwright.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, duckdb_over


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = plan_of(audits.primary_key_violations(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint>" in plan
    assert "ReadSchema: struct<id:bigint>" in plan
    plan = plan_of(audits.feedback_unique_violations(spark, sf001))
    assert "feedback_comment" not in plan and "rating" not in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_models_force_no_broadcast(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(models.cleaned_final_result(spark, sf001))
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for job in (models.cleaned_customers, models.cleaned_orders, models.cleaned_final_result,
                reports.revenue_usd_by_country_category):
        plan = plan_of(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_dedup_reduces_before_the_shuffle(spark, sf001):
    plan = models.cleaned_orders(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_quarantine_leaves_accepted_tables_valid(spark, sf001, scratch):
    quarantined = source_jobs.quarantine_source_rows(spark, sf001, scratch)
    customers = VersionedTable(spark, scratch, "customers").read()
    orders = VersionedTable(spark, scratch, "orders").read()
    feedback = VersionedTable(spark, scratch, "feedback").read()
    total = customers.count() + orders.count() + feedback.count()
    bad_rows = quarantined.select("table_name", "id").distinct().count()
    assert total + bad_rows == 1200 + 3500 + 2500
    assert orders.filter(F.col("customer_id").isNotNull()) \
                 .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti").isEmpty()
    assert feedback.filter(F.col("order_id").isNotNull()) \
                   .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti").isEmpty()
    assert feedback.filter(F.col("order_id").isNotNull()).groupBy("order_id").count() \
                   .filter("count > 1").isEmpty()
    assert customers.filter(F.char_length("email") > 255).isEmpty()
    assert orders.filter(F.char_length("status") > 50).isEmpty()


def test_publish_models_builds_final_from_published_tables(spark, sf001, scratch):
    counts = {r.model: r.rows for r in source_jobs.publish_models(spark, sf001, scratch).collect()}
    assert counts["cleaned_final_result"] == counts["cleaned_orders"]
    final = VersionedTable(spark, scratch, "cleaned_final_result").read()
    direct = models.cleaned_final_result(spark, sf001)
    assert final.exceptAll(direct).isEmpty() and direct.exceptAll(final).isEmpty()
    assert spark.table("cleaned_final_result").count() == counts["cleaned_final_result"]


def test_lookup_join_equals_the_plain_join_and_spreads_busy_and_null_keys(spark):
    # Made-up facts for the test: a hundred busy keys, and a third of the rows without a key.
    facts = spark.range(30_000).select(
        F.when(F.col("id") % 3 != 0, F.col("id") % 100).alias("k"), F.col("id").alias("v"))
    dims = spark.range(0, 80).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for how in ("left", "inner"):
            joined, plain = lookup_join(facts, dims, "k", how), facts.join(dims, "k", how)
            assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
        sizes = [r["count"] for r in
                 lookup_join(facts, dims, "k").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / len(sizes)
