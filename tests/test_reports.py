import pytest
from pyspark.sql import functions as F

from cartwright.plans import models as M
from cartwright.plans import reports as P
from tests.compare import assert_same_rows, duckdb_over

EXACT = [
    "revenue_usd_by_country_category", "daily_revenue_usd", "monthly_revenue_by_country",
    "currency_mix", "unsupported_currency_orders", "top_customers_by_usd", "top_products_by_usd",
    "unknown_dimension_share", "discontinued_product_orders", "customer_order_summary",
    "contact_quality_by_country", "email_domain_counts", "customers_without_orders",
    "duplicate_email_groups", "product_status_by_category", "amount_cleaning_audit",
    "customer_version_history", "order_revision_audit", "country_code_coverage",
    "customer_lifetime_value", "repeat_purchase_rate", "order_value_bands",
]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    assert_same_rows(getattr(P, name)(spark, root), duckdb_over(root),
                     getattr(P, name.upper() + "_SQL"))


def test_revenue_sums_equal_cleaned_orders(spark, sf001):
    by_cell = P.revenue_usd_by_country_category(spark, sf001).agg(F.sum("amount_in_usd")).first()[0]
    total = M.cleaned_orders(spark, sf001).agg(F.sum("amount_in_usd")).first()[0]
    assert by_cell == total


def test_top_lists_are_ranked_in_order(spark, sf001):
    rows = P.top_customers_by_usd(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    values = [(-r.amount_in_usd, r.customer_id) for r in rows]
    assert values == sorted(values)


def test_amount_audit_lists_every_reason(spark, sf001):
    reasons = {r.reason: r for r in P.amount_cleaning_audit(spark, sf001).collect()}
    assert set(reasons) == {"null", "negative", "zero", "positive"}
    assert reasons["null"].raw_amount is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    final = M.cleaned_final_result(spark, root)
    exact = {r.country: r.n for r in final.groupBy("country")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in P.approx_distinct_customers_by_country(spark, root).collect():
        assert abs(r.estimated_customers - exact[r.country]) <= 0.05 * exact[r.country]
    orders = M.cleaned_orders(spark, root).filter(F.col("created_at").isNotNull())
    exact_days = {r.day: r.n for r in orders.groupBy(F.to_date("created_at").alias("day"))
                  .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in P.approx_daily_distinct_customers(spark, root).collect():
        assert abs(r.estimated_customers - exact_days[r.day]) <= 0.05 * exact_days[r.day]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_within_two_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    values = sorted(float(r[0]) for r in M.cleaned_orders(spark, root).select("amount_in_usd").collect())
    n = len(values)
    got = {r.quantile: r.value for r in P.approx_usd_quantiles(spark, root).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        # Smallest value with at least q*n values at or below it.
        exact = next(x for i, x in enumerate(values, start=1) if i >= q * n)
        assert abs(v - exact) <= 0.02 * abs(exact)
