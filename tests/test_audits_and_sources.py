import pytest

from cartwright.plans import audits, source_jobs
from tests.compare import assert_same_rows, duckdb_over

AUDITS = ["primary_key_violations", "feedback_unique_violations", "foreign_key_orphans",
          "column_type_violations", "duplicate_surplus_counts", "table_row_counts",
          "exact_duplicate_rows", "column_null_profile"]
SOURCE_JOBS = ["repair_feedback_unique", "derive_customer_usernames", "customers_with_username",
               "order_status_events", "customer_address_fields", "customer_order_feedback_summary",
               "feedback_rating_by_status", "quarantine_source_rows", "snapshot_raw_tables",
               "publish_models"]


@pytest.mark.parametrize("name", AUDITS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    assert_same_rows(getattr(audits, name)(spark, root), duckdb_over(root),
                     getattr(audits, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", SOURCE_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_job_matches_reference_sql(spark, data_root, folder, name, scratch):
    root = f"{data_root}/{folder}"
    job = getattr(source_jobs, name)
    df = job(spark, root, scratch) if "dest" in job.__code__.co_varnames else job(spark, root)
    assert_same_rows(df, duckdb_over(root), getattr(source_jobs, name.upper() + "_SQL"))
