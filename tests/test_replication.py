import pytest

from cartwright.plans import replication as R
from tests.compare import assert_same_rows, duckdb_over

BATCH_JOBS = ["customer_count", "replica_tombstones", "replication_net_changes",
              "change_feed_op_counts", "daily_change_volume", "late_change_records",
              "recent_order_events", "order_status_transitions", "order_fulfilment_times",
              "gift_card_balances", "replication_batch_lag"]
REPLICAS = {"customers": R.REPLICATE_CUSTOMERS_SQL, "orders": R.REPLICATE_ORDERS_SQL,
            "feedback": R.REPLICATE_FEEDBACK_SQL, "gift_cards": R.REPLICATE_NEW_TABLES_SQL}


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_job_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    assert_same_rows(getattr(R, name)(spark, root), duckdb_over(root),
                     getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("table", sorted(REPLICAS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_replica_matches_reference_sql(spark, data_root, folder, table):
    root = f"{data_root}/{folder}"
    assert_same_rows(R.replicated_table(spark, root, table), duckdb_over(root), REPLICAS[table])


def test_derived_change_rows_match_reference_sql(spark, sf001):
    con = duckdb_over(sf001)
    assert_same_rows(R.order_events(R.feed(spark, sf001)), con, R.ORDER_EVENTS_SQL)
    assert_same_rows(R.username_changes(R.feed(spark, sf001)), con, R.USERNAME_CHANGES_SQL)


STATUS_DWELL_EXACT_SQL = f"""
WITH {R.FIRST_DELIVERIES_SQL},
o AS (SELECT id, lsn, op, committed_at, json_extract_string(payload, '$.status') AS status,
             lead(committed_at) OVER (PARTITION BY id ORDER BY lsn) AS nxt
      FROM first_deliveries WHERE table_name = 'orders')
SELECT status, count(*), avg(epoch_us(nxt - committed_at) / 3600000000.0),
       quantile_disc(epoch_us(nxt - committed_at) / 3600000000.0, 0.5),
       quantile_disc(epoch_us(nxt - committed_at) / 3600000000.0, 0.9)
FROM o WHERE op IN ('I', 'U') AND nxt IS NOT NULL GROUP BY status
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_dwell_times_match_exact_values(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r.status: r for r in R.status_dwell_times(spark, root).collect()}
    exact = duckdb_over(root).execute(STATUS_DWELL_EXACT_SQL).fetchall()
    assert set(got) == {row[0] for row in exact}
    for status, spans, mean, median, p90 in exact:
        row = got[status]
        assert row.spans == spans and abs(row.mean_hours - mean) < 1e-6
        assert abs(row.median_hours - median) <= 0.02 * abs(median)
        assert abs(row.p90_hours - p90) <= 0.02 * abs(p90)
