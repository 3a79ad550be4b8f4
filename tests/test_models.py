from datetime import datetime
from decimal import Decimal

import pytest

from cartwright.plans import models as M
from cartwright.schemas import (CLEANED_CUSTOMERS, CLEANED_FINAL_RESULT, CLEANED_ORDERS,
                                CLEANED_PRODUCTS, CUSTOMERS_RAW, ORDERS_RAW, PRODUCTS_RAW)
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (M.cleaned_customers, M.CLEANED_CUSTOMERS_SQL, CLEANED_CUSTOMERS),
    (M.cleaned_orders, M.CLEANED_ORDERS_SQL, CLEANED_ORDERS),
    (M.cleaned_products, M.CLEANED_PRODUCTS_SQL, CLEANED_PRODUCTS),
    (M.cleaned_final_result, M.CLEANED_FINAL_RESULT_SQL, CLEANED_FINAL_RESULT),
]


@pytest.mark.parametrize("job,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_models_match_reference_sql(spark, data_root, folder, job, sql, schema):
    root = f"{data_root}/{folder}"
    df = job(spark, root)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]
    assert_same_rows(df, duckdb_over(root), sql)


def ts(text):
    return datetime.fromisoformat(text) if text else None


def test_customer_rules_on_hand_built_rows(spark):
    rows = [
        (101, " John.D@Example.com ", "(111) 222-3333", "usa", ts("2025-07-03 14:25:00"), None),
        (101, "old@example.com", None, "US", ts("2025-07-01 00:00:00"), None),
        (102, "alice@example.com", None, "UnitedStates", ts("2025-07-01 09:10:00"), None),
        (104, None, "55500 00001", " ind ", ts("2025-07-06 18:00:00"), None),
        (104, "bob@xyz.com", None, "India", ts("2025-07-01 18:00:00"), None),
        (106, "  ", "1234-5678-90", "singapore", None, None),
        (106, "x@y.z", "12345678", "\tSG", ts("2025-01-01 00:00:00"), None),
        (107, "a@b", "+1 555 000 0001", "United States", ts("2025-01-01 00:00:00"), None),
        (None, None, None, None, None, None),
        (None, "z@z", None, "de", ts("2025-01-01 00:00:00"), None),
    ]
    got = {r.customer_id: r for r in M.clean_customers(spark.createDataFrame(rows, CUSTOMERS_RAW)).collect()}
    assert got[101].cleaned_email == "john.d@example.com" and got[101].cleaned_phone == "+11112223333"
    assert got[101].cleaned_country_code == "US"
    assert got[102].cleaned_phone == "Unknown" and got[102].cleaned_country_code == "US"
    # The newest version wins whole: its null email is not filled from an older row.
    assert got[104].cleaned_email == "Invalid Customer" and got[104].cleaned_phone == "+915550000001"
    # A real time beats a missing one; a tab is not trimmed, so '\tSG' is not an alias.
    assert got[106].cleaned_email == "x@y.z" and got[106].cleaned_country_code == "\tSG"
    assert got[106].cleaned_phone == "Unknown"
    assert got[107].cleaned_country_code == "UNITED STATES" and got[107].cleaned_phone == "15550000001"
    # Null ids form one group; the row with a time wins.
    assert got[None].cleaned_email == "z@z" and got[None].cleaned_country_code == "DE"
    assert len(got) == 6


def test_order_rules_on_hand_built_rows(spark):
    rows = [
        (5001, 101, "P01", Decimal("120.00"), ts("2025-07-10 09:00:00"), "USD"),
        (5002, 102, "P02", Decimal("80.50"), ts("2025-07-10 09:05:00"), "usd"),
        (5002, 102, "P02", Decimal("80.50"), ts("2025-07-10 09:05:00"), "USD"),
        (5003, 103, None, Decimal("200.00"), ts("2025-07-10 09:15:00"), "inr"),
        (5004, 105, "P99", None, ts("2025-07-10 09:20:00"), None),
        (5005, 106, "P03", Decimal("-50.00"), ts("2025-07-10 09:25:00"), "SGD"),
        (5007, 108, "P04", Decimal("500.00"), ts("2025-07-11 10:15:00"), "EUR"),
        (5007, 108, "P04", Decimal("1.00"), None, "EUR"),
        (5008, 1, "P1", Decimal("10.00"), ts("2025-07-12 10:00:00"), " usd"),
        (5009, 1, "P1", Decimal("0.01"), ts("2025-07-12 10:00:00"), "INR"),
    ]
    got = {r.order_id: r for r in M.clean_orders(spark.createDataFrame(rows, ORDERS_RAW)).collect()}
    assert got[5002].cleaned_currency == "USD"
    assert got[5003].amount_in_usd == Decimal("2.220000")
    assert got[5004].cleaned_amount == Decimal("0.00") and got[5004].cleaned_currency is None
    assert got[5005].amount_in_usd == Decimal("0.000000")
    assert got[5007].amount_in_usd == Decimal("550.000000")
    # An untrimmed code is not a known currency, so it is valued at rate 1.
    assert got[5008].cleaned_currency == " USD" and got[5008].amount_in_usd == Decimal("10.000000")
    assert got[5009].amount_in_usd == Decimal("0.000111")


def test_products_and_final_join(spark):
    products = spark.createDataFrame([
        ("P01", "keyboard", "hardware", "Y"), ("P03", "  monitor ", "HARDWARE", "N"),
        ("P04", "usb-c hub", "HOME  OFFICE", "n"), ("P05", None, None, None)], PRODUCTS_RAW)
    cleaned = {r.product_id: r for r in M.clean_products(products).collect()}
    assert cleaned["P03"].cleaned_product_name == "Monitor"
    assert cleaned["P03"].product_status == "Discontinued Product"
    assert cleaned["P04"].cleaned_product_name == "Usb-c Hub"
    assert cleaned["P04"].cleaned_category == "Home  Office" and cleaned["P04"].product_status == "n"
    assert cleaned["P05"].cleaned_product_name is None and cleaned["P05"].product_status is None

    orders = spark.createDataFrame([
        (1, 101, "P01", Decimal("1.00"), ts("2025-01-01 00:00:00"), "USD"),
        (2, 999, "p01", Decimal("1.00"), ts("2025-01-01 00:00:00"), "USD"),
        (3, None, None, Decimal("1.00"), ts("2025-01-01 00:00:00"), "USD"),
        (4, 101, "P05", Decimal("1.00"), ts("2025-01-01 00:00:00"), "USD")], ORDERS_RAW)
    customers = spark.createDataFrame([
        (101, "a@b", None, "sg", ts("2025-01-01 00:00:00"), None)], CUSTOMERS_RAW)
    final = {r.order_id: r for r in M.final_result(
        M.clean_orders(orders), M.clean_customers(customers), M.clean_products(products)).collect()}
    assert (final[1].category, final[1].country) == ("Hardware", "SG")
    assert (final[2].category, final[2].country) == ("unknown category", "unknown country")
    assert (final[3].category, final[3].country) == ("unknown category", "unknown country")
    assert final[4].category == "unknown category"


def test_dedup_is_independent_of_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/customers_raw.parquet")
    one = M.clean_customers(raw.coalesce(1))
    many = M.clean_customers(raw.repartition(13))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_model_plans_stay_in_the_jvm(spark, sf001):
    plan = M.cleaned_final_result(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan
