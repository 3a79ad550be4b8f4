"""The four models on a small seed data set, against results worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from cartwright.plans import models as M
from cartwright.schemas import CUSTOMERS_RAW, ORDERS_RAW, PRODUCTS_RAW


def ts(text):
    return datetime.fromisoformat(text) if text else None


# Seed rows: versions of customers, order rows with repeats and gaps, and the catalog.
CUSTOMER_ROWS = [
    (101, "John@example.com", "111-222-3333", "US", ts("2025-07-01 10:15:00"), ts("2025-01-01 08:00:00")),
    (101, "john.d@example.com", "(111)2223333", "usa", ts("2025-07-03 14:25:00"), ts("2025-01-01 08:00:00")),
    (102, "alice@example.com", None, "UnitedStates", ts("2025-07-01 09:10:00"), None),
    (103, "michael@abc.com", "9998887777", None, ts("2025-07-02 12:45:00"), ts("2025-03-01 10:00:00")),
    (104, "bob@xyz.com", None, "IND", ts("2025-07-05 15:00:00"), ts("2025-03-10 09:30:00")),
    (104, "bob@xyz.com", None, "India", ts("2025-07-06 18:00:00"), ts("2025-03-10 09:30:00")),
    (106, "duplicate@email.com", "1234567890", "SINGAPORE", ts("2025-07-01 08:00:00"), ts("2025-04-01 11:45:00")),
    (106, "duplicate@email.com", "123-456-7890", "SG", ts("2025-07-10 12:00:00"), ts("2025-04-01 11:45:00")),
    (108, None, None, None, None, None),
]
ORDER_ROWS = [
    (5001, 101, "P01", Decimal("120.00"), ts("2025-07-10 09:00:00"), "USD"),
    (5002, 102, "P02", Decimal("80.50"), ts("2025-07-10 09:05:00"), "usd"),
    (5003, 103, None, Decimal("200.00"), ts("2025-07-10 09:15:00"), "INR"),
    (5004, 105, "P99", None, ts("2025-07-10 09:20:00"), None),
    (5002, 102, "P02", Decimal("80.50"), ts("2025-07-10 09:05:00"), "USD"),
    (5005, 106, "P03", Decimal("-50.00"), ts("2025-07-10 09:25:00"), "SGD"),
    (5006, 107, None, Decimal("300.00"), ts("2025-07-11 10:00:00"), "usd"),
    (5007, 108, "P04", Decimal("500.00"), ts("2025-07-11 10:15:00"), "EUR"),
]
PRODUCT_ROWS = [
    ("P01", "keyboard", "hardware", "Y"),
    ("P02", "MOUSE", "Hardware", "Y"),
    ("P03", "Monitor", "Hardware", "N"),
    ("P04", "Premium Cable", "Accessory", "Y"),
]

EXPECTED_CUSTOMERS = {
    101: ("2025-07-03 14:25:00", "john.d@example.com", "+11112223333", "US"),
    102: ("2025-07-01 09:10:00", "alice@example.com", "Unknown", "US"),
    103: ("2025-07-02 12:45:00", "michael@abc.com", "9998887777", None),
    104: ("2025-07-06 18:00:00", "bob@xyz.com", "Unknown", "IN"),
    106: ("2025-07-10 12:00:00", "duplicate@email.com", "+651234567890", "SG"),
    108: ("1900-01-01 00:00:00", "Invalid Customer", "Unknown", None),
}
EXPECTED_ORDERS = {
    5001: (101, "P01", "120.00", "USD", "120.000000"),
    5002: (102, "P02", "80.50", "USD", "80.500000"),
    5003: (103, None, "200.00", "INR", "2.220000"),
    5004: (105, "P99", "0.00", None, "0.000000"),
    5005: (106, "P03", "0.00", "SGD", "0.000000"),
    5006: (107, None, "300.00", "USD", "300.000000"),
    5007: (108, "P04", "500.00", "EUR", "550.000000"),
}
EXPECTED_PRODUCTS = {
    "P01": ("Keyboard", "Hardware", "Y"),
    "P02": ("Mouse", "Hardware", "Y"),
    "P03": ("Monitor", "Hardware", "Discontinued Product"),
    "P04": ("Premium Cable", "Accessory", "Y"),
}
EXPECTED_FINAL = {
    5001: ("Hardware", "US"), 5002: ("Hardware", "US"),
    5003: ("unknown category", "unknown country"), 5004: ("unknown category", "unknown country"),
    5005: ("Hardware", "SG"), 5006: ("unknown category", "unknown country"),
    5007: ("Accessory", "unknown country"),
}


@pytest.fixture(scope="module")
def seeds(spark):
    return (spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS_RAW),
            spark.createDataFrame(ORDER_ROWS, ORDERS_RAW),
            spark.createDataFrame(PRODUCT_ROWS, PRODUCTS_RAW))


def test_seed_customers(seeds):
    got = {r.customer_id: (str(r.latest_updated), r.cleaned_email, r.cleaned_phone, r.cleaned_country_code)
           for r in M.clean_customers(seeds[0]).collect()}
    assert got == EXPECTED_CUSTOMERS


def test_seed_orders(seeds):
    got = {r.order_id: (r.customer_id, r.product_id, str(r.cleaned_amount), r.cleaned_currency,
                        str(r.amount_in_usd))
           for r in M.clean_orders(seeds[1]).collect()}
    assert got == EXPECTED_ORDERS


def test_seed_products(seeds):
    got = {r.product_id: (r.cleaned_product_name, r.cleaned_category, r.product_status)
           for r in M.clean_products(seeds[2]).collect()}
    assert got == EXPECTED_PRODUCTS


def test_seed_final_result(seeds):
    customers, orders, products = seeds
    rows = M.final_result(M.clean_orders(orders), M.clean_customers(customers),
                          M.clean_products(products)).collect()
    assert {r.order_id: (r.category, r.country) for r in rows} == EXPECTED_FINAL
    assert sum(r.amount_in_usd for r in rows) == Decimal("1052.720000")
