from datetime import datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwright.functions import cleaning as R
from cartwright.functions.json_fields import is_json_object, is_valid_json
from cartwright.functions.text import derive_username, is_blank
from cartwright.operators import changes as C
from cartwright.operators import quality
from cartwright.operators.dedup import asc_last, first_per_key, lowest_per_key
from cartwright.operators.sequences import ordered_neighbours


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


def test_email_rules(spark):
    assert one(spark, R.clean_email, "  ") == "Invalid Customer"
    assert one(spark, R.clean_email, None) == "Invalid Customer"
    assert one(spark, R.clean_email, " A@B.Example ") == "a@b.example"
    assert one(spark, R.clean_email, "nope") == "nope"
    assert one(spark, R.clean_email, "\tX@Y ") == "\tx@y"


def test_country_rules(spark):
    assert one(spark, R.normalize_country, " de ") == "DE"
    assert one(spark, R.normalize_country, "United States") == "UNITED STATES"
    assert one(spark, R.normalize_country, "") == ""
    assert one(spark, R.normalize_country, None) is None
    assert one(spark, R.normalize_country, " Singapore") == "SG"


def test_phone_rules(spark):
    def phone(p, c):
        df = spark.createDataFrame([(p, c)], "p string, c string")
        return df.select(R.clean_phone("p", R.normalize_country("c")).alias("r")).first().r
    assert phone("555000001", "US") == "Unknown"
    assert phone("55500 00001", "ind") == "+915550000001"
    assert phone("+1 555 000 0001", "US") == "+115550000001"
    assert phone("n/a", "US") == "Unknown"
    assert phone("５５５0000001x12", "SG") == "Unknown"
    assert phone("555-000-0001 x12", None) == "555000000112"


def test_money_rules(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), "SGD"), (Decimal("10.00"), "GBP"), (Decimal("10.00"), None),
         (Decimal("0.01"), "INR"), (Decimal("-5.00"), "EUR"), (None, "usd")],
        "a decimal(10,2), c string")
    got = [r.usd for r in df.select(
        R.convert_to_usd(R.clean_amount("a"), R.normalize_currency("c")).alias("usd")).collect()]
    assert got == [Decimal("7.800000"), Decimal("10.000000"), Decimal("10.000000"),
                   Decimal("0.000111"), Decimal("0.000000"), Decimal("0.000000")]


def test_status_and_label_rules(spark):
    assert one(spark, R.product_status, "n") == "n"
    assert one(spark, R.product_status, None) is None
    assert one(spark, R.product_status, "N") == "Discontinued Product"
    assert one(spark, R.clean_label, "  usb-c hub ") == "Usb-c Hub"


def test_usernames_and_text(spark):
    assert one(spark, derive_username, "a@b@c") == "a"
    assert one(spark, derive_username, "nope") is None
    assert one(spark, derive_username, None) is None
    assert one(spark, derive_username, "@x") == ""
    assert one(spark, derive_username, " A.B@x") == " A.B"
    assert one(spark, is_blank, " \t\r\n") is True
    assert one(spark, is_blank, " x ") is False


def test_json_checks(spark):
    assert one(spark, is_json_object, '{"a": 1}') is True
    assert one(spark, is_json_object, "[1]") is False
    assert one(spark, is_json_object, '{"a": ') is False
    assert one(spark, is_json_object, None) is None
    for text in ('{"a": 1} xyz', '{"a": 1}{"b": 2}', '1, "b": 2', '1, "end": 1', ""):
        assert one(spark, is_json_object, text) is False and one(spark, is_valid_json, text) is False
    assert one(spark, is_json_object, '{"a": 1, "a": 2}') is True
    assert one(spark, is_valid_json, "[1]") is True


def test_unique_rules_ignore_null_keys(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 10), (4, 10), (5, 11)], "id bigint, order_id bigint")
    assert quality.unique_violations(df, "order_id", "id").collect()[0].asDict() == \
        {"order_id": 10, "rows": 2, "kept_id": 3}
    kept = sorted(r.id for r in lowest_per_key(df, "order_id", "id").collect())
    assert kept == [1, 2, 3, 5]
    # Repairing the repaired rows changes nothing.
    again = sorted(r.id for r in lowest_per_key(lowest_per_key(df, "order_id", "id"), "order_id", "id").collect())
    assert again == kept


def test_primary_key_and_orphans(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k bigint")
    got = {(r.key_value, r.rows, r.problem) for r in quality.primary_key_violations(df, "k").collect()}
    assert got == {("1", 2, "repeated"), (None, 1, "null")}
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "p bigint")
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert [(r.missing_value, r.rows) for r in quality.orphan_values(child, "p", parent, "id").collect()] == [("3", 2)]


def test_late_older_change_cannot_revive_a_deleted_row(spark):
    def feed(rows):
        return spark.createDataFrame(
            [(lsn, 0, datetime(2025, 7, 2), "orders", op, payload, batch) for lsn, op, payload, batch in rows],
            "lsn bigint, tx_id bigint, committed_at timestamp_ntz, table_name string, op string, "
            "payload string, batch_no int")
    snapshot = spark.createDataFrame([(1, 7, "placed"), (2, 8, "placed")], "id bigint, customer_id bigint, status string")
    first = feed([(5, "D", '{"id": 1}', 0)])
    state = C.merge_changes(C.snapshot_state(snapshot), C.decode(first, "orders"))
    later = feed([(4, "U", '{"id": 1, "customer_id": 7, "status": "shipped"}', 1),
                  (6, "U", '{"id": 2, "customer_id": 8, "status": "shipped"}', 1),
                  (6, "U", '{"id": 2, "customer_id": 8, "status": "shipped"}', 2)])
    state = C.merge_changes(state, C.decode(later, "orders"))
    live = {r.id: r.status for r in C.live_rows(state).collect()}
    assert live == {2: "shipped"}
    # The same changes in one batch, in any order, give the same table.
    together = C.apply_changes(snapshot, C.decode(first.unionByName(later), "orders"))
    assert {r.id: r.status for r in together.collect()} == live


def test_upsert_equals_a_full_repick_including_null_keys(spark):
    def pick(df):
        return first_per_key(df, ["k"], asc_last("v"))

    state = pick(spark.createDataFrame([(1, 5), (2, 3), (None, 9), (4, 1)], "k bigint, v bigint"))
    batch = spark.createDataFrame([(1, 2), (2, 8), (None, 4), (3, 7)], "k bigint, v bigint")
    full = pick(state.unionByName(batch))
    got = C.upsert(state, batch, ["k"], pick)
    assert sorted(got.collect(), key=str) == sorted(full.collect(), key=str)


def test_ordered_neighbours_equal_per_key_windows_with_a_hot_key(spark):
    # Made-up rows: key 1 holds most rows and spans several partitions; null is one key.
    df = spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 == 7, F.lit(None))
         .otherwise(F.col("id") % 37).alias("k"),
        F.col("id").alias("t"), (F.col("id") * 3).alias("v"))
    got = ordered_neighbours(df, ["k"], "t", ["t", "v"], partitions=6)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("*", F.row_number().over(w).alias("_pos"),
                     F.lag("t").over(w).alias("_prev_t"), F.lead("t").over(w).alias("_next_t"),
                     F.lag("v").over(w).alias("_prev_v"), F.lead("v").over(w).alias("_next_v"))
    got = got.select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
