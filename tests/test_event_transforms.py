import json

from pyspark.sql import functions as F

from cartwright.plans import event_transforms as E
from cartwright.plans import replication as R


def python_equivalent(change):
    """The example transform written as plain Python per record."""
    payload = dict(change["payload"])
    out = []
    if change["table_name"] == "customers" and change["op"] in ("I", "U"):
        email = payload.get("email")
        payload["username"] = email.split("@", 1)[0] if email and "@" in email else None
    out.append({"table_name": change["table_name"], "payload": payload})
    status = change["payload"].get("status")
    if change["table_name"] == "orders" and change["op"] in ("I", "U") and status is not None:
        out.append({"table_name": "order_events",
                    "payload": {"order_id": payload.get("id"), "customer_id": payload.get("customer_id"),
                                "event_type": "order_" + status}})
    return out


def as_records(df):
    return sorted((r.lsn, r.table_name, json.dumps(json.loads(r.payload), sort_keys=True))
                  for r in df.collect())


def test_column_and_python_transforms_agree(spark, data_root):
    feed = R.feed(spark, f"{data_root}/sf0.001")
    by_columns = E.apply_transform(feed, E.username_and_order_events)
    by_python = E.apply_transform(feed, E.python_record_transform(python_equivalent))
    assert as_records(by_columns) == as_records(by_python)


def test_fan_out_adds_event_records_and_keeps_every_change(spark, data_root):
    feed = R.feed(spark, f"{data_root}/sf0.001")
    out = E.apply_transform(feed, E.username_and_order_events)
    changes = feed.select("lsn").distinct().count()
    assert out.filter(F.col("table_name") == F.col("source_table")).count() == changes
    events = out.filter(F.col("table_name") == "order_events").count()
    assert events == R.order_events(feed).count()
