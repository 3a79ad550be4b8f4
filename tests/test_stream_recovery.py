"""Streams stopped between two writes, or extended by a backfill, lose and repeat nothing."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from cartwright.plans import models as M
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import VersionedTable
from cartwright.streaming import models as SM

CHANGE = ("lsn bigint, tx_id bigint, committed_at timestamp_ntz, table_name string, op string, "
          "payload string, batch_no int")


def changes(spark, rows):
    """Made-up change rows: (lsn, table, op, payload, batch)."""
    return spark.createDataFrame([(lsn, 1, datetime(2025, 8, 1), table, op, json.dumps(payload), batch)
                                  for lsn, table, op, payload, batch in rows], CHANGE)


class Stopped(Exception):
    pass


def stop_at_publish(monkeypatch, nth):
    """Make the nth publish from now raise before it writes."""
    publish, calls = VersionedTable.publish, []

    def counted(self, *args, **kwargs):
        calls.append(self.name)
        if len(calls) == nth:
            raise Stopped(self.name)
        return publish(self, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "publish", counted)


@pytest.mark.parametrize("first_batch", [True, False])
@pytest.mark.parametrize("nth", [2, 3])
def test_final_result_completes_a_batch_stopped_between_tables(spark, data_root, tmp_path, monkeypatch,
                                                               nth, first_batch):
    small = f"{data_root}/sf0.001"
    products = M.clean_products(read_table(spark, small, "products_raw"))
    orders, customers = (read_table(spark, small, name) for name in ("orders_raw", "customers_raw"))

    def wide(rows, source, keep):
        own = {f"{prefix}{f.name}": (prefix, f) for prefix, schema in (("", SM.ORDERS_RAW), ("c_", SM.CUSTOMERS_RAW))
               for f in schema}
        return rows.select(F.lit(source).alias("_source"), *[
            (F.col(f.name) if prefix == keep else F.lit(None).cast(f.dataType)).alias(name)
            for name, (prefix, f) in own.items()])

    batches = [wide(orders, "orders", ""), wide(customers, "customers", "c_")]
    stopped_at = 0 if first_batch else 1
    for at, batch in enumerate(batches):
        if at == stopped_at:
            with monkeypatch.context() as patch:
                stop_at_publish(patch, nth)
                with pytest.raises(Stopped):
                    SM.FinalResultSink(spark, str(tmp_path), products)(batch, at)
        SM.FinalResultSink(spark, str(tmp_path), products)(batch, at)
    got = VersionedTable(spark, str(tmp_path), "cleaned_final_result").read()
    expected = M.cleaned_final_result(spark, small)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    kept = VersionedTable(spark, str(tmp_path), "orders_kept").read()
    assert kept.count() == M.earliest_order_rows(orders).count()
