"""Customers are erased from all tables at one moment and stay away; a stopped run is repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_int32
from quarry.operators import sequence
from quarry.plans import customer_flow as flow
from quarry.plans import erasure
from quarry.plans.named_tables import PUBLISHED
from quarry.sources.feeds import FeedTables
from quarry.sources.tables import TableStore


def rows_of(store):
    return {name: sorted(repr(tuple(r)) for r in store.read(table).collect()) for name, table in PUBLISHED.items()}


def test_erasure_equals_a_flow_without_the_customer(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    feeds = FeedTables(spark, sf0001)
    flow.refresh_all(store, feeds)
    full = rows_of(store)

    class Stopped(Exception):
        pass

    def stop(switch):
        raise Stopped

    store._switch, switch = stop, store._switch
    with pytest.raises(Stopped):
        erasure.erase_customers(store, [1000, 1001])
    assert rows_of(store) == full
    store._switch = switch
    report = {r.table_name: (r.removed_rows, r.kept_rows) for r in erasure.erase_customers(store, [1000, 1001]).collect()}
    erased = rows_of(store)
    assert report == {name: (len(full[name]) - len(erased[name]), len(erased[name])) for name in PUBLISHED}
    assert report["bronze_cust"][0] > 0 and report["dim_customer_scd"][0] > 0

    # The same files, delivered without the two customers.
    rest = str(tmp_path / "rest")
    spark.read.parquet(f"{sf0001}/inbound_files.parquet").write.parquet(f"{rest}/inbound_files.parquet")
    for feed in ("cust_feed", "cust_feed_v2", "comm_feed"):
        rows = spark.read.parquet(f"{sf0001}/{feed}.parquet")
        rows.where(~F.coalesce(parse_int32("cust_id").isin(1000, 1001), F.lit(False))).write.parquet(f"{rest}/{feed}.parquet")
    other = TableStore(spark, str(tmp_path / "other"))
    flow.refresh_all(other, FeedTables(spark, rest))
    assert rows_of(other) == erased

    flow.refresh_all(store, feeds)  # over the same files as at first
    assert rows_of(store) == erased
    assert all(r.removed_rows == 0 for r in erasure.erase_customers(store, [1000]).collect())
    assert all(store.old_paths(table) for table in PUBLISHED.values())


@pytest.mark.parametrize("gone", [[], [1], [2, 3], [1, 3, 6], [6], [1, 2, 3, 4, 5, 6]])
def test_numbers_close_up_without_a_sort(spark, monkeypatch, gone):
    monkeypatch.setattr(sequence, "SPAN", 4)
    owners = [1] * 3 + [2] * 9 + [3] + [4] * 6 + [5] + [6] * 2
    rows = spark.createDataFrame(list(enumerate(owners, 1)), "id long, owner int")
    left = rows.where(~F.col("owner").isin(gone)) if gone else rows
    closed = sequence.close_gaps(left, rows.where(F.col("owner").isin(gone)), "id", "owner")
    assert sorted(map(tuple, closed.collect())) == list(enumerate([o for o in owners if o not in gone], 1))
    assert "rangepartitioning" not in closed._jdf.queryExecution().executedPlan().toString()
