"""Table versions, partition overwrites, reconciliation failures and re-run micro-batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import customer_flow as flow
from quarry.sources.tables import TableStore


def test_replace_makes_a_new_version(spark, tmp_path):
    s = TableStore(spark, str(tmp_path))
    s.replace("t", spark.range(3))
    first = s.current_path("t")
    s.replace("t", s.read("t").where("id > 0"))
    assert s.current_path("t") != first
    assert sorted(r.id for r in s.read("t").collect()) == [1, 2]
    assert sorted(r.id for r in spark.read.parquet(first).collect()) == [0, 1, 2]


def test_overwrite_partitions_touches_only_given_buckets(spark, tmp_path):
    s = TableStore(spark, str(tmp_path))
    s.overwrite_partitions("p", spark.createDataFrame([(1, "a"), (2, "b")], "b int, v string"), "b")
    s.overwrite_partitions("p", spark.createDataFrame([(2, "c")], "b int, v string").checkpoint(), "b")
    assert sorted((r.b, r.v) for r in s.read_partitions("p").collect()) == [(1, "a"), (2, "c")]
    # Made up: a write that stopped before it was complete.
    stopped = f"{s.current_path('p')}/written=000000003-stopped"
    unmarked = spark.createDataFrame([(1, "lost")], "b int, v string").write.partitionBy("b")
    unmarked.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert sorted((r.b, r.v) for r in s.read_partitions("p").collect()) == [(1, "a"), (2, "c")]
    s.overwrite_partitions("p", spark.createDataFrame([(1, "d"), (3, "e")], "b int, v string"), "b")
    assert sorted((r.b, r.v) for r in s.read_partitions("p").collect()) == [(1, "d"), (2, "c"), (3, "e")]


def test_reconciliation_fails_when_rows_are_missing(spark, tmp_path):
    s = TableStore(spark, str(tmp_path))
    s.replace(flow.BRONZE_CUSTOMER, spark.range(5))
    s.replace(flow.SILVER_CUSTOMER, spark.range(3))
    s.replace(flow.QUARANTINE_CUSTOMER, spark.range(1))
    with pytest.raises(flow.UnbalancedFeed):
        flow.reconciliation(s)
    s.replace(flow.QUARANTINE_CUSTOMER, spark.range(2))
    got = {r.feed: r.balanced for r in flow.reconciliation(s).collect()}
    assert got == {"customer": True, "comm": True}
