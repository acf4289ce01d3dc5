"""The changes of each delivery against a history built anew after every delivery."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import scd2
from quarry.operators.change_feed import VERSION, change_feed
from quarry.plans import reports
from quarry.sources.feeds import CUSTOMER_ATTRIBUTES

SCHEMA = "cust_id int, event_type string, event_ts_parsed timestamp, " + ", ".join(f"{c} string" for c in CUSTOMER_ATTRIBUTES) + ", ingest_ts timestamp, source_file string"
DAY = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def lowest_null(row):
    return tuple((value is not None, value if value is not None else 0) for value in row)


def history(rows):
    """Version (customer, time, attributes) -> (end, event type, ingest time, file), from all rows at once."""
    kept = {}
    for cust, kind, time, *attributes, ingest, file in rows:
        version, copy = (cust, time, *attributes), (ingest, file, kind)
        if version not in kept or lowest_null(copy) > lowest_null(kept[version]):
            kept[version] = copy
    order = sorted(kept, key=lambda v: (v[0], v[1], lowest_null(kept[v]), lowest_null(v[2:])))
    ends = {a: b[1] if a[0] == b[0] else None for a, b in zip(order, order[1:])}
    return {v: (ends.get(v), kept[v][2], kept[v][0], kept[v][1]) for v in order}


def made_up_rows(seed, n=250):
    rnd = random.Random(seed)
    return [
        (rnd.choice([1, 1, 1, 2, 3]), rnd.choice(["INSERT", "UPDATE", None]), DAY + dt.timedelta(days=rnd.randrange(40)),
         rnd.choice(["ann", "bo", None]), *[None] * 5, rnd.choice(["10", None]),
         rnd.choice([None, *[DAY + dt.timedelta(days=d) for d in range(15)]]), rnd.choice(["x", "y"]))
        for _ in range(n)
    ]


@pytest.mark.parametrize("seed, partitions", [(1, 1), (2, 7), (3, 30)])
def test_changes_equal_a_history_per_delivery(spark, seed, partitions):
    rows = made_up_rows(seed)
    want, before = set(), {}
    for batch in sorted({row[-2] for row in rows}, key=lambda b: lowest_null([b])):
        after = history([row for row in rows if lowest_null([row[-2]]) <= lowest_null([batch])])
        for version, state in after.items():
            if before.get(version) != state:
                want.add((batch, "UPDATE" if version in before else "INSERT", *version, *state))
        before = after
    found = change_feed(spark.createDataFrame(rows, SCHEMA), partitions)
    columns = ["batch_ts", "change", "cust_id", "eff_start", *CUSTOMER_ATTRIBUTES, "eff_end", "event_type", "ingest_ts", "source_file"]
    utc = {name for name, kind in found.dtypes if kind == "timestamp"}
    got = [tuple(r) for r in found.select(*[F.unix_micros(c) if c in utc else F.col(c) for c in columns]).collect()]
    micros = lambda v: round(v.timestamp() * 1_000_000) if isinstance(v, dt.datetime) else v
    assert len(got) == len(set(got)) and set(got) == {tuple(map(micros, row)) for row in want}
    assert found.where("is_current != (eff_end IS NULL)").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_changes_in_turn_give_the_history(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    changes = reports.customer_change_feed(spark, path).withColumnRenamed("eff_start", "event_ts_parsed")
    last = scd2.keep_latest(changes, VERSION, ["batch_ts"]).withColumnRenamed("event_ts_parsed", "eff_start")
    want = reports.scd2_intervals(spark, path)
    assert sorted(map(str, last.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_no_rows_give_no_changes(spark):
    assert change_feed(spark.createDataFrame([], SCHEMA)).count() == 0


def test_attributes_are_shuffled_twice_at_most(spark):
    """Once to find the copies, which are then stored, and once for all that follows."""
    plan = change_feed(spark.createDataFrame(made_up_rows(4), SCHEMA), 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(cust_id") == 2  # the rows, and the few times seen across partitions
    assert "Join" not in plan
