"""Timelines, households and restatements on small histories made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import scd2
from quarry.operators.households import households
from quarry.operators.restatements import month_start_restatements
from quarry.operators.sequence import with_neighbours
from quarry.operators.timeline import preference_timeline

SILVER = (
    "cust_id int, event_type string, event_ts_parsed timestamp, first_name string, last_name string, email string, "
    "phone string, addr_city string, addr_state string, addr_postal string, ingest_ts timestamp, source_file string"
)
T0 = dt.datetime(2025, 1, 1)


def events(n, seed, hot=0.5):
    """Late, repeated and simultaneous events; customer 1 has half of them."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        when = T0 + dt.timedelta(days=rnd.choice([0, 31, 59, rnd.randint(0, 300)]))
        landed = rnd.choice([None, when + dt.timedelta(days=rnd.choice([0, 0, 1, 40, 150]))])
        cust = 1 if rnd.random() < hot else rnd.randint(2, 30)
        rows.append((cust, "UPDATE", when, rnd.choice("ab"), None, None, rnd.choice(["7", None]), "c", "NY", None, landed, f"f{i % 9}"))
        if rnd.random() < 0.2:
            rows.append((*rows[-1][:10], when + dt.timedelta(days=200), "again"))
    return rows


@pytest.mark.parametrize("partitions", [1, 5, 60])
def test_neighbours_across_partitions(spark, partitions):
    rnd = random.Random(1)
    values = [rnd.choice([None, None, None, k]) for k in range(80)]
    df = spark.createDataFrame(list(enumerate(values)), "k int, v int").repartition(4)
    got = with_neighbours(df, [F.col("k").asc()], {"next": "v"}, {"before": "v"}, {"known": "v"}, "n", partitions).orderBy("k").collect()
    last = None
    for i, row in enumerate(got):
        last = values[i] if values[i] is not None else last
        after, before = (values[j] if 0 <= j < 80 else None for j in (i + 1, i - 1))
        assert (row.n, row["next"], row.before, row.known) == (i + 1, after, before, last)


def valid(versions, at):
    found = [v for v in versions if v.eff_start <= at and (v.eff_end is None or v.eff_end > at)]
    assert len(found) <= 1
    return found[0] if found else None


def test_timeline_equals_lookup_at_every_cut(spark):
    dimension = scd2.build_dimension(spark.createDataFrame(events(300, 2), SILVER), partitions=7)
    rnd = random.Random(3)
    chosen = [(rnd.choice([1, 1, 2, 3, 99]), "UPDATE", T0 + dt.timedelta(days=rnd.randint(-20, 320)), rnd.choice(["sms", None, "post"]), T0, f"p{i}") for i in range(200)]
    silver = spark.createDataFrame(chosen, "cust_id int, event_type string, event_ts timestamp, reach_via string, ingest_ts timestamp, source_file string")
    preferences = scd2.preference_history(silver, partitions=5)
    got = sorted(preference_timeline(dimension, preferences, partitions=9).collect(), key=lambda r: (r.cust_id, r.valid_from))
    versions, channels = dimension.collect(), preferences.collect()
    want = []
    for cust in sorted({v.cust_id for v in versions}):
        own, reach = ([v for v in rows if v.cust_id == cust] for rows in (versions, channels))
        cuts = sorted({v.eff_start for v in [*own, *reach]})
        for at, until in zip(cuts, [*cuts[1:], None]):
            version, channel = valid(own, at), valid(reach, at)
            want.append((cust, at, until, version and version.scd_row_id, version and version.first_name, channel and channel.reach_via))
    assert [(r.cust_id, r.valid_from, r.valid_to, r.scd_row_id, r.first_name, r.reach_via) for r in got] == want


def test_households(spark):
    """A chain of 1,000 customers in which each shares a value with the next, one number shared by many, and loners."""
    chain = [(i * 7919 % 1000 + 1, f"m{i // 2}", f"p{(i + 1) // 2}") for i in range(1000)]
    crowd = [(i, None, "555") for i in range(2000, 2300)]
    loners = [(3000, None, None), (3001, "", ""), (3002, "", None), (3003, "p1", None)]
    rows = spark.createDataFrame([*chain, *crowd, *loners], "cust_id int, email string, phone string").repartition(4)
    got = {r.cust_id: (r.household_id, r.members) for r in households(rows).collect()}
    assert got == {**{c[0]: (1, 1000) for c in chain}, **{c[0]: (2000, 300) for c in crowd}, **{c[0]: (c[0], 1) for c in loners}}
    assert households(rows.where("false")).count() == 0


def test_restatements_equal_a_rebuild_for_each_month(spark):
    silver = spark.createDataFrame(events(250, 5, hot=0.3), SILVER)
    landed = [r.ingest_ts for r in silver.collect() if r.ingest_ts]
    got = {r.month_start: (r.reported, r.added, r.changed) for r in month_start_restatements(silver).collect()}
    every = [dt.datetime(2025 + m // 12, m % 12 + 1, 1) for m in range(36)]
    assert sorted(got) == [m for m in every if min(landed) < m <= max(landed)]
    now = scd2.build_dimension(silver).collect()
    for month in sorted(got)[::3]:
        then = scd2.build_dimension(silver.where(F.col("ingest_ts") <= F.lit(month))).collect()
        known, is_now = ({v.cust_id: v[2:9] for v in rows if v.eff_start <= month and (v.eff_end is None or v.eff_end > month)} for rows in (then, now))
        changed = sum(known[c] != is_now[c] for c in known)
        assert got[month] == (len(known), len(is_now.keys() - known.keys()), changed)
    assert month_start_restatements(silver.where("false")).count() == 0


def test_neighbours_need_no_shuffle_after_the_rows_are_in_order(spark):
    """Made-up rows in more and in fewer partitions than one batch fills."""
    rows = spark.range(25_000).select("id", F.when(F.col("id") % 7 == 0, F.struct("id")).alias("seventh"))
    for partitions in (1, 9):
        found = with_neighbours(
            rows, [F.col("id").asc()], {"after": F.col("id")}, {"before": F.col("id")}, {"seventh": "seventh"}, "n", partitions
        )
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan.split("BroadcastExchange")[0]
        got = sorted((r.id, r.before, r.after, r.seventh.id, r.n) for r in found.collect())
        assert got == [(i, i - 1 if i else None, i + 1 if i < 24_999 else None, i // 7 * 7, i + 1) for i in range(25_000)]
