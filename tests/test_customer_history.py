"""The customer flow on a small invented delivery: bronze, silver, quarantine, FK check, dimension."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from quarry.operators import scd2
from quarry.operators.sequence import global_row_number
from quarry.plans import customer_flow as flow
from quarry.plans import reports
from quarry.sources.feeds import FeedTables
from quarry.sources.tables import TableStore

CUST_COLS = (
    "cust_id string, event_type string, event_ts string, first_name string, last_name string, email string, "
    "phone string, addr_city string, addr_state string, addr_postal string, source_file string"
)
MONDAY, TUESDAY, RESENT, CHANNELS = "accounts-mon.csv", "accounts-tue.csv", "accounts-mon-again.csv", "channels-tue.csv"

# Customers and contacts made up for the test: an id with spaces, zones, an event dated before the
# customer's INSERT, a row delivered twice, and rows that break one or two rules.
CUSTOMER_ROWS = [
    ("52", "INSERT", "2025-03-03T06:15:00Z", "Ines", "Bo", "INES@EXAMPLE.ORG", "700-1", "Reno", "NV", "89501", MONDAY),
    (" 7 ", "INSERT", "2025-03-03T09:00:00+02", " toM", "Quill", "tq@example.org", "700-2", "Elko", "NV", "89801", MONDAY),
    ("7", "UPDATE", "2025-03-04T11:45:00Z", "Tom", "Quill", "tom@example.org", "700-2", "Elko", "NV", "89801", TUESDAY),
    ("310", "INSERT", "2025-03-04T12:00:00Z", "Uma", "Sand", None, "700-3", "Provo", "UT", "84601", TUESDAY),
    ("x1", "INSERT", "2025-03-04T12:30:00Z", "Vic", "Tarn", None, "700-4", "Ogden", "UT", "84401", TUESDAY),
    ("88", "INSERT", "04.03.2025", "Wes", "Ivy", None, "700-5", "Ely", "Nevada", "89301", TUESDAY),
    ("310", "INSERT", "2025-03-04T12:00:00Z", "Uma", "Sand", None, "700-3", "Provo", "UT", "84601", RESENT),
    ("52", "UPDATE", "2025-03-02T22:00:00-0300", "Ines", "Bo", "old@example.org", "700-1", "Reno", "NV", "89501", RESENT),
]
COMM_ROWS = [
    ("7", "INSERT", "2025-03-04T08:00:00Z", " SMS ", CHANNELS),
    ("52", "INSERT", "2025-03-04T08:10:00Z", "Email", CHANNELS),
    ("52", "UPDATE", "2025-03-04T09:00:00Z", "post", CHANNELS),
    ("88", "INSERT", "2025-03-04T09:30:00Z", "sms", CHANNELS),
    ("4000", "UPDATE", "2025-03-04T09:40:00Z", "phone", CHANNELS),
    (None, "INSERT", "2025-03-04T09:50:00Z", "phone", CHANNELS),
]


def march(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def ts(day, hour, minute=0):
    """A UTC instant as a naive datetime (the test session's time zone is UTC)."""
    return dt.datetime(2026, 1, day, hour, minute)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    spark.createDataFrame(CUSTOMER_ROWS, CUST_COLS).write.parquet(f"{root}/cust_feed.parquet")
    v2 = CUST_COLS.replace("source_file string", "loyalty_tier string, source_file string")
    spark.createDataFrame([], v2).write.parquet(f"{root}/cust_feed_v2.parquet")
    spark.createDataFrame(
        COMM_ROWS, "cust_id string, event_type string, event_ts string, reach_via string, source_file string"
    ).write.parquet(f"{root}/comm_feed.parquet")
    files = [(1, MONDAY, "customer", march(3, 20)), (2, TUESDAY, "customer", march(4, 20)),
             (3, RESENT, "customer", march(5, 20)), (4, CHANNELS, "comm", march(4, 21))]
    spark.createDataFrame(files, "file_id long, file_name string, feed string, landed_at timestamp").write.parquet(
        f"{root}/inbound_files.parquet"
    )
    return FeedTables(spark, root)


@pytest.fixture(scope="module")
def store(spark, feeds, tmp_path_factory):
    s = TableStore(spark, str(tmp_path_factory.mktemp("tables")))
    flow.refresh_all(s, feeds)
    return s


def test_counts(store):
    counts = {t: store.read(t).count() for t in [flow.BRONZE_CUSTOMER, flow.BRONZE_COMM, flow.SILVER_CUSTOMER,
                                                 flow.QUARANTINE_CUSTOMER, flow.SILVER_COMM, flow.QUARANTINE_COMM,
                                                 flow.DIMENSION]}
    assert counts == {
        flow.BRONZE_CUSTOMER: 8, flow.BRONZE_COMM: 6, flow.SILVER_CUSTOMER: 6, flow.QUARANTINE_CUSTOMER: 2,
        flow.SILVER_COMM: 3, flow.QUARANTINE_COMM: 3, flow.DIMENSION: 5,
    }


def test_quarantine_reasons(store):
    got = sorted((r.cust_id_int or 0, r.dq_failure_reasons) for r in store.read(flow.QUARANTINE_CUSTOMER).collect())
    assert got == [(0, "MISSING_CUST_ID"), (88, "MISSING_EVENT_TS,INVALID_STATE_LEN")]
    comm = sorted((r.cust_id_int or 0, r.dq_failure_reasons) for r in store.read(flow.QUARANTINE_COMM).collect())
    assert comm == [(0, "MISSING_CUST_ID"), (88, "FK_MISSING_CUSTOMER"), (4000, "FK_MISSING_CUSTOMER")]


def test_dimension_rows(store):
    rows = store.read(flow.DIMENSION).orderBy("scd_row_id").collect()
    got = [(r.scd_row_id, r.cust_id, r.eff_start, r.eff_end, r.is_current, r.event_type) for r in rows]
    assert got == [
        (1, 7, march(3, 7), march(4, 11, 45), False, "INSERT"),
        (2, 7, march(4, 11, 45), None, True, "UPDATE"),
        (3, 52, march(3, 1), march(3, 6, 15), False, "UPDATE"),
        (4, 52, march(3, 6, 15), None, True, "INSERT"),
        (5, 310, march(4, 12), None, True, "INSERT"),
    ]
    assert rows[3].email == "ines@example.org" and rows[0].first_name == "tom" and rows[4].source_file == RESENT


def test_rerun_changes_nothing(spark, store, feeds):
    before = {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in [flow.BRONZE_CUSTOMER, flow.DIMENSION, flow.QUARANTINE_COMM]}
    flow.refresh_all(store, feeds)
    after = {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in before}
    assert before == after


def test_reconciliation_balances(store):
    got = {r.feed: (r.bronze_rows, r.silver_rows, r.quarantine_rows, r.balanced) for r in flow.reconciliation(store).collect()}
    assert got == {"customer": (8, 6, 2, True), "comm": (6, 3, 3, True)}


def test_integrity_check_passes_and_catches(spark, store):
    dim = store.read(flow.DIMENSION)
    assert flow.check_dimension(dim).count() == 0
    broken = dim.withColumn("is_current", F.lit(True))
    problems = {r.problem for r in scd2.integrity_breaches(broken).collect()}
    assert problems == {"CURRENT_COUNT"}
    with pytest.raises(flow.DimensionBreach, match="^2 breaches") as failure:
        flow.check_dimension(broken)
    assert "dimension_breaches" in str(failure.value)


def breaches(dimension):
    return sorted((r.problem, r.cust_id, r.scd_row_id) for r in scd2.integrity_breaches(dimension).collect())


def test_integrity_judges_chains_by_version_order(store):
    """Ids with a gap or a repeat leave chains whole; a wrong end breaks one."""
    dim = store.read(flow.DIMENSION)
    number = F.col("scd_row_id")
    assert breaches(dim.withColumn("scd_row_id", F.when(number > 1, number + 1).otherwise(number))) == [("ROW_ID", 310, 6)]
    assert breaches(dim.withColumn("scd_row_id", F.when(number == 2, 1).otherwise(number))) == [("ROW_ID", 7, 1)] * 2
    late = F.when(number == 3, F.col("eff_start") + F.expr("INTERVAL 1 HOUR")).otherwise(F.col("eff_end"))
    assert breaches(dim.withColumn("eff_end", late)) == [("BROKEN_CHAIN", 52, 3)]


def test_far_future_event_repeats_no_version(spark):
    rows = [(1, 1, march(1, 0), None, True), (2, 2, dt.datetime(9000, 1, 5), None, True)]
    dim = spark.createDataFrame(rows, "scd_row_id long, cust_id int, eff_start timestamp, eff_end timestamp, is_current boolean")
    spans = scd2.month_snapshots(dim, ["cust_id"]).collect()
    assert [(r.cust_id, r.first_month, r.last_month) for r in sorted(spans)] == [
        (1, dt.date(2025, 4, 1), dt.date(9000, 2, 1)), (2, dt.date(9000, 2, 1), dt.date(9000, 2, 1))]


def test_replace_after_an_interrupted_write(spark, tmp_path):
    s = TableStore(spark, str(tmp_path))
    s.replace("t", spark.range(3))
    (tmp_path / "t" / "v000002").mkdir()  # what a stopped write leaves behind
    assert s.read("t").count() == 3
    s.replace("t", spark.range(5))
    assert s.read("t").count() == 5


def test_preference_history(spark, store):
    hist = scd2.preference_history(store.read(flow.SILVER_COMM))
    cur = {r.cust_id: r.reach_via for r in scd2.current_preference(hist).collect()}
    assert cur == {7: "sms", 52: "post"}
    view = scd2.contact_view(scd2.current_versions(store.read(flow.DIMENSION)), scd2.current_preference(hist))
    assert view.count() == 3


def test_bronze_skips_loaded_files(spark, store, feeds):
    assert flow.load_bronze_customer(store, feeds) == 0
    assert store.read(flow.BRONZE_CUSTOMER).count() == 8


def test_schema_evolving_append(spark, tmp_path):
    s = TableStore(spark, str(tmp_path))
    s.replace("t", spark.createDataFrame([("a", 1)], "x string, y int"))
    s.append("t", spark.createDataFrame([(2, "b", "new")], "y int, x string, z string"))
    got = sorted(tuple(r) for r in s.read("t").collect())
    assert s.read("t").columns == ["x", "y", "z"]
    assert got == [("a", 1, None), ("b", 2, "new")]


def random_events(spark, n, hot_share=0.3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cust = 1 if rnd.random() < hot_share else rnd.randint(2, 40)
        start = ts(1, 0) + dt.timedelta(minutes=rnd.randint(0, 300))
        ingest = None if rnd.random() < 0.05 else ts(2, 0) + dt.timedelta(minutes=rnd.randint(0, 50))
        rows.append((cust, start, ingest, f"f{i}"))
    return spark.createDataFrame(rows, "cust_id int, eff_start timestamp, ingest_ts timestamp, source_file string")


def test_global_row_number_equals_single_window(spark):
    df = random_events(spark, 3000)
    order = [F.col("cust_id"), F.col("eff_start"), F.col("source_file")]
    fast = global_row_number(df, order, "rn", partitions=7)
    slow = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, slow.collect()), key=repr)


@pytest.mark.parametrize("base_bits, arrow_batch", [(2, 10000), (10, 10000), (4, 7)])
def test_late_arrivals_equal_brute_force(spark, base_bits, arrow_batch):
    # Small Arrow batches cut base blocks across batch edges.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(arrow_batch))
    events = random_events(spark, 1500)
    dim = global_row_number(
        events, [F.col("cust_id"), F.col("eff_start"), F.col("ingest_ts").asc_nulls_first(), F.col("source_file")],
        "scd_row_id", partitions=5,
    )
    try:
        got = {r.scd_row_id: r.overtaken for r in scd2.late_arrivals(dim, base_bits).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    rows = dim.collect()
    want = {}
    by = {}
    for r in rows:
        by.setdefault(r.cust_id, []).append(r)
    for r in rows:
        if r.ingest_ts is None:
            continue
        k = sum(1 for q in by[r.cust_id] if q.ingest_ts is not None and q.eff_start > r.eff_start and q.ingest_ts < r.ingest_ts)
        if k:
            want[r.scd_row_id] = k
    assert got == want and want


def test_dedup_keeps_latest_ingest(spark):
    rows = [
        (1, "INSERT", ts(1, 0), "a", None, None, None, None, None, None, ts(2, 0), "f1"),
        (1, "UPDATE", ts(1, 0), "a", None, None, None, None, None, None, ts(3, 0), "f2"),
        (1, "UPDATE", ts(1, 0), "a", None, None, None, None, None, None, None, "f9"),
        (1, "UPDATE", ts(1, 0), "b", None, None, None, None, None, None, ts(1, 0), "f0"),
    ]
    silver = spark.createDataFrame(
        rows,
        "cust_id int, event_type string, event_ts_parsed timestamp, first_name string, last_name string, email string, "
        "phone string, addr_city string, addr_state string, addr_postal string, ingest_ts timestamp, source_file string",
    )
    got = sorted((r.first_name, r.source_file) for r in scd2.dedup_events(silver).collect())
    assert got == [("a", "f2"), ("b", "f0")]
    dim = scd2.build_dimension(silver).orderBy("scd_row_id").collect()
    # Same event time: the version ingested earlier comes first and lasts no time.
    assert [(r.first_name, r.eff_end == r.eff_start, r.is_current) for r in dim] == [("b", True, False), ("a", False, True)]


def test_views_and_sql_preview(spark, store):
    from quarry.plans.views import preview, register_views

    made = register_views(store, [flow.BRONZE_CUSTOMER, flow.DIMENSION, "missing_table"], prefix="t_")
    assert made == ["t_" + flow.BRONZE_CUSTOMER, "t_" + flow.DIMENSION]
    rows = preview(spark, "t_" + flow.BRONZE_CUSTOMER, ["cust_id", "source_file"], 3).collect()
    assert [r.cust_id for r in rows] == [" 7 ", "310", "310"]
    with pytest.raises(ValueError):
        preview(spark, "t_" + flow.DIMENSION, ["no_such_column"])


def test_distinct_words_command(spark, tmp_path):
    from quarry.plans import word_count_cli

    spark.createDataFrame([(1, "b", 1, "to be or not to be")], "line_id long, book string, line_no int, value string") \
        .write.parquet(f"{tmp_path}/book_lines.parquet")
    assert word_count_cli.distinct_words(spark, str(tmp_path)) == 4


def test_active_by_month_equals_as_of_per_month(spark):
    # Invented versions around month boundaries, including zero-length and open-ended ones.
    rows = [
        (1, 1, ts(1, 0), dt.datetime(2026, 2, 1), False),
        (2, 1, dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 1), False),
        (3, 1, dt.datetime(2026, 2, 1), None, True),
        (4, 2, ts(15, 6), dt.datetime(2026, 3, 1, 0, 0, 1), False),
        (5, 2, dt.datetime(2026, 3, 1, 0, 0, 1), None, True),
        (6, 3, dt.datetime(2026, 2, 20), dt.datetime(2026, 3, 1), False),
        (7, 3, dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 10), False),
        (8, 3, dt.datetime(2026, 4, 10), None, True),
    ]
    dim = spark.createDataFrame(rows, "scd_row_id long, cust_id int, eff_start timestamp, eff_end timestamp, is_current boolean")
    got = {r.month_start: r.customers for r in scd2.active_by_month(dim).collect()}
    want = {}
    for month in [dt.date(2026, 2, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 1), dt.date(2026, 5, 1)]:
        t = F.lit(dt.datetime(month.year, month.month, 1)).cast("timestamp")
        n = scd2.as_of(dim, t).count()
        if n:
            want[month] = n
    assert got == want


def test_preference_changes_equal_brute_force(spark):
    """Invented comm events: a hot customer, repeats, NULL channels, equal times and same-channel runs."""
    rnd = random.Random(11)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(400):
        cust = 7 if rnd.random() < 0.5 else rnd.randint(1, 12)
        when = t0 + dt.timedelta(hours=rnd.randint(0, 300))
        channel = rnd.choice(["email", "sms", "sms", "post", None])
        ingest = None if rnd.random() < 0.05 else t0 + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((cust, rnd.choice(["INSERT", "UPDATE"]), when, channel, ingest, f"f{rnd.randint(0, 30):02d}"))
    rows += rows[:40]
    schema = "cust_id int, event_type string, event_ts timestamp, reach_via string, ingest_ts timestamp, source_file string"
    got = scd2.preference_changes(spark.createDataFrame(rows, schema), partitions=5).collect()

    def nulls_first(v):
        return (v is not None, v)

    def latest(r):
        return (nulls_first(r[4]), nulls_first(r[5]), nulls_first(r[1]))

    kept = {}
    for r in rows:
        key = (r[0], r[2], r[3])
        if key not in kept or latest(r) > latest(kept[key]):
            kept[key] = r
    expected = []
    per_cust = {}
    for r in kept.values():
        per_cust.setdefault(r[0], []).append(r)
    for cust, events in per_cust.items():
        events.sort(key=lambda r: (r[2], nulls_first(r[4]), r[5], r[1], nulls_first(r[3])))
        for prev, cur in zip(events, events[1:]):
            if prev[3] != cur[3]:
                expected.append((cust, cur[2], prev[3], cur[3], cur[5]))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert expected


def test_latest_versions_equal_current_dimension_rows(spark):
    """Invented events with copies of one event under other ingest times, files and types, and equal times."""
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 6, 1)
    schema = (
        "cust_id int, event_type string, event_ts_parsed timestamp, first_name string, last_name string, "
        "email string, phone string, addr_city string, addr_state string, addr_postal string, "
        "ingest_ts timestamp, source_file string"
    )
    rows = []
    for _ in range(300):
        cust = 3 if rnd.random() < 0.4 else rnd.randint(1, 15)
        when = t0 + dt.timedelta(hours=rnd.randint(0, 40))
        ingest = None if rnd.random() < 0.1 else t0 + dt.timedelta(days=rnd.randint(0, 3))
        rows.append((cust, rnd.choice(["INSERT", "UPDATE"]), when, rnd.choice(["a", "b", None]), "z", None,
                     None, "c", rnd.choice(["NY", "CA"]), None, ingest, f"f{rnd.randint(0, 4)}"))
    for r in rows[:60]:
        rows.append(r[:1] + (rnd.choice(["INSERT", "UPDATE"]),) + r[2:10]
                    + (rnd.choice([None, r[10], t0 + dt.timedelta(days=9)]), f"f{rnd.randint(0, 4)}"))
    silver = spark.createDataFrame(rows, schema)
    cols = ["cust_id"] + scd2.CUSTOMER_ATTRIBUTES + ["eff_start"]
    want = scd2.current_versions(scd2.build_dimension(silver, partitions=3)).select(cols).collect()
    got = scd2.latest_versions(silver).select(cols).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)

    comm = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[10], r[11]) for r in rows],
        "cust_id int, event_type string, event_ts timestamp, reach_via string, ingest_ts timestamp, source_file string",
    )
    want = scd2.current_preference(scd2.preference_history(comm, partitions=3)).collect()
    got = scd2.latest_preferences(comm).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_day_and_top_counts_equal_dimension_brute_force(spark):
    """Invented events: a hot customer, several versions at one instant, days with no new customer."""
    rnd = random.Random(8)
    t0 = dt.datetime(2025, 1, 1, 20)
    schema = (
        "cust_id int, event_type string, event_ts_parsed timestamp, first_name string, last_name string, "
        "email string, phone string, addr_city string, addr_state string, addr_postal string, "
        "ingest_ts timestamp, source_file string"
    )
    rows = []
    for i in range(250):
        cust = 4 if rnd.random() < 0.35 else rnd.randint(1, 30)
        when = t0 + dt.timedelta(hours=rnd.choice([0, 0, 3, 7]) + 24 * rnd.randint(0, 6))
        rows.append((cust, "UPDATE", when, rnd.choice("abcd"), None, None, None, None, "NY", None, t0, f"f{i % 7}"))
    rows += rows[:30]
    silver = spark.createDataFrame(rows, schema)
    dim = [r.asDict() for r in scd2.build_dimension(silver, partitions=4).collect()]
    by_cust = {}
    for r in dim:
        by_cust.setdefault(r["cust_id"], []).append(r)
    day = {}
    for cust, versions in by_cust.items():
        versions.sort(key=lambda r: r["scd_row_id"])
        for k, r in enumerate(versions):
            d = day.setdefault(r["eff_start"].date(), [0, set(), 0])
            d[0] += 1
            d[1].add(cust)
            d[2] += k == 0
    want_days = {d: (v[0], len(v[1]), v[2]) for d, v in day.items()}
    events = scd2.dedup_events(silver)
    got_days = {r.day: (r.versions, r.customers, r.new_customers) for r in scd2.changes_per_day(events).collect()}
    assert got_days == want_days

    ranked = sorted(by_cust.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    want_top = [(i + 1, c, len(v), sum(r["eff_end"] == r["eff_start"] for r in v)) for i, (c, v) in enumerate(ranked)]
    got_top = [tuple(r) for r in scd2.top_changing(events, 20).orderBy("rank").collect()]
    assert got_top == want_top


def test_preference_as_of_after_all_events_is_current_channel(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    late = reports.comm_preference_as_of(spark, folder, "2099-01-01T00:00:00Z")
    assert late.groupBy("cust_id").count().where("count > 1").count() == 0
    got = late.select("cust_id", "reach_via", F.col("eff_start").alias("pref_since")).collect()
    want = reports.comm_current_preference(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert want


def test_loads_count_their_rows_without_keeping_them(spark, sf0001, tmp_path, monkeypatch):
    """Rows go from table to table; a copy kept in memory or on local disk would cost more than a second read."""
    from pyspark.sql.classic.dataframe import DataFrame as Frame

    from quarry.plans import customer_flow as flow
    from quarry.sources.feeds import FeedTables
    from quarry.sources.tables import TableStore

    kept = []
    persist = Frame.persist
    monkeypatch.setattr(Frame, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    store, feeds = TableStore(spark, str(tmp_path)), FeedTables(spark, sf0001)
    delivered = feeds.customer().count() + feeds.customer_v2().count()
    assert [flow.load_bronze_customer(store, feeds) for _ in range(2)] == [delivered, 0]
    assert [flow.load_bronze_comm(store, feeds) for _ in range(2)] == [feeds.comm().count(), 0]
    flow.build_silver_customer(store)
    assert store.read(flow.SILVER_CUSTOMER).count() + store.read(flow.QUARANTINE_CUSTOMER).count() == delivered
    assert not kept
