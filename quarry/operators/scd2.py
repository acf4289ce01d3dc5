"""Type 2 slowly changing dimension built from full-row change events.

The dimension is rebuilt from all valid events: repeats collapse to the copy
ingested last, each customer's events become versions ordered by event time
(so a late event lands between older versions), and every row gets a
surrogate id that numbers the whole table in customer and version order.

Scale: one account can hold a large share of all events, so nothing here
partitions by customer alone. Repeats are collapsed by an aggregate over the
full event key (map-side combined); version order, next-version lookups and
surrogate ids come from `sequence.with_neighbours`, which range-partitions the
rows on the whole order, so a hot customer is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import utc_date
from quarry.operators.sequence import neighbour, with_neighbours
from quarry.sources.feeds import CUSTOMER_ATTRIBUTES
from quarry.sources.tables import materialised

SILVER_COLUMNS = (
    ["cust_id", "event_type", "event_ts_parsed"] + CUSTOMER_ATTRIBUTES + ["ingest_ts", "source_file"]
)
INTERVAL_COLUMNS = (
    ["cust_id"]
    + CUSTOMER_ATTRIBUTES
    + ["eff_start", "eff_end", "is_current", "event_type", "ingest_ts", "source_file"]
)
DIMENSION_COLUMNS = ["scd_row_id"] + INTERVAL_COLUMNS

# Event identity: a repeat has the same customer, event time and attributes.
DEDUP_KEY = ["cust_id", "event_ts_parsed"] + CUSTOMER_ATTRIBUTES
# Version order within a customer after the event time.
VERSION_TIEBREAK = ["ingest_ts", "source_file", "event_type"] + CUSTOMER_ATTRIBUTES


def keep_latest(df: DataFrame, key: list[str], latest: list[str]) -> DataFrame:
    """One row per `key` group: the one with the greatest `latest` tuple.

    Tuples compare field by field, NULL below any value, so a row with an
    ingest time beats one without. The whole row is carried in a struct
    through a max aggregate, which Spark combines map-side before the
    exchange: a group repeated a million times shuffles one row per task.
    """
    rest = [c for c in df.columns if c not in key and c not in latest]
    best = F.max(F.struct(*[F.col(c) for c in latest + rest])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*[F.col(c) for c in key], *[F.col(f"_best.{c}").alias(c) for c in latest + rest]).select(
        *df.columns
    )


def dedup_events(silver: DataFrame) -> DataFrame:
    """Collapse repeats (same customer, event time, attributes; NULLs equal).

    The kept copy has the latest ingest_ts, then the greatest source_file,
    then the greatest event_type; event_type is not part of the identity.
    """
    return keep_latest(silver.select(*SILVER_COLUMNS), DEDUP_KEY, ["ingest_ts", "source_file", "event_type"])


def version_order(key: str, time_col: str, tiebreak: list[str]) -> list[Column]:
    """Total order of versions: key, time, tie-breaks; ascending, NULL first."""
    return [F.col(c).asc_nulls_first() for c in [key, time_col] + tiebreak]


def versioned(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreak: list[str],
    seq_col: str = "_version_seq",
    partitions: int | None = None,
    previous: list[str] | None = None,
    one_task: bool = False,
) -> DataFrame:
    """Number events 1..n in (key, time, tie-break) order and close each version.

    Adds `seq_col` (gap-free across the whole table), eff_start (the event
    time), eff_end (the next version's eff_start within the key, NULL for the
    last) and is_current. The order must be total; callers pass tie-breaks
    that make it so. With `previous`, also prev_<c> for each of these columns
    (NULL for a first version) and has_prev.
    """
    before = {"_before": F.struct(F.col(key).alias("_key"), *(previous or []))} if previous is not None else None
    placed = with_neighbours(
        events,
        version_order(key, time_col, tiebreak),
        following={"_after": F.struct(F.col(key).alias("_key"), F.col(time_col).alias("_time"))},
        preceding=before,
        number=seq_col,
        partitions=partitions,
        one_task=one_task,
    )
    end = F.when(F.col("_after._key").eqNullSafe(F.col(key)), F.col("_after._time"))
    closed = placed.withColumns({"eff_start": F.col(time_col), "eff_end": end, "is_current": end.isNull()})
    if previous is not None:
        has = F.col("_before").isNotNull() & F.col("_before._key").eqNullSafe(F.col(key))
        closed = closed.withColumns({"has_prev": has, **{f"prev_{c}": F.when(has, F.col(f"_before.{c}")) for c in previous}})
    return closed.drop("_after", "_before")


def build_dimension(silver: DataFrame, partitions: int | None = None, previous: list[str] | None = None) -> DataFrame:
    """Deduplicate, version and number silver customer events (scd_row_id 1..n).

    With `previous`, the columns of `with_previous` are added in the same pass.
    """
    events = dedup_events(silver)
    dim = versioned(events, "cust_id", "event_ts_parsed", VERSION_TIEBREAK, "scd_row_id", partitions, previous)
    linked = [] if previous is None else ["has_prev", *[f"prev_{c}" for c in previous]]
    return dim.select(*DIMENSION_COLUMNS, *linked)


def intervals(dimension: DataFrame) -> DataFrame:
    """The dimension without its surrogate id."""
    return dimension.select(*INTERVAL_COLUMNS)


def current_versions(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("is_current"))


def latest_versions(silver: DataFrame) -> DataFrame:
    """cust_id, attributes and eff_start of each customer's current version, straight from silver events.

    The current version is the last deduplicated event in version order.
    Copies of one event share its time and attributes, so the copy that
    deduplication keeps (latest ingest, then file, then event type) is also
    the greatest of them in version order; the last raw event is therefore
    the last deduplicated one, and a single max aggregate per customer finds
    it. The aggregate combines map-side, so a customer with a third of all
    events sends one row per task through the exchange, and no version
    numbering is needed when the ids are not wanted.
    """
    order = ["event_ts_parsed"] + VERSION_TIEBREAK
    last = keep_latest(silver.select("cust_id", *order), ["cust_id"], order)
    return last.select("cust_id", *CUSTOMER_ATTRIBUTES, F.col("event_ts_parsed").alias("eff_start"))


def as_of(dimension: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at `instant`: eff_start <= t < eff_end (open end when current).

    Zero-length versions (eff_end = eff_start) never match, so at most one
    row per customer is returned.
    """
    valid = (F.col("eff_start") <= instant) & (F.col("eff_end").isNull() | (instant < F.col("eff_end")))
    return dimension.where(valid)


def history_of(dimension: DataFrame, cust_id: int) -> DataFrame:
    """All versions of one customer with version_no 1..k, sorted by it.

    Surrogate ids of one customer are contiguous, so version_no is the id
    minus the customer's first id: no window over the customer, whose rows
    may be far too many for one task.
    """
    rows = dimension.where(F.col("cust_id") == F.lit(cust_id))
    first = rows.agg(F.min("scd_row_id").alias("_first"))
    numbered = rows.crossJoin(F.broadcast(first)).withColumn(
        "version_no", (F.col("scd_row_id") - F.col("_first") + F.lit(1)).cast("bigint")
    )
    return numbered.select("version_no", *DIMENSION_COLUMNS).orderBy("version_no")


def utc_midnight(day: Column | str) -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


# Version columns carried into each month snapshot.
SNAPSHOT_COLUMNS = ["cust_id", "scd_row_id", *CUSTOMER_ATTRIBUTES, "eff_start", "eff_end"]


def month_snapshots(dimension: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """first_month and last_month, then the version valid at 00:00 UTC of these month starts and all between.

    Months run from the one after the earliest eff_start to the one after the
    latest. A version covers the month starts t with eff_start <= t < eff_end
    (open end when current); one that covers none is left out, and none is
    repeated, however far in the future an event is dated. The single row of
    overall bounds is broadcast. `columns` are the version columns carried
    (all of SNAPSHOT_COLUMNS by default).
    """
    carried = SNAPSHOT_COLUMNS if columns is None else columns
    first_day = F.trunc(utc_date("eff_start"), "month")
    bounds = dimension.agg(
        F.add_months(F.min(first_day), 1).alias("_lo"), F.add_months(F.max(first_day), 1).alias("_hi")
    )
    start_day = utc_date("eff_start")
    next_month = F.add_months(F.trunc(start_day, "month"), 1)
    on_month_start = (F.dayofmonth(start_day) == 1) & (utc_midnight(start_day) == F.col("eff_start"))
    first_month = F.when(on_month_start, start_day).otherwise(next_month)
    end_day = utc_date("eff_end")
    last_before_end = F.when(
        utc_midnight(F.trunc(end_day, "month")) < F.col("eff_end"), F.trunc(end_day, "month")
    ).otherwise(F.add_months(F.trunc(end_day, "month"), -1))
    last_month = F.least(F.coalesce(last_before_end, F.col("_hi")), F.col("_hi"))
    first_month = F.greatest(first_month, F.col("_lo"))
    spans = dimension.crossJoin(F.broadcast(bounds))
    return spans.select(first_month.alias("first_month"), last_month.alias("last_month"), *carried).where(
        "first_month <= last_month"
    )


def active_by_month(dimension: DataFrame) -> DataFrame:
    """month_start, customers: customers with a version valid at 00:00 UTC of each month start.

    Each version counts up in its first month and down after its last; the running sum of
    these changes, with one row per month, is the number of customers.
    """
    spans = month_snapshots(dimension, [])
    change = F.inline(
        F.array(
            F.struct(F.col("first_month").alias("month_start"), F.lit(1).alias("change")),
            F.struct(F.add_months("last_month", 1).alias("month_start"), F.lit(-1).alias("change")),
        )
    )
    changes = spans.select(change).groupBy("month_start").agg(F.sum("change").alias("change"))
    bounds = changes.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.select(F.explode(F.expr("sequence(lo, hi, INTERVAL 1 MONTH)")).alias("month_start"))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("month_start"))
    return months.join(changes, "month_start", "left").select("month_start", running.alias("customers")).where("customers > 0")


def zero_length(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("eff_end").isNotNull() & (F.col("eff_end") == F.col("eff_start")))


def with_previous(dimension: DataFrame, columns: list[str]) -> DataFrame:
    """Add prev_<c> for each column from the customer's previous version, and has_prev, unless they are there."""
    if {"has_prev", *[f"prev_{c}" for c in columns]} <= set(dimension.columns):
        return dimension
    return neighbour(
        dimension, "scd_row_id", ["cust_id"], {c: f"prev_{c}" for c in columns}, step=-1, exists_col="has_prev"
    )


def change_log(dimension: DataFrame) -> DataFrame:
    """Per version after a customer's first: attributes that differ from the previous version."""
    cols = CUSTOMER_ATTRIBUTES
    linked = with_previous(dimension, cols).where(F.col("has_prev"))
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in CUSTOMER_ATTRIBUTES]),
        lambda x: x.isNotNull(),
    )
    return linked.select(
        "scd_row_id",
        (F.col("scd_row_id") - 1).alias("prev_row_id"),
        "cust_id",
        "eff_start",
        changed.alias("changed_columns"),
    )


def attribute_change_counts(changes: DataFrame) -> DataFrame:
    """Per attribute: versions whose change log lists it, and distinct customers with such a change."""
    exploded = changes.select("cust_id", F.explode("changed_columns").alias("attribute"))
    return exploded.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("cust_id").alias("customers")
    )


def email_domains(current: DataFrame) -> DataFrame:
    """Current customers per e-mail domain: the text after the last '@' (NULL without one)."""
    email = F.col("email")
    domain = F.when(F.instr(email, "@") > 0, F.substring_index(email, "@", -1))
    return current.groupBy(domain.alias("email_domain")).agg(F.count(F.lit(1)).alias("customers"))


def insert_order_anomalies(dimension: DataFrame) -> DataFrame:
    """A first version that is not an INSERT, or an INSERT after the first version."""
    linked = with_previous(dimension, [])
    is_insert = F.col("event_type").eqNullSafe(F.lit("INSERT"))
    anomaly = (
        F.when(~F.col("has_prev") & ~is_insert, F.lit("NO_INITIAL_INSERT"))
        .when(F.col("has_prev") & is_insert, F.lit("LATE_INSERT"))
    )
    out = linked.withColumn("anomaly", anomaly).where(F.col("anomaly").isNotNull())
    return out.select("scd_row_id", "cust_id", "eff_start", "event_type", "anomaly")


def changes_per_day(events: DataFrame) -> DataFrame:
    """Per UTC day of eff_start: versions, distinct customers, customers whose first version starts then.

    Takes the deduplicated events (one per version). A customer's first
    version starts at its earliest event time, so neither the version
    numbering nor a neighbour lookup is needed: both counts are aggregates
    that combine map-side, and the two per-day tables are joined on the day.
    """
    day = utc_date("event_ts_parsed").alias("day")
    per_day = events.groupBy(day).agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("cust_id").alias("customers")
    )
    first = events.groupBy("cust_id").agg(F.min("event_ts_parsed").alias("event_ts_parsed"))
    new_per_day = first.groupBy(day).agg(F.count(F.lit(1)).alias("new_customers"))
    return per_day.join(new_per_day, "day", "left").select(
        "day", "versions", "customers", F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers")
    )


def top_changing(events: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the most versions (ties: smaller id), with zero-length counts.

    Takes the deduplicated events (one per version). Versions sharing an
    event time are adjacent in version order and all but the last of them
    end where they start, so a customer's zero-length versions are its
    versions minus its distinct event times. Counting per (customer, time)
    and then per customer keeps both aggregates combinable map-side.
    """
    per_time = events.groupBy("cust_id", "event_ts_parsed").agg(F.count(F.lit(1)).alias("_n"))
    per = per_time.groupBy("cust_id").agg(
        F.sum("_n").alias("versions"), F.count(F.lit(1)).alias("_times")
    ).select("cust_id", "versions", (F.col("versions") - F.col("_times")).alias("zero_length"))
    top = per.orderBy(F.col("versions").desc(), F.col("cust_id").asc()).limit(n)
    w = Window.orderBy(F.col("versions").desc(), F.col("cust_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "cust_id", "versions", "zero_length")


def customers_by(current: DataFrame, column: str) -> DataFrame:
    return current.groupBy(column).agg(F.count(F.lit(1)).alias("customers"))


def integrity_breaches(dimension: DataFrame) -> DataFrame:
    """Every breach of: one current row per customer, chained intervals, ids 1..n once each.

    problem is CURRENT_COUNT (per customer), BROKEN_CHAIN (per row whose
    eff_end is not the eff_start of the next one in version order, whatever
    their ids, or a last version with an end) or ROW_ID (per row whose id is outside 1..n or repeated).
    """
    current = (
        dimension.groupBy("cust_id")
        .agg(F.count(F.when(F.col("is_current"), True)).alias("_n"))
        .where(F.col("_n") != 1)
        .select(F.lit("CURRENT_COUNT").alias("problem"), "cust_id", F.lit(None).cast("bigint").alias("scd_row_id"))
    )
    order = version_order("cust_id", "eff_start", [*VERSION_TIEBREAK, "scd_row_id"])
    nxt = with_neighbours(dimension, order, following={"_next": F.struct("cust_id", "eff_start")})
    has_next = F.col("_next").isNotNull() & F.col("_next.cust_id").eqNullSafe(F.col("cust_id"))
    broken = nxt.where(~F.col("eff_end").eqNullSafe(F.when(has_next, F.col("_next.eff_start")))).select(F.lit("BROKEN_CHAIN").alias("problem"), "cust_id", "scd_row_id")
    total = dimension.agg(F.count(F.lit(1)).alias("_total"))
    ids = dimension.withColumn("_dups", F.count(F.lit(1)).over(Window.partitionBy("scd_row_id")))
    bad_ids = (
        ids.crossJoin(F.broadcast(total))
        .where(
            F.col("scd_row_id").isNull()
            | (F.col("scd_row_id") < 1)
            | (F.col("scd_row_id") > F.col("_total"))
            | (F.col("_dups") > 1)
        )
        .select(F.lit("ROW_ID").alias("problem"), "cust_id", "scd_row_id")
    )
    return current.unionByName(broken).unionByName(bad_ids)


def _count_in_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows sorted by (cust_id, _base, _pos), whole blocks only: per row, later rows of its block ingested earlier."""
    cust = pdf["cust_id"].to_numpy()
    blk = pdf["_base"].to_numpy()
    ingest = pdf["_ingest"].to_numpy()
    counts = np.zeros(len(pdf), dtype="int64")
    starts = np.flatnonzero(np.r_[True, (cust[1:] != cust[:-1]) | (blk[1:] != blk[:-1])])
    ends = np.r_[starts[1:], len(pdf)]
    for a, b in zip(starts, ends):
        if b - a > 1:
            seg = ingest[a:b]
            later = np.triu(np.ones((b - a, b - a), dtype=bool), 1)
            counts[a:b] = ((seg[None, :] < seg[:, None]) & later).sum(axis=1)
    return pd.DataFrame({"scd_row_id": pdf["scd_row_id"].to_numpy(), "_n": counts})


def _base_block_inversions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count inside base blocks over a sorted partition, carrying a block cut by a batch edge."""
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        tail = (pdf["cust_id"] == pdf["cust_id"].iat[-1]) & (pdf["_base"] == pdf["_base"].iat[-1])
        carry = pdf[tail]
        done = pdf[~tail]
        if len(done):
            yield _count_in_blocks(done)
    if carry is not None and len(carry):
        yield _count_in_blocks(carry)


def late_arrivals(dimension: DataFrame, base_bits: int = 10) -> DataFrame:
    """Versions ingested after a later-dated version of the same customer, with how many overtook them.

    A row r is overtaken by q (same customer) when q.eff_start > r.eff_start
    and q.ingest_ts < r.ingest_ts. Versions are numbered by (eff_start,
    ingest_ts, ...), so among rows with known ingest time this is exactly
    "q comes later in version order and was ingested earlier": an inversion
    count per row.

    Inversions are counted divide-and-conquer without ever grouping a whole
    customer. Positions within a customer are cut into base blocks of
    2^base_bits consecutive versions; pairs inside a base block are counted
    by a vectorised comparison in pandas (a block is at most that many small
    rows, and a partition is streamed in Arrow batches with at most one block
    carried between batches). Pairs in different base blocks are counted level by level: at
    level L >= base_bits the positions form blocks of 2^(L+1), and each row in
    a block's left half counts the right-half rows ingested earlier. Every
    pair is counted exactly once (at the highest bit where the two positions
    differ). Per level, rows are reduced to (block, ingest time) histograms
    and a running sum over ingest times inside each block answers all
    left-half rows at once; a block's window holds at most its distinct
    ingest times. Customers with fewer versions than a base block never
    reach the levels.
    """
    rows = dimension.where(F.col("ingest_ts").isNotNull()).select(
        "scd_row_id", "cust_id", "eff_start", "ingest_ts", "source_file"
    )
    rows = materialised(rows)
    span = rows.groupBy("cust_id").agg(
        F.min("scd_row_id").alias("_first"), F.max("scd_row_id").alias("_last")
    )
    # Stored first: Spark can then split the rows of a hot customer in the join.
    placed = rows.join(materialised(span), "cust_id").select(
        "scd_row_id",
        "cust_id",
        "ingest_ts",
        (F.col("scd_row_id") - F.col("_first")).alias("_pos"),
        F.greatest(F.lit(1), F.ceil(F.log2(F.col("_last") - F.col("_first") + F.lit(1))).cast("int")).alias("_bits"),
    )
    base = (
        placed.select(
            "scd_row_id", "cust_id", "_pos", F.unix_micros("ingest_ts").alias("_ingest"),
            F.shiftright("_pos", base_bits).alias("_base"),
        )
        .repartition("cust_id", "_base")
        .sortWithinPartitions("cust_id", "_base", "_pos")
        .mapInPandas(_base_block_inversions, "scd_row_id long, _n long")
    )
    # One row per (row, level above the base blocks) where the customer has two halves.
    levels = F.when(F.col("_bits") > F.lit(base_bits), F.sequence(F.lit(base_bits), F.col("_bits") - F.lit(1)))
    leveled = placed.select("scd_row_id", "cust_id", "ingest_ts", "_pos", F.explode(levels).alias("_lvl")).withColumns(
        {
            "_block": F.expr("shiftright(_pos, _lvl + 1)"),
            "_right": F.expr("(shiftright(_pos, _lvl) & 1) = 1"),
        }
    )
    cell = ["cust_id", "_lvl", "_block", "ingest_ts"]
    right = (
        leveled.where(F.col("_right"))
        .groupBy(*cell)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_query", F.lit(False))
    )
    left_rows = leveled.where(~F.col("_right"))
    asks = left_rows.select(*cell).distinct().withColumn("_n", F.lit(0).cast("bigint")).withColumn(
        "_query", F.lit(True)
    )
    # Queries sort before right-half rows of the same ingest time, so the
    # running sum at a query counts only strictly earlier ingests.
    w = (
        Window.partitionBy("cust_id", "_lvl", "_block")
        .orderBy(F.col("ingest_ts"), F.col("_query").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answered = (
        right.unionByName(asks)
        .withColumn("_earlier", F.sum("_n").over(w))
        .where(F.col("_query"))
        .select(*cell, "_earlier")
    )
    across = left_rows.join(answered, cell).select("scd_row_id", F.col("_earlier").alias("_n"))
    per_row = (
        base.unionByName(across)
        .groupBy("scd_row_id")
        .agg(F.sum("_n").cast("bigint").alias("overtaken"))
        .where(F.col("overtaken") > 0)
    )
    return rows.join(per_row, "scd_row_id").select(
        "scd_row_id", "cust_id", "eff_start", "ingest_ts", "source_file", "overtaken"
    )


# ---------------------------------------------------------------- contact preference history

COMM_HISTORY_COLUMNS = [
    "cust_id",
    "reach_via",
    "eff_start",
    "eff_end",
    "is_current",
    "event_type",
    "ingest_ts",
    "source_file",
]


# Order of preference versions of one customer after the event time.
PREFERENCE_TIEBREAK = ["ingest_ts", "source_file", "event_type", "reach_via"]


def _preference_events(silver_comm: DataFrame) -> DataFrame:
    cols = ["cust_id", "event_type", "event_ts", "reach_via", "ingest_ts", "source_file"]
    return keep_latest(
        silver_comm.select(*cols), ["cust_id", "event_ts", "reach_via"], ["ingest_ts", "source_file", "event_type"]
    )


def preference_history(silver_comm: DataFrame, partitions: int | None = None) -> DataFrame:
    """Type 2 history of the preferred channel per customer from silver comm events.

    Repeats (same customer, event time and channel) keep the latest ingest,
    then the greatest source_file and event_type; versions are ordered by
    event time, ingest time, source_file, event_type, channel.
    """
    hist = versioned(_preference_events(silver_comm), "cust_id", "event_ts", PREFERENCE_TIEBREAK, partitions=partitions)
    return hist.select(*COMM_HISTORY_COLUMNS)


def preference_changes(silver_comm: DataFrame, partitions: int | None = None) -> DataFrame:
    """Channel switches: versions of the preference history whose channel differs from the previous one.

    One row per switch with the customer, the time of the switching version,
    the channel before and after (NULL channels compare equal to each other)
    and the file that delivered the switch. A customer's first version is not
    a switch. The previous version is looked up in the global version order, so a
    customer with most of the events is still spread over many tasks.
    """
    order = version_order("cust_id", "event_ts", PREFERENCE_TIEBREAK)
    linked = with_neighbours(
        _preference_events(silver_comm), order, preceding={"_before": F.struct("cust_id", "reach_via")}, partitions=partitions
    )
    same = F.col("_before").isNotNull() & F.col("_before.cust_id").eqNullSafe(F.col("cust_id"))
    switched = linked.where(same & ~F.col("reach_via").eqNullSafe(F.col("_before.reach_via")))
    return switched.select(
        "cust_id",
        F.col("event_ts").alias("changed_at"),
        F.col("_before.reach_via").alias("previous_channel"),
        F.col("reach_via").alias("new_channel"),
        "source_file",
    )


def latest_preferences(silver_comm: DataFrame) -> DataFrame:
    """cust_id, reach_via, pref_since of each customer's current channel, straight from silver comm events.

    Equal to the current rows of `preference_history` for the same reason as
    `latest_versions`: the copy that deduplication keeps is the greatest of
    its copies in version order. One map-side-combined max per customer.
    """
    order = ["event_ts"] + PREFERENCE_TIEBREAK
    last = keep_latest(silver_comm.select("cust_id", *order), ["cust_id"], order)
    return last.select("cust_id", "reach_via", F.col("event_ts").alias("pref_since"))


def current_preference(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current")).select("cust_id", "reach_via", F.col("eff_start").alias("pref_since"))


def contact_view(current: DataFrame, preference: DataFrame) -> DataFrame:
    """Current customer versions with their current channel (NULL when none).

    Both sides have one row per customer, so the join is skew-free.
    """
    cur = current.select("cust_id", *CUSTOMER_ATTRIBUTES, "eff_start")
    return cur.join(preference, "cust_id", "left").select(
        "cust_id", *CUSTOMER_ATTRIBUTES, "eff_start", "reach_via", "pref_since"
    )
