"""How far late and repeated files have since changed what the dimension said at each month start.

The history has two times: when a version was valid, and when it was known. The version valid at a
month start is the last event in version order that happened by then; the version known at that
time is the last one that had also been ingested. Both are running maxima over months, so no
dimension is rebuilt for a month: each event counts from one month on in either maximum, a customer has at
most one row per month, and only the months in which something changes are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import utc_date
from quarry.operators.scd2 import VERSION_TIEBREAK, utc_midnight
from quarry.sources.feeds import CUSTOMER_ATTRIBUTES
from quarry.sources.tables import materialised


def _month_from(instant: str) -> Column:
    """The first month start that is not before `instant`."""
    month = F.trunc(utc_date(instant), "month")
    return F.when(utc_midnight(month) == F.col(instant), month).otherwise(F.add_months(month, 1))


def month_start_restatements(silver: DataFrame) -> DataFrame:
    """month_start, reported, added, changed, for every month start after the first and not after the last ingest.

    `reported` customers had a valid version in a dimension built from the events ingested by then. Of the
    customers with a valid version in one built from all events, `added` had none then, and `changed` had
    one with other attributes (NULL equals NULL).
    """
    order = ["event_ts_parsed", *VERSION_TIEBREAK]
    bounds = silver.agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"))
    first = F.add_months(F.trunc(utc_date("first"), "month"), 1)
    bounds = materialised(bounds.select(first.alias("lo"), F.trunc(utc_date("last"), "month").alias("hi")).where("lo <= hi"))

    # Copies of an event share its time and attributes, so the last event needs no deduplication.
    event = F.struct(*order)
    now, known = _month_from("event_ts_parsed"), _month_from("ingest_ts")
    counted = silver.select("cust_id", event.alias("event"), now.alias("now"), F.greatest(now, known).alias("then"), "ingest_ts")
    entries = F.inline(
        F.array(
            F.struct(F.col("now").alias("month"), F.lit(None).cast(silver.select(event).schema[0].dataType).alias("then"), F.col("event").alias("now")),
            F.struct(F.when(F.col("ingest_ts").isNotNull(), F.col("then")).alias("month"), F.col("event").alias("then"), F.lit(None).alias("now")),
        )
    )
    by_month = (
        counted.select("cust_id", entries)
        .crossJoin(F.broadcast(bounds))  # one row
        .where("month <= hi")
        .groupBy("cust_id", F.greatest("month", "lo").alias("month"))
        .agg(F.max("then").alias("then"), F.max("now").alias("now"))
    )
    months = Window.partitionBy("cust_id").orderBy("month")  # one row per month at most
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = by_month.select(
        "month", F.lead("month").over(months).alias("until"), F.max("then").over(so_far).alias("then"), F.max("now").over(so_far).alias("now")
    )
    same = F.lit(True)
    for column in CUSTOMER_ATTRIBUTES:
        same = same & F.col(f"then.{column}").eqNullSafe(F.col(f"now.{column}"))
    had, has = F.col("then").isNotNull(), F.col("now").isNotNull()
    counts = {"reported": had, "added": has & ~had, "changed": has & had & ~same}
    flags = [condition.cast("int").alias(name) for name, condition in counts.items()]
    turns = state.select("month", "until", *flags).select(
        F.inline(
            F.array(
                F.struct("month", *counts),
                F.struct(F.col("until").alias("month"), *[(-F.col(name)).alias(name) for name in counts]),
            )
        )
    )
    changes = turns.where("month IS NOT NULL").groupBy("month").agg(*[F.sum(name).alias(name) for name in counts])
    every = bounds.select(F.explode(F.expr("sequence(lo, hi, INTERVAL 1 MONTH)")).alias("month"))
    running = Window.orderBy("month")
    totals = [F.sum(F.coalesce(name, F.lit(0))).over(running).cast("bigint").alias(name) for name in counts]
    return every.join(changes, "month", "left").select(utc_midnight("month").alias("month_start"), *totals)
