"""What every delivery changed in the customer history, without building the history once per delivery.

A version changes with a delivery when it comes anew, when another version of the same time takes its
place before the next one, or when a later-dated version closes it earlier than before. The last needs, for
every event time of a customer, which later time was the next one after each delivery: of the later
times delivered by then, the nearest. Looking from one time towards later ones, these are the times
delivered before all in between. A stack finds them in one pass over the sorted times, with at most
two for each time. The passes run in range partitions, so a customer with very many events
is spread over tasks. What can still be seen across partitions, at most one time per delivery and partition, is
passed over once more per customer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.scd2 import keep_latest
from quarry.sources.feeds import CUSTOMER_ATTRIBUTES
from quarry.sources.tables import materialised

# Stands for deliveries without a landing time, which come first; there are smaller numbers, for windows that end before it.
UNKNOWN = -(1 << 62)
VERSION = ["cust_id", "event_ts_parsed", *CUSTOMER_ATTRIBUTES]
NEXT = "cust_id int, time long, batch long, next_time long, first long, part int"


def _seen(stack: list[tuple], time: int, first: int, part: int = 0) -> list[tuple]:
    """The (time, batch) that get `time` as their next one from that delivery on; `stack` then ends with it."""
    found = []
    while stack and stack[-1][1] >= first:
        found.append(stack.pop())
    if not found or found[-1][1] > first:  # else the time just taken off hides this one from all before
        found += stack[-1:]
    stack.append((time, first, part))
    return [(earlier, max(first, since)) for earlier, since, other in found if part == 0 or other != part]


def _within_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Next times inside a sorted partition, then the times that other partitions can see (without next_time)."""
    customer, opener, stack, opening = None, None, [], []
    for batch in batches:
        rows = []
        for cust_id, time, first, part in batch[["cust_id", "time", "first", "part"]].itertuples(index=False, name=None):
            if cust_id != customer:
                customer, stack = cust_id, []
                opener = cust_id if opener is None else opener
            if cust_id == opener and (not opening or first < opening[-1][1]):
                opening.append((time, first))
            rows += [(cust_id, earlier, since, time, None, None) for earlier, since in _seen(stack, time, first)]
        yield _frame(rows)
    if customer is not None:
        edges = {(opener, *edge) for edge in opening} | {(customer, time, first) for time, first, _ in stack}
        yield _frame([(cust_id, time, None, None, first, part) for cust_id, time, first in sorted(edges)])


def _across_partitions(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
    stack, rows = [], []
    for time, first, part in edges.sort_values("time")[["time", "first", "part"]].itertuples(index=False, name=None):
        rows += [(key[0], earlier, since, time, None, None) for earlier, since in _seen(stack, time, first, part + 1)]
    return _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    types = {"cust_id": "int32", "time": "Int64", "batch": "Int64", "next_time": "Int64", "first": "Int64", "part": "Int32"}
    return pd.DataFrame(rows, columns=list(types), dtype=object).astype(types)


def next_times(times: DataFrame, partitions: int | None = None) -> DataFrame:
    """cust_id, time, batch, next_time: from which delivery on a time is followed by which other one.

    `times` has each cust_id and time once, with the first delivery that brought it.
    """
    parts = partitions or int(times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = times.repartitionByRange(parts, "cust_id", "time").sortWithinPartitions("cust_id", "time")
    found = materialised(ranged.withColumn("part", F.spark_partition_id()).mapInPandas(_within_partition, NEXT))
    across = found.where("next_time IS NULL").groupBy("cust_id").applyInPandas(_across_partitions, NEXT)
    return found.where("next_time IS NOT NULL").unionByName(across).select("cust_id", "time", "batch", "next_time")


def change_feed(silver: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per delivery (rows of equal ingest_ts) and dimension version that it added or altered.

    `change` is INSERT or UPDATE; the other columns are the version's after the delivery. Replacing
    versions in the order of batch_ts, NULL first, gives the history of all deliveries so far.
    """
    batch = F.coalesce(F.unix_micros("ingest_ts"), F.lit(UNKNOWN)).alias("batch")
    time = F.unix_micros("event_ts_parsed").alias("time")
    copy = F.max(F.struct("source_file", "event_type")).alias("copy")
    copies = silver.groupBy("cust_id", time, *CUSTOMER_ATTRIBUTES, batch).agg(copy)
    copies = materialised(copies.select("*", "copy.*", F.lit(True).alias("copied")).drop("copy"))
    nexts = next_times(copies.groupBy("cust_id", "time").agg(F.min("batch").alias("first")), partitions)

    # All that follows looks at one time of a customer, so the attributes are shuffled once for all of it.
    rows = copies.unionByName(nexts, allowMissingColumns=True).repartition("cust_id", "time")
    event = Window.partitionBy("cust_id", "time", "batch")
    so_far = Window.partitionBy("cust_id", "time").orderBy("batch")
    # of the versions of one time, the one delivered last is followed by the next time, the others by their own
    last = F.max(F.when(F.col("copied"), F.struct("source_file", "event_type", *CUSTOMER_ATTRIBUTES, "batch")))
    rows = rows.withColumns({"touched": last.over(event), "next_time": F.max("next_time").over(event), "row": F.row_number().over(event.orderBy("batch"))})
    first_copy = F.min(F.when(F.col("copied"), F.col("batch"))).over(Window.partitionBy("cust_id", "time", *CUSTOMER_ATTRIBUTES))
    states = rows.withColumns({
        "next_time": F.last("next_time", ignorenulls=True).over(so_far),
        "before": F.last("touched", ignorenulls=True).over(so_far.rangeBetween(Window.unboundedPreceding, -1)),
    }).withColumn("is_new", F.col("batch") == first_copy)

    def attributes(of: str) -> list[Column]:
        return [F.col(f"{of}{name}").alias(name) for name in CUSTOMER_ATTRIBUTES]

    is_last = F.struct(*attributes("")).eqNullSafe(F.struct(*attributes("touched.")))
    new = F.struct(
        *attributes(""), F.lit(True).alias("copied"), "is_new", F.col("batch").alias("copied_in"), "event_type", "source_file",
        F.when(is_last, F.col("next_time")).otherwise(F.col("time")).alias("end"),
    )
    moved = F.struct(
        *attributes("before."), F.lit(False).alias("copied"), F.lit(False).alias("is_new"), F.col("before.batch").alias("copied_in"),
        F.col("before.event_type").alias("event_type"), F.col("before.source_file").alias("source_file"),
        F.when(F.col("touched").isNull(), F.col("next_time")).otherwise(F.col("time")).alias("end"),
    )
    found = F.array(F.when(F.col("copied"), new), F.when((F.col("row") == 1) & F.col("before").isNotNull(), moved))
    changes = states.select("cust_id", "time", "batch", F.inline(F.filter(found, lambda change: change.isNotNull())))
    changes = keep_latest(changes, ["cust_id", "time", "batch", *CUSTOMER_ATTRIBUTES], ["copied"])
    landed = {name: F.when(F.col(name) != UNKNOWN, F.timestamp_micros(name)) for name in ("batch", "copied_in")}
    return changes.select(
        landed["batch"].alias("batch_ts"), F.when(F.col("is_new"), "INSERT").otherwise("UPDATE").alias("change"),
        "cust_id", *CUSTOMER_ATTRIBUTES, F.timestamp_micros("time").alias("eff_start"), F.timestamp_micros("end").alias("eff_end"),
        F.col("end").isNull().alias("is_current"), "event_type", landed["copied_in"].alias("ingest_ts"), "source_file",
    )
