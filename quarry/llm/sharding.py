"""Shards of near-equal size that keep the corpus's order and never divide a group of rows.

Groups stand in one order and a shard is a run of neighbouring groups. The smallest capacity with
which the runs fit into the given number of shards is found by binary search: a capacity fits if
filling shard after shard, each as far as it goes, uses up all groups. The cuts then go where the
rest is shared out evenly, within that capacity.

A corpus has too many groups for one search, so it looks at the running totals of sizes through a
grid of at most CELLS cells and keeps the last total of each cell. The answer bounds where each cut
can lie; the next search looks at these stretches alone, through a finer grid, until every total
there is its own point. One group may be larger than a fair shard: it then sets the capacity.

All work on rows and groups, and the search itself, is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.operators.sequence import global_row_number

SHARDS = 40
CELLS = 1 << 13
SEARCHES = 12


def _last_within(points: Column, most: Column) -> Column:
    """Place of the last of the rising `points` that is at most `most` (0 if none is)."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range((2 * CELLS).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.coalesce(F.get(points, at + step) <= most, F.lit(False)), at + step).otherwise(at)
    )


def _fits(points: Column, capacity: Column, shards: int) -> Column:
    """Whether `shards` runs of at most `capacity` reach the last point."""
    filled = F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)), F.lit(0), lambda at, _: _last_within(points, F.get(points, at) + capacity)
    )
    return filled == F.size(points) - 1


def smallest_capacity(points: Column, least: int, total: int, shards: int) -> Column:
    """The smallest capacity from `least` on with which `shards` runs between `points` hold everything."""

    def halve(span: Column, _: Column) -> Column:
        middle = F.shiftright(span["low"] + span["high"], 1)
        fits = _fits(points, middle, shards)
        return F.struct(
            F.when(fits, span["low"]).otherwise(F.least(middle + 1, span["high"])).alias("low"),
            F.when(fits, middle).otherwise(span["high"]).alias("high"),
        )

    start = F.struct(F.lit(least).cast("long").alias("low"), F.lit(total).cast("long").alias("high"))
    turns = F.sequence(F.lit(0), F.lit(max(1, (total - least).bit_length())))
    return F.aggregate(turns, start, halve, lambda span: span["high"])


def even_cuts(points: Column, capacity: Column, shards: int) -> Column:
    """The `shards` + 1 ends of runs between `points`, none above `capacity`, each near a fair share of what is left."""
    last = F.size(points) - 1

    def earlier(ends: Column, _: Column) -> Column:
        short = F.get(points, ends[0]) - capacity
        return F.array_prepend(ends, F.when(short <= 0, F.lit(0)).otherwise(_last_within(points, short - 1) + 1))

    # from where on the rest still fits into the shards that remain
    needed = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.array(last), earlier)

    def later(state: Column, shard: Column) -> Column:
        at = F.element_at(state["ends"], -1)
        here = F.get(points, at)
        fair = here + F.ceil((F.get(points, last) - here) / (shards - shard + 1)).cast("long")
        aim = F.least(here + capacity, F.greatest(fair, F.get(points, F.get(state["needed"], shard))))
        onward = F.greatest(_last_within(points, aim), F.least(at + 1, last))
        return F.struct(F.array_append(state["ends"], onward).alias("ends"), state["needed"].alias("needed"))

    start = F.struct(F.array(F.lit(0)).alias("ends"), needed.alias("needed"))
    ends = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, later, lambda state: state["ends"])
    return F.transform(ends, lambda at: F.get(points, at))


def _running_totals(groups: DataFrame) -> DataFrame:
    """`groups` (first, key, size) with `upto`, the size of all groups to this one in the order of first and key."""
    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(groups.repartitionByRange(parts, "first", "key").withColumn("part", F.spark_partition_id()), "groups")
    own = F.sum("size").over(Window.partitionBy("part").orderBy("first", "key").rowsBetween(Window.unboundedPreceding, 0))
    sums = dealt.groupBy("part").agg(F.sum("size").alias("sum"))  # one row per partition
    earlier = F.sum("sum").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = sums.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    placed = dealt.withColumn("own", own).join(F.broadcast(before), "part")
    return stored(placed.select("key", "size", (F.col("own") + F.col("before")).alias("upto")), "totals")


def _cuts(totals: DataFrame, shards: int) -> list[int]:
    """Running totals after which the shards end; only numbers of shards and bounds reach the driver."""
    total, largest = totals.agg(F.max("upto"), F.max("size")).first()
    if total is None:
        return []
    least = max(largest, -(-total // shards))
    spans, length = [(0, total)], total
    for _ in range(SEARCHES):
        inside = F.lit(False)
        for low, high in spans:
            inside = inside | F.col("upto").between(low, high)
        width = max(1, -(-length // CELLS))
        cells = totals.where(inside).groupBy(F.floor(F.col("upto") / width)).agg(F.max("upto").alias("upto"), F.count_distinct("upto").alias("n"))
        seen = cells.agg(F.collect_set("upto").alias("points"), F.max("n").alias("most"))
        points = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0).cast("long"), F.lit(total).cast("long")), "points")))
        # each step is worked out once, as a column of a stored row of at most CELLS numbers
        row = stored(seen.select(points.alias("points"), "most"), "points")
        row = stored(row.withColumn("capacity", smallest_capacity(F.col("points"), least, total, shards)), "capacity")
        most, capacity, cuts = row.select("most", "capacity", even_cuts(F.col("points"), F.col("capacity"), shards)).first()
        spans = [(total - (shards - k) * capacity, k * capacity) for k in range(1, shards)]
        narrower = sum(high - low + 1 for low, high in spans)
        if (most or 1) == 1 or capacity == least or narrower > length // 2:
            break
        length = narrower
    return cuts[1:]


def sharded(rows: DataFrame, group: list[str], size: str = "size", order: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """`rows` with shard (int, from 0) and slot (long, from 0 without gaps in each shard).

    Rows with equal `group` columns (NULLs are equal) stay in one shard. Groups stand in the order of
    their smallest `order` value, and rows within a shard in that of their groups. `size` is a whole
    number above 0. The largest shard is as small as this order allows, or, where one large group
    hides the rest from the search, larger by at most a CELLS-th of the whole. With fewer groups than
    shards, some shards stay empty. Every row is kept; repeated rows have slots of their own. An
    empty table gives an empty result. Columns of `rows` named shard or slot are replaced.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in ("shard", "slot")]).alias("row")
    keyed = stored(
        rows.select(row, F.struct(*[F.col(f"`{name}`") for name in group]).alias("key"), F.col(size).cast("long").alias("size"), F.col(order).alias("place")),
        "rows-to-shard",
    )
    totals = _running_totals(keyed.groupBy("key").agg(F.sum("size").alias("size"), F.min("place").alias("first")))
    ends = F.array(*[F.lit(end).cast("long") for end in _cuts(totals, shards)])
    shard = F.size(F.filter(ends, lambda end: end < F.col("upto")))
    places = stored(totals.select(F.col("key").alias("group_key"), "upto", shard.alias("shard")), "group-shards")
    placed = keyed.join(places, F.col("key").eqNullSafe(F.col("group_key"))).select("row", "place", "upto", "shard")
    numbered = global_row_number(placed, [F.col("upto").asc(), F.col("place").asc_nulls_first()], "number")
    first = numbered.groupBy("shard").agg(F.min("number").alias("first"))  # one row per shard
    return numbered.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("number") - F.col("first")).alias("slot"))


def text_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and a key of 128 bits that equal texts share; a NULL text counts as empty.

    The size is that of the text in UTF-8 and 16 bytes for the id and length that are stored with it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key_a"),
        F.xxhash64(F.lit(1), text).alias("key_b"),
    )
