"""Skew-proof global ordering: gap-free row numbers and next/previous rows.

A window partitioned by customer puts every row of a customer into one task;
with one account holding a large share of all events that task would carry
it alone. Instead the rows are range-partitioned on the full (unique) order,
which splits a hot key across many partitions, sorted within each partition,
and numbered with a per-partition offset taken from a table of partition
sizes (one row per partition, so its broadcast is bounded by the partition
count, not by the data). Values of the next or previous row, or the last known
value, come from one pass over each of these sorted partitions, which needs no
further shuffle, and, at their edges, from the same small table. Where rows are numbered already, `neighbour` finds them with
an equi-join on row number, whose keys are unique and evenly spread.

The partition-tagged rows are checkpointed to reliable storage before they
are counted and numbered, so both reads see the same partitioning even when
adaptive execution would coalesce the two reads differently or an executor
is lost in between; the order must be total (unique) so that the numbering is
the same on every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import materialised


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _in_ranges(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """`df` in the given total order, computed once, with the partition (_seq_part) and place in it (_seq_mid) of each row."""
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    return materialised(
        ranged.withColumn("_seq_part", F.spark_partition_id()).withColumn("_seq_mid", F.monotonically_increasing_id())
    )


def _looked_up(following: list[str], preceding: list[str], known: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over sorted rows that replaces columns by their value in the next row, in the previous row, or the last that is not NULL."""

    def ready(rows: pa.RecordBatch, n: int, earlier: dict[str, pa.Array]) -> pa.RecordBatch:
        """The first `n` rows; `earlier` has the values before them and then those of the last one."""
        columns = []
        for name, column in zip(rows.schema.names, rows.columns):
            new = column.slice(0, n)
            if name in following:
                new = column.slice(1, n)
                new = new if len(new) == n else pa.concat_arrays([new, pa.nulls(1, column.type)])
            elif name in preceding or name in known:
                run = pa.concat_arrays([earlier.get(name, pa.nulls(1, column.type)), new])
                if name in known:
                    run = run.take(pa.array(np.maximum.accumulate(np.where(run.is_valid(), np.arange(n + 1), 0))))
                new, earlier[name] = run.slice(name in known, n), run.slice(n)
            columns.append(new)
        return pa.RecordBatch.from_arrays(columns, names=rows.schema.names)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, earlier = None, {}  # the last row waits for the one after it
        for batch in batches:
            if batch.num_rows:
                rows = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
                if rows.num_rows > 1:
                    yield ready(rows, rows.num_rows - 1, earlier)
                last = rows.slice(rows.num_rows - 1)
        if last is not None:
            yield ready(last, 1, earlier)

    return over


def _in_one_task(
    df: DataFrame, order: list[Column], following: dict[str, Column], preceding: dict[str, Column], known: dict[str, Column], number: str | None
) -> DataFrame:
    """`with_neighbours` for so few rows that one task holds them: plain windows, without a job of their own."""
    rows = Window.orderBy(*order)
    new = {name: F.lead(value).over(rows) for name, value in following.items()}
    new |= {name: F.lag(value).over(rows) for name, value in preceding.items()}
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new |= {name: F.last(value, ignorenulls=True).over(so_far) for name, value in known.items()}
    if number:
        new[number] = F.row_number().over(rows).cast("bigint")
    return df.select(*[F.col(f"`{name}`") for name in df.columns if name not in new], *[value.alias(name) for name, value in new.items()])


def with_neighbours(
    df: DataFrame,
    order: list[Column],
    following: dict[str, str | Column] | None = None,
    preceding: dict[str, str | Column] | None = None,
    known: dict[str, str | Column] | None = None,
    number: str | None = None,
    partitions: int | None = None,
    one_task: bool = False,
) -> DataFrame:
    """Add values of other rows in the given total order (ascending, NULL first), without a self-join.

    Each dict maps a new column to a column or expression: `following` takes its value in the next
    row, `preceding` in the previous one, and `known` its last value that is not NULL, from the first
    row to this one. All are NULL where there is no such row. They look across groups, so callers that
    want neighbours within a key take the key along and compare. `number` names a row number 1..n.
    """
    following, preceding, known = (
        {name: F.col(value) if isinstance(value, str) else value for name, value in (part or {}).items()}
        for part in (following, preceding, known)
    )
    if one_task:
        return _in_one_task(df, order, following, preceding, known, number)
    tagged = _in_ranges(df, order, partitions)
    mid = F.col("_seq_mid")
    sizes = tagged.groupBy("_seq_part").agg(  # one row per partition
        F.count(F.lit(1)).alias("_seq_n"),
        F.min(mid).alias("_seq_first"),
        F.max(mid).alias("_seq_last"),
        *[F.min_by(value, mid).alias(f"_seq_to_{name}") for name, value in following.items()],
        *[F.max_by(value, mid).alias(f"_seq_to_{name}") for name, value in preceding.items()],
        *[F.max_by(value, F.when(value.isNotNull(), mid)).alias(f"_seq_to_{name}") for name, value in known.items()],
    )
    parts = Window.orderBy("_seq_part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    edges = sizes.select(
        "_seq_part",
        "_seq_first",
        "_seq_last",
        F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_before"),
        *[F.lead(f"_seq_to_{name}").over(parts).alias(f"_seq_to_{name}") for name in following],
        *[F.lag(f"_seq_to_{name}").over(parts).alias(f"_seq_to_{name}") for name in preceding],
        *[F.last(f"_seq_to_{name}", ignorenulls=True).over(earlier).alias(f"_seq_to_{name}") for name in known],
    )
    values = following | preceding | known
    kept = [F.col(f"`{name}`") for name in df.columns if name not in values]
    rows = tagged.select("_seq_part", "_seq_mid", *kept, *[value.alias(f"_seq_at_{name}") for name, value in values.items()])
    within = _looked_up(*[[f"_seq_at_{name}" for name in part] for part in (following, preceding, known)])
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    placed = rows.mapInArrow(within, nullable).join(F.broadcast(edges), "_seq_part")
    at, edge = {name: F.col(f"_seq_at_{name}") for name in values}, {name: F.col(f"_seq_to_{name}") for name in values}
    new = {name: F.when(mid == F.col("_seq_last"), edge[name]).otherwise(at[name]) for name in following}
    new |= {name: F.when(mid == F.col("_seq_first"), edge[name]).otherwise(at[name]) for name in preceding}
    new |= {name: F.coalesce(at[name], edge[name]) for name in known}
    if number:
        new[number] = (F.col("_seq_before") + mid - F.col("_seq_first") + 1).cast("bigint")
    return placed.select(*[F.col(f"`{name}`") for name in df.columns if name not in new], *[value.alias(name) for name, value in new.items()])


def global_row_number(
    df: DataFrame, order: list[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add `name`: 1..n without gaps in the given total order (ascending, NULL first)."""
    tagged = _in_ranges(df, order, partitions)
    sizes = tagged.groupBy("_seq_part").agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_mid").alias("_seq_first")
    )
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_seq_part",
        "_seq_first",
        F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_before"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_seq_part")
    rn = F.col("_seq_before") + F.col("_seq_mid") - F.col("_seq_first") + F.lit(1)
    return numbered.withColumn(name, rn.cast("bigint")).drop("_seq_part", "_seq_mid", "_seq_first", "_seq_before")


#: Rows with numbers in one span of this length look for their shift among the few of that span.
SPAN = 1 << 16


def close_gaps(df: DataFrame, removed: DataFrame, number: str, group: str) -> DataFrame:
    """`df` numbered 1..n again in the same order, after the rows `removed` left it.

    Before that, `number` ran from 1 without gaps, and the rows of a `group` followed each other; only whole
    groups may have left. Each of them makes one small row, and `df` is neither sorted nor shuffled.
    """
    none = removed.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("_last"), F.lit(0).cast("bigint").alias("_n"))
    gaps = removed.groupBy(group).agg(F.max(number).alias("_last"), F.count(F.lit(1)).alias("_n")).select("_last", "_n")
    by_place = Window.orderBy("_last")
    stretches = gaps.unionByName(none).select(
        F.sum("_n").over(by_place).alias("_shift"),
        (F.col("_last") + 1).alias("_from"),
        F.lead(F.col("_last") - F.col("_n")).over(by_place).alias("_to"),
    )
    top = df.agg(F.max(number).alias("_top"))
    stretches = stretches.crossJoin(F.broadcast(top)).withColumn("_to", F.coalesce("_to", "_top")).where("_from <= _to")
    spans = F.sequence(F.floor(F.col("_from") / SPAN), F.floor(F.col("_to") / SPAN))
    stretches = stretches.select("_shift", "_from", "_to", F.explode(spans).alias("_span"))
    here = (F.floor(F.col(number) / SPAN) == F.col("_span")) & F.col(number).between(F.col("_from"), F.col("_to"))
    found = df.join(F.broadcast(stretches), here)
    return found.withColumn(number, F.col(number) - F.col("_shift")).select(*df.columns)


def neighbour(
    df: DataFrame,
    seq_col: str,
    group_cols: list[str],
    value_cols: dict[str, str],
    step: int = 1,
    exists_col: str | None = None,
) -> DataFrame:
    """Add columns taken from the row `step` places away in `seq_col` order within the same group.

    `value_cols` maps a source column to the name of the new column; the new
    column is NULL when that row does not exist or belongs to another group.
    `exists_col`, when given, names a boolean column that is true exactly when
    such a row exists in the same group. The join key is the unique row number, so no key is hot.
    """
    other = df.select(
        (F.col(seq_col) - F.lit(step)).alias(seq_col),
        F.lit(True).alias("_nb_hit"),
        *[F.col(g).alias(f"_nb_{g}") for g in group_cols],
        *[F.col(src).alias(f"_nb_v_{dst}") for src, dst in value_cols.items()],
    )
    joined = df.join(other, seq_col, "left")
    same = F.col("_nb_hit").isNotNull()
    for g in group_cols:
        same = same & F.col(g).eqNullSafe(F.col(f"_nb_{g}"))
    for dst in value_cols.values():
        joined = joined.withColumn(dst, F.when(same, F.col(f"_nb_v_{dst}")))
    if exists_col:
        joined = joined.withColumn(exists_col, same)
    return joined.drop("_nb_hit", *[f"_nb_{g}" for g in group_cols], *[f"_nb_v_{d}" for d in value_cols.values()])
