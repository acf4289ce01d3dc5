"""Interleaving of sources so that every stretch of the corpus has the target weights.

The rows of each source are cut into blocks. With weight a among sources of weight A in all, a source
earns a/A of a block in every slot; when a source is used up, the others share its part. So a
source's i-th block (from 0) is released in the slot in which i blocks are earned, and due when i + 1
are. Taking, in every slot, the released block with the earliest deadline keeps every source within
less than one block of its share at any time (proportional-fair scheduling).

The schedule has one row per block and is worked out in parallel stretches of slots. What is
placed before a stretch follows from the weights alone: all blocks that are due, and of those only
released the ones with the earliest deadlines that still fit behind their release. So each task
continues exactly the schedule that one task would make from the first slot.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored

WEIGHT_SUM = 1 << 30
BLOCK_ROWS = 16
RUN_ROWS = 2_000
STRETCH = 1 << 16
LOOK_BACK = 1 << 20


class Schedule:
    """Earliest-deadline schedule of `blocks[i]` blocks of each source i with whole weights `weights[i]`.

    All times are exact: with e blocks in the sources used up and weight A left, x / a earned blocks
    per unit of weight are reached at e + A * x / a slots, which is the smallest such value of all phases.
    """

    def __init__(self, weights: Sequence[int], blocks: Sequence[int]):
        self.weights, self.blocks = np.array(weights, np.int64), np.array(blocks, np.int64)
        self.slots = int(self.blocks.sum())
        used_up = self.blocks / self.weights
        order = np.argsort(used_up, kind="stable")
        self.ends = used_up[order]
        spent, gone = np.cumsum(self.blocks[order]), np.cumsum(self.weights[order])
        self.spent = spent - self.blocks[order]
        self.active = gone[-1] - gone + self.weights[order]
        until = self.spent - (-self.active * self.blocks[order]) // self.weights[order]
        self.starts = np.concatenate([[0], until[:-1]])

    def earned(self, slot: int) -> tuple[np.ndarray, np.ndarray]:
        """Blocks that each source has earned before `slot`, rounded down and up."""
        phase = np.searchsorted(self.starts, slot, "right") - 1
        shares, active = self.weights * (slot - self.spent[phase]), self.active[phase]
        return np.minimum(self.blocks, shares // active), np.minimum(self.blocks, -(-shares // active))

    def placed(self, slot: int) -> np.ndarray:
        """Blocks of each source in the slots before `slot`."""
        due, begun = self.earned(slot)
        spare = slot - int(due.sum())
        if not spare:
            return due
        open_ = np.flatnonzero(begun > due)
        windows = [self.window(int(i), int(due[i])) for i in open_]
        released = np.array([window[0] for window in windows])
        since = np.unique(released)
        room = self._room(slot, due, since)
        for at in sorted(range(len(open_)), key=lambda j: (windows[j][1], open_[j])):
            before = np.searchsorted(since, released[at], "right")
            if spare and room[:before].min() > 0:
                room[:before] -= 1
                due[open_[at]] += 1
                spare -= 1
        return due

    def _room(self, slot: int, due: np.ndarray, since: np.ndarray) -> np.ndarray:
        """For each release in `since`, how many blocks released from it on fit before `slot` besides those due.

        Slots are looked through backwards, in pieces, down to the first release; before that there is room for all.
        """
        room, taken, end = np.full(len(since) + 1, slot), 0, slot
        while end > since[0]:
            start = max(int(since[0]), end - LOOK_BACK)
            first, last = self.earned(start)[1], np.minimum(due, self.earned(end)[1])
            counts = np.maximum(last - first, 0)
            source = np.repeat(np.arange(len(due)), counts)
            block = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts - first, counts)
            needed = np.bincount(self._released(source, block) - start, minlength=end - start)
            needed = taken + np.cumsum(needed[::-1])[::-1]
            at = np.arange(start, end)
            group, begins = np.unique(np.searchsorted(since, at), return_index=True)
            room[group] = np.minimum(room[group], np.minimum.reduceat(slot - at - needed, begins))
            taken, end = int(needed[0]), start
        return room[:-1]

    def _released(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        near = np.searchsorted(self.ends, block / self.weights[source], "right")
        phases = [np.clip(near + step, 0, len(self.ends) - 1) for step in (-1, 0, 1)]
        return np.min([self.spent[p] + self.active[p] * block // self.weights[source] for p in phases], axis=0)

    def window(self, source: int, block: int) -> tuple[int, int]:
        """Slot from which a block may be placed, and the slot before which it has to be."""
        weight, times = int(self.weights[source]), []
        for earned in (block, block + 1):
            near = bisect_right(self.ends, earned / weight)
            phases = range(max(0, near - 1), min(len(self.ends), near + 2))
            times.append([(int(self.spent[p]), int(self.active[p]) * earned) for p in phases])
        return min(e + x // weight for e, x in times[0]), min(e - (-x // weight) for e, x in times[1])

    def stretch(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """(source, block, slot) of the slots from `start` to before `end`."""
        waiting, ready = [], []
        for source, block in enumerate(self.placed(start).tolist()):
            if block < self.blocks[source]:
                waiting.append((*self.window(source, block), source, block))
        heapq.heapify(waiting)
        for slot in range(start, min(end, self.slots)):
            while waiting and waiting[0][0] <= slot:
                heapq.heappush(ready, heapq.heappop(waiting)[1:])
            _, source, block = heapq.heappop(ready)
            yield source, block, slot
            if block + 1 < self.blocks[source]:
                heapq.heappush(waiting, (*self.window(source, block + 1), source, block + 1))


def whole_weights(weights: Sequence[float]) -> list[int]:
    """Weights as whole numbers: as they are if they are whole, else as shares of 2^30, at least one each."""
    total = sum(weights)
    if total < WEIGHT_SUM and all(w >= 1 and w == int(w) for w in weights):
        return [int(w) for w in weights]
    return [max(1, round(w / total * WEIGHT_SUM)) for w in weights]


def _target_weights(rows: Mapping[str | None, int], weights: Mapping[str | None, float] | None, exponent: float) -> list[int]:
    if weights is None:
        return whole_weights([n**exponent for n in rows.values()])
    given = {name: w for name, w in weights.items() if w > 0}
    others = sum(name not in given for name in rows)
    rest = min(given.values(), default=1.0) / max(1, others)
    return whole_weights([given.get(name, rest) for name in rows])


def _placed_rows(docs: DataFrame, weights: Mapping[str | None, float] | None, exponent: float, block_rows: int) -> DataFrame:
    """`row`, a struct of a row of `docs`, with mix_queue, mix_slot and mix_position."""
    spark = docs.sparkSession
    values = [F.col(f"`{name}`") for name, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
    runs = max(1, -(-docs.count() // RUN_ROWS))
    dealt = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        # NULL is a source of its own, and joins need a key without NULLs
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.xxhash64(*values).alias("rank"),
    ).withColumn("run", F.pmod(F.xxhash64("rank"), F.lit(runs)))

    sizes = stored(dealt.groupBy("key", "run").agg(F.count(F.lit(1)).alias("n")), "run-sizes")
    found = sizes.groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").collect()
    rows = {r.key[1:] if r.key else None: r.n for r in found}
    blocks = [-(-n // block_rows) for n in rows.values()]
    plan = Schedule(_target_weights(rows, weights, exponent), blocks) if rows else None
    total = sum(blocks)

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in batch["id"].tolist():
                yield pd.DataFrame(plan.stretch(start, start + STRETCH), columns=["mix_queue", "block", "mix_slot"])

    slots = spark.range(0, total, STRETCH, max(1, -(-total // STRETCH))).mapInPandas(stretches, "mix_queue int, block long, mix_slot long")
    queues = spark.createDataFrame([(r.key, i) for i, r in enumerate(found)], "key string, mix_queue int")
    earlier = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("key", "run", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).join(queues, "key")
    # the slots of the few blocks that each run of a source touches
    touched = F.sequence(F.floor(F.col("before") / block_rows), F.floor((F.col("before") + F.col("n") - 1) / block_rows))
    by_run = before.withColumn("block", F.explode(touched)).join(slots, ["mix_queue", "block"]).groupBy("key", "run", "mix_queue", "before")
    by_run = by_run.agg(F.array_sort(F.collect_list(F.struct("block", "mix_slot"))).alias("slots"))

    number = F.row_number().over(Window.partitionBy("key", "run").orderBy("rank")) - 1
    numbered = dealt.withColumn("number", number).join(by_run, ["key", "run"]).withColumn("number", F.col("number") + F.col("before"))
    nth = F.floor(F.col("number") / block_rows) - F.floor(F.col("before") / block_rows)
    placed = numbered.withColumn("mix_slot", F.get("slots", nth.cast("int"))["mix_slot"])
    return placed.select("row", "mix_queue", "mix_slot", (F.col("mix_slot") * block_rows + F.col("number") % block_rows).alias("mix_position"))


def mixed_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """`docs` with the columns mix_queue, mix_slot and mix_position, all rows kept.

    In the order of mix_position (unique, gaps only where a source's last block is short) the
    sources follow `weights`, the target weight by source. Without weights, a source weighs its
    number of rows to the power `exponent`, which favours small sources. Sources without a
    target share the smallest target equally. A NULL source is a source like others. The order
    within a source is pseudo-random and depends on the row's values alone, so repeated rows stay
    side by side. Columns of `docs` named like the new ones are replaced. An empty table gives none.

    Every source has its own queue, numbered by name. The driver and each task hold a few numbers
    per source, about 100 bytes.
    """
    mixed = _placed_rows(docs, weights, exponent, block_rows)
    new = ["mix_queue", "mix_slot", "mix_position"]
    own = [F.col("row")[name].alias(name) for name in docs.columns if name not in new]
    return mixed.select(*own, *new)


def in_mixed_order(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The rows of `docs` with its columns, sorted by their place in the mixture over all partitions."""
    mixed = _placed_rows(docs, weights, exponent, block_rows)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(parts, "mix_position").sortWithinPartitions("mix_position").select("row.*")


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, just read from Parquet files, in the order in which they were written.

    Spark reads large files first and joins small ones, so the order of a stored mixture has to be
    restored from the files' names and the rows' places in them.
    """
    columns = [F.col(f"`{name}`") for name in docs.columns]
    placed = docs.select(F.struct(*columns).alias("row"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(parts, "file", "place").sortWithinPartitions("file", "place").select("row.*")
