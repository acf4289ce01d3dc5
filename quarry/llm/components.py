"""Connected components of large link tables, and shares of large groups.

The methods that find similar texts or vectors produce links. Components are
found by contraction: in every step each node is mapped to the neighbour with
the smallest random rank, and the links between the images stay. No step
gathers the links of a node in one place, so a node with very many links is
no harder than others; the number of links falls by a constant factor a step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: long); NULL ends and self-links link nothing.

    The component is named by one of its nodes.
    """
    spark = links.sparkSession
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    named = None
    step = 0
    while not links.isEmpty():
        rank = F.struct(F.xxhash64(F.col("b"), F.lit(step)).alias("rank"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(step)).alias("rank"), F.col("a").alias("to"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy("a").agg(F.min(F.least(rank, own)).alias("best")).select(F.col("a").alias("node"), "best.to")
        to = stored(to, "nearest")
        moved = (
            links.join(to.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(to.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        links = stored(moved, "links")
        if named is None:
            named = to.withColumnRenamed("to", "component")
        else:
            onward = to.select(F.col("node").alias("component"), "to")
            named = named.join(onward, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
            named = stored(named, "components")
        step += 1
    return spark.createDataFrame([], "node long, component long") if named is None else named


def shared_out(members: DataFrame, group: str, node: str, size: str, most: int) -> DataFrame:
    """Rows of `members`, repeated so that every two members of a group meet in one share.

    `size` is what a member weighs; a group heavier than `most` is cut into blocks, and each
    two blocks make a share. Adds `share` (the same number for all rows of a share), `block`,
    and `across` (true where only members of different blocks are to be compared). Members
    that are alone in their group have nobody to meet and are left out.
    """
    weights = members.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("weight")).where("n > 1")
    weights = stored(weights.select(group, F.ceil(F.col("weight") / most).cast("int").alias("blocks")), "weights")
    block = F.pmod(F.xxhash64(node, F.lit("block")), F.col("blocks")).cast("int")
    return (
        members.join(weights, group)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("share", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("across", F.col("block") != F.col("other"))
        .drop("blocks", "other")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 4096) -> Iterator[pa.Table]:
    """Batches sorted by `key`, joined and cut so that no group is divided."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        turns = np.flatnonzero(values[1:] != values[:-1]) + 1
        if kept and len(values) and kept[-1].column(key)[-1].as_py() != values[0]:
            turns = np.concatenate(([0], turns))
        if len(turns) and sum(b.num_rows for b in kept) + turns[-1] >= rows:
            yield pa.Table.from_batches([*kept, batch.slice(0, turns[-1])])
            kept = []
            batch = batch.slice(turns[-1])
        if batch.num_rows:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def pairs_within(key: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows with equal, adjacent keys, about `most` pairs at a time."""
    if not len(key):
        return
    turns = np.flatnonzero(key[1:] != key[:-1]) + 1
    ends = np.repeat(np.append(turns, len(key)), np.diff(np.concatenate(([0], turns, [len(key)]))))
    later = ends - np.arange(len(key)) - 1
    run = np.cumsum(later) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(key)]
    for start, end in zip(cuts, cuts[1:]):
        count = later[start:end]
        left = np.repeat(np.arange(start, end), count)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n rows the first row that the pairs connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
