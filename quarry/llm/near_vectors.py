"""Near-duplicate vectors by neighbour descent.

Every vector keeps a short list of its nearest neighbours. The first lists come from random
cuts of the space into small cells. Then the neighbours of each vector are compared with one
another, since neighbours of a neighbour are likely neighbours, and the lists take in what is
nearer, until hardly any neighbour at or above the threshold is new.

A list that is full of such neighbours is saturated: there may be more. Groups are therefore not
made from the lists: whenever vectors are compared, all pairs at or above the threshold connect
them, whether or not the lists have room, and one connection a vector is enough to keep that.
Within every group all vectors are then compared exactly, in double precision and in shares of
bounded size, and every link is counted.

The more vectors there are, the more planes a cut has and the less likely two neighbours share a
cell, so the number of cuts grows with the planes. A sample of vectors is compared with all others;
while it shows a recall below the target, further cuts and descents are made. Every sampled vector
counts the same, and the sample grows until it holds enough vectors with few links, so that a large
group cannot hide what small ones miss.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components, roots, shared_out, whole_groups
from quarry.llm.stored import stored

THRESHOLD = 0.93
NEIGHBOURS = 8
CUTS = 12
CELL = 64
AUDIT = 200
MOST_ASKED = 12_800
RECALL = 0.999
ROUNDS = 20
DESCENTS = 5
#: Far above the rounding errors of a cosine; pairs this near to the threshold are left to the exact comparison.
MARGIN = 1e-9
LISTS = "key long, near array<struct<sim: double, key: long>>, roots array<long>"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no square over- or underflows
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _groups(table: pa.Table, column: str) -> Iterator[slice]:
    values = table.column(column).to_numpy()
    turns = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
    return (slice(a, b) for a, b in zip(turns, turns[1:]))


def _nearest(size: int, group: str, threshold: float):
    """The `size` nearest members of its group for each vector, and the first member that links connect it with."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group):
            key, vectors = table.column("key").to_numpy(), table.column("vector").combine_chunks()
            nodes, near, sims, counts, first_linked = [], [], [], [], []
            for part in _groups(table, group):
                own, first = np.unique(key[part], return_index=True)
                if len(own) < 2:
                    continue
                rows = _matrix(vectors.slice(part.start, part.stop - part.start).take(pa.array(first)))
                likeness = rows @ rows.T
                np.fill_diagonal(likeness, -2)
                count = min(size, len(own) - 1)
                best = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
                nodes.append(own)
                near.append(own[best].ravel())
                sims.append(np.take_along_axis(likeness, best, axis=1).ravel().round(6))
                counts.append(np.full(len(own), count))
                first_linked.append(own[roots(len(own), *np.nonzero(likeness >= threshold - MARGIN))])
            if nodes:
                node, root = np.concatenate(nodes), np.concatenate(first_linked)
                linked = root != node
                root_ends = np.concatenate(([0], np.cumsum(linked))).astype(np.int32)
                ends = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(sims)), pa.array(np.concatenate(near))], ["sim", "key"]
                )
                lists = pa.ListArray.from_arrays(pa.array(ends), pairs)
                connected = pa.ListArray.from_arrays(pa.array(root_ends), pa.array(root[linked]))
                yield pa.RecordBatch.from_arrays([pa.array(node), lists, connected], ["key", "near", "roots"])

    return run


def _merged(lists: DataFrame, size: int) -> DataFrame:
    """One list per vector with the nearest of all its lists, and all its roots."""
    every = F.array_distinct(F.flatten(F.collect_list("near")))
    connected = F.array_distinct(F.flatten(F.collect_list("roots")))
    return lists.groupBy("key").agg(F.slice(F.sort_array(every, asc=False), 1, size).alias("near"), connected.alias("roots"))


def cuts_needed(planes: int, threshold: float, recall: float) -> int:
    """Number of cuts by so many planes after which two vectors at the threshold have shared a cell with probability `recall`."""
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** planes
    return CUTS if together >= 1 else max(CUTS, math.ceil(math.log(1 - min(recall, 1 - 1e-6)) / math.log1p(-together)))


def _sized(vectors: DataFrame) -> DataFrame:
    """`vectors` with the size of each and the number of planes (bits) that cut its field into small cells."""
    fields = vectors.groupBy("field").agg(
        F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / CELL))).cast("int").alias("bits")
    )
    return vectors.join(stored(fields, "fields"), "field").select("key", "field", "vector", F.size("vector").alias("size"), "bits")


def _cells(sized: DataFrame, first_cut: int, cuts: int) -> DataFrame:
    """Each vector once per cut, with the cell that random planes put it in; full cells are divided at random."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            bits = batch.column("bits").to_numpy()
            vectors = batch.column("vector")
            for cut in range(first_cut, first_cut + cuts):
                code = np.zeros(len(size), np.int64)
                for width in np.unique(size):
                    at = np.flatnonzero(size == width)
                    planes = np.random.default_rng([cut, width]).standard_normal((width, 40))
                    above = _matrix(vectors.take(pa.array(at))) @ planes > 0
                    above &= np.arange(40) < bits[at, None]
                    code[at] = above @ (1 << np.arange(40))
                columns = [batch.column("key"), batch.column("field"), pa.array(code), pa.array(np.full(len(size), cut))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "field", "code", "cut"])

    coded = sized.mapInArrow(run, "key long, field long, code long, cut long")
    coded = stored(coded.select("key", F.xxhash64("field", "cut", "code").alias("cell")), "cells")
    filled = coded.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (4 * CELL)).alias("parts"))
    part = F.pmod(F.xxhash64("key", "cell"), F.col("parts"))
    placed = coded.join(stored(filled, "cell-sizes"), "cell").select("key", F.xxhash64("cell", part).alias("cell"))
    return placed.join(sized.select("key", "vector"), "key")


def _descended(lists: DataFrame, vectors: DataFrame, size: int, threshold: float) -> DataFrame:
    """Lists after comparing, around every vector, its neighbours and those whose neighbour it is."""
    pairs = lists.select("key", F.explode("near.key").alias("other"))
    around = pairs.select(F.col("key").alias("centre"), F.col("other").alias("key"))
    around = stored(around.union(pairs.select(F.col("other").alias("centre"), "key")).distinct(), "around")
    parts = around.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / (4 * CELL)).alias("parts"))
    part = F.pmod(F.xxhash64("key", "centre"), F.col("parts"))
    met = around.join(stored(parts, "centres"), "centre").withColumn("centre", F.xxhash64("centre", part)).drop("parts")
    found = _near_within(met.join(vectors.select("key", "vector"), "key"), "centre", size, threshold)
    return _merged(lists.unionByName(found), size)


def _near_within(rows: DataFrame, group: str, size: int, threshold: float) -> DataFrame:
    rows = rows.select("key", "vector", group).repartition(group).sortWithinPartitions(group)
    return rows.mapInArrow(_nearest(size, group, threshold), LISTS)


def _exact_links(threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "share", 1024):
            key, copies, block, across = (table.column(n).to_numpy() for n in ("key", "copies", "block", "across"))
            links, root = np.zeros(len(key), np.int64), np.arange(len(key))
            vectors = table.column("vector").combine_chunks()
            for part in _groups(table, "share"):
                rows = _matrix(vectors.slice(part.start, part.stop - part.start))
                linked = rows @ rows.T >= threshold
                np.fill_diagonal(linked, False)
                if across[part.start]:
                    linked &= block[part, None] != block[None, part]
                links[part] = linked @ copies[part]
                root[part] = part.start + roots(len(rows), *np.nonzero(linked))
            found = links > 0
            columns = [pa.array(key[found]), pa.array(links[found]), pa.array(key[root[found]])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "links", "root"])

    return run


def _close(lists: DataFrame, size: int, threshold: float) -> tuple[int, int]:
    """Number of neighbours at or above the threshold in lists with room for more, and number of lists without."""
    close = F.size(F.filter("near", lambda near: near["sim"] >= threshold))
    row = lists.agg(F.sum(F.when(close < size, close)), F.count_if(close >= size)).first()
    return row[0] or 0, row[1]


def _counted(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(key, links, root) for all links within the groups that the roots connect."""
    connected = lists.select(F.col("key").alias("a"), F.explode("roots").alias("b"))
    groups = components(connected).withColumnRenamed("node", "key")
    members = stored(groups.join(vectors.select("key", "copies"), "key"), "members")
    shares = shared_out(members, "component", "key", F.lit(1), 512)
    rows = shares.join(vectors.select("key", "vector"), "key").select("key", "copies", "vector", "share", "block", "across")
    exact = rows.repartition("share").sortWithinPartitions("share").mapInArrow(_exact_links(threshold), "key long, links long, root long")
    return stored(exact, "exact")


def _true_links(vectors: DataFrame, threshold: float, asked: int) -> DataFrame:
    """(key, others, true) for `asked` vectors: linked vectors and links, from a comparison with all vectors."""
    sample = vectors.orderBy(F.xxhash64("key", F.lit("audit"))).limit(asked).select("key", "field", "vector").toArrow()
    fields, own_keys = sample.column("field").to_numpy(), sample.column("key").to_numpy()
    by_field = {}
    for field in np.unique(fields):
        at = np.flatnonzero(fields == field)
        by_field[field] = own_keys[at], _matrix(sample.column("vector").take(pa.array(at)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field, key, copies = (batch.column(n).to_numpy() for n in ("field", "key", "copies"))
            for own in np.unique(field):
                if own not in by_field:
                    continue
                at, (keys, rows) = np.flatnonzero(field == own), by_field[own]
                others = _matrix(batch.column("vector").take(pa.array(at))).T
                for start in range(0, len(keys), 256):
                    part = keys[start : start + 256]
                    linked = (rows[start : start + 256] @ others >= threshold + MARGIN) & (part[:, None] != key[at])
                    columns = [part, linked.sum(axis=1), linked @ copies[at]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "others", "true"])

    true = vectors.select("key", "field", "vector", "copies").mapInArrow(run, "key long, others long, true long")
    return true.groupBy("key").agg(F.sum("others").alias("others"), F.sum("true").alias("true")).where("others > 0")


def _sample(vectors: DataFrame, threshold: float, size: int) -> DataFrame:
    """True links of a sample with AUDIT vectors that link with fewer than `size` others, if so many turn up."""
    asked, total = AUDIT, vectors.count()
    while True:
        found = stored(_true_links(vectors, threshold, asked), "audit")
        if found.where(F.col("others") < size).count() >= AUDIT or asked >= min(total, MOST_ASKED):
            return found
        asked *= 4


def recall_of(exact: DataFrame, sample: DataFrame, size: int) -> float:
    """Mean share of its true links that a vector of `sample` has in `exact`: of all, or of those with few links if less."""
    found = exact.groupBy("key").agg(F.sum("links").alias("links"))
    share = F.least("true", F.coalesce("links", F.lit(0))) / F.col("true")
    means = sample.join(found, "key", "left").agg(F.avg(share), F.avg(F.when(F.col("others") < size, share))).first()
    return min((mean for mean in means if mean is not None), default=1.0)


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: not NULL, all components finite, one of them not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    embeddings: DataFrame, threshold: float = THRESHOLD, size: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """One row per row of `embeddings` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Two rows are linked when their labels are equal and not NULL, their vectors are of one size, and
    the cosine is at least `threshold`. n_links counts a row's links, component_id is the smallest
    vec_id that links reach, `kept` marks the row that has it. Vectors that are NULL, zero, or hold a NULL
    or a number that is not finite link with nothing. Equal rows are linked with one another.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select("vec_id", "label", vector.alias("vector"))
    linkable = usable(F.col("vector")) & F.col("label").isNotNull()
    rows = rows.withColumn("key", F.when(linkable, F.xxhash64("label", "vector")))
    vectors = (
        rows.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.first("vector").alias("vector"),
            F.first(F.xxhash64("label", F.size("vector"))).alias("field"),
            F.count(F.lit(1)).alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    vectors = stored(vectors, "vectors")
    sized, sample = stored(_sized(vectors), "sized"), _sample(vectors, threshold, size)
    cuts = cuts_needed(sized.agg(F.max("bits")).first()[0] or 0, threshold, recall)
    lists = embeddings.sparkSession.createDataFrame([], LISTS)
    for round_ in range(ROUNDS):
        for first_cut in range(round_ * cuts, (round_ + 1) * cuts, CUTS):
            cells = _cells(sized, first_cut, min(CUTS, (round_ + 1) * cuts - first_cut))
            lists = stored(_merged(lists.unionByName(_near_within(cells, "cell", size, threshold)), size), "lists")
        close = _close(lists, size, threshold)
        for _ in range(DESCENTS):
            lists, before = stored(_descended(lists, vectors, size, threshold), "lists"), close
            close = _close(lists, size, threshold)
            if all(abs(now - then) <= then * 0.001 for now, then in zip(close, before)):
                break
        exact = _counted(lists, vectors, threshold)
        if recall_of(exact, sample, size) >= recall:
            break
    else:
        raise RuntimeError(f"after {ROUNDS} rounds of cuts the sample still shows a recall below {recall}")

    links = exact.groupBy("key").agg(F.sum("links").alias("links"))
    classes = components(exact.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    found = (
        vectors.select("key", "copies", "first_id").join(links, "key", "left").join(classes, "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    found = stored(found, "linked")
    named = found.join(found.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    joined = rows.select("vec_id", "key").join(stored(named.select("key", "links", "component_id"), "named"), "key", "left")
    component_id = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
