"""Texts that share most of their word shingles: a Jaccard self-join without all pairs.

1. Every distinct text gets 128 MinHash values of its five-word shingles. Four values at a
   time make a band key; texts of a similarity of 0.8 share one of the 32 keys with a
   probability of 1 - 5e-8.
2. Texts that share a key are compared MinHash value by MinHash value, 16 at a time. After
   each step the posterior probability that the pair reaches the threshold follows from the
   matches so far (uniform prior); a pair under the tolerance is dropped. One byte of each
   value is kept, and the chance that two bytes agree by accident is part of the model.
3. The surviving pairs only say which texts belong together. Within each such group all
   pairs are then verified on whole shingle sets, so that every link is found and counted,
   even one whose MinHash values suggest less.

Groups of any size are cut into shares of bounded weight, each two blocks meeting in one
task, and a task returns counts and a spanning forest, never all pairs. Copies of one text
are compared once. The work for a group of different near copies still grows with the
square of its size, as the number of its links does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components, pairs_within, roots, shared_out, whole_groups
from quarry.llm.stored import stored
from quarry.llm.words import SLICE_BYTES, mixed, shingles, slices, span_hashes, text_bytes, word_spans

WIDTH = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
HASHES = 128
BAND = 4
STEP = 16
#: Shingles of a block of texts that are compared with each other or with another block.
SHARE = 100_000

_random = np.random.default_rng(5)
_FLIP = _random.integers(0, 2**32, HASHES, np.uint32)
_FACTOR = _random.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values the fewest matches with which a pair is still worth comparing."""
    chance = threshold + (1 - threshold) / 256
    least = {}
    for n in range(STEP, HASHES + 1, STEP):
        posterior, m = 0.0, -1
        while posterior < tolerance:
            m += 1
            posterior += comb(n + 1, m) * chance**m * (1 - chance) ** (n + 1 - m)
        least[n] = m
    return least


def _text_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(column)
    starts, ends, counts = word_spans(data, bounds)
    return shingles(span_hashes(data, starts, ends), counts, width)


def _profiles(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, size = _text_shingles(part.column("text"), width)
            filled = np.flatnonzero(size)
            if not len(filled):
                continue
            first = (np.cumsum(size) - size)[filled]
            short = (grams >> np.uint64(32)).astype(np.uint32)
            low = np.empty((len(filled), HASHES), np.uint32)
            for j in range(HASHES):
                low[:, j] = np.minimum.reduceat((short ^ _FLIP[j]) * _FACTOR[j], first)
            bands = np.zeros((len(filled), HASHES // BAND), np.uint64)
            for j in range(BAND):
                bands = mixed(bands + low[:, j::BAND])
            bands = mixed(bands + np.arange(HASHES // BAND, dtype=np.uint64)).view(np.int64)
            ends = np.arange(len(filled) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key").take(pa.array(filled)),
                    pa.array(size[filled]),
                    pa.ListArray.from_arrays(pa.array(ends * bands.shape[1]), pa.array(bands.ravel())),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(filled),
                        [None, pa.py_buffer(ends * np.int32(HASHES)), pa.py_buffer(low.astype(np.uint8).tobytes())],
                    ),
                ],
                ["key", "size", "bands", "sketch"],
            )

    return run


def _likely_links(threshold: float, tolerance: float):
    least = least_matches(threshold, tolerance)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "share"):
            key, block = table.column("key").to_numpy(), table.column("block").to_numpy()
            across = table.column("across").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
            found = []
            for left, right in pairs_within(table.column("share").to_numpy(), 1 << 18):
                meet = ~across[left] | (block[left] != block[right])
                left, right = left[meet], right[meet]
                matches = np.zeros(len(left), np.int64)
                for n, needed in least.items():
                    same = sketch[left, n - STEP : n] == sketch[right, n - STEP : n]
                    matches += same.sum(axis=1)
                    on = matches >= needed
                    left, right, matches = left[on], right[on], matches[on]
                found.append((left, right))
            if found:
                root = roots(len(key), *(np.concatenate(side) for side in zip(*found)))
                linked = root != np.arange(len(key))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[linked]), pa.array(key[root[linked]])], ["a", "b"]
                )

    return run


def _group_links(grams: np.ndarray, row: np.ndarray, size: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the pairs of texts whose shingle sets reach the threshold."""
    _, place, count = np.unique(grams, return_inverse=True, return_counts=True)
    common = count > 1
    column = np.cumsum(common) - 1
    on = common[place]
    has = np.zeros((len(size), -(-max(common.sum(), 1) // 64) * 64), bool)
    has[row[on], column[place[on]]] = True
    bits = np.packbits(has, axis=1).view(np.uint64)
    linked = np.zeros((len(size), len(size)), bool)
    for i in range(len(size) - 1):
        shared = np.bitwise_count(bits[i] & bits[i + 1 :]).sum(axis=1, dtype=np.int64)
        linked[i, i + 1 :] = shared >= threshold * (size[i] + size[i + 1 :] - shared) - 1e-9
    return linked | linked.T


def _light(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """The tables cut between shares into runs whose texts hold about SLICE_BYTES; a heavier share comes alone."""
    for table in tables:
        share = table.column("share").to_numpy()
        size = pc.fill_null(pc.binary_length(table.column("text")), 0).to_numpy().astype(np.int64)
        turns = np.flatnonzero(np.diff(share, prepend=~share[:1]))
        run = (np.cumsum(size) - size)[turns] // SLICE_BYTES
        cuts = [*turns[np.flatnonzero(np.diff(run, prepend=-1))], len(share)]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)


def _exact_links(width: int, threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _light(whole_groups(batches, "share", 256)):
            key, copies, share, block, across = (
                table.column(name).to_numpy() for name in ("key", "copies", "share", "block", "across")
            )
            grams, counts = _text_shingles(table.column("text").combine_chunks(), width)
            row = np.repeat(np.arange(len(key)), counts)
            order = np.lexsort((grams, row))
            grams, row = grams[order], row[order]
            new = np.ones(len(grams), bool)
            new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
            grams, row = grams[new], row[new]
            bounds = np.searchsorted(row, np.arange(len(key) + 1))
            links, root = np.zeros(len(key), np.int64), np.arange(len(key))
            turns = [0, *(np.flatnonzero(share[1:] != share[:-1]) + 1), len(key)]
            for start, end in zip(turns, turns[1:]):
                inside = slice(bounds[start], bounds[end])
                linked = _group_links(grams[inside], row[inside] - start, np.diff(bounds[start : end + 1]), threshold)
                if across[start]:
                    linked &= block[start:end, None] != block[None, start:end]
                links[start:end] = linked @ copies[start:end]
                root[start:end] = start + roots(end - start, *np.nonzero(linked))
            found = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[found]), pa.array(links[found]), pa.array(key[root[found]])], ["key", "links", "root"]
            )

    return run


def text_groups(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD, tolerance: float = TOLERANCE
) -> DataFrame:
    """One row per distinct text with words: key, copies, first_id, links, class, class_id.

    `key` is the text's hash, `copies` its number of rows, `links` the number of other rows whose
    text reaches the threshold (copies included), `class` the same number for all texts that links
    connect, `class_id` the smallest doc_id among them (NULL when none of them has one).
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    profile = (
        keyed.select("key", "text")
        .mapInArrow(_profiles(width), "key long, size long, bands array<long>, sketch binary")
        .dropDuplicates(["key"])
    )
    profile = stored(profile, "profiles")
    copies = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
    texts = stored(copies.join(profile.select("key", "size"), "key"), "texts")

    banded = profile.select("key", F.explode("bands").alias("band"))
    meeting = shared_out(banded, "band", "key", F.lit(1), 512).join(profile.select("key", "sketch"), "key")
    likely = (
        meeting.select("share", "block", "across", "key", "sketch")
        .repartition("share")
        .sortWithinPartitions("share")
        .mapInArrow(_likely_links(threshold, tolerance), "a long, b long")
    )
    groups = components(likely).withColumnRenamed("node", "key")

    members = stored(groups.join(texts, "key").withColumn("weight", F.col("size") + 500), "members")
    shares = shared_out(members, "component", "key", F.col("weight"), SHARE)
    whole = keyed.select("key", "text").dropDuplicates(["key"])
    exact = (
        whole.join(shares.select("key", "copies", "share", "block", "across"), "key")
        .repartition("share")
        .sortWithinPartitions("share")
        .mapInArrow(_exact_links(width, threshold), "key long, links long, root long")
    )
    exact = stored(exact, "exact")
    links = exact.groupBy("key").agg(F.sum("links").alias("links"))
    classes = components(exact.select(F.col("key").alias("a"), F.col("root").alias("b")))
    linked = (
        texts.drop("size")
        .join(links, "key", "left")
        .join(classes.select(F.col("node").alias("key"), "component"), "key", "left")
        .withColumn("class", F.coalesce("component", "key"))
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .drop("component")
    )
    linked = stored(linked, "linked")
    return linked.join(linked.groupBy("class").agg(F.min("first_id").alias("class_id")), "class")


def similar_texts(docs: DataFrame, **settings) -> DataFrame:
    """One row per row of `docs`: doc_id, class_id, n_links, kept.

    Documents with equal class_id are connected by links of a Jaccard similarity of five-word
    shingles of 0.8 or more; n_links counts a document's direct links, exact copies included. A
    text of fewer than five words is one shingle. A text that is NULL or has no words links with
    nothing and is its own class. `kept` marks the document that stands for its class.
    Other columns of `docs` are ignored; an empty table gives an empty result.
    """
    groups = stored(text_groups(docs, **settings), "text-groups").select("key", "class_id", "links")
    rows = docs.select("doc_id", F.xxhash64("text").alias("key"))
    found = rows.join(groups, "key", "left")
    class_id = F.when(F.col("links").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return found.select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"),
    )


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` with one row for each group of similar texts; rows without words all stay.

    The row that stays is one with the text of the group's smallest doc_id.
    """
    groups = text_groups(docs, **settings)
    first = groups.groupBy("class").agg(F.min_by("key", F.struct(F.col("first_id").isNull(), "first_id", "key")).alias("key"))
    first = stored(first.select("key"), "kept-texts")
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("worded")
    keyed = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.xxhash64("text").alias("key"), worded)
    stay = keyed.where("worded").dropDuplicates(["key"]).join(first, "key", "left_semi")
    return stay.select("row.*").unionByName(keyed.where("NOT worded").select("row.*"))
