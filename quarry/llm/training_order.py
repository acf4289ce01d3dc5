"""Token sequences in a keyed random order, in shards that a trainer reads from front to back.

Every sequence gets a global slot from a permutation with a key: a Feistel network on the
smallest even number of bits that holds all numbers, walked on (cycle-walking) until the result is
in range. No list of all sequences is shuffled or stored: a sequence's slot follows from its own
number. Ranges of slots are the shards. A shard is a file of records of one fixed size, sorted by
slot, so a trainer can go on from any record by its place in the file.

A sequence's number is that of its partition and its place there. Numbers of short partitions are
left out, so slots have gaps; `position` counts the sequences without them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import encoder, with_end
from quarry.llm.stored import new_folder
from quarry.llm.words import mixed, slices

LENGTH = 2048
END = 1
KEY = 2026
TOKENIZER = "word_bpe_49k.json"
SHARD_BYTES = 16 << 20
PER_PARTITION = 1 << 32
HEADER = np.dtype([("slot", "<u8"), ("tokens", "<u4")])


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. count - 1 puts each of `numbers`."""
    half = max(1, -(-(count - 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    keys = mixed(np.arange(1, 7, dtype=np.uint64) + np.uint64(key) * np.uint64(1 << 8))
    result = numbers.astype(np.uint64)
    walking = np.ones(len(result), bool)
    while walking.any():
        left, right = result[walking] >> np.uint64(half), result[walking] & low
        for round_key in keys:
            left, right = right, left ^ (mixed(right ^ round_key) & low)
        result[walking] = left << np.uint64(half) | right
        walking = result >= np.uint64(count)
    return result


def record_type(length: int) -> np.dtype:
    """A record: slot, number of tokens before the padding, ids of 16 bits, and a line feed."""
    return np.dtype([*HEADER.descr, ("ids", "<u2", (length,)), ("end", "u1")])


def _sequences(path: str, length: int, end: int, key: int, partitions: int):
    """Fixed-size records of all token sequences of a partition, without the final line feed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rest, made, part = encoder(path), np.zeros(0, np.uint32), 0, 0

        def records(ids: np.ndarray, tokens: int) -> pa.RecordBatch:
            rows = np.zeros(len(ids) // length, record_type(length))
            numbers = np.arange(made, made + len(rows), dtype=np.uint64) + np.uint64(part * PER_PARTITION)
            rows["slot"] = permuted(numbers, partitions * PER_PARTITION, key)
            rows["tokens"], rows["ids"] = tokens, ids.reshape(-1, length)
            values = [row.tobytes()[:-1] for row in rows]
            return pa.RecordBatch.from_arrays([pa.array(rows["slot"].astype(np.int64)), pa.array(values, pa.binary())], ["slot", "record"])

        for texts in slices(batches, "text"):
            part = texts.column("part")[0].as_py()
            ids = np.concatenate([rest, with_end(*encode(texts.column("text")), end)[0]])
            whole = len(ids) - len(ids) % length
            yield records(ids[:whole], length)
            rest, made = ids[whole:], made + whole // length
        if len(rest):
            yield records(np.pad(rest, (0, length - len(rest)), constant_values=end), len(rest))

    return run


def write_shards(
    docs: DataFrame, folder: str, tokenizers: str | None = None, length: int = LENGTH, end: int = END, key: int = KEY
) -> None:
    """Write the texts of `docs` as token sequences to the new `folder`, one file per shard.

    All texts of a partition, each followed by the id `end`, are cut into sequences of `length` ids; the
    last one is padded with `end`. NULL and empty texts are that id alone. The vocabulary must have
    no more than 65,536 ids.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    partitions = max(1, docs.rdd.getNumPartitions())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    width = -(-partitions * PER_PARTITION // shards)
    rows = docs.select("text", F.spark_partition_id().alias("part"))
    sequences = rows.mapInArrow(_sequences(path, length, end, key, partitions), "slot long, record binary")
    dealt = sequences.repartitionById(shards, F.floor(F.col("slot") / width).cast("int")).sortWithinPartitions("slot")
    dealt.select(F.col("record").cast("string").alias("value")).write.text(folder)


def read_shards(spark: SparkSession, folder: str, length: int = LENGTH) -> DataFrame:
    """The sequences of a folder: slot, position (from 0, without gaps), shard, record, n_tokens, ids_crc32, ids."""
    schema = "shard string, record long, slot long, n_tokens int, ids_crc32 long, ids array<int>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                every = np.frombuffer(content.as_buffer(), record_type(length))
                for start in range(0, len(every), 1024):
                    rows = every[start : start + 1024]
                    ids = np.ascontiguousarray(rows["ids"])
                    ends = np.arange(len(rows) + 1, dtype=np.int32) * length
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path.rsplit("/", 1)[-1]] * len(rows), pa.string()),
                            pa.array(np.arange(start, start + len(rows))),
                            pa.array(rows["slot"].astype(np.int64)),
                            pa.array(rows["tokens"].astype(np.int32)),
                            pa.array([zlib.crc32(own) for own in ids], pa.int64()),
                            pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.ravel().astype(np.int32))),
                        ],
                        ["shard", "record", "slot", "n_tokens", "ids_crc32", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    sizes = files.select(F.element_at(F.split("path", "/"), -1).alias("shard"), (F.col("length") / record_type(length).itemsize).cast("long").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))  # one row per file
    rows = files.select("path", "content").mapInArrow(run, schema).join(before, "shard")
    return rows.select("slot", (F.col("before") + F.col("record")).alias("position"), "shard", "record", "n_tokens", "ids_crc32", "ids")


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """Write `docs` as shards to a new shared folder and return what was read back from them."""
    folder = new_folder(docs.sparkSession, "shards")
    write_shards(docs, folder, **settings)
    return read_shards(docs.sparkSession, folder, settings.get("length", LENGTH))
