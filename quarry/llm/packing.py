"""Packing of documents into training sequences of a fixed number of tokens.

Full windows of a long document become sequences of their own. What is left of each document
is placed as a whole, in the order of arrival, by the sum-of-squares rule: among all fill
levels that can take it (an empty window included), it goes to the level for which the sum of
squared numbers of partly filled windows per level becomes smallest. That keeps many different
levels open, so that later pieces find an exact fit. Only the number of windows of each level
is needed to decide, in one array of `length` numbers.

When a partition ends, its partly filled windows are closed: the emptiest ones are cut up to
fill the fullest, so that one window of each partition at most is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoding import encoder, with_end
from quarry.llm.words import slices

LENGTH = 2048
END = 1
TOKENIZER = "word_bpe_49k.json"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


class Windows:
    """Partly filled windows by fill level, for pieces that are placed whole."""

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)  # partly filled windows of each level
        self.open: list[list[int]] = [[] for _ in range(length)]
        self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """(window, offset) for a piece of `size` tokens, 0 < size < length."""
        room = self.length - size
        # A window that moves from level a to level b changes the sum of squares by 2 * (count[b] - count[a] + 1);
        # an empty window and a full one count at no level.
        change = self.count[size:] - self.count[: room + 1] + 1.0
        change[0] = self.count[size] + 0.5
        change[room] = 0.5 - self.count[room]
        change[1:][self.count[1 : room + 1] == 0] = np.inf
        level = int(change.argmin())
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
        else:
            window, self.made = self.made, self.made + 1
        if level + size < self.length:
            self.open[level + size].append(window)
            self.count[level + size] += 1
        return window, level


def closed(levels: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """How partly filled windows (window: level) are joined so that one at most stays partly filled.

    Moves (from window, from offset, tokens, to window, to offset), taken from the ends of the emptiest windows.
    """
    by_level = sorted(levels, key=lambda w: (-levels[w], w))
    fill, moves = dict(levels), []
    low, high = len(by_level) - 1, 0
    while high < low:
        to, source = by_level[high], by_level[low]
        size = min(length - fill[to], fill[source])
        moves.append((source, fill[source] - size, size, to, fill[to]))
        fill[to] += size
        fill[source] -= size
        high += fill[to] == length
        low -= fill[source] == 0
    return moves


def _packed(path: str, length: int, end: int, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = encoder(path), Windows(length)
        full = 0  # sequences that hold one full piece; they get odd numbers, mixed windows even ones
        waiting: dict[int, list[tuple]] = {}  # pieces of windows that are not full

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            values = [[len(r[3]), zlib.crc32(r[3])] for r in rows]
            columns = [
                [r[0] for r in rows], [r[1] for r in rows], [v[0] for v in values], [v[1] for v in values],
                [r[2] for r in rows], [part << 33 | r[4] for r in rows], [r[5] for r in rows],
            ]
            arrays = [pa.array(c, pa.int64()) for c in columns]
            ids = [r[3].view(np.int32) for r in rows] if with_ids else [None] * len(rows)
            return pa.RecordBatch.from_arrays([*arrays, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"])

        part = None
        for texts in slices(batches, "text"):
            part = texts.column("part")[0].as_py() if part is None else part
            ids, counts = with_end(*encode(texts.column("text")), end)
            rows, first = [], 0
            for doc_id, tokens in zip(texts.column("doc_id").to_pylist(), counts.tolist()):
                own = ids[first : first + tokens]
                first += tokens
                whole = tokens - tokens % length
                for start in range(0, whole, length):
                    rows.append((doc_id, start, tokens, own[start : start + length], 2 * full + 1, 0))
                    full += 1
                if whole < tokens:
                    window, offset = windows.place(tokens - whole)
                    waiting.setdefault(window, []).append((doc_id, whole, tokens, own[whole:].copy(), 2 * window, offset))
                    if offset + tokens - whole == length:
                        rows += waiting.pop(window)
            yield batch(rows)
        if waiting:
            moves = closed({w: sum(len(r[3]) for r in rows) for w, rows in waiting.items()}, length)
            for source, at, size, to, offset in moves:
                waiting[to] += _cut(waiting[source], at, size, to, offset)
            yield batch([row for rows in waiting.values() for row in rows])

    return run


def _cut(rows: list[tuple], at: int, size: int, to: int, offset: int) -> list[tuple]:
    """Take the last `size` tokens, from position `at` on, out of a window's pieces, and place them in window `to`."""
    moved = []
    while rows and rows[-1][5] + len(rows[-1][3]) > at:
        doc_id, start, tokens, ids, sequence, own = rows.pop()
        keep = max(0, at - own)
        if keep:
            rows.append((doc_id, start, tokens, ids[:keep], sequence, own))
        moved.append((doc_id, start + keep, tokens, ids[keep:], 2 * to, offset + max(own, at) - at))
    return moved[::-1]


def packed_documents(
    docs: DataFrame, tokenizers: str | None = None, length: int = LENGTH, end: int = END, with_ids: bool = True
) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most `length` tokens.

    Columns: doc_id, start (tokens of the document before the piece), length, ids_crc32 (of the ids
    as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset, and ids (NULL unless
    `with_ids`). A document is its text's ids and the id `end`; NULL and empty texts are that id alone.
    Every row of `docs` is packed, repeated ones and those without a doc_id too. `tokenizers` is the
    folder of tokenizer files (by default the environment variable TOKENIZER_DIR).

    Rows are packed in the order in which they are read, each partition by itself.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    return rows.mapInArrow(_packed(path, length, end, with_ids), PIECES)
