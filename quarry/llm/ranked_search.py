"""The best documents for each of many queries, without scoring all documents.

1. Every text is cut into terms once. What remains of a document is its id, its number of terms,
   and how often it holds each term of the queries. Sums over all documents give the weights.
2. Documents are searched in blocks, in the order of their ids. Each query term has a posting list
   of the block's documents with it and of what the term adds to their score (its impact), and over all
   lists lies a sparse table, which tells the largest impact in any stretch of a list at once.
3. A query starts with the whole block as one interval. The sum of its terms' largest impacts within
   an interval bounds every score there. The intervals with the highest bounds are split at the
   document with the largest impact, which is scored exactly; what lies left and right of it
   gets new bounds. The search ends when no bound can beat the query's worst result so far.

The first intervals of all queries are split together, and more of each query with every turn, so that
NumPy works on whole arrays. A task carries its results from block to block, which keeps the limits high.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.words import slices, span_hashes, text_bytes, word_spans

MOST = 10
SLICE_BYTES = 1 << 19
QUERY_BYTES = 4 << 20
#: Entries of the table that finds a document's place in every posting list of a block.
TABLE = 1 << 23
#: Intervals that are split in one turn, unless there are more queries than a fourth of it.
MOST_SPLITS = 1 << 14
NO_ID = np.iinfo(np.int64).max
#: Lower case for A-Z, and a space for every ASCII character that is neither a letter nor a digit.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, text after text, and how many each text has."""
    data, bounds = text_bytes(column)
    data = FOLDED[data]
    starts, ends, counts = word_spans(data, bounds)
    return span_hashes(data, starts, ends), counts


def _term_counts(vocabulary: np.ndarray):
    """For each document its number of terms and, for those in `vocabulary`, their places there and counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, counts = term_hashes(part.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            text = np.repeat(np.arange(len(counts)), counts)
            known = vocabulary[place] == hashes
            both, times = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
            bounds = np.searchsorted(both, np.arange(len(counts) + 1) * len(vocabulary)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array((both % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(times.astype(np.int32))),
                ],
                ["doc_id", "n", "terms", "times"],
            )

    return run


def _frequencies(size: int):
    """In how many documents each term occurs, one row per task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_pydict({"df": [total]})

    return run


class Block:
    """Posting lists of a block of documents, with the largest impact of any stretch at hand."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int, terms: int):
        order = np.lexsort((doc, term))
        self.doc, self.impact, self.documents = doc[order], impact[order], documents
        # row t, column d: number of postings before document d in the list of term t, all lists before it included
        before = np.zeros((terms, documents + 1), np.int32)
        before[term, doc + 1] = 1
        np.cumsum(before, axis=1, out=before)
        before += (np.cumsum(before[:, -1]) - before[:, -1])[:, None].astype(np.int32)
        self.before = before
        levels = int(np.bincount(term).max(initial=1)).bit_length()
        self.best = np.empty((levels, len(order)), np.int32)
        self.best[0] = np.arange(len(order))
        for k in range(1, levels):
            step = 1 << (k - 1)
            left, right = self.best[k - 1, :-step], self.best[k - 1, step:]
            self.best[k] = self.best[k - 1]
            self.best[k, :-step] = np.where(self.impact[right] > self.impact[left], right, left)

    def largest(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest impact of each term among documents `low` to `high`, and its document; 0 and `low` if none has it."""
        start, end = self.before[term, low], self.before[term, high + 1]
        has = np.flatnonzero(end > start)
        start, end = start[has], end[has]
        level = np.frexp(end - start)[1] - 1
        first, second = self.best[level, start], self.best[level, end - (1 << level)]
        top = np.where(self.impact[second] > self.impact[first], second, first)
        impact, doc = np.zeros(len(term), np.int64), low.copy()
        impact[has], doc[has] = self.impact[top], self.doc[top]
        return impact, doc


class Search:
    """Results of all queries so far, made better by one block of documents after another."""

    def __init__(self, bounds: np.ndarray, term: np.ndarray, times: np.ndarray, most: int):
        """Query q has the distinct terms term[bounds[q]:bounds[q + 1]], each `times` times; every query has one at least."""
        self.bounds, self.term, self.times, self.most = bounds, term, times, most
        self.score = np.zeros((len(bounds) - 1, most), np.int64)
        self.id = np.full((len(bounds) - 1, most), NO_ID)

    def _bounded(self, block: Block, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bound of each interval, and the document with the largest impact in it."""
        size = self.bounds[query + 1] - self.bounds[query]
        first = np.cumsum(size) - size
        interval = np.repeat(np.arange(len(query)), size)
        at = np.arange(size.sum()) - first[interval] + self.bounds[query][interval]
        impact, doc = block.largest(self.term[at], low[interval], high[interval])
        impact *= self.times[at]
        top = np.flatnonzero(impact == np.maximum.reduceat(impact, first)[interval])
        return np.add.reduceat(impact, first), doc[top[np.searchsorted(top, first)]]

    def _add(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        touched = np.unique(query)
        every = np.concatenate([np.repeat(touched, self.most), query])
        scores = np.concatenate([self.score[touched].ravel(), score])
        ids = np.concatenate([self.id[touched].ravel(), doc_id])
        order = np.lexsort((ids, -scores, every))
        place = np.arange(len(order)) - np.searchsorted(every[order], every[order])
        kept = order[place < self.most]
        self.score[touched], self.id[touched] = scores[kept].reshape(-1, self.most), ids[kept].reshape(-1, self.most)

    def add(self, block: Block, doc_id: np.ndarray) -> None:
        """Search a block whose documents have the rising ids `doc_id`."""
        query = np.arange(len(self.bounds) - 1)
        low, high = np.zeros(len(query), np.int64), np.full(len(query), block.documents - 1)
        bound, split = self._bounded(block, query, low, high)
        width = 4
        while True:
            worst, last = self.score[query, -1], self.id[query, -1]
            open_ = (bound > worst) | ((bound == worst) & (bound > 0) & (doc_id[low] < last))
            query, low, high, bound, split = (x[open_] for x in (query, low, high, bound, split))
            if not len(query):
                return
            order = np.lexsort((low, -bound, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            now, later = order[place < width], order[place >= width]
            q, at = query[now], split[now]
            touched = len(np.unique(q))
            sides = [(q, low[now], at - 1), (q, at + 1, high[now])]
            new = [np.concatenate(x) for x in zip(*[[x[side[1] <= side[2]] for x in side] for side in sides])]
            score, _ = self._bounded(block, q, at, at)
            self._add(q[score > 0], score[score > 0], doc_id[at[score > 0]])
            query, low, high = (np.concatenate([old[later], x]) for old, x in zip((query, low, high), new))
            bounds = self._bounded(block, *new) if len(new[0]) else (new[0], new[0])
            bound, split = (np.concatenate([old[later], x]) for old, x in zip((bound, split), bounds))
            width = min(2 * width, max(4, MOST_SPLITS // max(1, touched)))


def _small(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _searched(search: tuple, weight: np.ndarray, documents: int, terms: int):
    """The best documents of a task for each query."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*search)
        for batch in _small(batches, max(64, TABLE // len(weight))):
            order = np.argsort(ids := batch.column("doc_id").to_numpy())
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            size = batch.column("terms").value_lengths().to_numpy()
            term, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
            length = 25 + 75 * batch.column("n").to_numpy() * documents // terms
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, size)))
            if len(term):
                found.add(Block(np.repeat(place, size), term, impact, len(order), len(weight)), ids[order])
        query, place = np.nonzero(found.score)
        yield pa.RecordBatch.from_pydict(
            {"query": query.astype(np.int32), "doc_id": found.id[query, place], "score": found.score[query, place]}
        )

    return run


def _first(found: DataFrame, most: int, *by: Column | str) -> DataFrame:
    """The `most` best rows for each `by`, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _ranked(docs: DataFrame, items: list, most: int) -> DataFrame | None:
    """query (place in `items`), rank, doc_id and score; None if no item has a term."""
    hashes, counts = term_hashes(pa.array([item["text"] for item in items], pa.string()))
    if not len(hashes):
        return None
    vocabulary, place = np.unique(hashes, return_inverse=True)
    filled = np.flatnonzero(counts)
    query = np.repeat(np.arange(len(filled)), counts[filled])
    pairs, times = np.unique(query * len(vocabulary) + place, return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(filled) + 1) * len(vocabulary))

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _term_counts(vocabulary), "doc_id long, n long, terms array<int>, times array<int>"
    )
    counted = stored(counted, "term-counts")
    documents, terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not terms:
        return None
    df = counted.select("terms").mapInArrow(_frequencies(len(vocabulary)), "df array<long>").select(F.posexplode("df").alias("term", "df"))
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in df.groupBy("term").agg(F.sum("df").alias("df")).collect():  # one row per term of the queries
        frequency[row["term"]] = row["df"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)

    search = (bounds, pairs % len(vocabulary), times, most)
    named = counted.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    found = named.mapInArrow(_searched(search, weight, documents, terms), "query int, doc_id long, score long")
    found = found.withColumn("part", F.floor(F.sqrt(F.spark_partition_id())))
    best = _first(_first(found, most, "query", "part"), most, "query")
    numbers = F.array(*[F.lit(int(k)) for k in filled]) if len(filled) < len(items) else None
    return best if numbers is None else best.withColumn("query", F.get(numbers, F.col("query")))


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = MOST) -> DataFrame:
    """The `most` documents with the highest score above 0 for each query: item_id, rank, doc_id, score.

    A term is a run of letters and digits, any other character beyond ASCII included; only A-Z are lowered.
    With N documents that have terms, L terms in all of them, n in one, and df documents holding a
    term, the term weighs w = floor(1000 ln((2N + 2) / (2 df + 1))) and adds, for tf occurrences,
    w * (10^9 tf div (1000 tf + 8 m)) with m = 25 + 75 n N div L, as often as the query repeats it.
    Equal scores rank by doc_id.

    `docs` has doc_id and text, `queries` item_id and text; other columns are ignored. A NULL text has
    no terms, and a query without terms no results. Documents without an id count in N, L and df but are
    not ranked. A query repeated with its id and text counts once. Queries are searched together in
    sets of about QUERY_BYTES of text, each of which reads all documents.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = -(-size // QUERY_BYTES)
    kind = queries.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for k in range(sets):
        items = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == k).orderBy("item_id", "text").collect()
        best = _ranked(docs, items, most)
        if best is not None:
            names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], f"query int, item_id {kind}")
            results = results.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return results
