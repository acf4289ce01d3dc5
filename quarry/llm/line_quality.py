"""Document quality from a conditional random field over lines.

Every line with a word is good or bad. What speaks for either are figures of the line and of
the lines before and after it; a linear chain links the labels of neighbouring lines. The
model is fitted on labelled documents, whose lines all count as the document's label. For any
document, forward-backward gives each line's marginal probability of being good, and the mean of
these, weighted by the lines' bytes, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import shingles, slices, span_hashes, text_bytes, word_spans

SAMPLE = 4000
EPOCHS = 200
KINDS = np.zeros((6, 256), np.float32)
for _row, _bytes in enumerate((b"#*$%&|<>", b"!?", b".,;:'\"()-", bytes(range(65, 91)), bytes(range(48, 58)))):
    KINDS[_row, list(_bytes)] = 1
KINDS[5, 128:] = 1


@dataclass
class LineField:
    """Weights of a line's figures (after scaling) and of the four pairs of neighbouring labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray


def line_figures(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Figures of every line that has a word, its bytes, and the number of such lines of each text."""
    data, bounds = text_bytes(column)
    starts, ends, words = word_spans(data, bounds)
    if not len(starts):
        return np.zeros((0, 11), np.float32), np.zeros(0), words
    text = np.repeat(np.arange(len(words)), words)
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    line = breaks[starts] + text  # a new line or a new text begins a new number
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
    last = np.append(first[1:], len(starts)) - 1
    count = np.diff(np.append(first, len(starts))).astype(np.float32)
    size = (ends[last] - starts[first]).astype(np.float32)

    hashes = span_hashes(data, starts, ends)
    again = np.zeros(len(starts), np.float32)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    grams, number = shingles(hashes, words, 5)
    owner = np.repeat(np.arange(len(words)), number)
    order = np.lexsort((grams, owner))
    same = (np.diff(grams[order]) == 0) & (np.diff(owner[order]) == 0)
    twice = np.zeros(len(grams), np.float32)
    twice[order[1:][same]] = 1
    twice[order[:-1][same]] = 1
    repeated = np.zeros(len(starts), np.float32)
    repeated[np.arange(len(grams)) + np.repeat(np.cumsum(words - number) - (words - number), number)] = twice

    figures = np.empty((len(first), 11), np.float32)
    for k, kind in enumerate(KINDS):
        sums = np.concatenate(([0], np.cumsum(kind[data], dtype=np.float64)))
        figures[:, k] = (sums[ends[last]] - sums[starts[first]]) / size
    figures[:, 6] = np.add.reduceat(again, first) / count
    figures[:, 7] = np.add.reduceat(repeated, first) / count
    figures[:, 8] = np.log1p(count)
    figures[:, 9] = np.add.reduceat((ends - starts).astype(np.float32), first) / count / 10
    figures[:, 10] = np.add.reduceat((ends - starts < 3).astype(np.float32), first) / count
    return figures, size, np.bincount(text[first], minlength=len(words))


def with_neighbours(figures: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's figures, those of the line before and after it (0 at a text's ends), and a constant 1."""
    wide = np.zeros((len(figures), 3 * figures.shape[1] + 1), np.float32)
    wide[:, : figures.shape[1]] = figures
    wide[:, -1] = 1
    text = np.repeat(np.arange(len(lines)), lines)
    same = (text[1:] == text[:-1])[:, None]
    wide[1:, figures.shape[1] : 2 * figures.shape[1]] = figures[:-1] * same
    wide[:-1, 2 * figures.shape[1] : -1] = figures[1:] * same
    return wide


def messages(own: np.ndarray, lines: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward (own line included) and backward log-odds of "good" for every line.

    `own` are the lines' log-odds by themselves, `pairs[i, j]` the weight of label i before label j.
    """
    order = np.argsort(-lines, kind="stable")
    length, first = lines[order], (np.cumsum(lines) - lines)[order]
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")
    forward, backward = own.astype(np.float64), np.zeros(len(own))
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        a = forward[at - 1]
        forward[at] += np.logaddexp(pairs[0, 1], pairs[1, 1] + a) - np.logaddexp(pairs[0, 0], pairs[1, 0] + a)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        b = own[at] + backward[at]
        backward[at - 1] = np.logaddexp(pairs[1, 0], pairs[1, 1] + b) - np.logaddexp(pairs[0, 0], pairs[0, 1] + b)
    return forward, backward


def good(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def fitted(figures: np.ndarray, lines: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS) -> LineField:
    """The field with the largest penalised likelihood of `labels` (0 or 1 by text), by gradient steps."""
    mean, scale = figures.mean(axis=0), figures.std(axis=0) + 1e-6
    wide = with_neighbours((figures - mean) / scale, lines)
    truth = np.repeat(labels, lines).astype(np.float64)
    text = np.repeat(np.arange(len(lines)), lines)
    joined = np.flatnonzero(text[1:] == text[:-1])
    weights = np.zeros(wide.shape[1] + 4)
    seen = np.zeros(4)
    np.add.at(seen, (2 * truth[joined] + truth[joined + 1]).astype(int), 1)
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for epoch in range(1, epochs + 1):
        pairs = weights[-4:].reshape(2, 2)
        own = wide @ weights[:-4]
        forward, backward = messages(own, lines, pairs)
        a, b = forward[joined], own[joined + 1] + backward[joined + 1]
        both = np.stack([pairs[0, 0] + 0 * a, pairs[0, 1] + b, pairs[1, 0] + a, pairs[1, 1] + a + b])
        both = np.exp(both - both.max(axis=0))
        expected = (both / both.sum(axis=0)).sum(axis=1)
        step = np.concatenate([wide.T @ (truth - good(forward + backward)), seen - expected]) / len(lines) - 0.01 * weights
        speed, size = 0.9 * speed + 0.1 * step, 0.99 * size + 0.01 * step**2
        weights += 0.1 * (speed / (1 - 0.9**epoch)) / (np.sqrt(size / (1 - 0.99**epoch)) + 1e-8)
    return LineField(mean, scale, weights[:-4], weights[-4:].reshape(2, 2))


def quality(field: LineField, column: pa.Array) -> np.ndarray:
    """Length-weighted mean probability of good lines by text; 0 for texts without words."""
    figures, size, lines = line_figures(column)
    own = with_neighbours((figures - field.mean) / field.scale, lines) @ field.weights
    forward, backward = messages(own, lines, field.pairs)
    text = np.repeat(np.arange(len(lines)), lines)
    total = np.bincount(text, size, len(lines))
    score = np.bincount(text, size * good(forward + backward), len(lines)) / np.maximum(total, 1)
    return np.clip(score, 0, 1)


def fit_line_field(labelled: DataFrame, sample: int = SAMPLE) -> LineField:
    """A field fitted on at most `sample` rows of `labelled` (text, label 0 or 1), taken as they come.

    Without rows, or with one label only, the field knows nothing and scores every worded text 0.5.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            figures, _, lines = line_figures(part.column("text"))
            ends = np.concatenate(([0], np.cumsum(lines))).astype(np.int32) * figures.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part.column("label").cast(pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(figures.ravel()))],
                ["label", "figures"],
            )

    rows = labelled.where("label IN (0, 1)").select("text", "label").limit(sample)
    rows = rows.mapInArrow(run, "label int, figures array<float>").toArrow().combine_chunks()
    labels = rows.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        return LineField(np.zeros(11), np.ones(11), np.zeros(34), np.zeros((2, 2)))
    values = rows.column("figures").combine_chunks()
    figures = values.flatten().to_numpy().reshape(-1, 11)
    return fitted(figures, np.diff(values.offsets.to_numpy()) // 11, labels)


def line_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """One row per row of `docs`: doc_id and score (0 to 1, higher: better); whole texts count.

    A text that is NULL or has no words scores 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            score = pa.array(quality(field, part.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), score], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def third(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that is kept out of every fit."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(text, label) of at most `sample` labelled documents outside the held-out third, chosen by a hash."""
    chosen = labels.where(~third() & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
