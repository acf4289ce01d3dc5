"""Language of documents by hyperdimensional profiles.

Every letter of any script has a random vector of 4,096 signs. A run of three letters is the product (binding)
of their vectors, shifted by two, one and no places; a text or a language is the sum (bundle) of
its runs. A document's language is the one whose profile has the largest cosine with it.

The cosine's numerator is a sum over the runs of a text, so the products of a run with all
profiles are worked out once and looked up after that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import mixed, slices

SIZE = 4096
SAMPLE = 3000
UNKNOWN = "und"
#: Runs whose products a worker keeps.
MOST_RUNS = 500_000
POINT_BITS = 21
POINTS = (1 << POINT_BITS) - 1


@cache
def lower_letters() -> np.ndarray:
    """The code point of every letter's lower case, by code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        if chr(point).isalpha():
            table[point] = ord(chr(point).lower()[0])
    return table


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """The random signs of letters, worked out from their code points; 0 is the boundary of words."""
    bits = mixed(mixed(points.astype(np.uint64)[:, None]) + np.arange(SIZE // 64, dtype=np.uint64))
    return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of three symbols with a letter in the middle, and how many each text has.

    A text begins and ends at a boundary symbol, and all that stands between two words is one boundary.
    """
    texts = column.cast(pa.large_string())
    length = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    joined = "\n".join(text or "" for text in texts.to_pylist()) + "\n"
    symbols = lower_letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)].astype(np.int64)
    text = np.repeat(np.arange(len(length)), length + 1)
    kept = symbols > 0
    kept[1:] |= symbols[:-1] > 0  # the boundary after a word
    symbols, text = symbols[kept], text[kept]
    before = np.concatenate(([0], symbols[:-1]))
    after = np.concatenate((symbols[1:], [0]))
    codes = (before << POINT_BITS | symbols) << POINT_BITS | after
    inside = symbols > 0
    return codes[inside], np.bincount(text[inside], minlength=len(length))


def run_vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vectors of runs, one row each."""
    letters, place = np.unique(np.concatenate([codes >> 2 * POINT_BITS, codes >> POINT_BITS & POINTS, codes & POINTS]), return_inverse=True)
    vectors = letter_vectors(letters)
    first, second, third = place.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


class Profiles:
    """Languages and their profiles, of length 1 each, without what all languages share."""

    def __init__(self, counts: pd.DataFrame):
        """`counts`: lang, code, n (runs of the language's documents)."""
        self.names = sorted(counts["lang"].unique())
        self.vectors = np.zeros((len(self.names), SIZE))
        for row, name in enumerate(self.names):
            own = counts[counts["lang"] == name]
            for start in range(0, len(own), 4096):
                part = own.iloc[start : start + 4096]
                self.vectors[row] += part["n"].to_numpy(float) @ run_vectors(part["code"].to_numpy())
        self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True) + 1e-12
        if len(self.names) > 1:
            self.vectors -= self.vectors.mean(axis=0)
            self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True) + 1e-12


class Recogniser:
    """Looks up what each run of a text adds to its product with every profile."""

    def __init__(self, profiles: Profiles):
        self.names = profiles.names
        self.vectors = profiles.vectors.T.astype(np.float32)
        self._forget()

    def _forget(self) -> None:
        self.codes, self.products = np.zeros(0, np.int64), np.zeros((0, len(self.names)), np.float32)

    def _learn(self, codes: np.ndarray) -> None:
        if len(self.codes) > MOST_RUNS:
            self._forget()
        new = np.setdiff1d(codes, self.codes, assume_unique=True)
        products = [run_vectors(new[at : at + 1024]).astype(np.float32) @ self.vectors for at in range(0, len(new), 1024)]
        place = np.searchsorted(self.codes, new)
        self.codes = np.insert(self.codes, place, new)
        self.products = np.insert(self.products, place, np.concatenate([self.products[:0], *products]), axis=0)

    def __call__(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score by text; a text without letters is `und` with score 0."""
        codes, counts = letter_runs(column)
        distinct, place = np.unique(codes, return_inverse=True)
        self._learn(distinct)
        products = self.products[np.searchsorted(self.codes, distinct)]
        text = np.repeat(np.arange(len(counts)), counts)
        names = self.names
        if not names:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        likeness = np.stack([np.bincount(text, products[place, k], len(counts)) for k in range(len(names))], axis=1)
        best = likeness.argmax(axis=1)
        positive = np.maximum(likeness, 0)
        score = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-12)
        return [names[k] if n else UNKNOWN for k, n in zip(best, counts)], np.where(counts > 0, score, 0.0)


def fit_profiles(labelled: DataFrame, sample: int = SAMPLE) -> Profiles:
    """Profiles from about `sample` documents of each language in `labelled` (doc_id, text, lang not NULL)."""
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles(pd.DataFrame({"lang": [], "code": [], "n": []}))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1_000_000)) / 1_000_000

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, counts = letter_runs(part.column("text"))
            lang = np.repeat(part.column("lang").to_numpy(zero_copy_only=False), counts)
            table = pd.DataFrame({"lang": lang, "code": codes}).value_counts(sort=False).reset_index(name="n")
            yield pa.RecordBatch.from_pandas(table.astype({"code": "int64", "n": "int64"}), preserve_index=False)

    chosen = labelled.where(draw < F.try_element_at(share, F.col("lang"))).select("text", "lang")
    counts = chosen.mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    return Profiles(counts.toPandas())


def languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """`docs` with lang_pred and score (0 to 1); whole texts count.

    lang_pred is the language of the profile with the largest cosine, or `und` when the text is
    NULL or has no letter. score is its share of all positive cosines. Columns of `docs` with these
    names are replaced.
    """
    kept = docs.select(*[F.col(f"`{name}`") for name in docs.columns if name not in ("lang_pred", "score")])
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recognise = Recogniser(profiles)
        for part in slices(batches, "text"):
            names, score = recognise(part.column("text"))
            columns = [*part.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)
