"""Whitened embeddings: principal components of equal variance, from certified eigenvalues.

Vectors become whole numbers on a fixed grid, so that copies are recognised and sums are exact. The
covariance of the distinct vectors is added up in tasks, one small matrix each. Its leading
eigenvalues are found by slicing the spectrum: for a shift s, the signs of D in LDLᵀ = V - sI tell
how many eigenvalues lie above s. Halving isolates each eigenvalue in an interval of its own, from
which Rayleigh quotient iteration converges cubically. The counts on both sides of the result
certify that it is the k-th eigenvalue and not a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
#: Eigenvalues below this share of the largest are rounding errors.
LEAST = 1e-12


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric `matrix` are greater than `shift`, by LDLᵀ with complete pivoting."""
    left = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(initial=0.0), np.finfo(float).tiny)
    positive = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        i = int(diagonal.argmax())
        off = np.abs(np.tril(left, -1))
        row, column = np.unravel_index(off.argmax(), off.shape)
        if diagonal[i] >= 0.6404 * off[row, column]:  # (1 + sqrt(17)) / 8 bounds the growth of the entries
            pivot = left[i, i] if diagonal[i] > tiny else -tiny
            positive += pivot > 0
            rest = np.delete(np.arange(len(left)), i)
            left = left[np.ix_(rest, rest)] - np.outer(left[rest, i], left[rest, i]) / pivot
        else:  # a block of two rows with a negative determinant has one eigenvalue on each side
            positive += 1
            rest = np.delete(np.arange(len(left)), [row, column])
            sides = left[np.ix_(rest, [row, column])]
            block = left[np.ix_([row, column], [row, column])]
            left = left[np.ix_(rest, rest)] - sides @ np.linalg.solve(block, sides.T)
    return int(positive)


def _rayleigh(matrix: np.ndarray, start: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near `start` and its unit vector, at right angles to the rows of `found`."""

    def clean(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        return vector / np.linalg.norm(vector)

    size = np.abs(matrix).max()
    vector, value = clean(np.random.default_rng(seed).standard_normal(len(matrix))), start
    for turn in range(50):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            onward = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            onward = np.linalg.solve(shifted + 1e-15 * size * np.eye(len(matrix)), vector)
        vector = clean(onward)
        if turn:  # the first two steps keep the shift, so that the iteration settles on the isolated eigenvalue
            value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 8 * np.finfo(float).eps * size * len(matrix) ** 0.5:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest positive eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that no double can tell apart share an interval; their vectors are then any that
    are at right angles to each other.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * (1 + 1e-9)
    floor = LEAST * top
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    counts = {top: 0, floor: above(matrix, floor)} if top else {}
    for k in range(min(most, counts.get(floor, 0))):
        # counts so far bound the k-th eigenvalue from both sides
        low = max(s for s, n in counts.items() if n > k)
        high = min(s for s, n in counts.items() if n <= k and s > low)
        narrow = 1e-3
        while True:
            while (counts[low] - counts[high] > 1 or high - low > narrow * high) and high - low > 4e-16 * top:
                middle = (low + high) / 2
                counts[middle] = above(matrix, middle)
                low, high = (middle, high) if counts[middle] > k else (low, middle)
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, k)
            slack = 1e-13 * top
            if low - slack <= value <= high + slack or high - low <= 4e-16 * top:
                break
            narrow /= 1e3  # it went to a neighbour: start nearer
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _summed(tables: DataFrame) -> np.ndarray:
    """Sum of the equally long `sums` arrays of all rows, number by number."""
    each = tables.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum"))
    return np.array([row["sum"] for row in each.orderBy("at").collect()])


def _products(center: np.ndarray, basis: np.ndarray | None = None):
    """For each task the sum of the products of all pairs of entries, after centring and, with `basis`, projection."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = _matrix(batch.column("x"), len(center)) - center
            rows = rows if basis is None else rows @ basis
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"sums": [total.ravel()]})

    return run


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """`vectors` with x, the entries as whole numbers floor(64 c) + 1000000; rows without a usable vector go.

    Unusable are vectors that are NULL or empty, hold NULL, NaN or infinity, or are of another length than most.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = vectors.where(F.coalesce(usable & (F.size(column) > 0), F.lit(False)))
    sizes = kept.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    x = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    return kept.where(F.size(column) == (sizes["size"] if sizes else 0)).withColumn("x", x)


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Each distinct vector counts once in the fit; `n` is their number. `whitened` is the centred vector's
    coordinate along the component, divided by its standard deviation; `explained` the component's
    share of the variance; `deviation` the sum over dimensions of (n x - sum)², NULL if that exceeds 64
    bits; `identity_error` the largest difference between the covariance of the whitened fit
    vectors, measured on them, and the identity. Components without variance are left out, so a
    table with fewer than two distinct vectors gives no rows. Repeated rows are all returned, and
    vec_id may be NULL. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = stored(on_grid(vectors.select("vec_id", column), column).select("vec_id", "x"), "grid-vectors")
    fit = stored(rows.groupBy("x").agg(F.lit(1).alias("one")).select("x"), "distinct-vectors")
    sums = fit.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c").alias("sum"), F.count("c").alias("n"))
    sums = sums.orderBy("at").collect()  # one row per dimension
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, total = (sums[0]["n"] if sums else 0), np.array([row["sum"] for row in sums], np.int64)
    if n < 2:
        return spark.createDataFrame([], schema)
    whole, part = total // n, (total % n) / n  # the mean without losing digits
    center = whole + part
    covariance = _summed(fit.mapInArrow(_products(center), "sums array<double>")).reshape(len(total), -1) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_eigenpairs(covariance, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    basis = (directions / np.sqrt(values)[:, None]).T
    seen = _summed(fit.mapInArrow(_products(center, basis), "sums array<double>")).reshape(len(values), -1) / n
    error = float(np.abs(seen - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                piece = batch.slice(start, 4096)
                x = _matrix(piece.column("x"), len(total))
                offset = x - whole
                coordinates = (offset - part) @ basis
                about = (n * (offset - part)) ** 2
                fits = about.sum(axis=1) < 9.2e18
                exact = ((n * offset - total % n) ** 2).sum(axis=1)
                k = len(values)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("vec_id").take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(each), n)),
                        pa.array(exact[each], mask=~fits[each]),
                        pa.array(coordinates.ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(len(each), error)),
                    ],
                    schema=pa.schema(
                        [("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64())]
                        + [(name, pa.float64()) for name in ("whitened", "explained", "identity_error")]
                    ),
                )

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, schema)
