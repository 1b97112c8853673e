"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The covariance is summed up by Spark. Its eigenvectors come from spectral divide and conquer:
the polar factor of the covariance less a shift has an eigenvalue of 1 for every eigenvalue above
the shift, and -1 below, so it gives a projector for each side. Each side is split again until
single directions are left. Polar factors are found by the QR-based dynamically weighted Halley
iteration (QDWH), which needs no inverse and six steps at most. These matrices have the embeddings'
width, whatever the number of rows. The components are broadcast and applied to every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.components import stored

SCALE = 256
COMPONENTS = 4
BATCH_ROWS = 4096
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by QDWH iteration."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = max(1 / np.linalg.norm(np.linalg.pinv(x)), np.finfo(float).eps)
    for _ in range(60):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(low * (a + b * square) / (1 + c * square), 1.0)
        if np.linalg.norm(x - before) <= 1e-14 * size:
            break
    return x


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift; None if all eigenvalues are alike."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size))
    if spread <= 1e-15 * size * np.linalg.norm(matrix):
        return None
    # Unless all are equal, eigenvalues lie on both sides of the mean, at least spread / (2 * size) away.
    # A shift that meets an eigenvalue leaves it without a sign, so another one is taken.
    for part in (0, 0.4, -0.4, 0.7, -0.7, 0.2, -0.2):
        sign = polar(matrix - (mean + part * spread / (2 * size)) * np.eye(size))
        if abs(np.linalg.norm(sign) ** 2 - size) < 1e-6:
            break
    above = int(np.clip(round((size + np.trace(sign)) / 2), 1, size - 1))
    projector = (np.eye(size) + sign) / 2
    start = np.random.default_rng(size).standard_normal((size, size))
    start[:, :above], start[:, above:] = projector @ start[:, :above], start[:, above:] - projector @ start[:, above:]
    upper, _ = np.linalg.qr(projector @ np.linalg.qr(start[:, :above])[0])
    basis, _ = np.linalg.qr(np.hstack([upper, start[:, above:]]))
    return basis[:, :above], basis[:, above:]


def eigenvectors(matrix: np.ndarray, count: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` largest eigenvalues, as columns in falling order."""
    halves = split(matrix) if len(matrix) > 1 else None
    if halves is None:
        return np.eye(len(matrix))[:, :count]
    found = []
    for basis in halves:
        if count > 0:
            found.append(basis @ eigenvectors(basis.T @ matrix @ basis, count))
            count -= found[-1].shape[1]
    return np.hstack(found)


def entries(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: each usable vector, scaled and rounded down."""
    usable = "embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('inf'))"
    return vectors.where(usable).select(
        "vec_id", F.expr(f"transform(embedding, c -> CAST(floor({SCALE} * CAST(c AS DOUBLE)) AS BIGINT))").alias("x"))


def summed(fit: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum a matrix over all rows: each task sums its own, Spark adds them up entry by entry.

    As many numbers reach the driver as the matrix has entries.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                value = values(entries(batch.column("x").slice(at, BATCH_ROWS)))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    rows = fit.mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum(
        F.col("value").cast("decimal(38,0)" if kind == "long" else kind)).alias("value")).orderBy("at").collect()
    return np.array([int(r["value"]) if kind == "long" else r["value"] for r in rows],
                    object if kind == "long" else float)


def whitened_vectors(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whiten each row of ``vec_id, embedding``: one row for each vector and component.

    Entries become whole numbers, floor(256 * entry). Components are fitted on the distinct vectors,
    ``n`` of them, so that copies have no weight. ``deviation`` is the sum of squares of n * x less the
    vectors' sum, ``explained`` a component's share of the variance, ``identity_error`` how far the
    whitened vectors' covariance is from the identity.

    Vectors that are NULL or hold NULL or non-finite entries are left out. Repeated rows each stay.
    A component without variance can't be whitened and has no rows, so equal vectors alone, or no
    vectors, give an empty table. All vectors have the same length. A deviation beyond the range of
    long is NULL. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = whole_numbers(vectors)
    nothing = spark.createDataFrame([], f"vec_id {kind}, {RESULT}")
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    if n < 2:
        return nothing
    sums = summed(fit, lambda x: x.sum(0), "long")
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    def squares(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return y.T @ y

    width = len(sums)
    covariance = summed(fit, squares, "double").reshape(width, width) / n
    basis = eigenvectors((covariance + covariance.T) / 2, min(count, width))
    variances = np.einsum("ij,ik,kj->j", basis, covariance, basis)
    real = variances > 1e-12 * np.trace(covariance)
    if not real.any():
        return nothing
    basis, variances = basis[:, real], variances[real]
    explained = variances / np.trace(covariance)
    weights = spark.sparkContext.broadcast(basis / np.sqrt(variances))

    def whitened_squares(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ weights.value
        return y.T @ y

    kept = len(variances)
    error = float(np.abs(summed(fit, whitened_squares, "double").reshape(kept, kept) / n - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                x = entries(part.column("x"))
                # Whole-number arithmetic wraps around, but is exact wherever the result fits.
                parts = n * (x - whole) - rest
                fits = ((n * centred(x)) ** 2).sum(1) < 2.0 ** 63
                size = part.num_rows * kept
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(np.repeat(np.arange(part.num_rows), kept))),
                     pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), part.num_rows)),
                     pa.array(np.full(size, n)),
                     pa.array(np.repeat((parts * parts).sum(1), kept), mask=np.repeat(~fits, kept)),
                     pa.array((centred(x) @ weights.value).ravel()), pa.array(np.tile(explained, part.num_rows)),
                     pa.array(np.full(size, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, f"vec_id {kind}, {RESULT}")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding in ``folder``."""
    return whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
