"""Whitening of embeddings: centred, decorrelated and scaled to unit variance.

The principal components come from a QR decomposition of the centred rows, not
from their covariance, whose rounding would blur small components. Shifted
CholeskyQR needs only sums over the rows: a pass adds up the Gram matrix of the
rows, its Cholesky factor R turns them into nearly orthogonal ones by a
triangular solve, and two further passes over the solved rows remove what is
left. The product of the three factors is the R of the rows themselves; its
singular value decomposition gives components and variances. Only matrices of
the vectors' own width reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stormline.llm.frames import corpus_table
from stormline.llm.vectors import finite_vectors, matrix

SCALE, OFFSET = 1024.0, 100_000


@dataclass(frozen=True)
class Whitening:
    """Sums of the fitted integer vectors, and their components by falling variance (across)."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the difference is formed in whole numbers, so that nothing is lost to the offset."""
        return (self.n * x - self.sums).astype(np.float64) / self.n

    def project(self, x: np.ndarray, n_components: int) -> np.ndarray:
        """Coordinates of unit variance; NaN along a component without variance."""
        spread = np.sqrt(self.variances[:n_components])
        flat = spread <= np.sqrt(self.variances[0]) * len(self.variances) * 1e-14 if len(spread) else spread > 0
        return self.centred(x) @ self.components[:, :n_components] / np.where(flat, np.nan, spread)


def scaled(values: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * values).astype(np.int64) + OFFSET


def added_up(rows: DataFrame, vector: str, length: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``part``, which gets slices of integer vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(scaled(matrix(batch.column(0), length))) for batch in batches if batch.num_rows]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()], "type": [total.dtype.str]})

    found = rows.select(f"`{vector}`").mapInArrow(sums, "sums binary, type string")
    return found.rdd.map(lambda r: np.frombuffer(r["sums"], r["type"])).treeReduce(np.add)


def upper_cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """R with R'R = gram + shift * I; the shift grows until rounding leaves the matrix positive."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny))


def fit_whitening(rows: DataFrame, vector: str, length: int) -> Whitening:
    """Fit on every row of a table of whole vectors (see ``finite_vectors``) that has at least one."""
    first = added_up(rows, vector, length, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(first[-1]), first[:-1]
    mean_only = Whitening(n, sums, np.eye(length), np.ones(length))
    factor = np.eye(length)
    for step in range(3):

        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            solved = np.linalg.solve(factor.T, mean_only.centred(x).T)
            return (solved @ solved.T).ravel()

        total = added_up(rows, vector, length, gram).reshape(length, length)
        if not total.any():  # all rows are equal
            factor = np.zeros((length, length))
            break
        # the first shift exceeds the rounding of the sums, so that ill-conditioned rows still have a factor
        shift = 11 * length * (n + length + 1) * np.finfo(float).eps * np.trace(total) if step == 0 else 0.0
        factor = upper_cholesky(total, shift) @ factor
    _, singular, components = np.linalg.svd(factor)
    return Whitening(n, sums, components.T, singular**2 / n)


def whiten(table: DataFrame, vector: str = "embedding", key: str = "vec_id", n_components: int = 8) -> DataFrame:
    """Whitened coordinates of every row with a whole vector, one row per component.

    ``deviation`` is the squared distance from the mean, times n squared, in whole
    numbers (NULL beyond 64 bits). ``identity_error`` says how far the coordinates'
    covariance is from the identity. Along a component without variance (a
    constant table, fewer rows than entries) ``whitened`` is NULL and ``explained``
    0. Equal vectors get equal results; a table without whole vectors gives no rows.
    """
    rows, length = finite_vectors(table, vector)
    key_type = table.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not length:
        return table.sparkSession.createDataFrame([], schema)
    fitted = fit_whitening(rows, vector, length)
    count = min(n_components, length)

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.nan_to_num(fitted.project(x, count))
        return np.append((w.T @ w).ravel(), w.sum(axis=0))

    total = added_up(rows, vector, length, moments) / fitted.n
    mean = total[count * count :]
    varies = ~np.isnan(fitted.project(np.zeros((1, length), dtype=np.int64), count)[0])
    off = np.abs(total[: count * count].reshape(count, count) - np.outer(mean, mean) - np.diag(varies.astype(float)))
    identity_error = float(off.max())
    trace = fitted.variances.sum()
    explained = np.where(varies, fitted.variances[:count] / (trace or 1.0), 0.0)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            x = scaled(matrix(batch.column(1), length))
            whitened = fitted.project(x, count).ravel()
            apart = fitted.n * x - fitted.sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(size), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, fitted.n)),
                    deviation.take(each),
                    pa.array(whitened, mask=np.isnan(whitened)),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * count, identity_error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(key, f"`{vector}`").mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding."""
    return whiten(corpus_table(spark, tables_dir, "embeddings"))
