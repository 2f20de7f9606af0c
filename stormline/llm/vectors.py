"""Reading embedding columns as arrays of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector is whole, and its length: no NULL, no NULL or non-finite entry.

    Should lengths differ, the most frequent one counts (the longer of two as
    frequent ones) and rows of another length are left out. Length 0 if no row is left.
    """
    entry = F.col(f"`{vector}`")
    whole = table.where(entry.isNotNull() & (F.size(entry) > 0) & F.forall(entry, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    common = whole.groupBy(F.size(entry).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = common["length"] if common else 0
    return whole.where(F.size(entry) == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column as one row of doubles per record."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
