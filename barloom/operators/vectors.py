"""Linear algebra over a DataFrame of short vectors, computed per partition with NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def sum_over_vectors(
    vectors: DataFrame, batch_func: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_func(matrix)`` over all batches of the ``vector`` column.

    Only ``size`` totals are collected to the driver, regardless of the row count.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_results = (
            batch_func(as_matrix(batch["vector"]))
            for batch in batches
            if batch.num_rows
        )
        yield pa.record_batch(
            {"place": np.arange(size), "part": sum(batch_results, np.zeros(size))}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "place BIGINT, part DOUBLE"
    )
    totals = np.zeros(size)
    for idx, total in partial_sums.groupBy("place").agg(F.sum("part")).collect():
        totals[idx] = total
    return totals
