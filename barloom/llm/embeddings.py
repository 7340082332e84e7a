"""Embedding validation and conversion shared by all vector operators.

A vector is invalid if it is null, empty or zero, or contains a null or non-finite component.
Shorter vectors are zero-padded for comparison. Rows with a null ``vec_id`` are dropped, and rows
with the same ``vec_id`` are deduplicated, keeping the maximum valid vector. Other columns are
ignored, regardless of their names.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import to_contiguous_array
from barloom.llm.polytopes import CrossPolytopeLSH

# Spark orders NaN above infinity, so one comparison rules out both.
_VALID_EMBEDDING_SQL = """forall(embedding, x -> nvl(abs(x) < double('Infinity'), false))
    AND exists(embedding, x -> x != 0)"""


def vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``id``, with a null ``embedding`` if it has no valid vector."""
    vectors = embeddings.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS id",
        f"IF({_VALID_EMBEDDING_SQL}, embedding, NULL) AS embedding",
    )
    return vectors.groupBy("id").agg(F.max("embedding").alias("embedding"))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of non-null vectors and their maximum dimension, which is at least 1."""
    count, dimension = vectors.agg(
        F.count("embedding"), F.max(F.array_size("embedding"))
    ).first()
    return count, dimension or 1


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of numeric lists to a matrix, zero-padding each row to ``width``."""
    list_array = to_contiguous_array(list_array)
    values = list_array.flatten().to_numpy()
    if len(values) == len(list_array) * width:
        return values.reshape(len(list_array), width).astype(dtype)
    matrix = np.zeros((len(list_array), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(list_array).to_numpy()[:, None]] = (
        values
    )
    return matrix


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow list array with one flattened list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * int(
        np.prod(matrix.shape[1:])
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rescale_with_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled rows and their L2 norms.

    Rows are scaled by powers of two, which is exact and keeps products from overflowing.
    """
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled, norms = rescale_with_norms(matrix)
    return scaled / norms[:, None]


def probed_buckets(lsh: CrossPolytopeLSH, num_probes: int) -> Column:
    """Return the LSH buckets to probe for ``embedding``: ``num_probes`` per table, in table order."""
    chunk_size = max((1 << 18) // max(lsh.width, num_probes * lsh.tables), 1)

    @F.arrow_udf("array<long>")
    def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                unit_vectors = normalize_rows(
                    as_matrix(batch.slice(start, chunk_size), lsh.width)
                )
                yield as_lists(lsh.probes(unit_vectors, num_probes))

    return probe("embedding")
