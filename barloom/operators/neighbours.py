"""Similarity search over unit vectors, given as a deterministic DataFrame of ``id`` and ``vector``.

Candidate pairs are never materialized as rows. Vectors are hashed into blocks of bounded size,
and each task multiplies one pair of blocks (a tile) as matrices and emits only the matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barloom.operators.vectors import as_matrix

# Rows per matrix multiplication, chosen to keep each result within tens of megabytes.
_CHUNK_ROWS = 128


def find_nearest_neighbours(
    vectors: DataFrame, count: int, places: int, block_rows: int = 65_536
) -> DataFrame:
    """Return each vector's exact top ``count`` neighbours as ``id, rank_no, other, similarity``.

    Dot products are rounded to ``places`` decimals before ranking. Ties go to the smaller id.
    """
    num_rows = vectors.count()
    blocks_for_cores = math.isqrt(
        2 * vectors.sparkSession.sparkContext.defaultParallelism
    )
    num_blocks = max(
        1,
        math.ceil(num_rows / block_rows),
        min(num_rows // _CHUNK_ROWS, blocks_for_cores),
    )

    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    return (
        _group_into_tiles(vectors.select("id", "vector"), F.lit(num_blocks))
        .applyInArrow(
            lambda tile: _top_k_matches(tile, count, places),
            "id STRING, other STRING, similarity DOUBLE",
        )
        .select(
            "id",
            F.row_number().over(rank_window).alias("rank_no"),
            "other",
            "similarity",
        )
        .where(F.col("rank_no") <= count)
    )


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float,
    miss_rate: float = 0.001,
    bucket_rows: int = 512,
    block_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Find pairs with ``id < other`` whose exact ``similarity`` is at least ``threshold``.

    Random-hyperplane LSH (Charikar, 2002) hashes vectors into buckets of about ``bucket_rows``,
    with enough repetitions that a pair at the threshold is missed with probability ``miss_rate``.
    Oversized buckets are split into blocks rather than truncated. To avoid duplicates, a pair is
    emitted only from the first bucket in which it collides.
    """
    num_bits = max(0, math.ceil(math.log2(max(vectors.count(), 1) / bucket_rows)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_repeats = (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )

    @F.pandas_udf("array<bigint>")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch.to_numpy())
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], num_repeats * num_bits)
        )
        sign_bits = (matrix @ hyperplanes > 0).reshape(
            len(matrix), num_repeats, num_bits
        )
        return pd.Series(list(sign_bits @ (1 << np.arange(num_bits))))

    hashed_df = vectors.select(
        "id", "vector", compute_signatures("vector").alias("buckets")
    ).selectExpr("*", "posexplode_outer(buckets) AS (repeat, bucket)")
    oversized_buckets = (
        hashed_df.groupBy("repeat", "bucket")
        .agg(F.expr(f"ceil(count(*) / {block_rows}) AS blocks"))
        .where("blocks > 1")
    )
    bucketed_df = hashed_df.join(oversized_buckets, ["repeat", "bucket"], "left")
    return (
        _group_into_tiles(
            bucketed_df, F.expr("coalesce(blocks, 1)"), "repeat", "bucket"
        )
        .applyInArrow(
            lambda tile: _concat_tables(list(_new_matches(tile, threshold))),
            "id STRING, other STRING, similarity DOUBLE",
        )
        .selectExpr(
            "least(id, other) AS id", "greatest(id, other) AS other", "similarity"
        )
    )


def _group_into_tiles(
    vectors: DataFrame, num_blocks: Column, *group_cols: str
) -> GroupedData:
    """Group vectors into tiles, exactly one for each pair of blocks within a group."""
    return (
        vectors.withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy(*group_cols, "low", "high")
    )


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a tile's two blocks sorted by id, or the same object twice for a diagonal tile."""
    tile = tile.sort_by("id")
    if tile["low"][0] == tile["high"][0]:
        return tile, tile
    in_low_block = pc.equal(tile["block"], tile["low"])
    return tile.filter(in_low_block), tile.filter(pc.invert(in_low_block))


def _iter_dot_products(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and dot products of each chunk of ``left``, masking self-matches."""
    if not (left.num_rows and right.num_rows):
        return
    left_matrix = as_matrix(left["vector"])
    right_transposed = as_matrix(right["vector"]).T
    for start in range(0, len(left_matrix), _CHUNK_ROWS):
        products = left_matrix[start : start + _CHUNK_ROWS] @ right_transposed
        if left is right:
            np.fill_diagonal(products[:, start:], -np.inf)
        yield start, products


class _TopKMatches:
    """Accumulator for each vector's top-k matches across chunks of dot products."""

    def __init__(self, num_vectors: int, count: int, places: int) -> None:
        self.count, self.scale = count, 10**places
        self.similarity = np.full((num_vectors, count), -np.inf)
        self.other = np.zeros((num_vectors, count), np.int64)

    def admit(self, products: np.ndarray, row_offset: int, col_offset: int) -> None:
        """Update the top-k matches with a chunk of dot products starting at the given offsets."""
        chunk_idx = np.arange(row_offset, row_offset + len(products))
        lower_bound = self.similarity[chunk_idx, -1:]
        if np.isinf(lower_bound).any():
            # Segment maxima give a lower bound on the k-th best score, avoiding a full sort.
            width = products.shape[1]
            segment_starts = np.arange(0, width, max(1, width // (8 * self.count)))
            maxima = np.sort(
                np.maximum.reduceat(products, segment_starts, axis=1), axis=1
            )
            lower_bound = np.maximum(maxima[:, -self.count :][:, :1], -1)
        row_idx, col_idx = np.nonzero(products >= lower_bound - 2 / self.scale)
        scores = products[row_idx, col_idx]
        rounded = (
            np.trunc(scores * self.scale + np.copysign(0.5, scores)) / self.scale + 0.0
        )
        updated_rows = chunk_idx[np.unique(row_idx)]
        candidate_rows = np.append(
            chunk_idx[row_idx], np.repeat(updated_rows, self.count)
        )
        similarity = np.append(rounded, self.similarity[updated_rows])
        other_idx = np.append(col_idx + col_offset, self.other[updated_rows])
        order = np.lexsort((other_idx, -similarity, candidate_rows))
        top_k = order[
            np.searchsorted(candidate_rows[order], updated_rows)[:, None]
            + np.arange(self.count)
        ]
        self.similarity[updated_rows], self.other[updated_rows] = (
            similarity[top_k],
            other_idx[top_k],
        )

    def matches(self, queries: pa.Table, candidates: pa.Table) -> tuple:
        """Return the query ids, neighbour ids and similarities of all matches."""
        is_match = np.isfinite(self.similarity)
        ids = queries["id"].take(np.nonzero(is_match)[0]), candidates["id"].take(
            self.other[is_match]
        )
        return *ids, self.similarity[is_match]


def _top_k_matches(tile: pa.Table, count: int, places: int) -> pa.Table:
    """Find each vector's top-k matches in the other block, reusing products for both directions."""
    left, right = _split_tile(tile)
    left_top_k, right_top_k = (
        _TopKMatches(block.num_rows, count, places) for block in (left, right)
    )
    for start, products in _iter_dot_products(left, right):
        left_top_k.admit(products, start, 0)
        if left is not right:
            right_top_k.admit(products.T, 0, start)
    return _concat_tables(
        [left_top_k.matches(left, right), right_top_k.matches(right, left)]
    )


def _new_matches(tile: pa.Table, threshold: float) -> Iterator[tuple]:
    left, right = _split_tile(tile)
    repeat = tile["repeat"][0].as_py()
    for start, products in _iter_dot_products(left, right):
        row_idx, col_idx = np.nonzero(products >= threshold)
        similarity = np.minimum(products[row_idx, col_idx], 1)
        row_idx = row_idx + start
        is_new = (
            row_idx < col_idx if left is right else np.ones(len(row_idx), dtype=bool)
        )
        left_buckets = as_matrix(left["buckets"])
        right_buckets = as_matrix(right["buckets"])
        for prev_repeat in range(repeat):
            is_new &= (
                left_buckets[row_idx, prev_repeat]
                != right_buckets[col_idx, prev_repeat]
            )
        yield left["id"].take(row_idx[is_new]), right["id"].take(
            col_idx[is_new]
        ), similarity[is_new]


def _concat_tables(parts: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {"id": pa.string(), "other": pa.string(), "similarity": pa.float64()}
    )
    tables = [pa.table(list(part), names=schema.names) for part in parts]
    return pa.concat_tables(tables) if tables else schema.empty_table()
