"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is indexed in one bucket per hash table. A query retrieves candidates from the buckets
it probes, and these are reranked by exact score. The number of probes needed depends on the
distance to the neighbours, so it is tuned on the data: a bounded sample of queries is searched by
brute force, and the smallest probe count that reaches the target recall is used for all queries.
"""

import logging
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import chunk_batches
from barloom.llm.embeddings import (
    as_matrix,
    normalize_rows,
    get_count_and_dimension,
    probed_buckets,
    vectors_by_id,
)
from barloom.llm.polytopes import CrossPolytopeLSH
from barloom.llm.tiles import group_into_tiles
from barloom.sources.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    bucket_size: int = 1024,
    sample_queries: int = 256,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and the exact double-precision ``score``; ties go to the smaller id. The probe count
    is tuned to reach ``recall`` on at most ``sample_queries`` queries. A query with fewer than ``k``
    candidates falls back to brute force, so it gets fewer neighbours only if no more exist.

    Invalid vectors are excluded; see :mod:`barloom.llm.embeddings` for this and other edge cases.
    A product that overflows to NaN ranks last. If either input is empty, the result is empty.
    """
    with Scratch(embeddings.sparkSession) as scratch:
        query_vectors = scratch.save(vectors_by_id(queries).dropna())
        # Ties go to smaller ids, so only the first k + 1 duplicates of a vector can be returned.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("id")
        )
        index = vectors_by_id(embeddings).dropna().withColumn("copy", duplicate_rank)
        index = scratch.save(index.filter(F.col("copy") <= k + 1).drop("copy"))
        n_vectors, dimension = get_count_and_dimension(index)
        dimension = max(dimension, get_count_and_dimension(query_vectors)[1])
        lsh = CrossPolytopeLSH.sized(dimension, n_vectors / bucket_size, tables, seed)
        index = scratch.save(index.withColumn("buckets", probed_buckets(lsh, 1)), index)
        sample = query_vectors.orderBy(F.xxhash64("id")).limit(sample_queries).toArrow()
        n_probes = _estimate_probe_count(sample, index, lsh, k, recall)
        query_vectors = scratch.save(
            query_vectors.withColumn("buckets", probed_buckets(lsh, n_probes)),
            query_vectors,
        )

        def rerank(tile: pa.Table) -> pa.Table:
            is_query = tile["member"].to_numpy()
            return _top_k_in_block(
                tile.filter(is_query), tile.filter(~is_query), dimension, k
            )[0]

        def search(query_rows: DataFrame, buckets_expr: str) -> DataFrame:
            entry_exprs = (
                "id",
                "embedding",
                f"explode({buckets_expr}) AS bucket",
                "1 AS weight",
            )
            entries = query_rows.selectExpr(*entry_exprs, "true AS member").unionAll(
                index.selectExpr(*entry_exprs, "false")
            )
            entries = entries.withColumn("settled", F.lit(None).cast("long"))
            tiles = group_into_tiles(
                entries, block_vectors, scratch, among_members=False
            )
            return _top_k_hits(tiles.applyInArrow(rerank, _HITS_SCHEMA), k)

        hits = scratch.save(search(query_vectors, "buckets"))
        complete_ids = hits.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        fallback_queries = scratch.save(
            query_vectors.join(complete_ids, "id", "left_anti")
        )
        if not fallback_queries.isEmpty():
            complete_hits = hits.join(
                fallback_queries.selectExpr("id AS query_id"), "query_id", "left_anti"
            )
            hits = complete_hits.unionByName(search(fallback_queries, "array(0L)"))
        return materialize(hits.select("query_id", "rank", "vec_id", "score"))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct hits. Spark limits them per task before shuffling."""
    nearest_first = F.isnan("score"), F.desc("score"), "vec_id"
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(*nearest_first))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _top_k_in_block(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's top ``k`` hits within a block, along with their row indices."""
    query_ids = queries["id"].to_numpy()
    vec_ids = rows["id"].to_numpy()
    query_matrix, index_matrix = (
        as_matrix(table["embedding"], dimension) for table in (queries, rows)
    )
    is_candidate = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        # Rounding in a matrix product varies by position, so use it only to prune candidates.
        approx_scores = np.where(is_candidate, query_matrix @ index_matrix.T, -np.inf)
        error_bound = (
            4e-16
            * dimension
            * np.abs(query_matrix).sum(1, keepdims=True)
            * np.abs(index_matrix).max(1)
        )
        cutoffs = np.partition(np.fmax(approx_scores - error_bound, -np.inf), -k, 1)[
            :, [-k]
        ]
        is_candidate &= ~(approx_scores + error_bound < cutoffs)
    query_indices, row_indices = np.nonzero(is_candidate)
    scores = np.zeros(len(query_indices))
    for query_coords, index_coords in zip(query_matrix.T.copy(), index_matrix.T.copy()):
        scores += query_coords[query_indices] * index_coords[row_indices]
    if np.bincount(query_indices).max(initial=0) > k:
        rank = np.arange(len(query_indices)) - np.searchsorted(
            query_indices, query_indices
        )
        top_k = np.lexsort((vec_ids[row_indices], -scores, query_indices))[rank < k]
        query_indices = query_indices[top_k]
        row_indices = row_indices[top_k]
        scores = scores[top_k]
    return (
        pa.table(
            {
                "query_id": query_ids[query_indices],
                "vec_id": vec_ids[row_indices],
                "score": scores,
            }
        ),
        row_indices,
    )


def _estimate_probe_count(
    sample: pa.Table, index: DataFrame, lsh: CrossPolytopeLSH, k: int, recall: float
) -> int:
    """Estimate the number of probes per table needed to reach ``recall`` on the sampled queries."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_batches(batches):
            hits, row_indices = _top_k_in_block(sample, rows, lsh.width, k)
            yield from hits.append_column(
                "buckets", rows["buckets"].take(row_indices)
            ).to_batches()

    index_vectors = index.select("id", "buckets", "embedding")
    ground_truth = _top_k_hits(
        index_vectors.mapInArrow(search_exact, f"{_HITS_SCHEMA}, buckets array<long>"),
        k,
    ).toArrow()
    if not len(ground_truth):
        return 1
    buckets = as_matrix(ground_truth["buckets"], lsh.tables, np.int64)
    query_ids = ground_truth["query_id"].to_numpy()
    neighbour_buckets = [
        buckets[query_ids == query_id] for query_id in sample["id"].to_numpy()
    ]
    unit_vectors = normalize_rows(as_matrix(sample["embedding"], lsh.width))
    n_probes = 1
    while True:
        query_buckets = lsh.probes(unit_vectors, n_probes)
        sample_recall = np.concatenate(
            [np.isin(*pair).any(1) for pair in zip(neighbour_buckets, query_buckets)]
        ).mean()
        if sample_recall >= recall or n_probes == lsh.buckets:
            logger.info(
                "%d probes per table find %.3f of the sampled neighbours",
                n_probes,
                sample_recall,
            )
            return n_probes
        n_probes = min(ceil(1.2 * n_probes), lsh.buckets)
