"""Near-duplicate embedding detection using cross-polytope LSH, with every candidate pair verified.

Each vector is a member of one home bucket per table and probes the next most likely buckets. Two
vectors are candidates if either probes the other's home bucket. Each vector carries its full bucket
list, so a pair is counted only in the first bucket where it collides and is never materialized as
a row.

Duplicates need no pairwise comparisons. Identical vectors are deduplicated first. Vectors within
half the threshold angle of the same pivot form a core: by the triangle inequality, they all match
each other.
"""

from dataclasses import replace
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.embeddings import (
    as_matrix,
    normalize_rows,
    get_count_and_dimension,
    probed_buckets,
    vectors_by_id,
    rescale_with_norms,
)
from barloom.llm.polytopes import CrossPolytopeLSH
from barloom.llm.tiles import get_tile_pairs, find_component_roots, group_into_tiles
from barloom.operators.graph import connected_components
from barloom.operators.skew import lookup_join
from barloom.sources.scratch import Scratch, materialize


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    probes: int = 2,
    bucket_size: int = 512,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the minimum id
    in the connected component) and ``kept`` (whether the vector has that id). Pairs below the
    threshold are never linked. The table count is chosen to find a pair at the threshold with
    probability ``recall``, and the bucket count to give about ``bucket_size`` vectors per bucket.
    Invalid vectors have no links; see :mod:`barloom.llm.embeddings` for this and other edge cases.
    Empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    with Scratch(embeddings.sparkSession) as scratch:
        vectors = scratch.save(vectors_by_id(embeddings))
        count, dimension = get_count_and_dimension(vectors)
        lsh = CrossPolytopeLSH.sized(dimension, count / bucket_size, 1, seed)
        probes = min(probes, lsh.buckets)
        n_tables = _estimate_table_count(lsh, dimension, threshold, recall, probes)
        lsh = replace(lsh, tables=n_tables)
        distinct = scratch.save(
            vectors.filter("embedding IS NOT NULL")
            .groupBy("embedding")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            .withColumn("buckets", probed_buckets(lsh, probes))
        )
        with_cores = distinct.join(
            _assign_cores(distinct, dimension, threshold, probes), "id", "left"
        )
        distinct = scratch.save(
            with_cores.withColumn("settled", F.nvl("core", "id")), distinct
        )

        entries = distinct.select("*", F.posexplode("buckets").alias("probe", "bucket"))
        entries = entries.withColumns(
            {"member": F.col("probe") % probes == 0, "weight": F.lit(1)}
        )
        matches = scratch.save(
            group_into_tiles(
                entries.drop("probe", "core"), block_vectors, scratch
            ).applyInArrow(
                lambda tile: _verify_candidates(tile, lsh, threshold, probes),
                "id long, root long, n_links long",
            )
        )
        edges = matches.select("id", "root").unionAll(distinct.select("id", "settled"))
        roots = connected_components(edges, ["id", "root"]).withColumnRenamed(
            "node", "id"
        )
        core_link_counts = distinct.groupBy("settled").agg(
            (F.sum("copies") - 1).alias("in_core")
        )
        results = (
            lookup_join(distinct, core_link_counts, "settled")
            .join(
                matches.groupBy("id").agg(F.sum("n_links").alias("beyond")),
                "id",
                "left",
            )
            .join(roots, "id", "left")
            .selectExpr(
                "embedding",
                "in_core + nvl(beyond, 0) AS links",
                "nvl(root, id) AS root",
            )
        )
        rows = lookup_join(vectors, results, "embedding").unionByName(
            vectors.filter("embedding IS NULL"), allowMissingColumns=True
        )
        return materialize(
            rows.selectExpr(
                "id AS vec_id",
                "nvl(links, 0) AS n_links",
                "nvl(root, id) AS component_id",
                "nvl(root, id) = id AS kept",
            )
        )


def _estimate_table_count(
    lsh: CrossPolytopeLSH, dimension: int, threshold: float, recall: float, probes: int
) -> int:
    """Estimate the tables needed from the per-table miss rate on random pairs at the threshold."""
    left, orthogonal = np.random.default_rng(0).normal(
        size=(2, 1000, max(dimension, 2))
    )
    left = normalize_rows(left)
    orthogonal = normalize_rows(
        orthogonal - left * (left * orthogonal).sum(1, keepdims=True)
    )
    right = threshold * left + sqrt(1 - threshold**2) * orthogonal
    left_probes, right_probes = (
        replace(lsh, tables=4).probes(v, probes) for v in (left, right)
    )
    hits = (left_probes[..., :1] == right_probes).any(2) | (
        right_probes[..., :1] == left_probes
    ).any(2)
    return ceil(log(1 - recall) / log(np.clip(1 - hits.mean(), 0.1, 0.999)))


def _assign_cores(
    distinct: DataFrame, dimension: int, threshold: float, probes: int
) -> DataFrame:
    """Return the ``id`` of each vector very close to a pivot, with the pivot's id as ``core``.

    One pivot is sampled from each bucket of the first table. A large cluster of near-duplicates
    dominates its buckets, so their pivots most likely come from that cluster.
    """

    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = (
            normalize_rows(as_matrix(side, dimension)) for side in (left, right)
        )
        return pa.array((left * right).sum(1))

    entries = distinct.selectExpr(
        "id", "embedding", f"explode(slice(buckets, 1, {probes})) bucket"
    )
    pivot_agg = F.expr("min(struct(xxhash64(id) AS draw, id, embedding)) AS pivot")
    pairs = lookup_join(entries, entries.groupBy("bucket").agg(pivot_agg), "bucket")
    # The epsilon prevents rounding errors from admitting a pair just below the threshold.
    matches = pairs.filter(
        cosine("embedding", "pivot.embedding") >= sqrt((1 + threshold) / 2) + 1e-9
    )
    return matches.groupBy("id").agg(F.expr("min_by(pivot.id, pivot.draw) AS core"))


def _verify_candidates(
    tile: pa.Table, lsh: CrossPolytopeLSH, threshold: float, probes: int
) -> pa.Table:
    """Return the new link count and minimum connected id for each vector matched in a tile."""
    tile = tile.sort_by("id")
    ids, copies, core, member = (
        tile[c].to_numpy() for c in ("id", "copies", "settled", "member")
    )
    left, right, mask = get_tile_pairs(tile)
    vectors, norms = rescale_with_norms(as_matrix(tile["embedding"], lsh.width))
    mask &= (
        vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
        >= threshold
    )
    mask &= (core[left, None] != core[right]) & (member[left, None] | member[right])
    src, dst = np.nonzero(mask)
    src, dst = left[src], right[dst]

    current_bucket = tile["bucket"][0].as_py()
    buckets = as_matrix(tile["buckets"], lsh.tables * probes, np.int64)
    for table in range(current_bucket // lsh.buckets + 1):
        probed = buckets[:, table * probes : (table + 1) * probes]
        for _ in ("one's bucket", "the other's bucket"):
            home = probed[src, 0]
            first_collision = (home >= current_bucket) | (
                home[:, None] != probed[dst]
            ).all(1)
            dst, src = src[first_collision], dst[first_collision]

    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = ids[find_component_roots(len(ids), src, dst)]
    return pa.table({"id": ids, "root": roots, "n_links": link_counts}).filter(
        link_counts > 0
    )
