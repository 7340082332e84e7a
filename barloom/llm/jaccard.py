"""Exact n-gram Jaccard self-join using prefix filtering on token combinations.

1. Count every shingle across the corpus. Documents with too many unique shingles cannot match and
   are pruned. Documents with identical shingle sets are deduplicated.
2. Compute prefix signatures for each remaining set (:mod:`barloom.llm.prefixes`).
3. Assign each set as a member of its home bucket, that of its most frequent signature. It also
   probes the more frequent buckets whose members share a signature with it. Each candidate pair is
   thus generated in exactly one bucket, and a set is shuffled to a few buckets instead of once per
   signature or per candidate.
4. Verify each bucket exactly, in tiles (:mod:`barloom.llm.tiles`).

Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set contains its
distinct n-grams of ``shingle_words`` words, compared by 64-bit hashes; a shorter text is one
shingle. Null or blank text has an empty set, which matches nothing. The threshold is inclusive.
Rows with a null ``doc_id`` are dropped. Rows with the same ``doc_id`` are deduplicated, keeping the
maximum text. Text is never truncated. Other columns are ignored, regardless of their names, and
empty input yields empty output.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import to_byte_buffer
from barloom.llm.counting import with_corpus_counts
from barloom.llm.prefixes import (
    CLASS_BORDERS,
    ShingleSets,
    max_missing_tokens,
    signatures,
)
from barloom.llm.tiles import get_tile_pairs, find_component_roots, group_into_tiles
from barloom.operators.graph import connected_components
from barloom.operators.skew import lookup_join
from barloom.sources.scratch import Scratch, materialize

# Shingles per tile block. Each set has a minimum weight of 256, which also caps the sets per block.
BLOCK_SHINGLES = 1 << 17
_WEIGHT = "greatest(n_shingles, 256) AS weight"

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "signatures": pa.list_(pa.int64()),
    }
)
_PROFILE_DDL = "doc_ids array<long>, n_shingles long, digest binary, shingles binary, signatures array<long>"


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_borders: tuple[int, ...] = CLASS_BORDERS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the minimum id in the document's connected component. Pairs already known to
    be connected are not compared, so a large cluster of near-duplicates takes linear work. See the
    module docstring for edge cases.
    """
    threshold_ratio = _to_fraction(threshold)
    with Scratch(docs.sparkSession) as scratch:
        profiles = scratch.save(
            _build_profiles(docs, threshold_ratio, shingle_words, class_borders)
        )
        shingle_sets = scratch.save(_deduplicate_sets(profiles))
        entries = _bucket_entries(shingle_sets, scratch)
        initial_components = connected_components(
            _spanning_edges(
                _sample_skewed_buckets(entries, block_shingles, scratch),
                threshold_ratio,
            ),
            ["node", "root"],
        )
        labelled = entries.join(
            initial_components.selectExpr("node AS id", "root AS settled"), "id", "left"
        )
        edges = _spanning_edges(
            group_into_tiles(labelled, block_shingles, scratch), threshold_ratio
        )
        roots = connected_components(
            edges.unionByName(initial_components), ["node", "root"]
        )
        labels = shingle_sets.join(roots, F.col("id") == F.col("node"), "left")
        return _label_documents(profiles, labels, "coalesce(root, id)", "component_id")


def jaccard_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_borders: tuple[int, ...] = CLASS_BORDERS,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets and the document-to-set mapping.

    Pairs have ``set_a < set_b`` and their ``similarity``. The mapping has ``doc_id``,
    ``n_shingles`` and ``set_id``, the minimum id among documents with the same set. See the module
    docstring for edge cases.
    """
    threshold_ratio = _to_fraction(threshold)

    def find_similar_pairs(tile: pa.Table) -> pa.Table:
        ids, left, right, similarity = _verify_candidates(tile, threshold_ratio)
        # Skip pairs of non-members; they are emitted in the home bucket of one of the two.
        is_member = tile.sort_by("id")["member"].to_numpy()
        pair_columns = {
            "set_a": ids[np.minimum(left, right)],
            "set_b": ids[np.maximum(left, right)],
        }
        return pa.table({**pair_columns, "similarity": similarity}).filter(
            is_member[left] | is_member[right]
        )

    with Scratch(docs.sparkSession) as scratch:
        profiles = scratch.save(
            _build_profiles(docs, threshold_ratio, shingle_words, class_borders)
        )
        shingle_sets = scratch.save(_deduplicate_sets(profiles))
        entries = _bucket_entries(shingle_sets, scratch).withColumn(
            "settled", F.lit(None).cast("long")
        )
        tiles = group_into_tiles(entries, block_shingles, scratch)
        pairs = tiles.applyInArrow(
            find_similar_pairs, "set_a long, set_b long, similarity double"
        )
        return materialize(pairs), _label_documents(
            profiles, shingle_sets, "id", "set_id"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per component of :func:`jaccard_components`, preserving all columns."""
    components = jaccard_components(docs, threshold, shingle_words)
    packed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("document")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("document.text"))
    )
    representatives = packed_docs.join(
        components.filter("doc_id != component_id"), "doc_id", "left_anti"
    )
    return (
        representatives.withColumn("place", row_number)
        .filter("place = 1")
        .select("document.*")
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_profiles(
    docs: DataFrame,
    threshold_ratio: Fraction,
    shingle_words: int,
    class_borders: tuple[int, ...],
) -> DataFrame:
    """Build one profile row per shingle set and block.

    ``digest``, ``shingles`` and ``signatures`` are null for pruned sets, which cannot match.
    """

    def profile_block(shingle_sets: ShingleSets, frequencies: np.ndarray) -> pa.Table:
        pruned_rows, rows_by_digest = [], {}
        for doc_id, start, stop in zip(
            shingle_sets.ids.tolist(), shingle_sets.offsets, shingle_sets.offsets[1:]
        ):
            tokens = shingle_sets.keys[start:stop]
            counts = frequencies[start:stop]
            row = {"doc_ids": [doc_id], "n_shingles": len(tokens)}
            if not len(tokens) or np.count_nonzero(counts == 1) > max_missing_tokens(
                len(tokens), threshold_ratio
            ):
                pruned_rows.append(row)
            elif (digest := blake2b(tokens, digest_size=16).digest()) in rows_by_digest:
                rows_by_digest[digest]["doc_ids"].append(doc_id)
            else:
                prefix_signatures = signatures(
                    tokens, counts, threshold_ratio, class_borders
                )
                row.update(
                    digest=digest,
                    shingles=tokens.tobytes(),
                    signatures=prefix_signatures,
                )
                rows_by_digest[digest] = row
        return pa.Table.from_pylist(
            [*pruned_rows, *rows_by_digest.values()], _PROFILE_SCHEMA
        )

    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    parse = partial(ShingleSets, width=shingle_words)
    # Short keys lose no matches: a collision overcounts a token, which only changes its sort order.
    return with_corpus_counts(
        texts, ["doc_id"], parse, profile_block, _PROFILE_DDL, np.uint32
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct unpruned set, using its minimum document id as ``id``."""
    set_aggregates = [
        F.first(name).alias(name) for name in ("n_shingles", "shingles", "signatures")
    ]
    min_doc_id = F.min(F.array_min("doc_ids")).alias("id")
    return (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(min_doc_id, *set_aggregates)
    )


def _bucket_entries(shingle_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Replicate each set and its shingles to its home bucket and to every bucket it probes."""
    postings = shingle_sets.select("id", F.explode("signatures").alias("signature"))
    shared_signatures = postings.groupBy("signature").count().filter("count > 1")
    home_buckets = scratch.save(
        lookup_join(postings, shared_signatures, "signature")
        .groupBy("id")
        .agg(
            F.max(F.struct("count", "signature")).alias("home"),
            F.collect_list("signature").alias("signatures"),
        )
    )
    postings = home_buckets.select(
        "id", "home", F.explode("signatures").alias("signature")
    )
    signature_buckets = postings.selectExpr("signature", "home AS host").distinct()
    assignments = (
        lookup_join(postings, signature_buckets, "signature")
        .filter("host >= home")
        .selectExpr("id", "host.signature AS bucket", "host = home AS member")
        .distinct()
    )
    return scratch.save(
        assignments.join(shingle_sets.selectExpr("id", _WEIGHT, "shingles"), "id"),
        home_buckets,
    )


def _sample_skewed_buckets(
    entries: DataFrame, block_shingles: int, scratch: Scratch
) -> GroupedData:
    """Hash-partition each skewed bucket into blocks twice, using different salts.

    Blocks from the two independent partitionings overlap, so the edges within blocks are enough to
    connect nearly all of a near-duplicate cluster.
    """
    skewed_buckets = scratch.save(
        entries.groupBy("bucket")
        .agg(F.expr(f"ceil(sum(least(weight / {block_shingles}, 1))) AS blocks"))
        .filter("blocks > 2")
    )
    block_ids_sql = (
        "array(pmod(xxhash64(id, 0), blocks), blocks + pmod(xxhash64(id, 1), blocks))"
    )
    block_entries = entries.join(skewed_buckets, "bucket").withColumn(
        "block", F.explode(F.expr(block_ids_sql))
    )
    return block_entries.withColumn("facing", F.col("block")).groupBy("bucket", "block")


def _spanning_edges(tiles: GroupedData, threshold_ratio: Fraction) -> DataFrame:
    """Reduce each tile's matches to at most one edge per set, preserving connectivity."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        ids, left, right, _ = _verify_candidates(tile, threshold_ratio)
        roots = ids[find_component_roots(len(ids), left, right)]
        return pa.table({"node": ids[roots != ids], "root": roots[roots != ids]})

    return tiles.applyInArrow(build_spanning_forest, "node long, root long")


def _verify_candidates(
    tile: pa.Table, threshold_ratio: Fraction
) -> tuple[np.ndarray, ...]:
    """Return a tile's sorted ids, plus each matching pair's two indices and similarity."""
    tile = tile.sort_by("id")
    left, right, candidate_mask = get_tile_pairs(tile)
    data, offsets = to_byte_buffer(tile["shingles"])
    sizes = np.diff(offsets) // 8
    _, token_ids, token_counts = np.unique(
        data.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_shared = token_counts[token_ids] > 1
    rows = np.repeat(np.arange(len(tile)), sizes)[is_shared]
    columns = np.cumsum(token_counts > 1)[token_ids[is_shared]] - 1

    # Compute intersection sizes as binary matrix products, in chunks of a few million cells.
    intersection = np.zeros(candidate_mask.shape, np.int64)
    num_columns = np.count_nonzero(token_counts > 1)
    chunk_size = (1 << 22) // len(tile)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(tile), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)

    union = sizes[left, None] + sizes[right] - intersection
    matches = np.nonzero(
        candidate_mask
        & (
            intersection * threshold_ratio.denominator
            >= union * threshold_ratio.numerator
        )
    )
    return (
        tile["id"].to_numpy(),
        left[matches[0]],
        right[matches[1]],
        intersection[matches] / union[matches],
    )


def _label_documents(
    profiles: DataFrame, shingle_sets: DataFrame, label_sql: str, output_column: str
) -> DataFrame:
    """Label each document with ``label_sql`` evaluated on its set, or with its own id if pruned."""
    memberships = profiles.select("doc_ids", "n_shingles", "digest")
    labelled = lookup_join(
        memberships,
        shingle_sets.selectExpr("digest", f"{label_sql} AS label"),
        "digest",
    )
    combined = labelled.unionByName(
        memberships.filter("digest IS NULL"), allowMissingColumns=True
    )
    documents = combined.withColumn("doc_id", F.explode("doc_ids"))
    return materialize(
        documents.select(
            "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias(output_column)
        )
    )
