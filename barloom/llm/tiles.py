"""Pairwise comparison within candidate buckets, using tiles of bounded size.

Pairs are never materialized as rows. A small bucket is a single tile. An oversized bucket is split
into blocks, and each pair of blocks that may need comparing is one tile, so no task processes more
than two blocks.

Each entry has a ``bucket``, an ``id``, a ``weight`` (its size in memory), ``member`` and
``settled``. Two entries in a bucket are compared if at least one is a member, unless they share a
``settled`` label, which means the result is already known. The cost of a large group of duplicates
with the same label is therefore linear in its size rather than quadratic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barloom.sources.scratch import Scratch


def group_into_tiles(
    entries: DataFrame, block_weight: int, scratch: Scratch, among_members: bool = True
) -> GroupedData:
    """Group the entries so that each candidate pair falls on opposite sides of one tile.

    An entry whose weight exceeds ``block_weight`` counts as one block. If ``among_members`` is
    false, members only need to be compared with non-members.
    """
    # Every candidate pair includes a member, and also an entry outside the largest label group.
    # The set with the lower total weight is the active set; every tile has an active block.
    members_active = "members <= total - largest.weight" if among_members else "true"
    active_weight = f"IF({members_active}, members, total - largest.weight)"
    oversized_buckets = scratch.save(
        entries.withColumn("weight", F.least("weight", F.lit(block_weight)))
        .groupBy("bucket", "settled")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(IF(member, weight, 0)) AS members"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("sum(weight) AS total"),
            F.expr("sum(members) AS members"),
            F.expr(
                "max(struct(IF(settled IS NULL, 0, weight) AS weight, settled)) AS largest"
            ),
        )
        .filter(F.col("total") > 2 * block_weight)
        .selectExpr(
            "bucket",
            f"IF({members_active}, NULL, largest.settled) AS resting",
            f"ceil({active_weight} / {block_weight}) AS active_blocks",
            f"ceil((total - {active_weight}) / {block_weight}) AS passive_blocks",
        )
    )
    block_expr = """CASE WHEN active_blocks IS NULL THEN 0
        WHEN IF(resting IS NULL, member, NOT settled <=> resting)
        THEN pmod(xxhash64(id), active_blocks)
        ELSE active_blocks + pmod(xxhash64(id), passive_blocks) END"""
    first_block = "0L" if among_members else "active_blocks"
    paired_blocks_expr = f"""CASE WHEN active_blocks IS NULL THEN array(0L)
        WHEN active_blocks = 0 OR {first_block} = active_blocks + passive_blocks THEN NULL
        WHEN block < active_blocks THEN sequence({first_block}, active_blocks + passive_blocks - 1)
        ELSE sequence(0L, active_blocks - 1) END"""
    return (
        entries.join(oversized_buckets, "bucket", "left")
        .withColumn("block", F.expr(block_expr))
        .select(
            *entries.columns,
            "block",
            F.explode(F.expr(paired_blocks_expr)).alias("facing"),
        )
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .groupBy("bucket", "low", "high")
    )


def get_tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask that selects each pair once."""
    block = tile["block"].to_numpy()
    paired_block = tile["facing"].to_numpy()
    left = np.flatnonzero(block <= paired_block)
    right = np.flatnonzero(block >= paired_block)
    return left, right, (left[:, None] < right) | (block[0] != paired_block[0])


def find_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each tile row's connected component, given the edges."""
    roots = np.arange(n_rows)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
