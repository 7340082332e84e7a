"""Tests that tiles cover each unresolved pair exactly once and stay small under bucket skew."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.llm.tiles import get_tile_pairs, find_component_roots, group_into_tiles
from barloom.sources.scratch import Scratch
from tests.llm.support import reference_components
from tests.support import make_df

pytestmark = pytest.mark.concurrent

ENTRY_SCHEMA = "bucket BIGINT, id BIGINT, weight INT, member BOOLEAN, settled BIGINT"


def collect_tiles(spark, entries, **options):
    with Scratch(spark) as scratch:
        grouped = group_into_tiles(
            make_df(spark, ENTRY_SCHEMA, entries), 10, scratch, **options
        )
        tiles_df = grouped.agg(
            F.collect_list(F.struct("id", "block", "facing")).alias("rows")
        )
        return [
            pa.Table.from_pylist(rows)
            for rows in tiles_df.toArrow()["rows"].to_pylist()
        ]


@pytest.mark.parametrize("among_members", [True, False])
def test_each_unresolved_pair_is_compared_once(spark, among_members):
    rng = random.Random(0)
    bucket_specs = [
        (5, 0.5, 0.5),
        (150, 0.1, 0.2),
        (150, 0.9, 0.9),
        (60, 1, 0),
        (60, 0, 0),
        (60, 1, 1),
    ]
    entries = [
        (
            bucket,
            1000 * bucket + n,
            1,
            rng.random() < member_rate,
            7 if rng.random() < resolved_rate else None,
        )
        for bucket, (size, member_rate, resolved_rate) in enumerate(bucket_specs)
        for n in range(size)
    ]
    pair_counts = Counter()
    for tile in collect_tiles(spark, entries, among_members=among_members):
        left, right, pair_mask = get_tile_pairs(tile)
        ids = tile["id"].to_pylist()
        pair_counts.update(
            frozenset((ids[left[a]], ids[right[b]])) for a, b in np.argwhere(pair_mask)
        )
        assert len(tile) <= 45
    assert set(pair_counts.values()) == {1}
    for entry_a, entry_b in combinations(entries, 2):
        is_eligible = (
            entry_a[3] or entry_b[3] if among_members else entry_a[3] != entry_b[3]
        )
        if (
            entry_a[0] == entry_b[0]
            and is_eligible
            and not (entry_a[4] and entry_a[4] == entry_b[4])
        ):
            assert frozenset((entry_a[1], entry_b[1])) in pair_counts


def test_large_resolved_cluster_is_not_replicated(spark):
    entries = [(0, n, 1, True, 1 if n > 4 else None) for n in range(3000)]
    assert sum(map(len, collect_tiles(spark, entries))) < 2 * len(entries)


def test_oversized_entries_are_not_replicated_to_empty_blocks(spark):
    assert (
        sum(
            map(
                len, collect_tiles(spark, [(0, n, 10**6, True, None) for n in range(3)])
            )
        )
        <= 9
    )


def test_component_roots_match_reference():
    edges = np.random.default_rng(0).integers(0, 300, (200, 2))
    expected = reference_components(range(300), edges.tolist())
    assert find_component_roots(300, *edges.T).tolist() == list(expected.values())
