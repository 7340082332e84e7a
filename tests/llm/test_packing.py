"""Tests that bin packing assigns each token once, separates conflicts and picks the best fit."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from barloom.llm import bpe, packing, queries
from tests.llm.support import table, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.concurrent

ITEM_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, source STRING, cluster BIGINT"


def check_fill_ratio(packed, capacity):
    """Validate bin offsets, capacity and conflict constraints, then return the fill ratio."""
    pieces = (
        packed.to_pandas().dropna(subset="bin_id").sort_values(["bin_id", "bin_offset"])
    )
    end_offsets = pieces.groupby("bin_id").n_tokens.cumsum()
    assert (
        end_offsets - pieces.n_tokens == pieces.bin_offset
    ).all() and end_offsets.max() <= capacity
    for column in ("source", "cluster"):
        assert not pieces.dropna(subset=column).duplicated(["bin_id", column]).any()
    return pieces.n_tokens.sum() / pieces.bin_id.nunique() / capacity


def test_selects_tightest_compatible_bin(spark):
    items = [(1, 9, "a", 1), (2, 8, "b", 2), (3, 7, "c", 3), (4, 6, "d", 4)]
    items += [(5, 6, "e", 5), (6, 6, "f", 6), (7, 1, "a", 2)]
    packed = packing.pack_best_fit(make_df(spark, ITEM_SCHEMA, items), capacity=10)
    assert collect_rows(packed, "doc_id", "bin_id", "bin_offset") == [
        *((doc_id, doc_id - 1, 0) for doc_id in range(1, 7)),
        (7, 2, 7),
    ]


def test_best_fit_matches_brute_force():
    rng = np.random.default_rng(0)
    sizes = -np.sort(-rng.integers(0, 41, 400))
    sources = rng.choice([0, 1, 1, 1, 2, 3, 4], 400)
    clusters = rng.integers(0, 90, 400)
    bin_ids, _ = packing.best_fit(sizes, sources, clusters, 40)
    bins = []
    for piece in packing.placement_order(sizes, sources, clusters, 40):
        candidates = [
            (-sizes[members].sum(), bin_id)
            for bin_id, members in enumerate([*bins, []])
            if sizes[members].sum() + sizes[piece] <= 40
            and not any(
                keys[piece] and keys[piece] in keys[members]
                for keys in (sources, clusters)
            )
        ]
        assert bin_ids[piece] == min(candidates)[1]
        bins += [[]] * (bin_ids[piece] == len(bins)).item()
        bins[bin_ids[piece]].append(piece)


def test_spreads_skewed_groups_across_batches_regardless_of_input_order(spark):
    rng = random.Random(1)
    items = [
        (
            n,
            int(rng.lognormvariate(4, 1)),
            f"s{rng.choice([0, n % 19, n % 19])}",
            n * (n % 3 > 0),
        )
        for n in range(3000)
    ]
    packed, packed_reversed = (
        packing.pack_best_fit(
            make_df(spark, ITEM_SCHEMA, rows).repartition(n_partitions), 128, 500
        ).toArrow()
        for rows, n_partitions in ((items, 1), (items[::-1], 5))
    )
    assert_same_rows(packed, packed_reversed)
    assert check_fill_ratio(packed, 128) > 0.93


def test_handles_edge_case_rows(spark):
    items = [(1, None, "a", 1), (2, 0, "a", 1), (3, -4, None, None), (4, 25, "a", None)]
    items += [(5, 2, None, None)] * 2 + [(None, 10, None, 1)]
    packed = packing.pack_best_fit(
        make_df(spark, ITEM_SCHEMA, items), capacity=10
    ).toArrow()
    assert collect_rows(
        packed, "doc_id", "piece", "first_token", "n_tokens", "bin_offset"
    ) == [
        *[
            (None, 0, 0, 10, 0),
            (1, 0, 0, 0, None),
            (2, 0, 0, 0, None),
            (3, 0, 0, 0, None),
        ],
        *[
            (4, 0, 0, 10, 0),
            (4, 1, 10, 10, 0),
            (4, 2, 20, 5, 0),
            (5, 0, 0, 2, 5),
            (5, 0, 0, 2, 7),
        ],
    ]
    assert check_fill_ratio(packed, 10) == 39 / 40
    assert packing.pack_best_fit(make_df(spark, ITEM_SCHEMA, [])).isEmpty()


def test_duplicate_texts_never_share_a_bin(spark):
    rows = [
        (1, "a", "same text"),
        (2, "b", "same text"),
        (3, "c", "other text"),
        (4, None, None),
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id BIGINT, source STRING, text STRING", rows)
    )
    packed = packing.pack_documents(
        docs, bpe.get_tokenizer_path(queries.TRAINING_TOKENIZER)
    )
    assert collect_rows(packed, "doc_id", "bin_id") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, None),
    ]


def test_supports_arrow_large_var_types(spark):
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "true")
    packed = packing.pack_best_fit(
        make_df(spark, ITEM_SCHEMA, [(1, 2, "a", 1), (2, 2, "a", 2)])
    )
    assert collect_rows(packed, "doc_id", "source", "bin_id") == [
        (1, "a", 0),
        (2, "a", 1),
    ]


def test_packed_documents_query_preserves_token_counts_and_fills_bins(
    spark, sample_dir
):
    reference_tokenizer = Tokenizer.from_file(
        bpe.get_tokenizer_path(queries.TRAINING_TOKENIZER)
    )
    documents = collect_rows(table(sample_dir, "documents"), "doc_id", "text")
    packed = queries.packed_documents(spark, sample_dir).toArrow()
    token_counts = collect_rows(
        packed.group_by("doc_id").aggregate([("n_tokens", "sum")])
    )
    assert token_counts == [
        (doc_id, len(reference_tokenizer.encode(text or "")))
        for doc_id, text in documents
    ]
    assert check_fill_ratio(packed, 2048) > 0.98
