"""Test that Bloom filtering never drops a required row, even when the filter is saturated."""

import pytest

from barloom.operators.sieve import filter_candidates, bloom_anti_join
from tests.support import make_df, collect_rows

pytestmark = pytest.mark.concurrent

ROWS = [(key, copy) for key in (None, *range(500)) for copy in (0, 1)]
FILTER_KEYS = [(key,) for key in (None, 7, *range(0, 600, 7))]


def test_sparse_bloom_filter_keeps_only_matching_keys(spark):
    df = make_df(spark, "key BIGINT, copy INT", ROWS)
    keys_df = make_df(spark, "key INT", FILTER_KEYS)
    assert collect_rows(filter_candidates(df, keys_df, ["key"])) == [
        row for row in ROWS if row[:1] in FILTER_KEYS
    ]


@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_anti_join_matches_native_anti_join(spark, words):
    df = make_df(spark, "key BIGINT, copy INT", ROWS)
    excluded_keys_df = make_df(spark, "key BIGINT", FILTER_KEYS)
    expected = collect_rows(df.join(excluded_keys_df, "key", "anti"))
    assert (
        collect_rows(bloom_anti_join(df, excluded_keys_df, ["key"], words)) == expected
    )
