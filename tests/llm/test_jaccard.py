"""Test the Jaccard join against brute force, with limits low enough to exercise every tile type."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from barloom.llm import jaccard, queries, statements
from barloom.llm.prefixes import max_missing_tokens, signatures
from tests.llm.support import (
    CLASHING_COLUMNS,
    TEXT_SCHEMA,
    reference_components,
    query_documents,
    table,
    make_text_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.concurrent

SMALL_BLOCK_OPTIONS = {"class_borders": (3, 20), "block_shingles": 2048}


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similarities(sets, threshold):
    similarities = {
        (left, right): Fraction(
            len(sets[left] & sets[right]), len(sets[left] | sets[right]) or 1
        )
        for left, right in combinations(sorted(sets), 2)
    }
    return {
        pair: score
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


@pytest.fixture(scope="module")
def families():
    """Generate groups of near-duplicate texts.

    Includes a large cluster around the similarity threshold, exact duplicates (a third of the
    rows), a chain of overlapping windows, and texts built from shared passages.
    """
    rng = random.Random(2)

    def apply_edits(base, n_edits):
        edited = list(base)
        for _ in range(n_edits):
            i = rng.randrange(len(edited) + 1)
            edited[i : i + rng.randrange(2)] = words(rng, rng.randrange(2))
        return edited

    cluster_base = words(rng, 90)
    chain_words = words(rng, 400)
    passages = [words(rng, rng.randint(4, 30)) for _ in range(6)]
    bases = [
        words(rng, rng.choice([1, 4, 5, 6, 8, 12, 20, 36, 68, 300])) for _ in range(30)
    ]
    rows = [apply_edits(cluster_base, rng.randrange(1, 7)) for _ in range(120)]
    rows += [cluster_base[:80]] * 160 + [
        chain_words[i : i + 60] for i in range(0, 300, 7)
    ]
    rows += [sum(rng.choices(passages, k=rng.randint(1, 4)), []) for _ in range(70)]
    rows += [apply_edits(base, rng.randrange(3)) for base in bases for _ in range(3)]
    return [" ".join(row) for row in rng.sample(rows, len(rows))]


@pytest.mark.parametrize(
    ("threshold", "width", "limits"), [(0.75, 5, SMALL_BLOCK_OPTIONS), (0.6, 2, {})]
)
def test_components_match_brute_force(spark, families, threshold, width, limits):
    sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(families)}
    roots = reference_components(sets, reference_similarities(sets, threshold))
    components_df = jaccard.jaccard_components(
        make_text_df(spark, families), threshold, width, **limits
    )
    assert collect_rows(components_df) == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets
    ]


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, families):
    sets = [shingles(text) for text in families]
    set_ids = [
        sets.index(doc_set) if doc_set else doc_id
        for doc_id, doc_set in enumerate(sets)
    ]
    pairs, members = jaccard.jaccard_pairs(
        make_text_df(spark, families), **SMALL_BLOCK_OPTIONS
    )
    expected = reference_similarities(
        {doc_id: sets[doc_id] for doc_id in set_ids}, 0.75
    )
    assert collect_rows(members, "doc_id", "set_id") == list(enumerate(set_ids))
    assert collect_rows(pairs) == [
        (*pair, float(score)) for pair, score in expected.items()
    ]


def test_components_handle_edge_case_rows(spark):
    long_doc_words = words(random.Random(0), 200_000)
    rows = [
        (1, "a b c d e f g h"),
        (2, "A\tb  c\r\nd e F g"),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "Éa b"),
        (7, "éa b"),
        (8, "éA  B"),
        (8, "éA  B"),
        (8, None),
        (None, "éa b"),
        (9, "éa\xa0b"),
        (-(2**63), " ".join(long_doc_words)),
        (10, " ".join(long_doc_words[9:])),
        (11, "x" * 99_999 + "y"),
        (12, "x" * 99_999 + "z"),
    ]
    docs = with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows))
    assert collect_rows(jaccard.jaccard_components(docs)) == [
        (-(2**63), 199_996, -(2**63)),
        *[
            (1, 4, 1),
            (2, 3, 1),
            (3, 0, 3),
            (4, 0, 4),
            (5, 0, 5),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 7),
        ],
        *[(9, 1, 9), (10, 199_987, -(2**63)), (11, 1, 11), (12, 1, 12)],
    ]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (None, "c")]
    deduped_df = jaccard.drop_near_duplicates(
        with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows))
    )
    assert collect_rows(deduped_df) == [
        (*row, *CLASHING_COLUMNS) for row in [(1, "A b"), (3, None), (4, None)]
    ]


@pytest.mark.parametrize("contents", [[], [None, ""]])
def test_components_handle_corpus_without_shingles(spark, contents):
    components_df = jaccard.jaccard_components(make_text_df(spark, contents))
    assert collect_rows(components_df) == [
        (doc_id, 0, doc_id) for doc_id in range(len(contents))
    ]


def test_near_duplicate_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(
        table(sample_dir, "documents"), statements.NEAR_DUPLICATE_COMPONENTS
    )
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)


def test_sets_at_similarity_threshold_share_a_signature():
    rng = np.random.default_rng(0)
    for _ in range(1500):
        threshold = Fraction(int(rng.integers(2, 21)), 20)
        size = int(rng.choice([rng.integers(1, 20), rng.integers(20, 300)]))
        tokens = rng.integers(0, 2**64, size, np.uint64)
        frequencies = rng.choice([2, 40, 5000], size, p=rng.dirichlet([0.3] * 3))
        # Worst case: the differing tokens come first in the sort order.
        order = (
            np.lexsort((tokens, frequencies))
            if rng.random() < 0.5
            else rng.permutation(size)
        )
        differing = order[: max_missing_tokens(size, threshold)]
        drop_from_left = rng.random(len(differing)) < rng.choice([0, 0.5, 1])
        left, right = (
            signatures(
                np.delete(tokens, dropped), np.delete(frequencies, dropped), threshold
            )
            for dropped in (differing[drop_from_left], differing[~drop_from_left])
        )
        assert np.intersect1d(left, right).size


def test_single_shared_token_yields_candidate_only_if_rare():
    tokens = np.random.default_rng(1).integers(1, 2**64, (2, 200), np.uint64)
    tokens[:, 0] = 0
    for frequency, expected_overlap in ((2, 1), (40, 0), (5000, 0)):
        left, right = (
            signatures(row, np.full(200, frequency), Fraction(3, 4)) for row in tokens
        )
        assert np.intersect1d(left, right).size == expected_overlap
        assert len(left) < 2 * 200
