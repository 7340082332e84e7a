"""Shingle sets and their token-combination prefix signatures.

Shingles are the tokens of the similarity join, ordered by ascending frequency. At most
``n - ceil(t * n)`` of a set's ``n`` tokens can be missing from a match with similarity ``t``, so a
prefix one token longer must contain a shared token. Frequent tokens would generate too many
candidates, so tokens of frequency class ``k`` are indexed only in combinations of ``k``. A group of
``g`` such tokens contains a shared combination unless ``g - k + 1`` of them are missing. The prefix
is extended until the sum of these counts exceeds the maximum number of missing tokens, which
guarantees that two similar sets share a signature.

See Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import Words, mix64, lengths_to_offsets, concat_ranges

# Minimum document frequencies at which tokens are indexed in pairs and in triples, respectively.
CLASS_BORDERS = (32, 4096)


class ShingleSets:
    """The distinct shingles of each document in a block, as sorted 64-bit hashes.

    The shingles of document ``ids[i]`` are ``keys[offsets[i] : offsets[i + 1]]``.
    """

    def __init__(self, docs: pa.Table, width: int) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "descending")])
        self.ids, first_indices = np.unique(
            docs["doc_id"].to_numpy(), return_index=True
        )
        words = Words(pc.ascii_lower(docs["text"].take(first_indices)))
        word_offsets = np.searchsorted(words.starts, words.text_offsets)
        word_counts = np.diff(word_offsets)
        # Zero padding separates the texts and completes the single shingle of a short text.
        starts = word_offsets[:-1] + width * np.arange(len(word_counts))
        padded = np.zeros(word_offsets[-1] + width * len(word_counts), np.uint64)
        padded[concat_ranges(starts, word_counts)] = words.hashes()
        shingles = padded[: len(padded) - width]
        for shift in range(1, width):
            shingles = mix64(shingles) + padded[shift : shift + len(shingles)]
        stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
        sets = [
            _unique_values(shingles[start:stop]) for start, stop in zip(starts, stops)
        ]
        self.keys = np.concatenate(sets)
        self.offsets = lengths_to_offsets([len(shingles) for shingles in sets])


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def max_missing_tokens(size: int, threshold: Fraction) -> int:
    """Return how many tokens of a set of this size can be missing from a matching set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    class_boundaries: tuple[int, ...] = CLASS_BORDERS,
) -> np.ndarray:
    """Return a set's prefix signatures. Two sets that meet ``threshold`` share at least one.

    Combinations are formed within groups of a frequency class. The group count scales with the set
    size, so each token has only a few combinations. Set sizes are banded by powers of two. A pair
    is matched in the band of its smaller set, so each set emits signatures for every band that
    could contain a smaller match.
    """
    order = np.lexsort((tokens, frequencies))
    tokens = tokens[order]
    frequencies = frequencies[order]
    classes = 1 + np.searchsorted(class_boundaries, frequencies, "right")
    max_missing = max_missing_tokens(len(tokens), threshold)
    hashes = []
    for band in range(
        (len(tokens) - max_missing).bit_length() - 1, len(tokens).bit_length()
    ):
        # Each class-k group needs k - 1 extra tokens, which must fit within the minimum overlap.
        n_groups = (ceil(threshold * 2**band) - 1) // max(
            sum(range(len(class_boundaries) + 1)), 1
        )
        arity = classes if n_groups else np.ones_like(classes)
        group_ids = arity * n_groups + (tokens % max(n_groups, 1)).astype(np.int64)
        by_group = np.argsort(group_ids, kind="stable")
        ranks = np.arange(len(tokens)) - np.searchsorted(
            group_ids[by_group], group_ids[by_group]
        )
        last_index = np.sort(by_group[ranks >= arity[by_group] - 1])[max_missing]
        prefix = by_group[(by_group <= last_index) & (frequencies[by_group] > 1)]
        hashes += _hash_combinations(
            tokens[prefix], group_ids[prefix], arity[prefix], band
        )
    return _unique_values(np.concatenate(hashes)).view(np.int64)


def _hash_combinations(
    tokens: np.ndarray, group_ids: np.ndarray, arity: np.ndarray, band: int
) -> list[np.ndarray]:
    """Hash every combination of ``arity`` tokens within a group. ``group_ids`` must be sorted."""
    group_end = np.searchsorted(group_ids, group_ids, "right")
    results = []
    hashes = tokens
    last_idx = np.arange(len(tokens))
    for size in range(1, arity.max(initial=1) + 1):
        results.append(hashes[arity[last_idx] == size])
        n_extensions = np.where(
            arity[last_idx] > size, group_end[last_idx] - last_idx - 1, 0
        )
        last_idx = concat_ranges(last_idx + 1, n_extensions)
        hashes = mix64(np.repeat(hashes, n_extensions) + band) + tokens[last_idx]
    return results
