"""Bloom filter pruning to avoid shuffling a large table when only some of its keys are needed.

The filter is built from the keys as a table of bounded size and broadcast. It has no false
negatives, but rows that pass still need an exact join to remove false positives. A saturated
filter therefore affects performance, not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOOM_FILTER_WORDS = 1 << 18


def filter_candidates(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep all rows whose key is in ``keys_df`` (null-safe) or is a Bloom filter false positive."""
    return (
        _mark_candidates(df, keys_df, keys, num_words).filter("_marked").drop("_marked")
    )


def split_candidates(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass :func:`filter_candidates` and the rest. No key appears in both."""
    marked_df = _mark_candidates(df, keys_df, keys, num_words)
    return marked_df.filter("_marked").drop("_marked"), marked_df.filter(
        "NOT _marked"
    ).drop("_marked")


def bloom_anti_join(
    df: DataFrame,
    exclude_df: DataFrame,
    keys: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Anti join, shuffling only rows that pass the Bloom filter. Scans both inputs repeatedly."""
    marked_df = _mark_candidates(df, exclude_df, keys, num_words)
    unmatched_df = marked_df.filter("_marked").join(exclude_df, list(keys), "anti")
    return marked_df.filter("NOT _marked").unionByName(unmatched_df).drop("_marked")


def _mark_candidates(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_words: int
) -> DataFrame:
    key_hash = F.xxhash64(*keys)

    def build_mask(offset: int) -> Column:
        bit_idx = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)

    word_idx = F.pmod(key_hash, F.lit(num_words))
    mask = build_mask(40).bitwiseOR(build_mask(46)).bitwiseOR(build_mask(52))
    # Hashes depend on the data type, so key types must match on both sides.
    cast_keys_df = keys_df.select(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys)
    )
    bloom_filter = cast_keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
        .withColumn("_marked", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )
