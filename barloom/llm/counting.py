"""Count hashed keys across a corpus and join the counts back to the rows that contain them.

A corpus has hundreds of keys per document, too many to explode into one row per key. Instead, rows
are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and emits
one packed row of partial counts per key range. These are summed by range and the totals are joined
back to the blocks. A hot key that appears in every document therefore costs one entry per block,
and both blocks and ranges stay the same size as the corpus grows.
"""

from collections.abc import Callable
from math import ceil
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import CHUNK_BYTES, to_byte_buffer, to_binary_array

_BLOCKS_PER_RANGE = 3


class KeyedBlock(Protocol):
    """A parsed block, with the unsigned 64-bit hashes to be counted."""

    keys: np.ndarray


Block = TypeVar("Block", bound=KeyedBlock)


def with_corpus_counts(
    df: DataFrame,
    partition_cols: list[str],
    parse: Callable[[pa.Table], Block],
    finalize: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
    key_dtype: type = np.uint64,
) -> DataFrame:
    """Call ``finalize`` with each parsed block and the corpus-wide count of each of its keys.

    ``df`` must have a ``text`` column, whose total size determines the number of blocks. Rows with
    equal ``partition_cols`` share a block. ``key_dtype=np.uint32`` halves the shuffled key bytes;
    collisions then overcount fewer than one key in a thousand, consistently across blocks.
    """
    total_bytes = df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(ceil(total_bytes / CHUNK_BYTES), 2 * parallelism)
    range_bits = max(num_blocks // _BLOCKS_PER_RANGE, parallelism).bit_length()
    dropped_bits = max(64 - range_bits - np.iinfo(key_dtype).bits, 0)

    def count_block_keys(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(parse(table).keys >> dropped_bits, return_counts=True)
        key_range = (keys >> (64 - dropped_bits - range_bits)).astype(np.int64)
        range_offsets = np.flatnonzero(np.diff(key_range, prepend=-1, append=-2))
        return pa.table(
            {
                "key_range": key_range[range_offsets[:-1]],
                "block": np.full(len(range_offsets) - 1, table["block"][0].as_py()),
                "keys": to_binary_array(keys.astype(key_dtype), range_offsets),
                "counts": to_binary_array(counts.astype(np.uint32), range_offsets),
            }
        )

    def sum_partial_counts(partials: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            to_byte_buffer(partials["keys"])[0].view(key_dtype), return_inverse=True
        )
        counts, offsets = to_byte_buffer(partials["counts"])
        totals = (
            np.bincount(inverse, counts.view(np.uint32))
            .clip(max=2**32 - 1)
            .astype(np.uint32)
        )
        routing_keys = partials.select(["key_range", "block"])
        return routing_keys.append_column(
            "totals", to_binary_array(totals[inverse], offsets // 4)
        )

    def finalize_block(table: pa.Table, range_totals: pa.Table) -> pa.Table:
        block = parse(table)
        _, inverse = np.unique(block.keys >> dropped_bits, return_inverse=True)
        totals = to_byte_buffer(range_totals.sort_by("key_range")["totals"])[0].view(
            np.uint32
        )
        return finalize(block, totals[inverse])

    blocks = df.withColumn(
        "block", F.pmod(F.xxhash64(*partition_cols), F.lit(num_blocks))
    ).groupBy("block")
    totals_df = (
        blocks.applyInArrow(
            count_block_keys, "key_range long, block long, keys binary, counts binary"
        )
        .groupBy("key_range")
        .applyInArrow(sum_partial_counts, "key_range long, block long, totals binary")
    )
    # Both passes over the blocks reuse the same shuffle of the text.
    return blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        finalize_block, schema
    )
