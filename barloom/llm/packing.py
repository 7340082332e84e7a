"""Best-fit packing of documents into training contexts, keeping conflicting documents apart.

Only a document that is longer than a context is cut. Two pieces conflict if they come from the same
source or from the same cluster of duplicates. Bins are kept in order of the room they have left,
and each carries a bitmap of its sources and one of its clusters. A piece starts at the tightest bin
that has room and moves on through its successors until it meets no conflict.

A hash deals the pieces into batches that are packed independently. So every batch has about the
corpus's mix of sources, however common one of them is, and no task holds more than a batch.
"""

from bisect import bisect_left, insort
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.llm.arrays import to_contiguous_array
from barloom.llm.bpe import count_tokens
from barloom.sources.scratch import materialize


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Apply :func:`pack_best_fit` to ``doc_id``, ``source`` and the token count of each ``text``.

    Equal texts form a ``cluster``. A null text has no tokens.
    """
    marked = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("cluster"), "text"
    )
    return pack_best_fit(
        count_tokens(marked, tokenizer, ["doc_id", "source", "cluster"]), capacity
    )


def pack_best_fit(
    items: DataFrame, capacity: int = 2048, batch_pieces: int = 4096
) -> DataFrame:
    """Place items with ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` in bins.

    Returns a row per piece: ``doc_id``, ``source``, ``cluster``, its number ``piece``, its
    ``first_token`` in the document, its ``n_tokens``, and the ``bin_id`` and ``bin_offset`` where
    it goes. Bin ids are unique but not consecutive. The result does not depend on the order or
    partitioning of the input: equal pieces are taken by id, and of equally tight bins the oldest.

    A null source or cluster conflicts with nothing. An item whose length is null or not positive
    gets one row with no tokens and a null bin. Repeated rows and rows without an id are packed like
    any other. Other columns are ignored, and no rows give no rows.
    """
    if capacity < 1 or batch_pieces < 1:
        raise ValueError("capacity and batch_pieces must be positive")
    sized = materialize(
        items.selectExpr(
            "doc_id", "source", "cluster", "greatest(bigint(n_tokens), 0) AS length"
        )
    )
    last_piece = f"greatest(length - 1, 0) div {capacity}"
    pieces = sized.withColumn(
        "piece", F.expr(f"explode(sequence(0, {last_piece}))")
    ).selectExpr(
        "* EXCEPT (length)",
        f"piece * {capacity} AS first_token",
        f"least(length - piece * {capacity}, {capacity}) AS n_tokens",
    )
    batches = max(ceil(pieces.count() / batch_pieces), 1)

    def pack(key: tuple[pa.Scalar], batch: pa.Table) -> pa.Table:
        batch = batch.drop_columns("batch")
        ties = [(name, "ascending") for name in batch.column_names]
        batch = batch.sort_by([("n_tokens", "descending"), *ties])
        sizes = batch["n_tokens"].to_numpy()
        bins, offsets = best_fit(
            sizes,
            _dictionary_encode(batch["source"]),
            _dictionary_encode(batch["cluster"]),
            capacity,
        )
        bin_ids = pa.array(bins * batches + key[0].as_py(), mask=sizes == 0)
        placed = batch.append_column("bin_id", bin_ids)
        placed = placed.append_column("bin_offset", pa.array(offsets, mask=sizes == 0))
        # A session may send large strings, but takes back only ordinary ones.
        return placed.cast(to_arrow_schema(schema))

    schema = pieces.selectExpr(
        "*", "bigint(NULL) AS bin_id", "bigint(NULL) AS bin_offset"
    ).schema
    batch = F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(batches))
    return pieces.withColumn("batch", batch).groupBy("batch").applyInArrow(pack, schema)


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    """Number the different values of a column from 1; nulls are 0."""
    return (
        to_contiguous_array(column).dictionary_encode().indices.fill_null(-1).to_numpy()
        + 1
    )


def best_fit(
    sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of each piece of a batch, given longest first. Code 0 never conflicts."""
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    by_room: list[tuple[int, int]] = []
    bin_sources, bin_clusters = [], []
    for piece in placement_order(sizes, sources, clusters, capacity):
        size = int(sizes[piece])
        source = 1 << int(sources[piece]) & ~1
        cluster = 1 << int(clusters[piece]) & ~1
        for place in range(bisect_left(by_room, (size, 0)), len(by_room)):
            room, chosen = by_room[place]
            if not (bin_sources[chosen] & source or bin_clusters[chosen] & cluster):
                del by_room[place]
                break
        else:
            room, chosen = capacity, len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
        bins[piece], offsets[piece] = chosen, capacity - room
        bin_sources[chosen] |= source
        bin_clusters[chosen] |= cluster
        if room > size:
            insort(by_room, (room - size, chosen))
    return bins, offsets


def placement_order(
    sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int
) -> list[int]:
    """The non-empty pieces as given, but those of a crowded source or cluster first.

    A crowd needs a place in more than half the bins. If its short pieces came last, they would find
    the other bins full and each open an almost empty one.
    """
    sharing = (sizes > 0) & (sizes < capacity)
    crowded = np.zeros(len(sizes), bool)
    for codes in (sources, clusters):
        members = np.bincount(codes, sharing & (codes > 0))[codes]
        crowded |= 2 * members * capacity > sizes[sharing].sum()
    order = np.argsort(~crowded, kind="stable")
    return order[sizes[order] > 0].tolist()
