"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of about this size to bound the memory used by temporary arrays.
CHUNK_BYTES = 4 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    # The shifts and multipliers come from the SplitMix64 finalizer.
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary column, treating nulls as empty."""
    values = to_contiguous_array(column.cast(pa.large_binary()).fill_null(b""))
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of ``values``, split at the given element offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``CHUNK_BYTES`` in the last column.

    The last column must contain text or lists of numbers.
    """
    for batch in batches:
        values = batch.columns[-1]
        if pa.types.is_nested(values.type):
            sizes = 8 * pc.list_value_length(values).fill_null(0).to_numpy()
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - 9 <= 4)


class Words:
    """The words of a text column, split on ASCII whitespace.

    ``data`` holds all texts, each followed by a line feed, and ``text_offsets`` their boundaries.
    Word ``i`` is ``data[starts[i] : ends[i]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_offsets = to_byte_buffer(terminated)
        self.borders = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts, self.ends = self.borders[::2], self.borders[1::2]

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each selected word over all its bytes, eight at a time."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_at(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return mix64(
                mix64(windows[offsets] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )

        hashes = hash_at(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offset = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_at(starts[word_idx] + offset, lengths[word_idx] - offset),
        )
        return hashes
