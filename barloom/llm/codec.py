"""Encode and decode Arrow columns with a byte-level BPE tokenizer file.

Texts are split into chunks at whitespace boundaries that no token can span. Arrow deduplicates the
chunks in each batch, and only those missing from the worker's cache are split into words and passed
to the backtracking encoder. Decoding gathers token bytes from a single lookup table by offset.
"""

import json
import re
from array import array
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from barloom.llm.arrays import (
    to_byte_buffer,
    to_binary_array,
    is_space,
    lengths_to_offsets,
    to_contiguous_array,
)
from barloom.llm.backtracking import WordEncoder, byte_alphabet

# The two supported pre-tokenizer patterns: whitespace is either dropped or kept as a word prefix.
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# For non-Latin text, letter classes and casing depend on the tokenizer library's Unicode version.
_NON_LATIN_PATTERN = r"[^\t\n\r\x20-\x7e\xc0-į]"

_CHUNK_CACHE_SIZE = 690_000


def word_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex of a tokenizer config. Raise ValueError if unsupported."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer = config["normalizer"] or {"normalizers": []}
    patterns = [split.get("pattern", {}).get("Regex") for split in splits]
    patterns += [SPACE_PREFIXED_WORD_PATTERN] * byte_level.get("use_regex", True)
    allowed_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
    if patterns == [BARE_WORD_PATTERN]:
        allowed_steps.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    options = [
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ]
    for token in config["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if (
        (model["type"], byte_level.get("type")) != ("BPE", "ByteLevel")
        or patterns not in ([BARE_WORD_PATTERN], [SPACE_PREFIXED_WORD_PATTERN])
        or any(
            step not in allowed_steps
            for step in normalizer.get("normalizers", [normalizer])
        )
        or any([*options, byte_level["add_prefix_space"]])
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return patterns[0]


class _BoundedCache(dict):
    """Memoization cache. When full, it keeps the older half, which holds the frequent chunks."""

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        self._compute = compute

    def __missing__(self, chunk: bytes) -> bytes:
        packed = self._compute(chunk)
        if len(self) >= _CHUNK_CACHE_SIZE:
            oldest_entries = dict(islice(self.items(), _CHUNK_CACHE_SIZE // 2))
            self.clear()
            self.update(oldest_entries)
        if len(chunk) <= 32:
            self[chunk] = packed
        return packed


class Codec:
    """A tokenizer built from the JSON contents of a tokenizer file.

    If ``special_tokens`` is true, special tokens in the input are encoded to their ids. Otherwise
    they are treated as plain text, so a document cannot inject a separator.
    """

    def __init__(self, tokenizer_json: str, special_tokens: bool = True) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._words_of = regex.compile(word_pattern(config)).findall
        self._encoder = WordEncoder(model)
        self._memory = _BoundedCache(self._encode_chunk)

        # The library only normalizes and pre-tokenizes non-Latin text, so it needs no vocabulary.
        overrides = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        hf_tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._fold = str.lower if self._normalize("A") == "a" else str
        self._bytes = byte_alphabet()

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = added_tokens if special_tokens else {}
        patterns = [
            re.escape(text) for text in sorted(self._special, key=len, reverse=True)
        ]
        self._doubtful_leads = _WHITESPACE_LEAD_BYTES + [
            text.encode()[0] for text in self._special
        ]
        self._around_special = re.compile(f"({'|'.join(patterns) or '(?!)'})").split
        self._needs_care = re.compile("|".join([_NON_LATIN_PATTERN, *patterns])).search

        # If no decoder is configured, tokens decode to their vocabulary strings, joined by spaces.
        self._to_bytes = (config["decoder"] or {}).get("type") == "ByteLevel"
        pieces = {
            token_id: piece
            for piece, token_id in (model["vocab"] | added_tokens).items()
        }
        to_bytes = self._raw if self._to_bytes else str.encode
        token_bytes = [
            to_bytes(pieces[i]) if i in pieces else None for i in range(max(pieces) + 1)
        ]
        self._token_table = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. A null text yields an empty list."""
        packed, indices, bounds = self._chunks(texts)
        ids, offsets = to_byte_buffer(packed.take(indices))
        return pa.ListArray.from_arrays(
            pa.array(offsets[bounds] // 4, pa.int32()), ids.view("i4")
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        packed, indices, bounds = self._chunks(texts)
        return (
            np.diff(
                lengths_to_offsets(pc.binary_length(packed).take(indices).to_numpy())[
                    bounds
                ]
            )
            // 4
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. A null list yields empty text."""
        ids = to_contiguous_array(token_ids).flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        is_unknown = (ids < 0) | (ids >= len(self._token_table))
        tokens = self._token_table.take(pa.array(ids, mask=is_unknown))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        if not self._to_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return packed ids per distinct chunk, each chunk's index into them, and text boundaries."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = self._before_words(data, offsets)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, bounds).dictionary_encode()
        return (
            self._pack(chunks.dictionary),
            chunks.indices,
            np.searchsorted(bounds, offsets),
        )

    def _before_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag the last whitespace byte before each word. No token spans a split made before it."""
        space_mask = is_space(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(space_mask[:-1] & ~space_mask[1:])
        is_boundary[positions[~np.isin(data[positions + 1], self._doubtful_leads)]] = (
            True
        )
        is_boundary[offsets - 1] = False
        return is_boundary

    def _pack(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk to token ids, packed as 32-bit integers."""
        packed = map(self._memory.__getitem__, chunks.to_numpy(zero_copy_only=False))
        return pa.array(list(packed), pa.binary())

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text, ids = chunk.decode(errors="replace"), []
        if not self._needs_care(text):
            for word in self._words_of(self._fold(text)):
                ids += self._encoder.encode(word.encode())
        else:
            for part in self._around_special(text):
                if part in self._special:
                    ids.append(self._special[part])
                else:
                    for word, _ in self._split(self._normalize(part)):
                        ids += self._encoder.encode(self._raw(word))
        return array("i", ids).tobytes()

    def _raw(self, text: str) -> bytes:
        """Convert text in the byte-level alphabet to raw bytes. Other text is encoded as UTF-8."""
        if set(text) <= self._bytes.keys():
            return bytes(map(self._bytes.get, text))
        return text.encode()


class TrainingCodec(Codec):
    """Codec for jobs that only need training tokens. Special tokens are treated as plain text.

    It produces the same ids about four times as fast by encoding ordinary words in bulk with
    ``tiktoken``. This requires a tokenizer that preserves all text and assigns ids by merge rank.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json, special_tokens=False)
        config = json.loads(tokenizer_json)
        is_lossless = (
            word_pattern(config) == SPACE_PREFIXED_WORD_PATTERN
            and not config["normalizer"]
        )
        self._bulk = None
        if is_lossless and self._encoder.ids_are_ranks:
            ranks = {
                self._raw(piece): rank
                for piece, rank in config["model"]["vocab"].items()
            }
            self._bulk = tiktoken.Encoding(
                "bulk",
                pat_str=SPACE_PREFIXED_WORD_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._lengths = np.zeros(len(self._token_table), np.int64)
            self._lengths[list(ranks.values())] = list(map(len, ranks))

    def _pack(self, chunks: pa.Array) -> pa.Array:
        if self._bulk is None:
            return super()._pack(chunks)
        data, offsets = to_byte_buffer(chunks)
        use_bulk = self._before_words(data, offsets)[offsets[:-1]] & (
            np.diff(offsets) <= 64
        )
        words, bounds = to_byte_buffer(chunks.filter(use_bulk))
        try:
            ids = self._bulk.encode_to_numpy(
                words.tobytes().decode(), disallowed_special=()
            )
        except UnicodeDecodeError:
            return super()._pack(chunks)
        bulk_ids = to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), bounds)
        )
        fallback_ids = super()._pack(chunks.filter(~use_bulk))
        indices = (
            np.where(
                use_bulk, np.cumsum(use_bulk), len(bulk_ids) + np.cumsum(~use_bulk)
            )
            - 1
        )
        return pa.concat_arrays([bulk_ids, fallback_ids]).take(indices)
