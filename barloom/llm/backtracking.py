"""Exact byte-pair encoding of a single word in linear time, without replaying its merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, that
is, encoding the pair's concatenated text yields the same two tokens. The encoder greedily takes the
longest matching token, tries shorter ones while it is incompatible with the previous token, and
backtracks if none fits. Only one compatible sequence ends at any position, so no position is
visited twice.
"""

from math import inf

import ahocorasick

# Offset added to the last byte of a word to give it a distinct end-of-word symbol.
WORD_END = 256

_PAIR_CACHE_SIZE = 1 << 19


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Printable Latin-1 characters map to themselves; other bytes are assigned in order from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    alphabet = {chr(byte): byte for byte in printable}
    return alphabet | {chr(256 + i): byte for i, byte in enumerate(non_printable)}


class PairCompatibilityCache(dict):
    """Cache of token pair compatibility, keyed by ``left * size + right``.

    The full table would have billions of entries, so they are computed lazily.
    """

    def __init__(self, size: int, merges: list[tuple[int, int, int]]) -> None:
        self.size = size
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origin = [(-1, -1, -1)] * size
        for rank, (left, right, token) in enumerate(merges):
            self._origin[token] = rank, left, right

    def __missing__(self, key: int) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        compatible = self[key] = self.stay_apart(*divmod(key, self.size), until=inf)
        return compatible

    def stay_apart(self, left: int, right: int, until: float) -> bool:
        """Return True if no merge with a rank below ``until`` crosses the token boundary.

        The tokens' merges are undone in reverse order. At each step, the two subtokens at the
        boundary must not merge before another merge consumes one of them. For equal ranks, the
        leftmost pair merges first.
        """
        while self._rank_of_pair.get((left, right), inf) >= until:
            left_rank, _, inner_left = self._origin[left]
            right_rank, inner_right, _ = self._origin[right]
            if left_rank > right_rank:
                left, until = inner_left, left_rank
            elif right_rank >= 0:
                right, until = inner_right, right_rank + 1
            else:
                return True
        return False


class WordEncoder:
    """Encodes the bytes of single words with the ``model`` of a byte-level tokenizer file."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        merged_ids = [token for _, _, token in merges]
        if len(set(merged_ids)) < len(merged_ids):
            raise ValueError("Each token must come from a single merge")
        vocab_size = max(vocab.values()) + 1
        self._pairs = PairCompatibilityCache(vocab_size, merges)

        pieces = {}
        for character, byte in byte_alphabet().items():
            pieces[vocab[character]] = chr(byte)
            if self._suffix:
                pieces[vocab[character + self._suffix]] = chr(WORD_END + byte)
        for rank, (left, right, token) in enumerate(merges):
            # Skip unreachable tokens, whose merge is always preempted by an earlier one.
            if (
                left in pieces
                and right in pieces
                and self._pairs.stay_apart(left, right, rank)
            ):
                pieces[token] = pieces[left] + pieces[right]

        is_complete = len(pieces) == 256 + len(merged_ids) and not self._suffix
        self.ids_are_ranks = is_complete and merged_ids == sorted(merged_ids)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, symbols in pieces.items():
            self._automaton.add_word(symbols, token)
        self._automaton.make_automaton()
        self._length = [0] * vocab_size
        self._shorter = [-1] * vocab_size
        for token, symbols in pieces.items():
            self._length[token] = prefix_len = len(symbols)
            while (prefix_len := prefix_len - 1) and self._shorter[token] < 0:
                self._shorter[token] = self._automaton.get(symbols[:prefix_len], -1)
        self._reach = max(self._length)

    def encode(self, word: bytes) -> list[int]:
        """Encode a non-empty word to the same token ids as applying the merges in rank order."""
        symbols = word.decode("latin-1")
        if self._suffix:
            symbols = symbols[:-1] + chr(WORD_END + word[-1])
        iter_longest = self._automaton.iter_long
        lengths = self._length
        prefixes = self._shorter
        compatible = self._pairs
        vocab_size = self._pairs.size
        max_token_len = self._reach
        tokens, pos, end = [], 0, len(symbols)
        while pos < end:
            _, token = next(iter_longest(symbols[pos : pos + max_token_len]))
            while tokens and not compatible[tokens[-1] * vocab_size + token]:
                while (token := prefixes[token]) < 0:
                    token = tokens.pop()
                    pos -= lengths[token]
            tokens.append(token)
            pos += lengths[token]
        return tokens
