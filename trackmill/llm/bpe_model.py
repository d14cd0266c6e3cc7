"""Byte-pair encoding of words by dynamic programming over their prefixes, with no merge loop.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the pair
in isolation yields the same two tokens. So among the tokens that end a prefix, exactly one is compatible with the
last token of the preceding text. Storing that token for every prefix and backtracking by token length gives the ids.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from trackmill.llm.arrays import lengths_to_offsets

# Added to the symbol for a word's last byte when the vocabulary has an end-of-word suffix.
END_OF_WORD_OFFSET = 256
_NUM_SYMBOLS = 2 * END_OF_WORD_OFFSET

_NO_MERGE_RANK = sys.maxsize
_MEMO_BITS = 21
_MEMO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Below this many remaining words, the vectorized path is slower than a per-word loop.
_MIN_VECTORIZED_BATCH = 24


class PrefixEncoder:
    """BPE encoder built from a symbol-to-token mapping and (left, right, result) merges in priority order."""

    def __init__(
        self,
        alphabet: Mapping[int, int],
        merges: Sequence[tuple[int, int, int]],
        size: int,
    ):
        self._size = size
        self._rank = {
            left * size + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._made_at, self._left, self._right = ([-1] * size for _ in range(3))
        token_symbols = {token: (symbol,) for symbol, token in alphabet.items()}
        defined_tokens = set(token_symbols)
        for rank, (left, right, token) in enumerate(merges):
            if left not in defined_tokens or right not in defined_tokens:
                raise ValueError("a merge uses a token that no earlier merge makes")
            defined_tokens.add(token)
            # Skip unreachable merges: one that is always preempted by an earlier merge never produces a token.
            if (
                left in token_symbols
                and right in token_symbols
                and self._compatible(left, right, rank)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self._made_at[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
        self._build_automaton(token_symbols)
        self._memo = np.full(1 << _MEMO_BITS, -2, np.int64)

    def _build_automaton(self, token_symbols: Mapping[int, tuple[int, ...]]) -> None:
        """Build an automaton that reads a prefix backwards and accepts every suffix that is a token."""
        transitions, accepted = {}, [-1]
        self._length, self._shorter = np.zeros(self._size, np.int64), np.full(
            self._size, -1
        )
        for token, symbols in sorted(
            token_symbols.items(), key=lambda entry: len(entry[1])
        ):
            state = 0
            for symbol in reversed(symbols):
                next_state = transitions.setdefault(
                    state * _NUM_SYMBOLS + symbol, len(accepted)
                )
                if next_state == len(accepted):
                    accepted.append(accepted[state])
                state = next_state
            self._length[token], self._shorter[token], accepted[state] = (
                len(symbols),
                accepted[state],
                token,
            )
        # Transition n leads to state n + 1.
        self._moves, self._accepted = pd.Index(list(transitions)), np.array(
            accepted, np.int32
        )

    def _compatible(
        self, left: int, right: int, min_rank: int = _NO_MERGE_RANK
    ) -> bool:
        """Undo merges at the token boundary, latest first, checking that no merge across it outranks the one undone."""
        merge_ranks = self._made_at
        while self._rank.get(left * self._size + right, _NO_MERGE_RANK) >= min_rank:
            if merge_ranks[left] > merge_ranks[right]:
                min_rank = merge_ranks[left]
                left = self._right[left]
            elif merge_ranks[right] >= 0:
                min_rank = merge_ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the compatible pairs, memoizing results in a fixed-size hash table."""
        pairs = left.astype(np.int64) * self._size + right
        slots = (
            pairs.view(np.uint64) * _MEMO_MULTIPLIER >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            codes, new_pairs = pd.factorize(pairs[misses])
            results = map(
                self._compatible,
                (new_pairs // self._size).tolist(),
                (new_pairs % self._size).tolist(),
            )
            entries[misses] = self._memo[slots[misses]] = (
                2 * new_pairs + np.fromiter(results, bool, len(new_pairs))
            )[codes]
        return entries & 1 == 1

    def _longest_matches(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest token ending at each symbol. ``positions`` are relative to the start of each word."""
        longest = np.empty(len(symbols), np.int32)
        ends = np.arange(len(symbols))
        states = 0
        depth = 0
        while len(ends):
            states = (
                self._moves.get_indexer(
                    states * _NUM_SYMBOLS + symbols[ends - depth].astype(np.int64)
                )
                + 1
            )
            matched = np.flatnonzero(states)
            ends = ends[matched]
            states = states[matched]
            depth = depth + 1
            longest[ends] = self._accepted[states]
            within_word = np.flatnonzero(positions[ends] >= depth)
            ends = ends[within_word]
            states = states[within_word]
        return longest

    def _settle_together(
        self, last_tokens: np.ndarray, ends: np.ndarray, prefix_length: int
    ) -> None:
        """Shorten the candidate tokens at ``ends``, each ``prefix_length`` symbols into its word, until compatible."""
        while len(ends):
            ends = ends[self._length[last_tokens[ends]] < prefix_length]
            tokens = last_tokens[ends]
            ends = ends[
                ~self._all_compatible(last_tokens[ends - self._length[tokens]], tokens)
            ]
            last_tokens[ends] = self._shorter[last_tokens[ends]]

    def _settle_alone(self, last_tokens: list[int], resolved_length: int) -> list[int]:
        """Resolve the last token of every prefix longer than ``resolved_length`` in a single word."""
        get_length = self._length.item
        get_shorter = self._shorter.item
        for end in range(resolved_length, len(last_tokens)):
            token = last_tokens[end]
            while get_length(token) <= end and not self._compatible(
                last_tokens[end - get_length(token)], token
            ):
                token = get_shorter(token)
            last_tokens[end] = token
        return last_tokens

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words of the given lengths. Return the token ids and token count per word."""
        offsets = lengths_to_offsets(lengths)
        starts, stops = offsets[:-1], offsets[1:]
        last_tokens = self._longest_matches(
            symbols, np.arange(len(symbols)) - np.repeat(starts, lengths)
        )
        pending_words = np.arange(len(lengths))
        resolved_length = 1
        while (
            len(
                pending_words := pending_words[lengths[pending_words] > resolved_length]
            )
            >= _MIN_VECTORIZED_BATCH
        ):
            self._settle_together(
                last_tokens,
                starts[pending_words] + resolved_length,
                resolved_length + 1,
            )
            resolved_length += 1
        for start, stop in zip(starts[pending_words], stops[pending_words]):
            last_tokens[start:stop] = self._settle_alone(
                last_tokens[start:stop].tolist(), resolved_length
            )

        is_token_end = np.zeros(len(symbols), bool)
        ends = stops - 1
        word_starts = starts
        backpointers = np.arange(len(symbols)) - self._length[last_tokens]
        while len(ends) >= _MIN_VECTORIZED_BATCH:
            is_token_end[ends] = True
            within_word = backpointers[ends] >= word_starts
            ends = backpointers[ends[within_word]]
            word_starts = word_starts[within_word]
        for end, word_start in zip(ends.tolist(), word_starts.tolist()):
            while end >= word_start:
                is_token_end[end] = True
                end = backpointers.item(end)
        return last_tokens[is_token_end], np.diff(
            lengths_to_offsets(is_token_end)[offsets]
        )
