"""Vectorized version of the backtracking encoder in `bpe`, for batches of short words.

A corpus has far more distinct words than a task can cache, and encoding them one at a time in Python is slow. Here
all words in a slice advance in lockstep using array operations: first forwards through the Aho-Corasick automaton,
then backwards from their ends. The longest word determines the number of iterations, so long words are left to the
single-word encoder.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from roadpace.llm.arrays import counts_to_offsets, mix_hash64

_NO_MERGE_RANK = 2**31
_PAIR_SLOTS = 2**20


@dataclass(frozen=True)
class TokenArrays:
    """Automaton arrays indexed by state, and vocabulary arrays indexed by token rank.

    State 0 is the root, and entry i of `edges` is the transition into state i + 1. For each state, `fallback` is the
    failure link (the state of its longest proper suffix) and `longest` is the longest token that is a suffix of it.
    Row i of `parts` is the i-th merge.
    """

    edges: np.ndarray
    fallback: np.ndarray
    longest: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray
    parts: np.ndarray


def build_automaton(
    tokens: dict[str, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the `edges`, `fallback` and `longest` arrays of an Aho-Corasick automaton over the token strings."""
    prefixes = sorted(
        {token_str[:end] for token_str in tokens for end in range(len(token_str) + 1)},
        key=len,
    )
    states = {prefix: state for state, prefix in enumerate(prefixes)}
    edges, fallback, longest = [], [0], [-1]
    for prefix in prefixes[1:]:
        suffix = prefix[1:]
        while suffix not in states:
            suffix = suffix[1:]
        edges.append(states[prefix[:-1]] << 32 | ord(prefix[-1]))
        fallback.append(states[suffix])
        longest.append(tokens.get(prefix, longest[states[suffix]]))
    return (
        np.array(edges, np.int64),
        np.array(fallback, np.int32),
        np.array(longest, np.int32),
    )


class LockstepEncoder:
    """Batch BPE encoder with a fixed-size compatibility cache, where a new pair evicts the entry in its slot."""

    def __init__(self, arrays: TokenArrays, word_end: int) -> None:
        self._arrays, self._word_end = arrays, word_end
        self._edges = pd.Index(arrays.edges)
        self._merges = pd.Index(_pack_keys(*arrays.parts.T))
        self._pairs = np.full(_PAIR_SLOTS, -1)
        self._pair_fits = np.zeros(_PAIR_SLOTS, bool)

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """Encode words, each a non-empty list of symbol code points, into lists of token ids."""
        arrays = self._arrays
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        symbols, first, last = (
            words.flatten().to_numpy().astype(np.int32),
            offsets[:-1],
            offsets[1:] - 1,
        )
        symbols[last] += self._word_end
        longest = self._longest_matches(symbols, first, last)
        if (longest < 0).any():
            raise ValueError("the vocabulary must have a token for every symbol")

        # `selected` stores each accepted token at its start position. `token` is -1 when no candidates remain.
        selected, end, token = (
            np.full(len(symbols) + 1, -1, np.int32),
            last,
            longest[last],
        )
        while len(end):
            next_token = np.where(end < last, selected[end + 1], -1)
            must_backtrack = token < 0
            accepted = ~must_backtrack
            to_check = np.flatnonzero(accepted & (next_token >= 0))
            accepted[to_check] = self.compatible(token[to_check], next_token[to_check])
            selected[end[must_backtrack] + 1] = -1
            candidate = np.where(must_backtrack, next_token, token)
            end = end + arrays.lengths[candidate] * (
                must_backtrack.astype(np.int32) - accepted
            )
            selected[end[accepted] + 1] = token[accepted]
            token = np.where(accepted, longest[end], arrays.shorter[candidate])
            active = np.flatnonzero(end >= first)
            first, last, end, token = (
                column[active] for column in (first, last, end, token)
            )
        return pa.ListArray.from_arrays(
            counts_to_offsets(selected >= 0)[offsets].astype(np.int32),
            arrays.ids[selected[selected >= 0]],
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each token pair, whether re-encoding it on its own yields the same two tokens."""
        pairs = _pack_keys(left, right)
        slots = mix_hash64(pairs.view(np.uint64)).view(np.int64) & (_PAIR_SLOTS - 1)
        is_compatible = self._pair_fits[slots]
        misses = np.flatnonzero(self._pairs[slots] != pairs)
        is_compatible[misses] = self._stay_apart(left[misses], right[misses])
        self._pairs[slots[misses]] = pairs[misses]
        inserted = misses[self._pairs[slots[misses]] == pairs[misses]]
        self._pair_fits[slots[inserted]] = is_compatible[inserted]
        return is_compatible

    def _longest_matches(
        self, symbols: np.ndarray, positions: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        longest = np.empty(len(symbols), np.int32)
        states = np.zeros(len(positions), np.int64)
        while len(positions):
            states = self._next_states(states, symbols[positions])
            longest[positions] = self._arrays.longest[states]
            active = np.flatnonzero(positions < last)
            positions = positions[active] + 1
            last = last[active]
            states = states[active]
        return longest

    def _next_states(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(_pack_keys(states, symbols)) + 1
        if len(unmatched := np.flatnonzero((next_states == 0) & (states > 0))):
            next_states[unmatched] = self._next_states(
                self._arrays.fallback[states[unmatched]], symbols[unmatched]
            )
        return next_states

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check each pair by splitting its later-merged token until a merge spans the boundary or two symbols remain."""
        parts = self._arrays.parts
        n_symbols = len(self._arrays.ids) - len(self._arrays.parts)
        is_compatible, active, rank_limit = (
            np.zeros(len(left), bool),
            np.arange(len(left)),
            np.full(len(left), _NO_MERGE_RANK),
        )
        while len(active):
            merge_index = self._merges.get_indexer(_pack_keys(left, right))
            unmerged, both_symbols = (merge_index < 0) | (
                merge_index + n_symbols >= rank_limit
            ), np.maximum(left, right) < n_symbols
            is_compatible[active[unmerged & both_symbols]] = True
            active, left, right = (
                column[unmerged & ~both_symbols] for column in (active, left, right)
            )
            split_left = left > right
            children = parts[np.maximum(left, right) - n_symbols]
            rank_limit = np.where(split_left, left, right + 1)
            left, right = np.where(split_left, children[:, 1], left), np.where(
                split_left, right, children[:, 0]
            )
        return is_compatible


def _pack_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low
