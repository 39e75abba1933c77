"""Byte-pair encoding of words using greedy matching followed by verification.

A token sequence is a word's encoding if and only if each token encodes to itself and each adjacent pair,
in isolation, encodes to that same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A cheap candidate, the greedy longest match, is therefore validated pairwise for all words at once, and only
words with an invalid pair fall back to merging in rank order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

_SHIFT = 22
_MAX_VECTORIZED_LENGTH = 32
_NO_MERGE = np.iinfo(np.int64).max


class BpeModel:
    """A BPE vocabulary and its ranked merges. Each merged token must come from exactly one merge of earlier tokens.

    `word_suffix` is the end-of-word suffix, if the vocabulary uses one.
    """

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ) -> None:
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        self._left, self._right, self._made = np.array(rules, np.int64).reshape(-1, 3).T
        self._rank = np.full(max(vocab.values()) + 1, -1)
        self._rank[self._made] = ranks = np.arange(len(self._made))
        max_child_rank = np.maximum(self._rank[self._left], self._rank[self._right])
        if (self._rank[self._made] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError(
                "each token must come from one merge, of tokens that were made earlier"
            )
        self._pairs = pd.Index(self._left << _SHIFT | self._right)
        self._merges = {
            left << _SHIFT | right: (rank, token)
            for rank, (left, right, token) in enumerate(rules)
        }
        self._marks_ends = bool(word_suffix)

        valid = np.array([False] * len(self._rank))
        valid[
            [
                token
                for text, token in vocab.items()
                if len(text.removesuffix(word_suffix)) == 1
            ]
        ] = True
        for (left, right, token), compatible in zip(
            rules, self._compatible(self._left, self._right, ranks)
        ):
            valid[token] = compatible and valid[left] and valid[right]
        self._edges, self._token_at = _build_trie(
            {t: token for t, token in vocab.items() if valid[token]}, word_suffix
        )

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each word. Words must be non-empty, with every character in the vocabulary."""
        offsets = np.cumsum([0, *map(len, words)])
        symbols = (
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
            * 2
        )
        symbols[offsets[1:] - 1] += self._marks_ends
        starts, tokens = self._longest_matches(symbols, offsets)
        candidates = pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), tokens.astype(np.int32)
        )

        word_ids = np.searchsorted(offsets, starts, "right") - 1
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        compatible = self._compatible(
            tokens[pair_idx], tokens[pair_idx + 1], np.full(len(pair_idx), _NO_MERGE)
        )
        failed_ids = np.unique(word_ids[pair_idx[~compatible]])

        char_ids = self._token_at[self._edges.get_indexer(symbols) + 1]
        results = [candidates]
        result_idx = np.arange(len(words))
        for finished_ids, merged in self._merge_together(failed_ids, char_ids, offsets):
            result_idx[finished_ids] = sum(map(len, results)) + np.arange(
                len(finished_ids)
            )
            results.append(merged.cast(candidates.type))
        return pa.concat_arrays(results).take(result_idx)

    def _longest_matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start offsets and IDs of the greedy longest matches, walking the trie from all positions at once."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        tokens = np.full(len(symbols), -1)
        ends = np.zeros(len(symbols), np.int64)
        start = np.arange(len(symbols))
        pos, node = start, np.zeros_like(start)
        while len(start):
            node = self._edges.get_indexer(node << _SHIFT | symbols[pos]) + 1
            pos = pos + 1
            matched = self._token_at[node] >= 0
            tokens[start[matched]], ends[start[matched]] = (
                self._token_at[node[matched]],
                pos[matched],
            )
            active = (node > 0) & (pos < word_end[start])
            start = start[active]
            pos = pos[active]
            node = node[active]
        if (tokens < 0).any():
            raise ValueError("the vocabulary lacks a character of the text")
        is_token_start = np.zeros(len(symbols), bool)
        pos = offsets[:-1]
        while len(pos):
            is_token_start[pos] = True
            pos = ends[pos][ends[pos] < word_end[pos]]
        return np.flatnonzero(is_token_start), tokens[is_token_start]

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge with a rank below `rank_limit` would cross their boundary.

        Undo the merges that built the two tokens, latest first. The subtokens then adjacent at the boundary
        must not have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            boundary_rank = self._pairs.get_indexer(left << _SHIFT | right)
            compatible[
                pair_idx[(boundary_rank >= 0) & (boundary_rank < rank_limit)]
            ] = False
            rank = np.maximum(self._rank[left], self._rank[right])
            active = compatible[pair_idx] & (rank >= 0)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            rank = rank[active]
            undo_right = self._rank[right] == rank
            left = np.where(undo_right, left, self._right[rank])
            right = np.where(undo_right, self._left[rank], right)
            rank_limit = rank + undo_right
        return compatible

    def _merge_together(
        self, word_ids: np.ndarray, char_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Run exact BPE on the given words, yielding batches of word indices and tokens as they finish.

        Words with the same token count are stacked into a matrix. Each step applies the lowest-ranked merge
        in every row (leftmost on ties) and moves the row to the batch with one token fewer.
        """
        lengths = np.diff(offsets)[word_ids]
        long_ids = word_ids[lengths > _MAX_VECTORIZED_LENGTH]
        yield long_ids, pa.array(
            [
                self._merge_alone(char_ids[offsets[i] : offsets[i + 1]].tolist())
                for i in long_ids
            ]
        )
        rows = word_ids[:0]
        tokens = np.zeros((0, _MAX_VECTORIZED_LENGTH), np.int64)
        for length in range(_MAX_VECTORIZED_LENGTH, 0, -1):
            new_ids = word_ids[lengths == length]
            pos = np.arange(length)
            rows = np.append(rows, new_ids)
            tokens = np.vstack([tokens, char_ids[offsets[new_ids][:, None] + pos]])
            ranks = np.full(tokens.shape, _NO_MERGE)
            pair_ranks = self._pairs.get_indexer(
                (tokens[:, :-1] << _SHIFT | tokens[:, 1:]).ravel()
            )
            ranks[:, :-1] = np.where(pair_ranks < 0, _NO_MERGE, pair_ranks).reshape(
                len(rows), length - 1
            )
            done = ranks.min(axis=1) == _NO_MERGE
            yield rows[done], pa.FixedSizeListArray.from_arrays(
                tokens[done].ravel(), length
            )
            rows = rows[~done]
            tokens = tokens[~done]
            ranks = ranks[~done]
            merge_pos = ranks.argmin(axis=1)
            tokens[np.arange(len(rows)), merge_pos] = self._made[ranks.min(axis=1)]
            tokens = tokens[pos != merge_pos[:, None] + 1].reshape(
                len(rows), length - 1
            )

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Apply merges to one word by rank, leftmost first. A heap and linked list keep very long words fast."""
        length, get_merge = len(tokens), self._merges.get
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = [
            (merge, pos)
            for pos, (a, b) in enumerate(pairwise(tokens))
            if (merge := get_merge(a << _SHIFT | b))
        ]
        heapq.heapify(heap)
        tokens.append(-1)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_merge(tokens[pos] << _SHIFT | tokens[right_pos]) is merge:
                tokens[pos], tokens[right_pos] = merge[1], -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if merge := get_merge(tokens[left] << _SHIFT | tokens[right]):
                        heapq.heappush(heap, (merge, left))
        return [token for token in tokens if token >= 0]


def _build_trie(
    vocab: Mapping[str, int], word_suffix: str
) -> tuple[pd.Index, np.ndarray]:
    """Return trie edges keyed by node and symbol (edge `i` leads to node `i + 1`) and each node's token ID or -1."""
    edges, token_by_node = {}, {}
    for text, token in vocab.items():
        stem = text.removesuffix(word_suffix)
        symbols = [2 * ord(character) for character in stem]
        symbols[-1] += stem != text
        node = 0
        for symbol in symbols:
            node = edges.setdefault(node << _SHIFT | symbol, len(edges) + 1)
        token_by_node[node] = token
    return pd.Index(list(edges)), np.array(
        [token_by_node.get(node, -1) for node in range(len(edges) + 1)]
    )
