"""Vectorized prefix tables for byte-level BPE encoding of many short pieces at once.

The pieces are concatenated into one array, with one entry per byte: the last token of the prefix that ends there.
All tables advance by one byte per step, so Python interpreter overhead is per step rather than per piece.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd

NO_TOKEN = -1


class TokenTrie:
    """Array-backed vocabulary: a token trie, the token `sizes`, and each token's longest proper suffix token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        prefixes = sorted(
            {token[:length] for token in ranks for length in range(len(token) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._token_at = np.array(
            [ranks.get(prefix, NO_TOKEN) for prefix in prefixes], np.int32
        )
        self.sizes, self._shorter = np.zeros((2, max(ranks.values()) + 1), np.int32)
        for token, rank in ranks.items():
            suffix_ranks = (
                ranks[token[start:]]
                for start in range(1, len(token))
                if token[start:] in ranks
            )
            self.sizes[rank], self._shorter[rank] = len(token), next(
                suffix_ranks, NO_TOKEN
            )

    def encode(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        can_follow: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Encode the pieces and return, for each byte of `data`, the token that ends there, or `NO_TOKEN` if none does.

        `can_follow` validates pairs of adjacent tokens; at the start of a piece the left token is `NO_TOKEN`. A piece
        that is itself in the vocabulary is encoded as that single token.
        """
        has_next = np.ones(len(data), bool)
        has_next[np.concatenate([starts, ends]) - 1] = has_next[-1:] = False
        last_tokens = self._longest_endings(data, has_next)
        is_multi_token = self.sizes[last_tokens[ends - 1]] < ends - starts

        # Exactly one of the tokens that end a prefix is compatible with the preceding token. Try the longest first.
        positions = starts[is_multi_token]
        prefix_length = 1
        while len(pending := positions):
            while len(pending):
                sizes = self.sizes[candidates := last_tokens[pending]]
                prev_tokens = np.where(
                    sizes < prefix_length, last_tokens[pending - sizes], NO_TOKEN
                )
                pending = pending[~can_follow(prev_tokens, candidates)]
                last_tokens[pending] = self._shorter[last_tokens[pending]]
            positions = positions[has_next[positions]] + 1
            prefix_length = prefix_length + 1

        encoded = np.full(len(data), NO_TOKEN, np.int32)
        positions = ends - 1
        while len(positions):
            encoded[positions] = last_tokens[positions]
            positions = positions - self.sizes[last_tokens[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return encoded

    def _longest_endings(self, data: np.ndarray, has_next: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte within its piece, by traversing the trie from every byte."""
        longest = np.empty(len(data), np.int32)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
            tokens = self._token_at[nodes]
            matched = np.flatnonzero(tokens != NO_TOKEN)
            active = np.flatnonzero((nodes > 0) & has_next[positions])
            longest[positions[matched]] = tokens[matched]
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest
