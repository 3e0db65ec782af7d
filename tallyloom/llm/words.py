"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.batches import to_flat_bytes, from_flat_bytes, get_run_ids

# Odd 64-bit multipliers for polynomial hashing and for mixing the result.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xD6E8FEB86659FD93


class TokenizedChunk:
    """A chunk of non-null texts tokenized into lower-cased runs of letters, marks and digits, indexed chunk-wide.

    The words of text `i` have indices from `bounds[i]` up to `bounds[i + 1]`; `owners` maps each word to its text.
    """

    def __init__(self, texts: pa.Array):
        # Each step maps characters one-to-one, so character offsets in the result match those in the source.
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        padded = pc.binary_join_element_wise(
            normalized, pa.scalar("", normalized.type), pa.scalar(" ", normalized.type)
        )
        self._data, self._offsets = data, offsets = to_flat_bytes(padded)
        self._inside = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, offsets)
        self.owners = get_run_ids(self.bounds[:-1], len(self._starts))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(0, np.cumsum(self._ends - self._starts))
        return from_flat_bytes(self._data[self._inside], offsets, pa.large_string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.strings().dictionary_encode()
        data, offsets = to_flat_bytes(encoded.dictionary)
        lengths = np.diff(offsets)
        powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE, np.uint64))
        terms = powers[np.arange(len(data)) - np.repeat(offsets[:-1], lengths)] * data
        return _mix(np.add.reduceat(terms, offsets[:-1]))[
            encoded.indices.to_numpy()
        ].view(np.int64)

    def characters(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given words within their texts, in code points."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self._offsets[self.owners[word_ids]],
                self._starts[word_ids],
                self._ends[word_ids],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each sliding window of `ngram_size` consecutive word hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    unsigned = hashes.view(np.uint64)
    ngrams = unsigned[:num_ngrams]
    for shift in range(1, ngram_size):
        ngrams = _mix(ngrams) + unsigned[shift : shift + num_ngrams]
    return ngrams.view(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 32)) * np.uint64(_HASH_MIX_MULTIPLIER)
