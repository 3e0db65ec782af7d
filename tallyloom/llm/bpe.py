"""Byte-level BPE encoding using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is itself a valid encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of the tokens that are a suffix of a given prefix,
exactly one is therefore compatible with the last token of the preceding bytes. Storing that token for each prefix
yields the encodings of all prefixes, and existing entries remain valid when bytes are appended.
"""

import base64
import hashlib
import math
import os
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from tallyloom.functions.batches import per_row
from tallyloom.llm.batches import (
    chunks,
    to_flat_bytes,
    from_flat_bytes,
    apply_text_chunk_udf,
)
from tallyloom.llm.columns import column, text_or_empty, expand_struct
from tallyloom.llm.prefix_arrays import NO_TOKEN, TokenTrie
from tallyloom.runtime import repartition_if_few_files

# Published pre-tokenization regex for the 50,000-token byte-level vocabularies. Each pretoken is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Under SPLIT_PATTERN, a space that follows a non-whitespace character always starts a new pretoken.
_SAFE_BOUNDARY_PATTERN = r"(?<=\S) "
# Latin-1 letters with an optional leading space always form a single pretoken.
_SIMPLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_ENTRIES = 400_000
_CHUNK_BYTES = 4 << 20
# Longer pretokens use their own PrefixTable so they don't stall the vectorized batch. Both paths give the same ids.
_MAX_VECTORIZED_BYTES = 128


class _BoundedCache(dict):
    """Memoize a function with dict-speed lookups, clearing the cache when it reaches the size limit."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._function(key)
        return value


class Vocabulary:
    """A byte-level BPE vocabulary. Each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self.ranks = dict(ranks)
        self.longest = max(map(len, ranks))
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.can_follow = _BoundedCache(self._stay_apart)
        self._histories, self._verdicts = _BoundedCache(
            self._merge_history
        ), _BoundedCache(self._ranks_stay_apart)
        self._trie = TokenTrie(ranks)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. Special token strings are treated as ordinary text."""
        return self.encode_many(pa.array([text]))[0].values.to_numpy()

    def encode_many(self, texts: pa.Array) -> pa.ListArray:
        """Encode an array of non-null texts as token ids. Each distinct word is encoded only once."""
        data, offsets = to_flat_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = from_flat_bytes(data, boundaries, pa.large_string()).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def decode_many(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. Null lists decode to empty bytes, and null or unknown ids to U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.tokens)
        data, offsets = to_flat_bytes(
            self._spellings.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        list_offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        return from_flat_bytes(data, offsets[list_offsets], pa.large_binary()).cast(
            pa.binary()
        )

    def splice(
        self, ids: Sequence[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the ids after replacing characters `[start, end)`, re-encoding only the words around the edit."""
        tokens = [self.tokens[rank] for rank in ids]
        text = b"".join(tokens).decode()
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        before = regex.search(f"(?r){_SAFE_BOUNDARY_PATTERN}", text, endpos=start)
        after = regex.search(_SAFE_BOUNDARY_PATTERN, text, pos=end + 1)
        left = before.start() if before else 0
        right = after.start() if after else len(text)
        offsets = [0, *accumulate(map(len, tokens))]
        first, last = (
            offsets.index(len(text[:boundary].encode())) for boundary in (left, right)
        )
        return [
            *ids[:first],
            *self.encode(text[left:start] + replacement + text[end:right]).tolist(),
            *ids[last:],
        ]

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, None], pa.large_binary()).fill_null(
            "\N{REPLACEMENT CHARACTER}".encode()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_flat_bytes(words)
        boundaries = _find_pretoken_boundaries(words, offsets)
        starts = boundaries[:-1]
        ends = boundaries[1:]
        is_short = np.diff(boundaries) <= _MAX_VECTORIZED_BYTES
        ids_by_end = self._trie.encode(
            data, starts[is_short], ends[is_short], self._each_can_follow
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            pretoken = data[start:end].tobytes()
            ids = (
                [self.ranks[pretoken]]
                if pretoken in self.ranks
                else PrefixTable(self, pretoken).ids()
            )
            ids_by_end[start + np.cumsum(self._trie.sizes[ids]) - 1] = ids
        token_ends = np.flatnonzero(ids_by_end != NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets).astype(np.int32),
            ids_by_end[token_ends],
        )

    def _each_can_follow(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        codes, unique_pairs = pd.factorize(
            left_ids.astype(np.int64) * len(self.tokens) + right_ids
        )
        return np.fromiter(
            map(self._verdicts.__getitem__, unique_pairs.tolist()), bool
        )[codes]

    def _ranks_stay_apart(self, packed_pair: int) -> bool:
        left_id, right_id = divmod(packed_pair, len(self.tokens))
        return self._stay_apart(
            (
                b"" if left_id == NO_TOKEN else self.tokens[left_id],
                self.tokens[right_id],
            )
        )

    def _stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Return whether BPE encodes two concatenated tokens as the same pair. The first token may be empty.

        Each token merges independently unless a merge across the boundary takes priority over both next merges.
        """
        if not pair[0]:
            return bool(self._histories[pair[1]])
        left = self._histories[pair[0]]
        right = self._histories[pair[1]]
        if not (left and right):
            return False
        left_step = right_step = 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left[left_step],
                right[right_step],
            )
            if left_rank > self.ranks.get(tail + head, math.inf) <= right_rank:
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < math.inf:
                left_step += 1
            else:
                return True

    def _merge_history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) for each step of merging a token's bytes.

        Returns an empty list if the merges do not produce the token.
        """
        parts = [token[i : i + 1] for i in range(len(token))]
        history = []
        while len(parts) > 1:
            merge_ranks = [self.ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
            if (min_rank := min(merge_ranks)) == math.inf:
                return []
            history.append((min_rank, parts[0], parts[-1]))
            i = merge_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
        return [*history, (math.inf, token, token)]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the pretoken boundaries that a cheap byte-level check can detect.

    These are a space after printable ASCII or after U+00C0 to U+07FF, and an ASCII non-letter after an ASCII letter.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20) | is_letter[
        :-1
    ] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _find_pretoken_boundaries(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the word offsets plus every `SPLIT_PATTERN` boundary within the words."""
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    inner_boundaries = []
    complex_indices = pc.indices_nonzero(
        pc.invert(pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN))
    )
    for start, word in zip(
        offsets[complex_indices.to_numpy()].tolist(),
        words.take(complex_indices).to_pylist(),
    ):
        inner_boundaries += accumulate(
            map(len, map(str.encode, pretokenize(word))), initial=start
        )
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = is_boundary[inner_boundaries] = True
    return np.flatnonzero(is_boundary)


class PrefixTable:
    """Dynamic programming table that stores the last token in the encoding of each prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self._data = b""
        self._last = [b""]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append bytes without re-encoding the existing tokens."""
        self._data += data
        self._fill(len(self._data))

    def truncate(self, length: int) -> None:
        """Truncate to the first `length` bytes. The remaining entries stay valid."""
        self._data = self._data[:length]
        del self._last[length + 1 :]

    def replace(self, start: int, end: int, replacement: bytes) -> None:
        """Replace a byte range, recomputing entries only until they converge with the previous table.

        Each entry depends only on a window of preceding bytes and entries, bounded by the maximum token length.
        """
        tail = self._data[end:]
        old_entries = self._last[end:]
        window = self._vocabulary.longest
        self.truncate(start)
        self._data += replacement + tail
        for offset in range(window, len(old_entries), window):
            self._fill(start + len(replacement) + offset)
            if self._last[-window:] == old_entries[offset - window + 1 : offset + 1]:
                self._last += old_entries[offset + 1 :]
                break
        self._fill(len(self._data))

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first `length` bytes, or for all bytes by default."""
        ids = []
        ranks = self._vocabulary.ranks
        pos = len(self._data) if length is None else length
        while pos:
            ids.append(ranks[token := self._last[pos]])
            pos -= len(token)
        return ids[::-1]

    def _fill(self, length: int) -> None:
        data = self._data
        last = self._last
        ranks = self._vocabulary.ranks
        can_follow = self._vocabulary.can_follow
        for end in range(len(last), length + 1):
            # Exactly one token is valid, so try the most likely first: the previous token extended by the new byte.
            start, cursor = end - 1 - len(last[-1]), end
            while (token := data[start:end]) not in ranks or not can_follow[
                last[start], token
            ]:
                start = cursor = cursor - 1
            last.append(token)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", checksums: bool = False
) -> DataFrame:
    """Add an `ids` column with each row's token ids. Rows are encoded independently; null or empty text has no ids.

    With `checksums`, the same task also decodes the ids and adds `decoded_sha256` and `ids_sha256`. The latter hashes
    the ids as little-endian unsigned 32-bit integers, the format that training code memory-maps.
    """

    def encode(texts: pa.Array) -> pa.Array:
        fields = {"ids": vocabulary.encode_many(texts)}
        if checksums:
            ids = np.split(
                fields["ids"].values.to_numpy().astype(_TOKEN_ID_DTYPE),
                fields["ids"].offsets.to_numpy()[1:-1],
            )
            payloads = {
                "ids_sha256": ids,
                "decoded_sha256": vocabulary.decode_many(fields["ids"]).to_pylist(),
            }
            fields |= {
                name: [hashlib.sha256(row).hexdigest() for row in rows]
                for name, rows in payloads.items()
            }
        return pa.record_batch(fields).to_struct_array()

    schema = (
        "ids array<int>, ids_sha256 string, decoded_sha256 string"
        if checksums
        else "ids array<int>"
    )
    return expand_struct(
        repartition_if_few_files(docs),
        apply_text_chunk_udf(encode, schema, text_or_empty(text), limit=_CHUNK_BYTES),
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add a `decoded` column using `Vocabulary.decode_many`. It is binary because a token may end mid-character."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                vocabulary.decode_many(chunk)
                for chunk in chunks(id_lists, id_lists.value_lengths())
            ]
        )

    return df.withColumn("decoded", arrow_udf(decode, "binary")(column(ids)))


def splice_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    start: str,
    end: str,
    replacement: str,
    ids: str = "ids",
) -> DataFrame:
    """Apply a text edit to the `ids` column. The result is identical to re-encoding the edited text.

    `start`, `end` and `replacement` name the columns that describe the edit, which replaces code points
    `[start, end)`. Offsets are clamped to the text, so a start past the end appends. A row is left unchanged if any
    of the four columns is null.
    """
    spliced_ids = per_row(
        vocabulary.splice, "array<int>", *map(column, [ids, start, end, replacement])
    )
    return df.withColumn(ids, coalesce(spliced_ids, column(ids)))
