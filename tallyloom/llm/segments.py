"""Find the maximal-scoring segments of a text from per-word log-odds."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, array_distinct, concat, lit, substring

from tallyloom.llm.batches import apply_text_chunk_udf, find_run_starts
from tallyloom.llm.words import TokenizedChunk

STEM_LENGTHS = range(3, 8)


class _CandidateSegment(NamedTuple):
    low: float
    high: float
    first: int
    last: int
    lower: int


def find_maximal_segments(
    lows: Sequence[float], highs: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first, last, score), in linear time (Ruzzo and Tompa, 1999).

    `lows` and `highs` are the cumulative sums just before and just after each positive score. Each candidate stores
    a back pointer to the nearest earlier candidate with a smaller `low`, so searches never rescan a candidate.
    """
    stack: list[_CandidateSegment] = []
    for last, (low, high) in enumerate(zip(lows, highs)):
        first, lower_index = last, len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index].low >= low:
                lower_index = stack[lower_index].lower
            if lower_index < 0 or stack[lower_index].high >= high:
                break
            merged = stack[lower_index]
            del stack[lower_index:]
            low = merged.low
            first = merged.first
            lower_index = merged.lower
        stack.append(_CandidateSegment(low, high, first, last, lower_index))
    return [
        (segment.first, segment.last, segment.high - segment.low) for segment in stack
    ]


def candidate_stems(word: Column) -> Column:
    """Return the stems a word can be scored by: its prefixes, and the full word with a trailing space."""
    terminated_word = concat(word, lit(" "))
    return array_distinct(
        array(
            terminated_word,
            *[substring(terminated_word, 1, length) for length in STEM_LENGTHS]
        )
    )


@dataclass(frozen=True)
class SegmentScanner:
    """Scores each word by its longest stem with positive `log_odds`, defaulting to the negative `background` score.

    `log_odds` has one row per stem and one column per model variant, so that all folds can be scanned in one pass.
    """

    stems: pa.Array
    log_odds: np.ndarray
    background: float

    def scan(self, text: Column, variant: Column) -> Column:
        """Return a struct of `n_words` and `segments`, each with `start`, exclusive `end` (code points) and `score`."""
        return_type = "struct<n_words: long, segments: array<struct<start: int, end: int, score: double>>>"
        return apply_text_chunk_udf(self._scan_chunk, return_type, text, variant)

    def _scan_chunk(self, texts: pa.Array, variants: pa.Array) -> list[tuple]:
        words = TokenizedChunk(texts)
        word_indices, scores = self._positive_words(words, variants.to_numpy())
        row_indices, (starts, ends) = words.owners[word_indices], words.characters(
            word_indices
        )
        segments = [[] for _ in range(len(texts))]
        for begin, end in pairwise([*find_run_starts(row_indices), len(word_indices)]):
            row_slice = slice(begin, end)
            highs = np.cumsum(scores[row_slice]) + self.background * (
                word_indices[row_slice] - word_indices[begin] - np.arange(end - begin)
            )
            row_segments = find_maximal_segments(
                (highs - scores[row_slice]).tolist(), highs.tolist()
            )
            segments[row_indices[begin]] = [
                (starts[begin + first], ends[begin + last], score)
                for first, last, score in row_segments
            ]
        return list(zip(np.diff(words.bounds).tolist(), segments))

    def _positive_words(
        self, words: TokenizedChunk, variants: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and log-odds of the words that match a stem with positive log-odds."""
        encoded = words.strings().dictionary_encode()
        terminated_words = pc.binary_join_element_wise(
            encoded.dictionary.cast(pa.string()), "", " "
        )
        score_table = np.zeros((len(terminated_words), self.log_odds.shape[1]))
        for stems in [
            *[
                pc.utf8_slice_codeunits(terminated_words, 0, length)
                for length in STEM_LENGTHS
            ],
            terminated_words,
        ]:
            stem_indices = pc.index_in(stems, self.stems).fill_null(-1).to_numpy()
            matched = np.flatnonzero(stem_indices >= 0)
            stem_log_odds = self.log_odds[stem_indices[matched]]
            score_table[matched] = np.where(
                stem_log_odds > 0, stem_log_odds, score_table[matched]
            )
        scores = score_table[encoded.indices.to_numpy(), variants[words.owners]]
        word_indices = np.flatnonzero(scores)
        return word_indices, scores[word_indices]
