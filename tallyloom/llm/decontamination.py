"""Detect test items leaked into training documents using BM25 retrieval followed by n-gram overlap verification.

The test items are indexed and every document passage is a query, so the corpus is scanned once and never shuffled.
Items are indexed as short overlapping pieces. Passages overlap by the piece length, so any copy of a piece is fully
contained in at least one passage.
"""

import math
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    length,
    lit,
    log1p,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    regexp_substr,
    sort_array,
    substr,
    xxhash64,
)

from tallyloom.llm.batches import apply_text_chunk_udf
from tallyloom.llm.columns import (
    column,
    with_lookup_column,
    document_join_key,
    text_or_empty,
)
from tallyloom.llm.wand import BlockMaxIndex
from tallyloom.llm.words import TokenizedChunk, ngram_hashes
from tallyloom.runtime import materialize, repartition_if_few_files

_LEAK_SCHEMA = "struct<item_id: string, kind: string, bm25_share: double, question_overlap: double, answer_overlap: double>"
# Term impacts are quantized to integers that sum to approximately this value for each piece.
_SCORE_SCALE = 1 << 20


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching documents against test items. Words are lowercased runs of letters and digits.

    Attributes:
        threshold: minimum BM25 score for a passage to retrieve a piece, as a fraction of the piece's self-score.
        term_words: n-gram size of the index terms. Bigrams prune far better than unigrams.
        piece_words, passage_words: lengths in words of the indexed pieces and the query passages.
        min_overlap: minimum fraction of a question's or answer's words that must appear in the document.
        gram_words: a word counts towards the overlap if it is in a matching n-gram of this size. Shorter questions
            and answers must match in full.
        excerpt_words: a match of this many consecutive item words is a leak, regardless of the overlap.
        min_words: minimum length for an item, or a question without its answer, to count as evidence of a leak.
        k1, b: the standard BM25 parameters.
    """

    threshold: float = 0.5
    term_words: int = 2
    piece_words: int = 16
    passage_words: int = 64
    min_overlap: float = 0.7
    gram_words: int = 4
    excerpt_words: int = 13
    min_words: int = 8
    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.term_words < self.piece_words <= self.passage_words // 2
        ):
            raise ValueError(
                "need 0 < threshold <= 1 and 0 < term_words < piece_words <= passage_words / 2"
            )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    identifier: str = "doc_id",
    text: str = "text",
    config: MatchingConfig = MatchingConfig(),
    words_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add a `leaks` column listing the test items (`item_id`, `question`, `answer`) found in each document.

    Each leak has the `item_id` as a string, its `kind` (`question_and_answer`, `question` or `excerpt`), the highest
    `bm25_share` of any passage, and the `question_overlap` and `answer_overlap` (null if that part has no words).
    Clean documents get an empty array. Every candidate above the threshold is verified, with no top-k limit. Null
    text is treated as empty, rows are processed independently, and duplicate items are reported once.

    Each task holds an index of about `words_per_pass` item words. Larger test sets take multiple passes over the
    corpus and give the same result. All passes but the last materialize only their hits, which are then joined back
    to the documents.
    """
    items = _tokenize_items(items, config)
    postings = _build_postings(items, config)
    num_passes = max(
        math.ceil((items.agg(F.sum(F.size("words"))).first()[0] or 0) / words_per_pass),
        1,
    )
    docs, join_key = repartition_if_few_files(docs), document_join_key(identifier, text)

    def search_shard(shard: int) -> Column:
        in_shard = pmod(xxhash64("item"), lit(num_passes)) == shard
        finder = _LeakFinder(
            items.filter(in_shard).drop("pieces").toArrow(),
            postings.filter(in_shard).toArrow(),
            config,
        )
        return apply_text_chunk_udf(
            finder, f"array<{_LEAK_SCHEMA}>", text_or_empty(text)
        )

    def materialize_hits(shard: int) -> DataFrame:
        hits = docs.select(join_key.alias("key"), search_shard(shard).alias("leaks"))
        return materialize(hits.filter(F.size("leaks") > 0).distinct())

    if shard_hits := [materialize_hits(shard) for shard in range(1, num_passes)]:
        hits = (
            reduce(DataFrame.union, shard_hits)
            .groupBy("key")
            .agg(flatten(collect_list("leaks")))
        )
        docs = with_lookup_column(docs, join_key, materialize(hits), "leaks")
    prior_leaks = coalesce("leaks", array()) if shard_hits else array()
    return docs.withColumn("leaks", sort_array(concat(prior_leaks, search_shard(0))))


def question_and_answer(text: Column) -> dict[str, Column]:
    """Split an item stored as a single text into `question` and `answer` columns.

    The answer is the text after the last `Answer:`, falling back to the text after the last question mark, then to
    the last sentence. A single-sentence item is treated as a question with an empty answer.
    """
    question_patterns = [
        r"(?is)^.*\banswer\s*:",
        r"(?s)^.*\?(?=\s+\S)",
        r"(?s)^.*[.!](?=\s+\S)",
    ]
    question = coalesce(
        *[regexp_substr(text, lit(pattern)) for pattern in question_patterns], text
    )
    answer = substr(text, length(question) + 1)
    return {
        "question": regexp_replace(question, r"(?i)\banswer\s*:$", ""),
        "answer": answer,
    }


def _tokenize_items(items: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return each item's surrogate key (`item`), hashed `words`, question length (`asked`) and terms (`pieces`)."""
    piece_size = config.piece_words

    def tokenize(questions: pa.Array, answers: pa.Array) -> list[tuple]:
        parts = [
            np.split(words.hashes(), words.bounds[1:-1])
            for words in (TokenizedChunk(questions), TokenizedChunk(answers))
        ]
        rows = []
        for question, answer in zip(*parts):
            words = np.append(question, answer)
            last_start = max(len(words) - piece_size, 0)
            pieces = [
                words[start : start + piece_size]
                for start in [*range(0, last_start, piece_size // 2), last_start]
            ]
            if config.min_words <= len(question) < min(piece_size, len(words)):
                pieces.append(question)
            rows.append(
                (
                    words,
                    len(question),
                    [ngram_hashes(piece, config.term_words) for piece in pieces],
                )
            )
        return rows

    schema = "struct<words: array<long>, asked: int, pieces: array<array<long>>>"
    parts = apply_text_chunk_udf(
        tokenize,
        schema,
        text_or_empty("question"),
        make_valid_utf8(text_or_empty("answer")),
    )
    distinct_items = items.select(
        column("item_id").cast("string"), "question", "answer"
    ).distinct()
    tokenized = distinct_items.select("item_id", parts.alias("parts")).select(
        "item_id", "parts.*"
    )
    tokenized = tokenized.filter(
        F.size("words") >= max(config.min_words, config.term_words)
    )
    return materialize(tokenized.withColumn("item", monotonically_increasing_id()))


def _build_postings(items: DataFrame, config: MatchingConfig) -> DataFrame:
    """Build (`term`, `item`, `piece`, `impact`) postings. The impact is the term's share of the piece's self-score."""
    pieces = items.select(
        "item", posexplode("pieces").alias("piece", "terms")
    ).withColumn("length", F.size("terms"))
    num_pieces, mean_length = pieces.agg(count("length"), avg("length")).first()
    term_freqs = (
        pieces.withColumn("term", explode("terms"))
        .groupBy("term", "item", "piece", "length")
        .count()
    )
    doc_freqs = (
        pieces.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log1p((num_pieces - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = config.k1 * (
        1 - config.b + config.b * F.col("length") / (mean_length or 1)
    )
    weight = idf * F.col("count") * (config.k1 + 1) / (F.col("count") + length_norm)
    weighted = with_lookup_column(
        term_freqs, F.col("term"), doc_freqs, "holders"
    ).withColumn("weight", ceil(weight * _SCORE_SCALE))
    impact = ceil(
        F.col("weight")
        * _SCORE_SCALE
        / F.sum("weight").over(Window.partitionBy("item", "piece"))
    )
    return materialize(weighted.select("term", "item", "piece", impact.alias("impact")))


class _LeakFinder:
    """Retrieves candidate items from one index shard and verifies them against a chunk of texts."""

    def __init__(self, items: pa.Table, postings: pa.Table, config: MatchingConfig):
        self._items = items.sort_by("item").combine_chunks()
        self._matching = config
        terms, item_keys, piece_numbers, impacts = (
            col.to_numpy() for col in postings.columns
        )
        pieces, piece_ids = np.unique(
            np.stack([item_keys, piece_numbers], axis=1), axis=0, return_inverse=True
        )
        self._index = BlockMaxIndex(terms, piece_ids.ravel(), impacts)
        self._item_of = np.searchsorted(self._items["item"].to_numpy(), pieces[:, 0])

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        words = TokenizedChunk(texts)
        hashes = words.hashes()
        passages, piece_ids, scores = self._retrieve(words, hashes).T
        candidates = {}
        for row, item, score in zip(
            words.owners[passages].tolist(),
            self._item_of[piece_ids].tolist(),
            scores.tolist(),
        ):
            best_scores = candidates.setdefault(row, {})
            best_scores[item] = max(best_scores.get(item, 0), score)
        leaks = [[] for _ in range(len(texts))]
        for row, best_scores in candidates.items():
            leaks[row] = self._verify(
                hashes[words.bounds[row] : words.bounds[row + 1]], best_scores
            )
        return leaks

    def _retrieve(self, words: TokenizedChunk, hashes: np.ndarray) -> np.ndarray:
        """Query the index with every passage and return (passage word offset, piece id, score) rows."""
        term_size = self._matching.term_words
        overlap = self._matching.piece_words
        stride = self._matching.passage_words - overlap
        posting_lists = self._index.lists_of(ngram_hashes(hashes, term_size))
        positions = np.flatnonzero(posting_lists >= 0)
        positions = positions[
            words.owners[positions] == words.owners[positions + term_size - 1]
        ]
        passage_indices, offsets = np.divmod(
            positions - words.bounds[words.owners[positions]], stride
        )
        in_overlap = (passage_indices > 0) & (offsets + term_size <= overlap)
        passages = np.append(
            positions - offsets, (positions - offsets - stride)[in_overlap]
        )
        threshold = math.ceil(self._matching.threshold * _SCORE_SCALE)
        return self._index.search(
            passages,
            posting_lists[np.append(positions, positions[in_overlap])],
            threshold,
        )

    def _verify(self, doc_hashes: np.ndarray, scores: dict[int, int]) -> list[tuple]:
        """Return a leak record for each candidate confirmed by n-gram overlap with the document."""
        config = self._matching
        doc_ngrams = cache(lambda size: set(ngram_hashes(doc_hashes, size).tolist()))

        def compute_overlap(part: np.ndarray) -> float | None:
            if not (size := min(config.gram_words, len(part))):
                return None
            is_matched = [
                ngram in doc_ngrams(size) for ngram in ngram_hashes(part, size).tolist()
            ]
            return float(np.mean(np.convolve(is_matched, np.ones(size)) > 0))

        leaks = []
        for item, score in scores.items():
            words = self._items["words"][item].values.to_numpy()
            question_len = self._items["asked"][item].as_py()
            question_overlap, answer_overlap = compute_overlap(
                words[:question_len]
            ), compute_overlap(words[question_len:])
            has_question, has_answer = (
                (overlap or 0) >= config.min_overlap
                for overlap in (question_overlap, answer_overlap)
            )
            if has_question and has_answer:
                kind = "question_and_answer"
            elif has_question and question_len >= config.min_words:
                kind = "question"
            elif not doc_ngrams(config.excerpt_words).isdisjoint(
                ngram_hashes(words, config.excerpt_words).tolist()
            ):
                kind = "excerpt"
            else:
                continue
            leaks.append(
                (
                    self._items["item_id"][item].as_py(),
                    kind,
                    min(score / _SCORE_SCALE, 1.0),
                    question_overlap,
                    answer_overlap,
                )
            )
        return leaks
