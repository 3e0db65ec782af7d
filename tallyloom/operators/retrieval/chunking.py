"""Splitting documents into chunks that fit an embedding model's input limit."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate

from tallyloom.functions import ColumnOrName
from tallyloom.functions.batches import per_row
from tallyloom.functions.text import ASCII_WHITESPACE
from tallyloom.operators.retrieval.models import TokenCounter

# Ordered from highest to lowest split priority.
SEPARATORS = ("\n\n", "\n", ".", ";", ",", " ")
SENTENCE_END = ". "


def truncate_at_marker(
    text: ColumnOrName, marker: str = "References", square_braces: bool = False
) -> Column:
    """Return the text before the first `marker`, or the full text if the marker is absent.

    `square_braces` replaces curly braces with square brackets, so prompt templates do not parse them as placeholders.
    """
    truncated = substring_index(text, marker, 1)
    return translate(truncated, "{}", "[]") if square_braces else truncated


def chunk_by_tokens(
    text: ColumnOrName, count_tokens: TokenCounter, max_tokens: int = 500
) -> Column:
    """Split text at sentence boundaries into an array of (`chunk_text`, `n_tokens`) structs.

    Text within `max_tokens` is returned as a single chunk. Otherwise, each sentence counts one extra token for its
    full stop, and any sentence that exceeds `max_tokens` on its own is dropped.
    """

    def group_sentences(sentences: Iterable[str]) -> Iterator[list[str]]:
        group, group_tokens = [], 0
        for sentence in sentences:
            n_tokens = count_tokens(sentence)
            if group_tokens + n_tokens > max_tokens:
                yield group
                group, group_tokens = [], 0
            if n_tokens <= max_tokens:
                group.append(sentence)
                group_tokens += n_tokens + 1
        yield group

    def chunk_document(document: str) -> list[tuple[str, int]]:
        if (n_tokens := count_tokens(document)) <= max_tokens:
            return [(document, n_tokens)]
        chunks = [
            SENTENCE_END.join(group) + "."
            for group in group_sentences(document.split(SENTENCE_END))
            if group
        ]
        return [(chunk, count_tokens(chunk)) for chunk in chunks]

    return per_row(
        chunk_document, "array<struct<chunk_text string, n_tokens int>>", text
    )


def chunk_recursive(
    text: ColumnOrName, size: int = 1000, overlap: int = 100, min_chars: int = 200
) -> Column:
    """Recursively split text into an array of overlapping chunks of at most `size` characters.

    Separators are tried in priority order. Chunks of `min_chars` characters or fewer are dropped, as they are too
    short to be useful for retrieval.
    """

    def merge_splits(splits: Iterable[str]) -> Iterator[str]:
        window, length = deque(), 0
        for split in splits:
            if length + len(split) > size:
                yield "".join(window)
                while length > min(overlap, size - len(split)):
                    length -= len(window.popleft())
            window.append(split)
            length += len(split)
        yield "".join(window)

    def split_text(segment: str, separators: Sequence[str]) -> Iterator[str]:
        level = next(
            (i for i, separator in enumerate(separators) if separator in segment), None
        )
        if level is None:
            yield from merge_splits(segment)
            return
        head, *tails = segment.split(separators[level])
        splits = filter(None, [head, *[separators[level] + tail for tail in tails]])
        for is_oversized, group in groupby(splits, lambda split: len(split) >= size):
            if is_oversized:
                yield from (
                    chunk
                    for split in group
                    for chunk in split_text(split, separators[level + 1 :])
                )
            else:
                yield from merge_splits(group)

    def chunk_document(document: str) -> list[str]:
        stripped = (
            chunk.strip(ASCII_WHITESPACE) for chunk in split_text(document, SEPARATORS)
        )
        return [chunk for chunk in stripped if len(chunk) > min_chars]

    return per_row(chunk_document, "array<string>", text)
