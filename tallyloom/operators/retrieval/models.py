"""The language models that retrieval jobs call, and local stand-ins for them.

Models are plain callables that run inside tasks. The stand-ins are deterministic and need no network. They
exercise the data flow, and say nothing about the quality that real models would give.
"""

import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, format_string, lit, nvl

from tallyloom.functions import ColumnOrName
from tallyloom.functions.batches import apply_batch_udf, per_row

Embedder = Callable[[list[str]], Sequence[Sequence[float]]]
TokenCounter = Callable[[str], int]
TextGenerator = Callable[[str], str]

STUB_EMBEDDING_DIM = 64
# A translation table that lowers ASCII letters, keeps digits, and turns every other byte into a space.
_WORD_TRANSLATION_TABLE = re.sub(rb"[^a-z0-9]", b" ", bytes(range(256)).lower())


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()


def hashed_counts(texts: list[str]) -> np.ndarray:
    """A stand-in embedder: word counts, each word going to the position given by its checksum."""
    vectors = np.zeros((len(texts), STUB_EMBEDDING_DIM))
    for vector, text in zip(vectors, texts):
        slots = (
            np.fromiter(map(zlib.crc32, _tokenize(text)), np.int64) % STUB_EMBEDDING_DIM
        )
        vector += np.bincount(slots, minlength=STUB_EMBEDDING_DIM)
    return vectors


def count_spaced_words(text: str) -> int:
    """A stand-in tokenizer: the runs of characters other than space."""
    pieces = text.split(" ")
    return len(pieces) - pieces.count("")


class SubwordCounter:
    """Counts tokens by a vocabulary file of the `tokenizers` package, at a path that executors can read."""

    def __init__(self, path: str):
        self.path, self._tokenizer = path, None

    def __call__(self, text: str) -> int:
        if self._tokenizer is None:
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_file(self.path)
        return len(self._tokenizer.encode(text, add_special_tokens=False))


def prompt(instruction: str, **sections: ColumnOrName) -> Column:
    """An instruction followed by named sections, each between tags of its name."""
    parts = [
        format_string(f"<{name}>\n%s\n</{name}>", nvl(text, lit("")))
        for name, text in sections.items()
    ]
    return concat_ws("\n", lit(instruction), *parts)


def _extract_section(text: str, name: str) -> str:
    return text.partition(f"<{name}>\n")[2].rpartition(f"\n</{name}>")[0]


def _split_sentences(text: str) -> list[str]:
    return re.split(r"(?<=[.!?])\s+|\n+", text)


def closest_sentence(text: str) -> str:
    """A stand-in generator: the sentence of the context that shares most words with the question.

    In a prompt without sections, the last line is the question and the rest its context.
    """
    context, _, question = text.rpartition("\n")
    if "<question>" in text:
        context = _extract_section(text, "context")
        question = _extract_section(text, "question")
    asked = set(_tokenize(question))
    sentences = _split_sentences(context)
    return (
        max(
            sentences, key=lambda sentence: len(asked.intersection(_tokenize(sentence)))
        )
        or "I do not know."
    )


def completion_question(text: str) -> str:
    """A stand-in examiner: asks for the rest of the first passage's longest sentence."""
    words = max(_split_sentences(_extract_section(text, "passage_a")), key=len).split()
    return f"Question: {' '.join(words[: len(words) * 2 // 3])} ...?\n\nAnswer: {' '.join(words)}"


def overlap_verdict(text: str) -> str:
    """A stand-in judge: a point for an answer that has at least four fifths of the expected words."""
    expected = set(_tokenize(_extract_section(text, "expected")))
    given = set(_tokenize(_extract_section(text, "given")))
    return "[2]" if len(expected & given) >= 0.8 * len(expected) else "[1]"


@dataclass(frozen=True)
class Models:
    """The models for a job: replace any stand-in by a real one."""

    embedder: Embedder = hashed_counts
    count_tokens: TokenCounter = count_spaced_words
    generator: TextGenerator = closest_sentence
    examiner: TextGenerator = completion_question
    judge: TextGenerator = overlap_verdict


def embed(text: ColumnOrName, embedder: Embedder) -> Column:
    """A text's vector, computed a batch at a time. A null text counts as empty."""
    return apply_batch_udf(
        lambda texts: np.asarray(embedder(texts), np.float32),
        "array<float>",
        coalesce(text, lit("")),
    )


def generate(text: ColumnOrName, generator: TextGenerator) -> Column:
    """A struct of the `reply` to a prompt and the `error`, if any. A failure gives an empty reply."""

    def attempt(request: str) -> tuple[str, str | None]:
        try:
            return generator(request).strip(), None
        except Exception as error:
            return "", f"{type(error).__name__}: {error}"

    return per_row(attempt, "struct<reply string, error string>", text)
