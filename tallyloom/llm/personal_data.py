"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, plain or obfuscated.

The detectors run on the original text, and again on the deobfuscated text. Matches in the deobfuscated text are
mapped back through each transducer, so every span refers to character offsets in the original.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from tallyloom.llm.batches import apply_text_chunk_udf
from tallyloom.llm.columns import column, text_or_empty
from tallyloom.llm.disguises import map_to_source_span, build_deobfuscation_cascade
from tallyloom.runtime import repartition_if_few_files

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Starting only at the first digit of a run finds the same matches, in linear time.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class PiiFinding(NamedTuple):
    """A PII match of type `kind`, spanning code points `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a `findings` column with the `kind`, `start`, `end` and `disguised` flag of each PII match.

    Findings are sorted by type, in `PII_TYPES` order, then by position. Plain findings are the leftmost
    non-overlapping matches of each type that pass validation: IP octets are at most 255, a card number has 16 to 19
    digits and passes the Luhn check, and a phone number has 8 to 15 digits after a plus sign. Obfuscated findings
    are reported in addition and may overlap plain ones. Null or empty text has no findings. Each row is scanned
    independently.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    return repartition_if_few_files(docs).withColumn(
        "findings",
        apply_text_chunk_udf(PiiDetector(), return_type, text_or_empty(text)),
    )


def redact_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each finding with a placeholder for its type, such as `[EMAIL]`.

    Overlapping findings share one placeholder. Null text stays null.
    """
    detector = PiiDetector()

    def redact(texts: pa.Array) -> list[str]:
        return [
            _redact_text(value, findings)
            for value, findings in zip(texts.to_pylist(), detector(texts))
        ]

    redacted = apply_text_chunk_udf(redact, "string", text_or_empty(text))
    return repartition_if_few_files(docs).withColumn(
        text, when(column(text).isNotNull(), redacted)
    )


class PiiDetector:
    """Callable that returns the PII findings for each text in a chunk."""

    def __init__(self):
        self._cascade = build_deobfuscation_cascade()
        self._any_disguise = "|".join(
            transducer.pattern.pattern for transducer in self._cascade
        )

    def __call__(self, texts: pa.Array) -> list[list[PiiFinding]]:
        results = []
        for text, maybe_obfuscated in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, self._any_disguise).to_pylist(),
        ):
            plain_spans = set(_find_pii_spans(text))
            spans = (
                plain_spans.union(self._unmasked(text))
                if maybe_obfuscated
                else plain_spans
            )
            results.append(
                [
                    PiiFinding(PII_TYPES[span[0]], *span[1:], span not in plain_spans)
                    for span in sorted(spans)
                ]
            )
        return results

    def _unmasked(self, text: str) -> Iterator[tuple[int, int, int]]:
        edit_history = []
        for transducer in self._cascade:
            text, edits = transducer(text)
            edit_history.append(edits)
        for type_index, start, end in _find_pii_spans(text):
            for edits in reversed(edit_history):
                start, end = map_to_source_span(edits, start, end)
            yield type_index, start, end


def _find_pii_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield each plain PII match as (index into `PII_TYPES`, start, end)."""
    yield from ((0, start, end) for start, end in _find_email_spans(text))
    for type_index, (pattern, is_valid) in enumerate(
        [
            (_IP_PATTERN, _is_valid_ip),
            (_CARD_PATTERN, _is_valid_card),
            (_PHONE_PATTERN, _is_valid_phone),
        ],
        1,
    ):
        yield from (
            (type_index, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain first, then scanning backwards for the local part.

    Trying to match a local part at every character would take quadratic time.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(text: str) -> bool:
    if not 16 <= len(digits := _extract_digits(text)) <= 19:
        return False
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _redact_text(text: str, findings: Sequence[PiiFinding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding.start, -finding.end)
    ):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
