"""Plain PII findings match the reference regexes; obfuscated findings map back to their original offsets.

All addresses and numbers in this file are synthetic.
"""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.personal_data import PII_TYPES, PiiDetector, detect_pii, redact_pii
from tallyloom.llm.queries import personal_data_spans
from tests.llm.corpora import (
    collect_multiset,
    collect_by_doc_id,
    make_numbered_corpus,
    stored,
)

DETECTOR = PiiDetector()
FRAGMENTS = [*"a@._-+ (é19", "0255", "256", "b.c", "1.2", "4111111111111111"]


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(card_digits):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(digits(text)) <= 19 and is_luhn_valid(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_plain_findings_match_reference_regexes(texts):
    actual = DETECTOR(pa.array(texts, pa.string()))
    assert [
        [finding[:3] for finding in findings if not finding.disguised]
        for findings in actual
    ] == [find_reference_spans(text) for text in texts]


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)mail(.)example{dot}org"),
        ("email", "jo dot doe at example dot com"),
        ("email", "jo.doe at example.com"),
        ("email", "jo @ example.com"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "јо@еxample.сom"),
        ("email", "j\u200bo\u200b@\u200bexample.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 eins eins eins eins"),
        ("card", "𝟒𝟏𝟏𝟏–1111–1111–1111"),
        ("phone", "plus one five five five, zero one zero, four four seven seven"),
        ("phone", "＋1\u00a0555\u00a0010 FOUR 477"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    text = f"Voilà 🙂 ﬁne,\u200b one two: {disguise}; thanks [at] all"
    [findings] = DETECTOR(pa.array([text]))
    assert [
        (finding.kind, text[finding.start : finding.end], finding.disguised)
        for finding in findings
    ] == [(kind, disguise, True)]


def test_no_false_positives_on_ordinary_text():
    texts = [
        "Look at example.com today.",
        "We met at noon. Then a dot appeared",
        "one two three go",
        "v1.2.3 plus 4",
    ]
    assert (
        DETECTOR(
            pa.array(
                [*texts, "999.1.1.1 4111111111111112 +1 555", "Привет, мир. Всё хорошо"]
            )
        )
        == [[]] * 6
    )


def test_handles_null_duplicate_and_long_adversarial_texts(spark):
    runs = [
        "a" * 400_000,
        "7" * 400_000,
        "1." * 3 + "0" * 9_000 + "256",
        "a@" * 100_000,
    ]
    adversarial_text = "; ".join(
        [*runs, "x at " * 50_000, "uno " * 50_000, "jo@example.com"]
    )
    findings_by_doc = collect_by_doc_id(
        detect_pii(
            make_numbered_corpus(
                spark, [None, "", "10.0.0.1", "10.0.0.1", adversarial_text]
            )
        ),
        "findings",
    )
    ip_findings = [("ip", 0, 8, False)]
    expected = [
        [],
        [],
        ip_findings,
        ip_findings,
        [("email", len(adversarial_text) - 14, len(adversarial_text), False)],
    ]
    assert [list(map(tuple, findings_by_doc[i])) for i in range(5)] == expected


def test_redaction_replaces_overlapping_findings_with_one_placeholder(spark):
    texts = ["to jоdoe@example.com or 10.0.0.1!", "nothing", None]
    redacted = collect_by_doc_id(redact_pii(make_numbered_corpus(spark, texts)), "text")
    assert redacted == {0: "to [EMAIL] or [IP]!", 1: "nothing", 2: None}


def test_personal_data_spans_query_matches_reference(spark, data_dir):
    expected = Counter()
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text or "")
        counts, serialized_spans = Counter(span[0] for span in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        expected[
            doc_id,
            *[counts[kind] for kind in PII_TYPES],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        ] += 1
    assert collect_multiset(personal_data_spans(spark, data_dir)) == expected
