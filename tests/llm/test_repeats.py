"""Substring deduplication matches brute-force window counting; the run format and loser tree are tested separately."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import suffix_runs
from tallyloom.llm.queries import repeated_passages
from tallyloom.llm.repeats import remove_duplicate_substrings
from tallyloom.llm.suffix_runs import common_prefix, merge_runs, read_run, write_run
from tests.llm.corpora import (
    collect_multiset,
    corpus,
    make_numbered_corpus,
    generate_text,
    stored,
)


def brute_force_deduplicate(texts, min_length):
    """Yield the maximal removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[i : i + min_length])
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[hash(text[i : i + min_length])] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        runs = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        yield tuple((run[0], run[-1] + 1) for run in runs), bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows = sorted(
        remove_duplicate_substrings(
            make_numbered_corpus(spark, texts), min_length, **options
        ).collect()
    )
    assert [(tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows] == list(
        brute_force_deduplicate(texts, min_length)
    )


def make_sorted_runs(batches):
    return [
        read_run(write_run([(text, b"", b"key", 0) for text in sorted(texts)]))
        for texts in batches
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=7).map(str.encode), max_size=8), max_size=9
    )
)
def test_merging_front_coded_runs_yields_sorted_suffixes_with_lcp_lengths(batches):
    sorted_texts = sorted(text for texts in batches for text in texts)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_texts], sorted_texts)
    ]
    assert [
        (lcp, suffix[0]) for lcp, suffix in merge_runs(make_sorted_runs(batches))
    ] == list(zip(lcp_lengths, sorted_texts))


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng, matched_lengths = random.Random(0), []
    runs = [
        list(run)
        for run in make_sorted_runs(
            [[b"x" * 40 + rng.randbytes(2) for _ in range(50)] for _ in range(13)]
        )
    ]

    def common_prefix_spy(a, b, known_lcp):
        matched_lengths.append(common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged = list(merge_runs([iter(run) for run in runs]))
    assert sum(matched_lengths) == sum(lcp for lcp, _ in merged) - sum(
        lcp for run in runs for lcp, _ in run
    )


@pytest.mark.parametrize("length", [1, 5, 13, 30])
def test_small_alphabet_matches_brute_force_with_multilevel_shuffle(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("abé", [8, 2, 1], k=rng.randint(0, 300))) for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, [*texts, "z"], length, suffixes_per_task=600, fan_out=3
    )


def test_minimum_length_is_inclusive(spark):
    rng = random.Random(1)
    passages = [
        rng.randbytes(101).hex()[:length]
        for length in (198, 199, 200, 201)
        for _ in range(5)
    ]
    texts = [
        f"{generate_text(rng, 30)}{delimiter}{passage}{delimiter}{generate_text(rng, 30)}"
        for passage in passages
        for delimiter in "<>"
    ]
    assert_matches_brute_force(spark, texts, 200)
    assert sum(bool(spans) for spans, _ in brute_force_deduplicate(texts, 200)) == 20


def test_handles_overlaps_duplicates_long_texts_and_skew(spark):
    rng = random.Random(2)
    line = generate_text(rng, 15)
    passage = generate_text(rng, 70)
    text_to_split = generate_text(rng, 50)
    texts = [
        f"{generate_text(rng, 40)} {rng.choice([line, passage, ''])} {generate_text(rng, 40)}"
        for _ in range(300)
    ]
    long_text = generate_text(rng, 30_000) + passage + generate_text(rng, 9_000)
    edge_cases = [
        None,
        "",
        "a" * 200,
        "b" * 201,
        "xy" * 70_000,
        long_text,
        text_to_split,
        text_to_split[:150],
        text_to_split[150:],
    ]
    assert_matches_brute_force(
        spark, texts + edge_cases + [texts[0]] * 40, 200, suffixes_per_task=2_000
    )


def test_duplicates_are_detected_by_text_not_doc_id(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (1, "ghijkl"),
        (None, "mnopqr"),
        (None, "st-mnop"),
    ]
    actual = collect_multiset(
        remove_duplicate_substrings(corpus(spark, rows), 4), "doc_id", "kept"
    )
    assert actual == Counter(
        [(1, b""), (1, b""), (1, b"ghijkl"), (None, b"qr"), (None, b"st-")]
    )


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(*stored(data_dir, "documents", "doc_id", "text"))
    expected = Counter()
    for doc_id, (spans, remaining) in zip(ids, brute_force_deduplicate(texts, 200)):
        num_removed = sum(end - start for start, end in spans)
        expected[
            doc_id,
            num_removed + len(remaining),
            num_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        ] += 1
    assert collect_multiset(repeated_passages(spark, data_dir)) == expected
