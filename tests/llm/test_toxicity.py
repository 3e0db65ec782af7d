"""The segment scan matches a recursive reference; the model locates injected passages and predicts held-out labels."""

import random
import zlib
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.queries import toxicity_scores
from tallyloom.llm.segments import find_maximal_segments
from tallyloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    make_numbered_corpus,
    generate_text,
    stored,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def find_reference_spans(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left_spans = find_reference_spans(scores[:a], offset)
    right_spans = find_reference_spans(scores[b:], offset + b)
    return [*left_spans, (offset + a, offset + b - 1, total), *right_spans]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(-6, 5), max_size=30))
def test_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last], score)
        for first, last, score in segments
    ] == find_reference_spans(scores)


def generate_toxic_passage(rng):
    """Generate a synthetic toxic passage whose toxic words all start with `grox`."""
    return " ".join(
        f"{generate_text(rng, 3)} grox{generate_text(rng, 1)}" for _ in range(4)
    ).split(" ", 3)[3]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 60)} {generate_toxic_passage(rng) if i % 5 == 0 else ''} {generate_text(rng, 60)}"
        for i in range(400)
    ]
    texts += [f"{texts[0]} weather"] * 200
    labels = [(i, int(i % 5 == 0 or i >= 400)) for i in range(600)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return fit_toxicity(
        make_numbered_corpus(spark, [*texts, None]),
        corpus(spark, labels, LABELS_SCHEMA),
    )


def test_locates_each_toxic_passage_in_long_text(spark, model):
    rng = random.Random(1)
    first = generate_toxic_passage(rng)
    second = generate_toxic_passage(rng).upper()
    text = f"{generate_text(rng, 40_000)} — {first}. {generate_text(rng, 40_000)} «{second}» {generate_text(rng, 10)}"
    row = score_toxicity(make_numbered_corpus(spark, [text]), model).first()
    assert [text[passage.start : passage.end] for passage in row.toxic_passages] == [
        first,
        second,
    ]
    assert row.toxicity > 0.9


def test_clean_null_and_duplicate_texts_score_low_despite_training_duplicates(
    spark, model
):
    texts = [None, "", "weather " * 30, *[generate_text(random.Random(2), 20_000)] * 2]
    scores = set(
        collect_by_doc_id(
            score_toxicity(make_numbered_corpus(spark, texts), model), "toxicity"
        ).values()
    )
    assert len(scores) == 1 and 0 < scores.pop() < 0.05


def test_same_toxic_word_scores_lower_in_longer_text(spark, model):
    texts = [
        f"groxka {generate_text(random.Random(3), length)}"
        for length in (10, 1_000, 100_000)
    ]
    scores = collect_by_doc_id(
        score_toxicity(make_numbered_corpus(spark, texts), model), "toxicity"
    )
    assert scores[0] > scores[1] > scores[2] and scores[2] < 0.3


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, labels):
    docs = make_numbered_corpus(spark, ["groxka groxka", "ka lo mi"])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, corpus(spark, labels, LABELS_SCHEMA))
    )
    assert collect_by_doc_id(scored_df, "toxicity") == {0: 0.0, 1: 0.0}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_toxicity_scores_query_has_high_held_out_precision_and_recall(spark, large):
    rows = toxicity_scores(spark, large).collect()
    labels = dict(stored(large, "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == held_out(row.doc_id)
        and row.predicted == (0.3 <= row.score <= 1)
        for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
        and true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
    )


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, medium, tmp_path
):
    labels = [
        (doc_id, toxic ^ held_out(doc_id))
        for doc_id, toxic in stored(medium, "labels", "doc_id", "toxic")
    ]
    corpus(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    corpus(spark, stored(medium, "documents", "doc_id", "text")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = [
        toxicity_scores(spark, input_dir) for input_dir in (medium, str(tmp_path))
    ]
    assert collect_by_doc_id(results[0], "score") == pytest.approx(
        collect_by_doc_id(results[1], "score")
    )
