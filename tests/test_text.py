"""Tests for text normalization, term statistics and text models, using pure Python reference implementations."""

import gzip
import html
import json
import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tallyloom.operators.text.classifier import classify_texts
from tallyloom.operators.text.lexicon import (
    expand_contractions,
    lexicon_sentiment,
    normalize_corpus,
)
from tallyloom.operators.text.terms import (
    bag_of_words,
    inverse_document_frequencies,
    tfidf,
)
from tallyloom.plans.reviews import corpus
from tallyloom.plans.reviews.sentiment import (
    review_frequent_terms,
    review_sentiment_classifier,
    run_sentiment_classifier,
)
from tallyloom.plans.reviews.topics import review_topic_model, run_topic_model
from tallyloom.runtime import materialize
from tests.helpers import (
    assert_rows_equal,
    query_duckdb,
    make_table_df,
    get_query_plan,
    to_row_tuples,
    settings,
    write_tables,
)

LOOKUP_ROWS = [
    {"list_name": list_name, "term": term, "detail": detail}
    for list_name, term, detail in [
        ("contraction", "isn't", "is not"),
        ("contraction", "can't", "cannot"),
        ("contraction", "can't've", "cannot have"),
        ("lemma", "shoes", "shoe"),
        ("lemma", "shoes", "zzz"),
        ("lemma", "shoe", "boot"),
        ("lemma", "is", "be"),
        ("lemma", "open", None),
        ("stopword", "be", None),
        ("stopword", "be", None),
        ("stopword", None, None),
        ("valence", "good", "2"),
        ("valence", "good", "1"),
        ("valence", "meh", "0"),
        ("valence", "odd", "n/a"),
        ("booster", "very", None),
        ("negation", "isn't", None),
    ]
]


def load_tokenized_reviews(data_dir) -> list[dict]:
    """Return all reviews ordered by ID, adding `tokens` and `terms` to those with non-null text."""
    entries = query_duckdb(
        data_dir,
        "SELECT list_name, term, min(detail) AS detail FROM lookup_lists GROUP BY ALL",
    ).to_pylist()
    lookup = {(entry["list_name"], entry["term"]): entry["detail"] for entry in entries}
    reviews = query_duckdb(data_dir, "FROM reviews ORDER BY review_id").to_pylist()
    for review in reviews:
        if review["review_text"] is not None:
            text = "".join(
                filter(
                    str.isascii, unicodedata.normalize("NFKD", review["review_text"])
                )
            )
            text = html.unescape(re.sub(r"<[a-zA-Z/!][^>]*>", " ", text)).lower()
            text = re.sub(
                "[a-z']+",
                lambda match: lookup.get(("contraction", match[0])) or match[0],
                text,
            )
            lemmas = [
                lookup.get(("lemma", token)) or token
                for token in re.findall("[a-z0-9]+", text.replace("'", ""))
            ]
            review["tokens"] = [
                token
                for token in lemmas
                if ("stopword", token) not in lookup and re.search("[a-z]", token)
            ]
            review["terms"] = [token for token in review["tokens"] if len(token) > 1]
    return reviews


def load_first_reviews_by_category(data_dir) -> dict[str, list[dict]]:
    first_reviews = {}
    for review in load_tokenized_reviews(data_dir):
        first_reviews.setdefault(review["category"], {}).setdefault(
            (review["reviewer"], review["product"]), review
        )
    return {
        category: [review for review in by_key.values() if "terms" in review]
        for category, by_key in first_reviews.items()
    }


def test_normalization(spark, data_dir):
    expected = [
        (r["review_id"], " ".join(r["tokens"]), len(r["tokens"]))
        for r in load_tokenized_reviews(data_dir)
        if "tokens" in r
    ]
    assert_rows_equal(corpus.review_text_normalization(spark, data_dir), expected)


def test_normalization_handles_edge_cases_from_jsonl(spark, tmp_path):
    # Synthetic reviews with HTML tags, entities and special characters.
    cases = {
        "<b>Café</b> ISN'T open": "cafe not open",
        "shoes, shoe 42 4x4": "shoe boot 4x4",
        "can't've 5can't o'clock": "cannot have 5cannot oclock",
        "a < b &lt;i&gt; &amp;amp; ﬁne 🙂": "a b i amp fine",
        "is": "",
        "": "",
    }
    lines = [
        json.dumps({"review_id": i, "review_text": text})
        for i, text in enumerate([*cases, None])
    ]
    path = tmp_path / "reviews.jsonl.gz"
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    actual_df = corpus.normalize_reviews(
        spark,
        str(path),
        corpus.extract_word_lists(make_table_df(spark, "lookup_lists", LOOKUP_ROWS)),
    )
    assert_rows_equal(
        actual_df,
        [(i, text, len(text.split())) for i, text in enumerate(cases.values())],
    )


def test_normalization_shuffles_before_tokenizing(spark, medium):
    plan_nodes = re.findall(
        r"- (Exchange|Generate|\w+Join) ",
        get_query_plan(corpus.review_text_normalization(spark, medium)),
    )
    assert (
        plan_nodes[: plan_nodes.index("Exchange")]
        == ["BroadcastHashJoin", "Generate"] * 2
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_normalization_merges_duplicate_ids_and_keeps_null_ids_and_texts(
    spark, broadcast_limit
):
    # Synthetic texts. Rows with the same ID have their words concatenated by position.
    rows = [
        (1, "red shoes"),
        (1, "big hat"),
        (2, "so"),
        (2, "so"),
        (None, "shoes"),
        (None, None),
        (3, None),
        (4, ""),
    ]
    documents_df = spark.createDataFrame(rows, "id int, text string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual_df = normalize_corpus(
            documents_df,
            corpus.extract_word_lists(
                make_table_df(spark, "lookup_lists", LOOKUP_ROWS)
            ),
        )
        assert_rows_equal(
            actual_df,
            [
                (1, ["bigred", "hatshoes"]),
                (2, ["soso"]),
                (None, ["shoe"]),
                (3, []),
                (4, []),
            ],
        )


@pytest.mark.parametrize("letters_only, numbers", [(True, []), (False, ["2"])])
def test_stop_words_are_filtered_after_lemmatization(spark, letters_only, numbers):
    lemmas = {"was": "be", "does": "deer", "two": "2", "the": None, None: "nothing"}
    entries = [
        {"list_name": "lemma", "term": term, "detail": detail}
        for term, detail in lemmas.items()
    ]
    entries += [
        {"list_name": "stopword", "term": term, "detail": "note"}
        for term in ("be", "be", "does", "the", None)
    ]
    documents_df = spark.createDataFrame(
        [(1, "the two does was be here")], "id int, text string"
    )
    actual_df = normalize_corpus(
        documents_df,
        corpus.extract_word_lists(make_table_df(spark, "lookup_lists", entries)),
        letters_only,
    )
    assert_rows_equal(actual_df, [(1, [*numbers, "deer", "here"])])


def test_expand_contractions_uses_longest_match(spark):
    documents_df = spark.createDataFrame(
        [(1, "It ISN'T 5 o'clock; can't've"), (2, "")], "id int, text string"
    )
    contractions = corpus.extract_word_lists(
        make_table_df(spark, "lookup_lists", LOOKUP_ROWS)
    ).contraction
    actual_df = expand_contractions(documents_df, contractions)
    assert_rows_equal(actual_df, [(1, "it is not 5 oclock; cannot have"), (2, "")])


def test_boosters_and_negations_apply_only_within_token_window(spark):
    cases = {
        "VERY good": 2.293,
        "very x good": 2,
        "isn’t x very good": -0.74 * 2.293,
        "isn't x y z good": 2,
        "very meh odd": 0,
    }
    documents_df = spark.createDataFrame(
        list(enumerate([*cases, ""])), "id int, text string"
    )
    actual_df = lexicon_sentiment(
        documents_df,
        corpus.extract_word_lists(make_table_df(spark, "lookup_lists", LOOKUP_ROWS)),
    ).drop("polarity")
    assert_rows_equal(
        actual_df,
        [(i, 1, s / math.sqrt(s * s + 15)) for i, s in enumerate(cases.values())]
        + [(5, 0, 0.0)],
    )


def test_bag_of_words(spark, data_dir):
    expected = []
    for category, reviews in load_first_reviews_by_category(data_dir).items():
        totals = Counter(term for review in reviews for term in review["terms"])
        vocabulary = {
            term: i
            for i, term in enumerate(
                sorted(sorted(totals, key=lambda t: (-totals[t], t))[:1000])
            )
        }
        for review in reviews:
            counts = Counter(term for term in review["terms"] if term in vocabulary)
            expected += [
                (review["review_id"], term, category, vocabulary[term], n)
                for term, n in counts.items()
            ]
    assert_rows_equal(corpus.review_bag_of_words(spark, data_dir), expected)


def test_bag_of_words_does_not_shuffle_reviews_after_normalization(
    spark, medium, monkeypatch
):
    materialized_plans = []

    def materialize_spy(df):
        materialized_plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr("tallyloom.operators.text.terms.materialize", materialize_spy)
    assert "- Exchange" not in get_query_plan(corpus.review_bag_of_words(spark, medium))
    # Documents are materialized in the same stage that explodes them into segments and tokens.
    assert materialized_plans[0].partition("- Exchange")[0].count("- Generate") == 2


def test_bag_of_words_merges_duplicate_ids_and_skips_null_terms_and_groups(spark):
    rows = [
        (1, "x", ["b", "a", "b"]),
        (1, "x", ["b", None, "rare"]),
        (1, "y", ["b"]),
        (None, "x", ["a", None]),
        (None, "x", ["a"]),
        (2, "x", []),
        (3, "x", None),
        (4, None, ["a"]),
        (5, "x", [None]),
    ]
    documents_df = spark.createDataFrame(
        rows, "id int, kind string, terms array<string>"
    )
    # The null term produces no rows, but still occupies index 0 in its group's three-term vocabulary.
    expected = [
        (1, "a", "x", 1, 1),
        (1, "b", "x", 2, 3),
        (1, "b", "y", 0, 1),
        (None, "a", "x", 1, 2),
    ]
    assert_rows_equal(
        bag_of_words(documents_df, "id", "kind", "terms", max_features=3), expected
    )


def test_tfidf(spark, data_dir):
    terms_by_review = {
        r["review_id"]: r["terms"]
        for r in load_tokenized_reviews(data_dir)
        if "terms" in r
    }
    counts_by_review = {
        i: Counter([*words, *map(" ".join, zip(words, words[1:]))])
        for i, words in terms_by_review.items()
    }
    doc_freq = Counter(term for counts in counts_by_review.values() for term in counts)
    expected = []
    for i, counts in counts_by_review.items():
        raw_weights = {
            term: tf
            * (math.log((1 + len(counts_by_review)) / (1 + doc_freq[term])) + 1)
            for term, tf in counts.items()
        }
        l2_norm = math.hypot(*raw_weights.values())
        expected += [
            (i, term, counts[term], doc_freq[term], weight / l2_norm)
            for term, weight in raw_weights.items()
        ]
    assert_rows_equal(corpus.review_tfidf(spark, data_dir), expected)


def test_tfidf_uses_broadcast_join_for_frequent_terms(spark, medium):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_nodes = re.findall(
            r"- (Exchange|Generate|\w+Join) ",
            get_query_plan(corpus.review_tfidf(spark, medium)),
        )
    assert plan_nodes[: plan_nodes.index("Exchange")] == [
        "BroadcastHashJoin",
        "Generate",
    ]
    # The full vocabulary is still joined, using a sort-merge join rather than a broadcast.
    assert "SortMergeJoin" in plan_nodes


def test_tfidf_is_bitwise_identical_for_any_broadcast_term_limit(spark):
    documents_df = spark.range(300).selectExpr(
        "id", "transform(sequence(1, 9), k -> string(id % (k * k))) AS terms"
    )
    vocabulary_df = inverse_document_frequencies(documents_df, "terms")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        min_broadcast, partial_broadcast, full_broadcast = [
            sorted(to_row_tuples(tfidf(documents_df, "id", "terms", vocabulary_df, n)))
            for n in (1, 50, 10_000)
        ]
    assert (
        min_broadcast == partial_broadcast == full_broadcast
        and len({row[0] for row in min_broadcast}) == 300
    )


def test_tfidf_merges_duplicate_ids_and_skips_null_and_unknown_terms(spark):
    long_term = "z" * 100
    rows = [
        (1, ["a", long_term, "a"]),
        (1, [long_term, "a", "new"]),
        (None, ["a", None]),
        (None, [long_term]),
        (2, []),
        (3, None),
    ]
    documents_df = spark.createDataFrame(rows, "id int, terms array<string>")
    vocabulary_rows = [("a", 3, 1.0), (long_term, 2, 2.0), (None, 1, 9.0)]
    actual_df = tfidf(
        documents_df,
        "id",
        "terms",
        spark.createDataFrame(vocabulary_rows, "term string, df long, idf double"),
    )
    expected = [
        (1, "a", 3, 3, 0.6),
        (1, long_term, 2, 2, 0.8),
        (None, "a", 1, 3, 0.2**0.5),
        (None, long_term, 1, 2, 0.8**0.5),
    ]
    assert_rows_equal(actual_df, expected)


def test_chi2_terms(spark, data_dir):
    expected = []
    for category, reviews in load_first_reviews_by_category(data_dir).items():
        rated_reviews = [
            r for r in reviews if r["rating"] is not None and math.isfinite(r["rating"])
        ]
        reviews_by_class = [
            [r for r in rated_reviews if (r["rating"] >= 3) == is_positive]
            for is_positive in (True, False)
        ]
        if all(reviews_by_class):
            counts_by_class, scored_terms = [
                Counter(term for r in class_reviews for term in r["terms"])
                for class_reviews in reviews_by_class
            ], []
            for term, n in (counts_by_class[0] + counts_by_class[1]).items():
                cells = [
                    (counts[term], n * len(class_reviews) / len(rated_reviews))
                    for counts, class_reviews in zip(counts_by_class, reviews_by_class)
                ]
                scored_terms.append(
                    (
                        term,
                        cells[0][0],
                        cells[1][0],
                        sum(
                            (observed_freq - expected_freq) ** 2 / expected_freq
                            for observed_freq, expected_freq in cells
                        ),
                    )
                )
            scored_terms.sort(key=lambda row: (-round(row[3], 6), row[0]))
            expected += [
                (category, rank, *row)
                for rank, row in enumerate(scored_terms[:20], start=1)
            ]
    assert_rows_equal(corpus.review_chi2_terms(spark, data_dir), expected)


def test_classifier_beats_majority_class_baseline(spark, large, output):
    outputs = run_sentiment_classifier(
        spark, *corpus.read_reviews_and_word_lists(spark, large), output
    )
    predictions_pdf = (
        outputs["predictions"]
        .join(corpus.review_text_normalization(spark, large), "review_id")
        .toPandas()
    )
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    accuracy = (test_pdf.label == test_pdf.prediction).mean()
    assert accuracy >= test_pdf.label.value_counts(normalize=True).max() + 0.04
    assert outputs["accuracy"].first().classifier_accuracy == pytest.approx(accuracy)
    assert predictions_pdf.groupby("normalized").margin.nunique().max() == 1
    assert outputs["frequent_terms"].count() == 3 * 2 * 50


def test_classifier_handles_single_class_and_empty_texts(spark, tmp_path):
    reviews = [
        {
            "review_id": i,
            "category": "c",
            "rating": 5,
            "review_text": "fine shoes" * (i % 2),
        }
        for i in range(12)
    ]
    rows = review_sentiment_classifier(
        spark, write_tables(tmp_path, reviews=reviews, lookup_lists=LOOKUP_ROWS)
    ).collect()
    assert len(rows) == 12 and all(
        row.prediction == "positive" and math.isfinite(row.margin) for row in rows
    )


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    true_topics = ["heel lace sole toe", "cream scent skin tube"]
    reviews = [
        {
            "review_id": i,
            "category": "c",
            "product": str(i),
            "review_text": true_topics[i % 2],
        }
        for i in range(60)
    ]
    reviews.append({"review_id": 99, "category": "wordless", "review_text": "1 2 3"})
    input_dir = write_tables(tmp_path, reviews=reviews, lookup_lists=[])
    outputs = run_topic_model(
        spark,
        *corpus.read_reviews_and_word_lists(spark, input_dir),
        f"{input_dir}/output",
    )
    top_terms_pdf = outputs["topics"].where("rank_no <= 4").toPandas()
    learned_topics = [
        " ".join(sorted(topic_pdf.term))
        for _, topic_pdf in top_terms_pdf.groupby("topic")
    ]
    assert set(learned_topics) == set(true_topics) and top_terms_pdf.converged.all()
    mixtures = dict(outputs["mixtures"].select("review_id", "mixture").collect())
    assert len(mixtures) == 60 and all(
        mixtures[i][learned_topics.index(true_topics[i % 2])] > 0.9 for i in range(60)
    )


def test_review_topics_are_distinct(spark, large):
    for _, category_pdf in (
        review_topic_model(spark, large).toPandas().groupby("category")
    ):
        assert len(category_pdf) == 20 and category_pdf.term.nunique() >= 15
        assert category_pdf.groupby("topic").topic_share.first().sum() == pytest.approx(
            1
        )
        assert category_pdf.groupby("topic").weight.sum().between(0, 1).all()


def test_frequent_terms(spark, medium):
    polarities = {
        row[0]: row[-1]
        for row in to_row_tuples(query_duckdb(medium, "review_lexicon_sentiment"))
    }
    counts_by_group = {}
    for review in load_tokenized_reviews(medium):
        words = review.get("terms", [])
        for polarity in ("all", polarities.get(review["review_id"])):
            counts_by_group.setdefault((polarity, "word"), Counter()).update(words)
            counts_by_group.setdefault((polarity, "pair"), Counter()).update(
                map(" ".join, zip(words, words[1:]))
            )
    expected = [
        (*group, term, counts[term], rank)
        for group, counts in counts_by_group.items()
        for rank, term in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:50], start=1
        )
    ]
    assert_rows_equal(review_frequent_terms(spark, medium), expected)


@pytest.mark.parametrize("max_fitted_rows", [1_000, 100])
def test_classifier_learns_per_term_weights_without_test_label_leakage(
    spark, max_fitted_rows
):
    columns = [
        "id",
        "array(string(id % 200)) AS terms",
        "if(id < 200, 'train', 'test') AS split",
    ]
    documents_df = spark.range(400).selectExpr(*columns)
    is_positive = expr("(id % 2 = 0) = (split = 'train')")
    scored_df = classify_texts(
        documents_df, "id", col("terms"), is_positive, max_fitted_rows=max_fitted_rows
    )
    margins = scored_df.orderBy("id").toPandas().margin.to_numpy().reshape(2, 200)
    assert (margins[0] == margins[1]).all()
    num_learned_terms = (margins[0] * ([1, -1] * 100) > 0.9).sum()
    assert (
        num_learned_terms == 200
        if max_fitted_rows > 200
        else 75 < num_learned_terms < 175
    )
