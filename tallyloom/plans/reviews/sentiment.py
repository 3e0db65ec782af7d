"""Lexicon-based and supervised sentiment classification of reviews, evaluated against star ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    when,
)

from tallyloom.functions.text import bigrams
from tallyloom.operators.learning.metrics import (
    MARGIN_LABEL,
    classification_report,
    threshold_sweep,
)
from tallyloom.operators.learning.splits import SPLIT_50_50, filter_split, split_rows
from tallyloom.operators.ranking import top_k
from tallyloom.operators.text.classifier import classify_texts
from tallyloom.operators.text.lexicon import WordLists, lexicon_sentiment
from tallyloom.operators.text.terms import term_counts
from tallyloom.plans.reviews.corpus import (
    REVIEW_ID_COL,
    label_rated_reviews,
    extract_review_terms,
    read_reviews_and_word_lists,
    texts,
    unigrams_and_bigrams,
)
from tallyloom.runtime import materialize, new_staging_path
from tallyloom.sources.schemas import REVIEWS_SCHEMA
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input

THRESHOLD_POINTS = 1588
GROUP_KEYS = ["polarity", "kind"]


def frequent_terms(documents: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` most frequent unigrams and bigrams in the `terms` column, per `polarity` and overall."""
    ngrams_by_kind = create_map(lit("word"), "terms", lit("pair"), bigrams("terms"))
    counts = term_counts(
        documents.select("polarity", explode(ngrams_by_kind).alias("kind", "terms")),
        GROUP_KEYS,
        "terms",
    )
    with_overall = counts.withColumn(
        "polarity", explode(array("polarity", lit(MARGIN_LABEL)))
    )
    return top_k(
        with_overall.groupBy(*GROUP_KEYS, "term").agg(F.sum("n").alias("n")),
        [desc("n"), "term"],
        k,
        GROUP_KEYS,
    )


def run_sentiment_classifier(
    spark: SparkSession, reviews: Source, word_lists: WordLists, output_dir: str
) -> Outputs:
    """Train the classifier and write `predictions`, `frequent_terms` and test `accuracy` against the lexicon baseline."""
    reviews = label_rated_reviews(read_input(spark, reviews, REVIEWS_SCHEMA))
    documents = split_rows(
        extract_review_terms(reviews, word_lists, "label"), [REVIEW_ID_COL], SPLIT_50_50
    )
    lexicon_polarity = materialize(
        lexicon_sentiment(texts(reviews), word_lists).select(REVIEW_ID_COL, "polarity")
    )

    def build_predictions() -> DataFrame:
        scored = classify_texts(
            documents, REVIEW_ID_COL, unigrams_and_bigrams(), col("label") == "positive"
        )
        prediction = when(col("margin") > 0, "positive").otherwise("negative")
        return scored.select(
            REVIEW_ID_COL, "label", "split", "margin", prediction.alias("prediction")
        )

    top_terms = frequent_terms(documents.join(lexicon_polarity, REVIEW_ID_COL))
    outputs = write_outputs(
        output_dir, predictions=build_predictions, frequent_terms=top_terms
    )
    test_predictions = filter_split(outputs["predictions"], "test").join(
        lexicon_polarity, REVIEW_ID_COL
    )
    accuracy = test_predictions.agg(
        count("*").alias("n_test"),
        avg((col("prediction") == col("label")).cast("double")).alias(
            "classifier_accuracy"
        ),
        avg((col("polarity") == col("label")).cast("double")).alias("lexicon_accuracy"),
    )
    return outputs | write_outputs(output_dir, accuracy=accuracy)


def _score_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, word_lists = read_reviews_and_word_lists(spark, data_dir)
    return lexicon_sentiment(texts(label_rated_reviews(reviews), "label"), word_lists)


def review_lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment with a lexicon, accounting for booster words and negation."""
    reviews, word_lists = read_reviews_and_word_lists(spark, data_dir)
    return lexicon_sentiment(texts(reviews), word_lists)


def sentiment_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lexicon polarity against rating labels: confusion counts, precision, recall, F1 and accuracy."""
    return classification_report(
        _score_rated_reviews(spark, data_dir),
        "label",
        "polarity",
        ["positive", "negative"],
    )


def sentiment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall at each lexicon score threshold, and identify the best thresholds."""
    scores = _score_rated_reviews(spark, data_dir)
    return threshold_sweep(
        scores, "score", col("label") == "positive", -1, 1, THRESHOLD_POINTS
    )


def review_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the polarity of all rated reviews with a linear classifier trained on half of them."""
    output_dir = new_staging_path(spark, "sentiment")
    return run_sentiment_classifier(
        spark, *read_reviews_and_word_lists(spark, data_dir), output_dir
    )["predictions"]


def review_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 unigrams and bigrams in positive, negative and all reviews, e.g. for word clouds."""
    reviews, word_lists = read_reviews_and_word_lists(spark, data_dir)
    return frequent_terms(
        extract_review_terms(reviews, word_lists).join(
            lexicon_sentiment(texts(reviews), word_lists), REVIEW_ID_COL
        )
    )
