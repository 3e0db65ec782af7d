"""Topic modeling of reviews by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, desc, posexplode

from tallyloom.operators.ranking import top_k
from tallyloom.operators.text.lexicon import WordLists
from tallyloom.operators.text.terms import bag_of_words
from tallyloom.operators.text.topics import fit_topic_model
from tallyloom.plans.reviews.corpus import (
    REVIEW_ID_COL,
    deduplicate_reviews,
    extract_review_terms,
    read_reviews_and_word_lists,
)
from tallyloom.runtime import materialize, new_staging_path, small_batches
from tallyloom.sources.schemas import REVIEWS_SCHEMA
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input


def run_topic_model(
    spark: SparkSession,
    reviews: Source,
    word_lists: WordLists,
    output_dir: str,
    num_topics: int = 2,
    num_top_terms: int = 10,
) -> Outputs:
    """Write per-category `topics` with their top terms, per-review `mixtures` and the `reviews_left` counts."""
    documents = extract_review_terms(
        deduplicate_reviews(read_input(spark, reviews, REVIEWS_SCHEMA)),
        word_lists,
        "category",
    )
    counts = materialize(bag_of_words(documents, REVIEW_ID_COL, "category", "terms"))
    review_counts = documents.groupBy("category").agg(count("*").alias("n_reviews"))
    with small_batches(spark):
        weights, mixtures = fit_topic_model(
            counts, REVIEW_ID_COL, "category", num_topics
        )
        outputs = write_outputs(
            output_dir, mixtures=mixtures, reviews_left=review_counts
        )
    topic_keys = ["category", "topic"]
    shares = outputs["mixtures"].select(
        "category", posexplode("mixture").alias("topic", "share")
    )
    shares = shares.groupBy(*topic_keys).agg(avg("share").alias("topic_share"))
    top_terms = top_k(
        weights, [desc("weight"), "term"], num_top_terms, topic_keys
    ).join(shares, topic_keys)
    columns = [*topic_keys, "rank_no", "term", "weight", "topic_share", "converged"]
    return outputs | write_outputs(output_dir, topics=top_terms.select(*columns))


def review_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two topics per review category and return each topic's top ten terms and share."""
    outputs = run_topic_model(
        spark,
        *read_reviews_and_word_lists(spark, data_dir),
        new_staging_path(spark, "topics")
    )
    return outputs["topics"].drop("converged")
