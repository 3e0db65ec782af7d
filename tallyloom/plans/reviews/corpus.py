"""Review tokenization, text normalization and term statistics."""

from dataclasses import fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    desc,
    length,
    lower,
    regexp_replace,
    size,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.dates import period_label
from tallyloom.functions.numbers import all_finite, label_by_threshold
from tallyloom.functions.text import tokenize, bigrams
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.learning.splits import SPLIT_50_50, split_stratified
from tallyloom.operators.ranking import deduplicate_by_key, top_k
from tallyloom.operators.text.lexicon import WordLists, normalize_corpus
from tallyloom.operators.text.terms import (
    bag_of_words,
    chi2_terms,
    inverse_document_frequencies,
    term_counts,
    tfidf,
)
from tallyloom.runtime import materialize, repartition_if_few_files
from tallyloom.sources.schemas import REVIEWS_SCHEMA
from tallyloom.sources.tables import Source, get_lookup_list, read_input, read_table

REVIEW_ID_COL = "review_id"
MIN_POSITIVE_RATING = 3


def extract_word_lists(lookup_lists: DataFrame) -> WordLists:
    """Extract the individual word lists from the combined lookup table."""
    return WordLists(
        *[get_lookup_list(lookup_lists, field.name) for field in fields(WordLists)]
    )


def read_reviews_and_word_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WordLists]:
    """Read the reviews and word lists from `data_dir`."""
    return read_table(spark, data_dir, "reviews"), extract_word_lists(
        read_table(spark, data_dir, "lookup_lists")
    )


def label_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to rated reviews and add a `label` that is positive for three or more stars."""
    return reviews.filter(all_finite(["rating"])).withColumn(
        "label", label_by_threshold("rating", MIN_POSITIVE_RATING)
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the first review per category, reviewer and product to avoid double counting."""
    return deduplicate_by_key(
        reviews, ["category", "reviewer", "product"], [REVIEW_ID_COL]
    )


def texts(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ID, `extra_cols` and `text` of reviews with non-null text."""
    return reviews.filter(all_not_null("review_text")).select(
        REVIEW_ID_COL, *extra_cols, col("review_text").alias("text")
    )


def extract_review_terms(
    reviews: DataFrame, word_lists: WordLists, *extra_cols: str, stored: bool = True
) -> DataFrame:
    """Extract normalized tokens of at least two characters as `terms`. If `stored`, materialize them for reuse."""
    terms = F.filter("tokens", lambda token: length(token) > 1)
    documents = normalize_corpus(texts(reviews, *extra_cols), word_lists).select(
        REVIEW_ID_COL, *extra_cols, terms.alias("terms")
    )
    return materialize(documents) if stored else documents


def unigrams_and_bigrams() -> Column:
    """Concatenate a review's `terms` with their bigrams."""
    return concat("terms", bigrams("terms"))


def normalize_reviews(
    spark: SparkSession, reviews: Source, word_lists: WordLists
) -> DataFrame:
    """Return the `normalized` text and `n_tokens` for reviews from a table or gzipped JSON Lines."""
    tokens = normalize_corpus(
        texts(read_input(spark, reviews, REVIEWS_SCHEMA)), word_lists
    )
    return tokens.select(
        REVIEW_ID_COL,
        array_join("tokens", " ").alias("normalized"),
        size("tokens").alias("n_tokens"),
    )


def review_text_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review by removing accents, markup, contractions, inflection and stop words."""
    return normalize_reviews(spark, *read_reviews_and_word_lists(spark, data_dir))


def review_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per deduplicated review, limited to the 1,000 most frequent terms in its category."""
    reviews, word_lists = read_reviews_and_word_lists(spark, data_dir)
    documents = extract_review_terms(
        deduplicate_reviews(reviews), word_lists, "category", stored=False
    )
    return bag_of_words(documents, REVIEW_ID_COL, "category", "terms")


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each review's unigrams and bigrams."""
    documents = extract_review_terms(*read_reviews_and_word_lists(spark, data_dir))
    vocabulary = materialize(
        inverse_document_frequencies(documents, unigrams_and_bigrams())
    )
    return tfidf(documents, REVIEW_ID_COL, unigrams_and_bigrams(), vocabulary)


def review_chi2_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 20 terms per category by chi-squared association with the positive/negative label."""
    reviews, word_lists = read_reviews_and_word_lists(spark, data_dir)
    documents = extract_review_terms(
        label_rated_reviews(deduplicate_reviews(reviews)),
        word_lists,
        "category",
        "label",
    )
    return chi2_terms(documents, "category", "terms", col("label") == "positive")


def review_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rated reviews to a 50/50 train/test split, stratified by category and label."""
    labelled = label_rated_reviews(read_table(spark, data_dir, "reviews")).select(
        REVIEW_ID_COL, "category", "label"
    )
    return split_stratified(
        labelled, [REVIEW_ID_COL], SPLIT_50_50, strata=["category", "label"]
    )


def monthly_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in stay reviews per month, excluding stop words."""
    reviews, word_lists = read_reviews_and_word_lists(spark, data_dir)
    stay_reviews = repartition_if_few_files(
        texts(
            reviews.filter((col("category") == "stay") & all_not_null("review_date")),
            "review_date",
        )
    )
    words = tokenize(regexp_replace(lower("text"), r"[\p{Punct}0-9]+", ""), r"\S+")
    counts = term_counts(
        stay_reviews.withColumn("year_month", period_label("review_date")),
        ["year_month"],
        words,
    )
    counts = join_lookup(
        counts, word_lists.stopword.select("term"), ["term"], "left_anti"
    )
    top_words = top_k(counts, [desc("n"), "term"], 10, ["year_month"])
    return top_words.select("year_month", "rank_no", col("term").alias("word"), "n")
