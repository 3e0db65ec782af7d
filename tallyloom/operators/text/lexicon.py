"""Lexicon-based normalization and sentiment. Tokens are exploded into rows and joined to the caller's word lists.

Documents must have a `text` column. Their other columns must form a unique key, and are preserved in the output.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    nvl,
    posexplode_outer,
    regexp_replace,
    replace,
    signum,
    sort_array,
    sqrt,
    struct,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.arrays import collect_list_ordered
from tallyloom.functions.numbers import label_by_threshold, parse_number, total
from tallyloom.functions.text import (
    HTML_TAG_PATTERN,
    decode_entities,
    fold_accents,
    tokenize,
)
from tallyloom.operators.columns import union_by_name
from tallyloom.operators.joins import flag_matches, join_lookup
from tallyloom.operators.text.terms import repartition_by_document
from tallyloom.runtime import materialize, repartition_if_few_files

# VADER (Hutto and Gilbert, 2014): booster increment, negation factor, negation window in tokens, score normalizer.
BOOST = 0.293
NEGATION = -0.74
NEGATION_REACH = 3
NORMALIZER = 15


@dataclass(frozen=True)
class WordLists:
    """Lookup tables with a lower-case `term` column; the first three also have `detail`. Duplicates are allowed."""

    contraction: DataFrame
    lemma: DataFrame
    valence: DataFrame
    stopword: DataFrame
    booster: DataFrame
    negation: DataFrame


def _build_replacement_lookup(entries: DataFrame) -> DataFrame:
    return (
        entries.filter(all_not_null("term", "detail"))
        .groupBy("term")
        .agg(F.min("detail").alias("replacement"))
    )


def _build_lemma_lookup(word_lists: WordLists) -> DataFrame:
    """Combine lemmas and stop words into one lookup: each `term`, its `replacement`, and whether that is a `stop` word.

    The result is materialized so that Spark knows its size when choosing between a broadcast and a shuffle join.
    """
    entries = union_by_name(
        [word_lists.lemma.select("term", "detail"), word_lists.stopword.select("term")]
    )
    replacements = entries.groupBy("term").agg(
        nvl(F.min("detail"), "term").alias("replacement")
    )
    stopwords = word_lists.stopword.select(col("term").alias("replacement"))
    return materialize(flag_matches(replacements, stopwords, ["replacement"], "stop"))


def expand_contractions(documents: DataFrame, contractions: DataFrame) -> DataFrame:
    """Lower-case `text`, expand whole-word contractions such as `isn't`, and remove all apostrophes."""
    keys = documents.drop("text").columns
    segments = tokenize(lower("text"), "[a-z']+|[^a-z']+")
    # A task holds two copies of its segments in memory while concatenating them, so halve the usual partition size.
    exploded = repartition_by_document(documents, *keys, split=2).select(
        *keys, posexplode_outer(segments).alias("position", "term")
    )
    expanded_text = array_join(
        collect_list_ordered(nvl("replacement", "term"), "position"), ""
    )
    with_replacements = join_lookup(
        exploded, _build_replacement_lookup(contractions), ["term"]
    )
    return with_replacements.groupBy(*keys).agg(
        replace(expanded_text, lit("'")).alias("text")
    )


def normalize_corpus(
    documents: DataFrame, word_lists: WordLists, letters_only: bool = True
) -> DataFrame:
    """Replace `text` with `tokens`: lower-case, accent-folded lemmas in their original order, without stop words.

    With `letters_only`, tokens that contain no letter are also dropped. Expanding contractions already calls
    `repartition_by_document`, so no tokens are shuffled as long as the word lists are small enough to broadcast.
    """
    keys = documents.drop("text").columns
    without_html = repartition_if_few_files(documents, *keys).withColumn(
        "text", regexp_replace(fold_accents("text"), HTML_TAG_PATTERN, " ")
    )
    expanded = expand_contractions(
        without_html.withColumn("text", decode_entities("text")), word_lists.contraction
    )
    exploded = expanded.select(
        *keys, posexplode_outer(tokenize("text", "[a-z0-9]+")).alias("position", "term")
    )
    lemmas = join_lookup(
        exploded, _build_lemma_lookup(word_lists), ["term"]
    ).withColumn("term", nvl("replacement", "term"))
    lemmas = lemmas.fillna({"stop": False})
    is_valid_token = ~col("stop") & (
        col("term").rlike(r"\p{L}") if letters_only else col("term").isNotNull()
    )
    valid_tokens = collect_list(when(is_valid_token, struct("position", "term")))
    return lemmas.groupBy(*keys).agg(sort_array(valid_tokens)["term"].alias("tokens"))


def lexicon_sentiment(
    documents: DataFrame, word_lists: WordLists, threshold: float = 0.1
) -> DataFrame:
    """Replace `text` with `n_hits`, a sentiment `score` between -1 and 1, and its `polarity`."""
    keys = documents.drop("text").columns
    entries = [
        word_lists.valence.select("term", parse_number("detail").alias("valence")),
        word_lists.booster.select("term", lit(True).alias("boosts")),
        word_lists.negation.select("term", lit(True).alias("negates")),
    ]
    aggregates = [F.max(name).alias(name) for name in ("valence", "boosts", "negates")]
    lexicon = union_by_name(entries).groupBy("term").agg(*aggregates)
    tokens = tokenize(replace(lower("text"), lit("’"), lit("'")), "[a-z']+")
    exploded = repartition_if_few_files(documents, *keys).select(
        *keys, posexplode_outer(tokens).alias("position", "term")
    )
    # Keep only lexicon matches, plus each document's first row so that documents with no matches are still scored.
    in_lexicon = col("valence").isNotNull() | col("boosts") | col("negates")
    matches = join_lookup(exploded, lexicon, ["term"]).filter(
        in_lexicon | (coalesce("position", lit(0)) == 0)
    )

    document_window = Window.partitionBy(*keys).orderBy("position")
    valence = col("valence")
    boosted_valence = when(
        F.max("boosts").over(document_window.rangeBetween(-1, -1)),
        valence + BOOST * signum(valence),
    )
    negation_factor = when(
        F.max("negates").over(document_window.rangeBetween(-NEGATION_REACH, -1)),
        NEGATION,
    ).otherwise(1.0)
    raw_score = total("worth")
    return (
        matches.withColumn(
            "worth", boosted_valence.otherwise(valence) * negation_factor
        )
        .groupBy(*keys)
        .agg(
            count("worth").cast("int").alias("n_hits"),
            (raw_score / sqrt(raw_score * raw_score + NORMALIZER)).alias("score"),
        )
        .withColumn("polarity", label_by_threshold("score", threshold))
    )
