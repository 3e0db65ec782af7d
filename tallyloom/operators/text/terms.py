"""Term counting and weighting. Document-term matrices use long format, with one row per document and `term`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    lag,
    log,
    octet_length,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.ranking import top_k
from tallyloom.runtime import materialize, compute_num_partitions

_BROADCAST_TERM_BYTES = 64


def term_counts(
    documents: DataFrame, keys: Sequence[str], terms: ColumnOrName
) -> DataFrame:
    """Return the count `n` of each `term` in an array column, grouped by `keys`."""
    return (
        documents.select(*keys, explode(terms).alias("term"))
        .groupBy(*keys, "term")
        .agg(count("*").alias("n"))
    )


def _term_counts_per_row(
    documents: DataFrame, keys: Sequence[str], terms: str
) -> DataFrame:
    """Return the count `n` of each non-null `term` per row by run-length encoding the sorted term array."""
    sorted_terms = col("_ordered")
    run_starts = col("_starts")
    boundaries = transform(
        sorted_terms,
        lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i - 1)), i),
    )

    def encode_run(start: Column, run_index: Column) -> Column:
        end = coalesce(get(run_starts, run_index + 1), size(sorted_terms))
        return struct(sorted_terms[start].alias("term"), (end - start).alias("n"))

    sorted_df = documents.select(*keys, sort_array(terms).alias("_ordered"))
    return sorted_df.withColumn("_starts", array_compact(boundaries)).select(
        *keys, inline(transform(run_starts, encode_run))
    )


def _document_partition_count(documents: DataFrame) -> int:
    return max(
        compute_num_partitions(documents.sparkSession), len(documents.inputFiles())
    )


def repartition_by_document(
    documents: DataFrame, *keys: str, split: int = 1
) -> DataFrame:
    """Repartition documents by `keys`, which is much cheaper than shuffling exploded terms to aggregate or join them.

    The partition count is `split` times the larger of `compute_num_partitions` and the number of input files.
    """
    return documents.repartition(split * _document_partition_count(documents), *keys)


def top_terms(
    documents: DataFrame, keys: Sequence[str], terms: ColumnOrName, k: int
) -> DataFrame:
    """Return the `k` most frequent terms per group, with their count `n` and `rank_no`."""
    return top_k(term_counts(documents, keys, terms), [desc("n"), "term"], k, keys)


def bag_of_words(
    documents: DataFrame,
    id_col: str,
    group_col: str,
    terms: str,
    max_features: int = 1000,
) -> DataFrame:
    """Count each group's most frequent terms per document; `term_no` is the index in the group's sorted vocabulary.

    Rows with the same ID and group are first merged into one document and materialized. This needs no
    shuffle if the input is still partitioned by `repartition_by_document`.
    """
    documents = materialize(
        documents.groupBy(id_col, group_col).agg(
            flatten(collect_list(terms)).alias(terms)
        )
    )
    term_index = row_number().over(Window.partitionBy(group_col).orderBy("term")) - 1
    vocabulary = top_terms(documents, [group_col], terms, max_features).select(
        group_col, "term", term_index.alias("term_no")
    )
    counts = _term_counts_per_row(documents, [id_col, group_col], terms)
    matched_df = join_lookup(
        counts, materialize(vocabulary), [group_col, "term"], "inner"
    )
    return matched_df.select(id_col, "term", group_col, "term_no", "n")


def inverse_document_frequencies(
    documents: DataFrame, terms: ColumnOrName
) -> DataFrame:
    """Return each term's document frequency `df` and smoothed inverse document frequency `idf`."""
    counts = term_counts(documents, [], array_distinct(terms)).withColumnRenamed(
        "n", "df"
    )
    counts = join_group_summary(counts, documents.agg(count("*").alias("n_documents")))
    return counts.select(
        "term", "df", (log((1 + col("n_documents")) / (1 + col("df"))) + 1).alias("idf")
    )


def _select_broadcast_terms(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Select short terms with at least 1 / `limit` of the total document frequency. At most `limit` terms qualify."""
    with_total_df = join_group_summary(
        vocabulary, vocabulary.agg(F.sum("df").alias("_total"))
    )
    is_common = (col("df") >= col("_total") / limit) & (
        octet_length("term") <= _BROADCAST_TERM_BYTES
    )
    return with_total_df.filter(is_common).drop("_total")


def _join_vocabulary(
    documents: DataFrame,
    id_col: str,
    terms: ColumnOrName,
    vocabulary: DataFrame,
    max_broadcast_terms: int,
) -> DataFrame:
    """Join each term occurrence to the vocabulary. The result is partitioned by document."""
    common_terms = broadcast(_select_broadcast_terms(vocabulary, max_broadcast_terms))
    exploded_cols = [id_col, explode(terms).alias("term")]
    common_df = join_lookup(
        repartition_by_document(documents, id_col).select(*exploded_cols),
        common_terms,
        ["term"],
        "inner",
    )
    rare_df = join_lookup(
        documents.select(*exploded_cols), common_terms, ["term"], "left_anti"
    )
    rare_df = join_lookup(rare_df, vocabulary, ["term"], "inner")
    # A union preserves partitioning when its inputs have the same partition keys and partition count.
    return common_df.union(
        rare_df.repartition(_document_partition_count(documents), id_col)
    )


def tfidf(
    documents: DataFrame,
    id_col: str,
    terms: ColumnOrName,
    vocabulary: DataFrame,
    max_broadcast_terms: int = 200_000,
) -> DataFrame:
    """Compute the L2-normalized TF-IDF `weight` and count `tf` per document and vocabulary term.

    `vocabulary` is the output of `inverse_document_frequencies`. It grows with the corpus, so only the common terms,
    which account for most occurrences, are broadcast. The rest use a shuffle join and are repartitioned by document.
    Both inputs are read more than once and should be materialized.
    """
    term_window = Window.partitionBy(id_col).orderBy("term")
    # Counting over a window reuses the sort that the weights already require.
    tf = (
        count("*")
        .over(term_window.rangeBetween(Window.currentRow, Window.currentRow))
        .cast("int")
    )
    counts = (
        _join_vocabulary(documents, id_col, terms, vocabulary, max_broadcast_terms)
        .withColumns(
            {"tf": tf, "_repeat": lag("term").over(term_window).eqNullSafe(col("term"))}
        )
        .filter(~col("_repeat"))
        .select(id_col, "term", "tf", *vocabulary.drop("term").columns)
    )
    raw_weight = col("tf") * col("idf")
    # Sum in term order so that identical documents get bit-identical weights.
    document_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumn(
        "weight",
        raw_weight / sqrt(F.sum(raw_weight * raw_weight).over(document_window)),
    ).drop("idf")


def chi2_terms(
    documents: DataFrame,
    group_col: str,
    terms: ColumnOrName,
    is_positive: Column,
    k: int = 20,
) -> DataFrame:
    """Return the top `k` terms by chi-squared association with the class, for each group that has both classes."""
    positive_rates = documents.groupBy(group_col).agg(
        avg(is_positive.cast("double")).alias("share")
    )
    counts = (
        documents.select(
            group_col, is_positive.alias("positive"), explode(terms).alias("term")
        )
        .groupBy(group_col, "term")
        .agg(
            count_if("positive").alias("n_positive"),
            count_if(~col("positive")).alias("n_negative"),
        )
    )
    n = col("n_positive") + col("n_negative")
    rate = col("share")
    scored_df = join_group_summary(
        counts, positive_rates.filter((rate > 0) & (rate < 1)), [group_col]
    )
    scored_df = scored_df.withColumn(
        "chi2", (col("n_positive") - n * rate) ** 2 / (n * rate * (1 - rate))
    )
    top_df = top_k(scored_df, [F.round("chi2", 6).desc(), "term"], k, [group_col])
    return top_df.select(
        group_col, "rank_no", "term", "n_positive", "n_negative", "chi2"
    )
