"""Cleaning pipeline stages: functions of `(spark, docs, data_dir)` that run an operator and apply its results.

The filtering stages preserve the columns of `docs` and their order, passing any extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyloom.llm.boilerplate import remove_boilerplate
from tallyloom.llm.decontamination import find_leaks
from tallyloom.llm.queries import (
    SIMHASH_PARAMS,
    TOXICITY_THRESHOLD,
    load_benchmark_items,
    tokenize_documents,
    train_toxicity_model,
)
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.toxicity import score_toxicity


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents flagged by a model trained on the labelled data in `data_dir`. Null and empty texts are kept."""
    scored_df = score_toxicity(
        _pack_passthrough_columns(docs), train_toxicity_model(spark, data_dir)
    )
    return _unpack_passthrough_columns(
        scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD), docs
    )


def without_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines shared by many sources, and recompute `n_chars` for modified texts.

    Documents that contain only boilerplate are dropped. Those that were already null or blank are kept unchanged.
    """
    cleaned_df = remove_boilerplate(
        _pack_passthrough_columns(docs).withColumn("source", col("others.source"))
    )
    is_modified = col("n_removed_lines") > 0
    filtered_df = cleaned_df.filter(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
        filtered_df = filtered_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(filtered_df, docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. All null and blank texts form one group."""
    return _unpack_passthrough_columns(
        drop_near_duplicates(_pack_passthrough_columns(docs), **SIMHASH_PARAMS), docs
    )


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `data_dir`."""
    checked_df = find_leaks(
        _pack_passthrough_columns(docs), load_benchmark_items(spark, data_dir)
    )
    return _unpack_passthrough_columns(checked_df.filter(size("leaks") == 0), docs)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and checksums of the ids and the decoded text."""
    return tokenize_documents(docs)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting all non-text columns in a struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        *[
            "text" if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        ]
    )
