"""Context assembly, answer generation and judge scoring for retrieval-augmented generation (RAG)."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    raise_error,
    reverse,
    size,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.arrays import collect_list_ordered
from tallyloom.operators.columns import union_by_name
from tallyloom.operators.retrieval.models import TextGenerator, generate, prompt
from tallyloom.runtime import repartition_across_cores

CHUNK_SEPARATOR = "\n\n###\n\n"
SEPARATOR_TOKENS = 4
CORRECT_VERDICT_MARKER = "[2]"
PAIR_SEPARATOR = "\n\n"
ANSWER_INSTRUCTION = "Reply to the question using only the context. If the context does not settle it, say so."


def merge_vector_stores(
    stores: Sequence[DataFrame], width: int | None = None
) -> DataFrame:
    """Union tables that have a `vector` column. Raises if the vector dimensions differ.

    If `width` is given, validation is lazy and needs no extra scan: a vector of any other dimension fails the
    action that reads it.
    """
    merged_df = union_by_name(stores)
    if width is not None:
        error_message = format_string(
            f"cannot merge vectors of {width} and %d dimensions", size("vector")
        )
        validated_vector = when(size("vector") == width, col("vector")).otherwise(
            raise_error(error_message)
        )
        return merged_df.withColumn("vector", validated_vector)
    min_dim, max_dim = merged_df.agg(
        F.min(size("vector")), F.max(size("vector"))
    ).first()
    if min_dim != max_dim:
        raise ValueError(f"cannot merge vectors of {min_dim} and {max_dim} dimensions")
    return merged_df


def pack_context(
    hits_df: DataFrame, keys: Sequence[str], token_budget: int
) -> DataFrame:
    """Concatenate each question's chunks in rank order, stopping before the first that would exceed `token_budget`.

    Returns `n_chunks`, `used_tokens` and `context` per question.
    """
    cumulative_tokens = F.sum(col("n_tokens") + SEPARATOR_TOKENS).over(
        Window.partitionBy(*keys).orderBy("rank_no")
    )
    return (
        hits_df.withColumn("used", cumulative_tokens)
        .filter(col("used") <= token_budget)
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("n_chunks"),
            F.max("used").cast("int").alias("used_tokens"),
            array_join(
                collect_list_ordered("chunk_text", "rank_no"), CHUNK_SEPARATOR
            ).alias("context"),
        )
    )


def reorder_long_context(ranked: Column) -> Column:
    """Move the least relevant entries of a best-first array to the middle, where models pay the least attention."""
    worst_first = reverse(ranked)
    front, back = [
        F.filter(worst_first, lambda _, index: index % 2 == parity) for parity in (0, 1)
    ]
    return concat(reverse(front), back)


def build_quoted_context(hits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_hits` and a `context` per question, with each hit quoted under its document title."""
    quote = format_string(
        "[Quote from %s] %s\n", coalesce("title", lit("Document")), "chunk_text"
    )
    context = array_join(
        reorder_long_context(collect_list_ordered(quote, "rank_no")), ""
    )
    return hits_df.groupBy(*keys).agg(
        count("*").cast("int").alias("n_hits"), context.alias("context")
    )


def fill_template(template: str, **values: ColumnOrName) -> Column:
    """Replace each `{name}` placeholder with its value. Placeholders inside substituted text are not expanded."""
    parts = re.split(r"\{(" + "|".join(values) + r")\}", template)
    return concat_ws(
        "",
        *[values[part] if index % 2 else lit(part) for index, part in enumerate(parts)],
    )


def answer_questions(
    questions_df: DataFrame,
    contexts_df: DataFrame,
    keys: Sequence[str],
    generator: TextGenerator,
    template: str | None = None,
) -> DataFrame:
    """Answer each question `text`, adding its `context` (empty if missing), `prompt`, `answer` and any `error`.

    A `template` may use `{input}`, `{context}` and, if the questions have that column, `{history}`.
    """
    count_cols = contexts_df.drop(*keys, "context").columns
    requests_df = repartition_across_cores(
        questions_df.join(contexts_df, list(keys), "left").fillna(
            {"context": "", **dict.fromkeys(count_cols, 0)}
        )
    )
    history_kwargs = {"history": "history"} if "history" in requests_df.columns else {}
    if template is None:
        prompt_expr = prompt(
            ANSWER_INSTRUCTION, **history_kwargs, context="context", question="text"
        )
    else:
        prompt_expr = fill_template(
            template, **history_kwargs, context="context", input="text"
        )
    requests_df = requests_df.withColumn("prompt", prompt_expr)
    responses_df = requests_df.withColumn("_result", generate("prompt", generator))
    return responses_df.select(
        *requests_df.columns, col("_result.reply").alias("answer"), "_result.error"
    )


def aggregate_judge_scores(
    verdicts_df: DataFrame, keys: Sequence[str], pass_threshold: float = 0.6
) -> DataFrame:
    """Score each group by the fraction of questions with a correct `verdict`. A malformed `pair` counts as incorrect."""
    is_well_formed = col("pair").contains(PAIR_SEPARATOR).eqNullSafe(True)
    counts_df = verdicts_df.groupBy(*keys).agg(
        count("*").alias("n_questions"),
        count_if(~is_well_formed).alias("n_malformed"),
        count_if(
            is_well_formed & col("verdict").contains(CORRECT_VERDICT_MARKER)
        ).alias("n_points"),
    )
    score = col("n_points") / col("n_questions")
    return counts_df.withColumns({"score": score, "passed": score > pass_threshold})
