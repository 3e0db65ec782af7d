"""Answer chat turns using the paper vector store and the conversation history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions import all_not_null
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import deduplicate_by_key
from tallyloom.operators.retrieval.context import answer_questions, build_quoted_context
from tallyloom.operators.retrieval.models import Models
from tallyloom.plans.documents.conversations import (
    TURN_KEYS,
    deduplicate_turns,
    build_memories,
    recall,
)
from tallyloom.plans.documents.papers import (
    STORE_SCHEMA,
    build_passage_context,
    run_paper_store,
)
from tallyloom.plans.documents.search import embed_texts
from tallyloom.runtime import (
    materialize,
    new_staging_path,
    repartition_if_few_files,
    run_concurrently,
)
from tallyloom.sources.schemas import TABLE_SCHEMAS
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input, read_table

MEMORY_SCHEMA = "conv_id bigint, turn bigint, memory string, embedding array<float>"
PROMPT_TEMPLATE = "History: {history}\nSources: {context}\nQuestion: {input}"


def build_history_context(query_vectors: DataFrame, memory: DataFrame) -> DataFrame:
    """Return the count (`n_recalled`) and quoted text (`history`) of retrieved memories for each turn with a hit."""
    # Deduplicate first, since appends can leave several rows for the same turn.
    memory = materialize(
        deduplicate_by_key(memory.filter(all_not_null("turn")), TURN_KEYS, ["memory"])
    )
    memory_texts = memory.select(*TURN_KEYS, "memory", lit(None)).toDF(
        "conv_id", "earlier_turn", "chunk_text", "title"
    )
    hits = join_lookup(
        recall(query_vectors, memory),
        memory_texts,
        ["conv_id", "earlier_turn"],
        "inner",
    )
    return build_quoted_context(hits, TURN_KEYS).toDF(
        *TURN_KEYS, "n_recalled", "history"
    )


def run_chat_answers(
    spark: SparkSession,
    store: Source,
    memory: Source,
    turns: Source,
    output: str,
    template: str = PROMPT_TEMPLATE,
    models: Models = Models(),
) -> Outputs:
    """Write the `answers` and prompts for all user turns, and return them with the failed rows as `failures`.

    `store` and `memory` are the saved paper store and conversation memory. `template` may use `{history}`,
    `{context}` and `{input}`. Generated answers are not added to memory, so no prompt depends on another's answer.
    """
    deduplicated_turns = deduplicate_turns(
        read_input(spark, turns, TABLE_SCHEMAS["conversations"])
    )
    questions = deduplicated_turns.filter(col("role") == "user").select(
        *TURN_KEYS, "text"
    )
    query_vectors = embed_texts(questions, TURN_KEYS, models)
    history, contexts = run_concurrently(
        spark,
        lambda: build_history_context(
            query_vectors, read_input(spark, memory, MEMORY_SCHEMA)
        ),
        lambda: build_passage_context(
            read_input(spark, store, STORE_SCHEMA), query_vectors
        ),
    )
    questions = questions.join(history, TURN_KEYS, "left").fillna(
        {"n_recalled": 0, "history": ""}
    )
    answers = answer_questions(
        questions, contexts, TURN_KEYS, models.generator, template
    )
    outputs = write_outputs(
        output,
        answers=answers.select(
            *TURN_KEYS, "n_recalled", "n_hits", "prompt", "answer", "error"
        ),
    )
    return outputs | {
        "failures": outputs["answers"]
        .filter(all_not_null("error"))
        .select(*TURN_KEYS, "error")
    }


def conversation_question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prompt and an answer for each user turn, using the nearest passages and retrieved history."""
    output = new_staging_path(spark, "chat-answers")
    turns = read_table(spark, data_dir, "conversations")
    run_concurrently(
        spark,
        lambda: run_paper_store(
            spark, read_table(spark, data_dir, "stored_files"), output
        ),
        lambda: write_outputs(
            output, memory=build_memories(repartition_if_few_files(turns))
        ),
    )
    return run_chat_answers(
        spark, f"{output}/store", f"{output}/memory", turns, output
    )["answers"].drop("error")
