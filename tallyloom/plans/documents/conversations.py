"""Conversation memory: embed chat turns and retrieve them as context for later turns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from tallyloom.functions import all_not_null
from tallyloom.functions.strings import recode
from tallyloom.operators.ranking import deduplicate_by_key
from tallyloom.operators.retrieval.metrics import unit_squared_euclidean
from tallyloom.operators.retrieval.models import Models, embed
from tallyloom.operators.retrieval.neighbours import nearest_earlier
from tallyloom.plans.documents.search import TOP_K, embed_texts
from tallyloom.runtime import materialize, new_staging_path, repartition_if_few_files
from tallyloom.sources.tables import read_table, stream_table
from tallyloom.streaming.changes import append_stream

TURN_KEYS = ["conv_id", "turn"]
# Memory text prefix for each role. Turns with other roles are not stored.
SPEAKER_PREFIXES = {
    "user": "User previously responded with ",
    "assistant": "Agent previously responded with ",
}


def filter_valid_turns(turns: DataFrame) -> DataFrame:
    """Keep user and assistant turns with non-null text."""
    return turns.filter(all_not_null("text") & col("role").isin(*SPEAKER_PREFIXES))


def build_memories(turns: DataFrame, models: Models = Models()) -> DataFrame:
    """Convert each valid turn to a speaker-prefixed `memory` and its `embedding`. Supports streaming input."""
    memories = filter_valid_turns(turns).select(
        *TURN_KEYS, concat(recode("role", SPEAKER_PREFIXES), "text").alias("memory")
    )
    return memories.withColumn("embedding", embed("memory", models.embedder))


def run_memory_stream(
    turns: DataFrame, store_path: str, models: Models = Models()
) -> DataFrame:
    """Append the turns available on a stream to the memory store at `store_path`, and return the store."""
    return append_stream(build_memories(turns, models), store_path)


def deduplicate_turns(turns: DataFrame) -> DataFrame:
    """Keep the first valid row per turn key, ordered by role, then text. Rows with a null `turn` are dropped."""
    return deduplicate_by_key(
        repartition_if_few_files(
            filter_valid_turns(turns).filter(all_not_null("turn")), *TURN_KEYS
        ),
        TURN_KEYS,
        ["role", "text"],
    )


def recall(query_vectors: DataFrame, memory: DataFrame, k: int = TOP_K) -> DataFrame:
    """Retrieve the `k` memories nearest to each turn's `vector` from earlier in the same conversation."""
    store = memory.select(*TURN_KEYS, "embedding").toDF(
        "conv_id", "earlier_turn", "vector"
    )
    hits = nearest_earlier(
        query_vectors,
        store,
        k,
        unit_squared_euclidean,
        ["conv_id"],
        "turn",
        "earlier_turn",
    )
    return hits.select(*TURN_KEYS, "rank_no", "earlier_turn", "distance")


def retrieve_history(
    turns: DataFrame, models: Models = Models(), k: int = TOP_K
) -> DataFrame:
    """Retrieve the `k` memories most similar to each user turn from earlier in the same conversation."""
    deduplicated_turns = deduplicate_turns(turns)
    memory = materialize(build_memories(deduplicated_turns, models).drop("memory"))
    return recall(
        embed_texts(
            deduplicated_turns.filter(col("role") == "user"), TURN_KEYS, models
        ),
        memory,
        k,
    )


def conversation_memory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of chat turns with exactly-once semantics and return the memory store."""
    store = run_memory_stream(
        stream_table(spark, data_dir, "conversations"),
        new_staging_path(spark, "memory"),
    )
    return store.withColumn("embedding", col("embedding").cast("array<int>"))


def conversation_history_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most similar earlier turns in the same conversation for each user turn."""
    return retrieve_history(read_table(spark, data_dir, "conversations"))
