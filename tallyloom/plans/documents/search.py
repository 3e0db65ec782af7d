"""Nearest neighbour search over documents and precomputed embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import forall, size

from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.retrieval.metrics import cosine
from tallyloom.operators.retrieval.models import Models, embed
from tallyloom.operators.retrieval.neighbours import approximate_neighbours, nearest
from tallyloom.runtime import materialize, repartition_if_few_files
from tallyloom.sources.tables import read_table

TOP_K = 4
STORED_EMBEDDING_DIM = 64


def embed_texts(texts: DataFrame, keys: Sequence[str], models: Models) -> DataFrame:
    """Return the key columns and the embedding `vector` of each `text`, materialized to avoid recomputation."""
    return materialize(
        texts.select(*keys, embed("text", models.embedder).alias("vector"))
    )


def find_nearest_documents(
    questions: DataFrame,
    documents: DataFrame,
    models: Models = Models(),
    k: int = TOP_K,
) -> DataFrame:
    """Find the `k` documents nearest to each question by cosine distance, using exact search."""
    store = embed_texts(
        repartition_if_few_files(documents.select("doc_id", "text")), ["doc_id"], models
    )
    hits = nearest(embed_texts(questions, ["item_id"], models), store, k, cosine)
    return hits.select("item_id", "rank_no", "doc_id", "distance")


def question_nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's four nearest documents across the full corpus."""
    return find_nearest_documents(
        read_table(spark, data_dir, "benchmark"),
        read_table(spark, data_dir, "documents"),
    )


def embedding_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four approximate nearest neighbours per stored embedding, avoiding an all-pairs comparison."""
    is_valid = (size("embedding") == STORED_EMBEDDING_DIM) & forall(
        "embedding", lambda x: finite_or_null(x).isNotNull()
    )
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_valid)
        .withColumnRenamed("embedding", "vector")
    )
    neighbours = approximate_neighbours(vectors, "vec_id", STORED_EMBEDDING_DIM, TOP_K)
    return neighbours.select("vec_id", "rank_no", "neighbour_id", "distance")
