"""Build a vector store from stored papers and answer questions from retrieved passages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    map_entries,
    map_filter,
    posexplode,
    size,
    sort_array,
    transform,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.arrays import dot, collect_list_ordered
from tallyloom.functions.strings import map_get, parse_json_object
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_row_number
from tallyloom.operators.reconciliation import assert_all_rows
from tallyloom.operators.retrieval.chunking import chunk_recursive, truncate_at_marker
from tallyloom.operators.retrieval.context import (
    answer_questions,
    merge_vector_stores,
    build_quoted_context,
)
from tallyloom.operators.retrieval.metrics import unit_squared_euclidean
from tallyloom.operators.retrieval.models import Models, embed
from tallyloom.operators.retrieval.neighbours import nearest
from tallyloom.plans.documents.conversations import build_memories
from tallyloom.plans.documents.search import TOP_K, embed_texts
from tallyloom.runtime import (
    create_local_df,
    materialize,
    new_staging_path,
    repartition_if_few_files,
)
from tallyloom.sources.files import decode_payload, load_files
from tallyloom.sources.schemas import QUESTIONS_SCHEMA
from tallyloom.sources.sinks import Outputs, write_outputs, write_table
from tallyloom.sources.tables import Source, read_input, read_table

CHUNK_KEYS = ["file_path", "chunk_no"]
STORE_SCHEMA = "kind string, file_path string, chunk_no int, title string, chunk_text string, vector array<float>"
PASSAGE_KIND = "passage"
TITLES_PER_CATALOG = 20


def chunk_papers(spark: SparkSession, papers: Source) -> DataFrame:
    """Split each paper's text, up to the bibliography, into `chunks`, dropping papers with no chunks.

    `papers` is an upload log or a directory.
    """
    paper = parse_json_object(
        decode_payload("payload"), "metadata map<string, string>, text string"
    )
    parsed = repartition_if_few_files(load_files(spark, papers, "papers")).select(
        "file_path", paper.alias("paper")
    )
    chunks = chunk_recursive(truncate_at_marker("paper.text"))
    return parsed.select("file_path", "paper.metadata", chunks.alias("chunks")).filter(
        size("chunks") > 0
    )


def explode_passages(papers: DataFrame) -> DataFrame:
    """Explode chunked papers into one row per chunk, with the paper's `title` and `metadata`."""
    exploded = papers.select(
        "file_path", "metadata", posexplode("chunks").alias("chunk_no", "chunk_text")
    )
    return exploded.select(
        *CHUNK_KEYS,
        map_get("metadata", "title").alias("title"),
        "chunk_text",
        "metadata",
    )


def build_catalog_chunks(papers: DataFrame) -> DataFrame:
    """Build a metadata chunk per paper and a catalog chunk per 20 titles from materialized, chunked papers."""
    entries = sort_array(
        map_entries(map_filter("metadata", lambda _, value: value.isNotNull()))
    )
    lines = transform(
        entries, lambda entry: concat_ws(": ", entry["key"], entry["value"])
    )
    chunk_counts = papers.select(
        "file_path", size("chunks").cast("bigint").alias("n_chunks"), "metadata"
    )
    metadata_chunks = chunk_counts.select(
        lit("metadata").alias("kind"),
        "file_path",
        "n_chunks",
        concat_ws("\n", lines).alias("chunk_text"),
    )
    titles = chunk_counts.withColumn(
        "title", map_get("metadata", "title", "Unknown")
    ).drop("metadata")
    indexed_titles = with_row_number(titles, ["file_path"], "position", start=0)
    catalog_chunks = indexed_titles.groupBy(
        floor(col("position") / TITLES_PER_CATALOG)
    ).agg(
        lit("catalog").alias("kind"),
        F.min("file_path").alias("file_path"),
        F.sum("n_chunks").alias("n_chunks"),
        concat_ws(
            "\n - ",
            lit("Available Documents:"),
            collect_list_ordered("title", "position"),
        ).alias("chunk_text"),
    )
    return metadata_chunks.union(catalog_chunks.select(*metadata_chunks.columns))


def run_paper_store(
    spark: SparkSession, papers: Source, output: str, models: Models = Models()
) -> Outputs:
    """Embed the passage and catalog chunks, write them as one vector `store`, and validate it with a test query."""
    papers = materialize(chunk_papers(spark, papers))
    chunk_dfs = [
        explode_passages(papers).withColumn("kind", lit(PASSAGE_KIND)).drop("metadata"),
        build_catalog_chunks(papers).drop("n_chunks"),
    ]
    chunk_dfs = [
        df.withColumn("vector", embed("chunk_text", models.embedder))
        for df in chunk_dfs
    ]
    outputs = write_outputs(
        output,
        store=merge_vector_stores(
            chunk_dfs, width=len(models.embedder([PASSAGE_KIND])[0])
        ),
    )
    vectors = outputs["store"].select("file_path", "vector")
    if probe := vectors.filter(dot("vector", "vector") > 0).first():
        query_vectors = create_local_df(
            spark, [probe], "probe string, vector array<float>"
        )
        hits = nearest(
            query_vectors,
            vectors.filter(col("file_path") == probe.file_path),
            1,
            unit_squared_euclidean,
        )
        min_distance = hits.agg(F.min("distance").alias("distance"))
        assert_all_rows(
            min_distance,
            F.abs("distance") < 1e-6,
            "a saved chunk cannot be found by its own vector",
        )
    return outputs


def build_passage_context(store: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """Build a context quoting the nearest passages for each query with at least one hit.

    `query_vectors` is a materialized DataFrame of key columns and a `vector`.
    """
    chunks = store.filter(col("kind") == PASSAGE_KIND)
    hits = nearest(
        query_vectors,
        chunks.select(*CHUNK_KEYS, "vector"),
        TOP_K,
        unit_squared_euclidean,
    )
    return build_quoted_context(
        join_lookup(hits, chunks, CHUNK_KEYS, "inner"),
        query_vectors.drop("vector").columns,
    )


def run_paper_answers(
    spark: SparkSession,
    store: Source,
    questions: Source,
    output: str,
    models: Models = Models(),
) -> Outputs:
    """Write `answers` generated from a saved vector store, and return them with the failed rows as `failures`.

    Each question and its answer are also appended to `memory` as a two-turn conversation.
    """
    questions = read_input(spark, questions, QUESTIONS_SCHEMA)
    contexts = build_passage_context(
        read_input(spark, store, STORE_SCHEMA),
        embed_texts(questions, ["item_id"], models),
    )
    outputs = write_outputs(
        output,
        answers=answer_questions(questions, contexts, ["item_id"], models.generator),
    )
    unpivot_expr = (
        "stack(2, 0L, 'user', text, 1L, 'assistant', answer) AS (turn, role, text)"
    )
    write_table(
        build_memories(
            outputs["answers"].selectExpr("item_id AS conv_id", unpivot_expr), models
        ),
        f"{output}/memory",
    )
    return outputs | {
        "failures": outputs["answers"]
        .filter(all_not_null("error"))
        .select("item_id", "error")
    }


def paper_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vector store and return the overlapping passages of every paper."""
    store = run_paper_store(
        spark,
        read_table(spark, data_dir, "stored_files"),
        new_staging_path(spark, "papers"),
    )["store"]
    return store.filter(col("kind") == PASSAGE_KIND).select(
        *CHUNK_KEYS, "title", "chunk_text"
    )


def paper_catalog_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata and catalog chunks, which support questions about the store's contents."""
    return build_catalog_chunks(
        materialize(chunk_papers(spark, read_table(spark, data_dir, "stored_files")))
    )


def paper_question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question from the four nearest passages, with the best at the start and end of the context."""
    output = new_staging_path(spark, "paper-answers")
    run_paper_store(spark, read_table(spark, data_dir, "stored_files"), output)
    answers = run_paper_answers(
        spark, f"{output}/store", read_table(spark, data_dir, "benchmark"), output
    )["answers"]
    return answers.select("item_id", "n_hits", "context", "answer")
