"""Build a chunk index from stored web pages and answer questions from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tallyloom.functions import all_not_null
from tallyloom.functions.strings import url_authority
from tallyloom.functions.text import count_words
from tallyloom.operators.joins import flag_matches, join_lookup
from tallyloom.operators.retrieval.chunking import chunk_by_tokens
from tallyloom.operators.retrieval.context import (
    SEPARATOR_TOKENS,
    answer_questions,
    pack_context,
)
from tallyloom.operators.retrieval.metrics import cosine
from tallyloom.operators.retrieval.models import Models, embed
from tallyloom.operators.retrieval.neighbours import nearest
from tallyloom.operators.statistics.summaries import histogram
from tallyloom.operators.text.pages import (
    extract_links,
    extract_table_column,
    extract_page_texts,
    find_reachable_pages,
)
from tallyloom.plans.documents.search import embed_texts
from tallyloom.runtime import (
    materialize,
    new_staging_path,
    small_batches,
    repartition_if_few_files,
)
from tallyloom.sources.files import get_latest_uploads, decode_payload
from tallyloom.sources.schemas import QUESTIONS_SCHEMA
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input, read_table

CHUNK_KEYS = ["url", "chunk_no"]
CHUNK_SCHEMA = (
    "url string, chunk_no int, chunk_text string, n_tokens int, vector array<float>"
)


def get_current_pages(uploads: DataFrame) -> DataFrame:
    """Return the `url` and `html` of the latest version of each stored page."""
    files = get_latest_uploads(uploads, "site")
    return repartition_if_few_files(
        files.select(
            col("file_path").alias("url"), decode_payload("payload").alias("html")
        )
    )


def build_link_graph(pages: DataFrame) -> DataFrame:
    """Return each site's internal links, flagging those whose target page is stored."""
    return flag_matches(
        extract_links(pages),
        pages.select(col("url").alias("target")),
        ["target"],
        "target_stored",
    )


def crawl(pages: DataFrame) -> DataFrame:
    """Return the `url`, `host` and `depth` of each stored page reachable from a home page."""
    home_pages = pages.select("url").filter(col("url").rlike(r"^https://[^/]+\z"))
    links = build_link_graph(pages).filter("target_stored").drop("target_stored")
    return find_reachable_pages(
        links, home_pages.withColumn("host", url_authority("url"))
    ).select("url", "host", "depth")


def run_site_index(
    uploads: DataFrame, output: str, models: Models = Models(), max_tokens: int = 500
) -> Outputs:
    """Crawl the stored sites and write page `texts`, script-dependent `script_pages` and embedded `chunks`.

    Texts are clustered by host so that reads for one host can skip the rest. Partitioning the output by host
    would create millions of small files; rebalancing lets small hosts share a file and large hosts span several.
    """
    stored_pages = get_current_pages(uploads)
    reachable_pages = repartition_if_few_files(
        stored_pages.join(crawl(stored_pages), "url")
    )
    texts = (
        extract_page_texts(reachable_pages)
        .hint("rebalance", "host")
        .sortWithinPartitions("host", "url")
    )
    with small_batches(uploads.sparkSession):
        outputs = write_outputs(output, texts=texts)
        chunked_pages = repartition_if_few_files(outputs["texts"]).select(
            "url",
            chunk_by_tokens("page_text", models.count_tokens, max_tokens).alias(
                "chunks"
            ),
        )
        chunks = chunked_pages.select(
            "url", posexplode("chunks").alias("chunk_no", "chunk")
        ).select(*CHUNK_KEYS, "chunk.*")
        return outputs | write_outputs(
            output,
            chunks=chunks.withColumn("vector", embed("chunk_text", models.embedder)),
            script_pages=outputs["texts"].filter("needs_script").select("host", "url"),
        )


def run_site_answers(
    spark: SparkSession,
    chunks: Source,
    questions: Source,
    output: str,
    models: Models = Models(),
    token_budget: int = 1800,
) -> Outputs:
    """Write `answers` generated from a saved chunk table, and return them with the failed rows as `failures`."""
    chunks = read_input(spark, chunks, CHUNK_SCHEMA)
    questions = read_input(spark, questions, QUESTIONS_SCHEMA)
    # Upper bound on the chunks that fit the token budget, so limiting the search to it cannot change the result.
    max_chunks = token_budget // (
        (chunks.agg(F.min("n_tokens")).first()[0] or 0) + SEPARATOR_TOKENS
    )
    hits = nearest(
        embed_texts(questions, ["item_id"], models),
        chunks.select(*CHUNK_KEYS, "vector"),
        max(max_chunks, 1),
        cosine,
    )
    contexts = pack_context(
        join_lookup(hits, chunks, CHUNK_KEYS, "inner"), ["item_id"], token_budget
    )
    outputs = write_outputs(
        output,
        answers=answer_questions(questions, contexts, ["item_id"], models.generator),
    )
    return outputs | {
        "failures": outputs["answers"]
        .filter(all_not_null("error"))
        .select("item_id", "error")
    }


def page_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw page's title, plain text and token count, flagging pages that need scripts to render."""
    texts = extract_page_texts(
        repartition_if_few_files(read_table(spark, data_dir, "pages"))
    )
    return texts.select(
        "page_id",
        "title",
        "page_text",
        count_words("page_text").alias("n_tokens"),
        "needs_script",
    )


def page_token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of page token counts, for choosing a chunk size."""
    return histogram(
        materialize(page_text_extraction(spark, data_dir).select("n_tokens")),
        [],
        "n_tokens",
        bins=10,
    )


def page_table_first_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first column of the first table on each stored page, excluding the header row."""
    return extract_table_column(
        get_current_pages(read_table(spark, data_dir, "stored_files"))
    )


def site_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored page's distinct internal links, flagging those whose target page is stored."""
    return build_link_graph(
        get_current_pages(read_table(spark, data_dir, "stored_files"))
    ).drop("host")


def site_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pages reachable from each site's home page, with their crawl depth."""
    return crawl(get_current_pages(read_table(spark, data_dir, "stored_files")))


def site_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vector index and return the text of all reachable pages in chunks of about 500 tokens."""
    uploads = read_table(spark, data_dir, "stored_files")
    return run_site_index(uploads, new_staging_path(spark, "site-index"))[
        "chunks"
    ].drop("vector")


def site_question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question using as many of the nearest site chunks as fit the token budget."""
    output = new_staging_path(spark, "site-answers")
    run_site_index(read_table(spark, data_dir, "stored_files"), output)
    answers = run_site_answers(
        spark, f"{output}/chunks", read_table(spark, data_dir, "benchmark"), output
    )["answers"]
    return answers.select("item_id", "n_chunks", "used_tokens", "context", "answer")
