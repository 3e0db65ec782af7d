"""Evaluate whether retrieval improves answers, using papers published after a model's training cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    get,
    inline,
    lit,
    split,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.dates import parse_date
from tallyloom.functions.draws import DEFAULT_SEED, random_int
from tallyloom.functions.strings import map_get, parse_json_object
from tallyloom.operators.ranking import with_row_number
from tallyloom.operators.retrieval.context import (
    PAIR_SEPARATOR,
    CORRECT_VERDICT_MARKER,
    answer_questions,
    aggregate_judge_scores,
)
from tallyloom.operators.retrieval.models import Models, embed, generate, prompt
from tallyloom.plans.documents.papers import (
    CHUNK_KEYS,
    PASSAGE_KIND,
    chunk_papers,
    explode_passages,
    build_passage_context,
)
from tallyloom.plans.documents.search import embed_texts
from tallyloom.runtime import repartition_across_cores, materialize, new_staging_path
from tallyloom.sources.files import get_latest_uploads, read_gzip_lines
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_table

AS_OF_DATE = date(2024, 3, 1)
DEFAULT_PUBLISH_DATE = date(2000, 1, 1)
QUESTION_GENERATION_INSTRUCTION = (
    "Write one specific question that the two passages answer, drawing on both where you can. "
    "Give the question, then a blank line, then its answer."
)
JUDGE_INSTRUCTION = (
    f"The expected answer is correct. Explain briefly, then end with {CORRECT_VERDICT_MARKER} if the given answer "
    "agrees with it and is at least as useful, or else with [1]."
)
BASELINE_INSTRUCTION = "Reply to the question from what you know."


def filter_recent_chunks(
    chunks: DataFrame, as_of: date = AS_OF_DATE, lookback_days: int = 365
) -> DataFrame:
    """Keep chunks from papers published less than `lookback_days` before `as_of`, or any time after it."""
    publish_date = coalesce(
        parse_date(map_get("metadata", "published"), ["yyyy-MM-dd"]),
        lit(DEFAULT_PUBLISH_DATE),
    )
    return chunks.filter(datediff(lit(as_of), publish_date) < lookback_days)


def _sample_index_pairs(
    spark: SparkSession, n: int, num_pairs: int, seed: int
) -> DataFrame:
    """Sample pairs of distinct indices in [0, n). The second is the first plus a random non-zero offset, modulo `n`."""
    if n < 2:
        n, num_pairs = 2, 0
    first_index = random_int(n, "id", purpose="first chunk", seed=seed)
    second_index = (
        first_index + 1 + random_int(n - 1, "id", purpose="second chunk", seed=seed)
    ) % n
    pair_ids = spark.range(1, num_pairs + 1, numPartitions=1)
    return pair_ids.select(col("id").cast("int"), first_index, second_index).toDF(
        "pair_no", "position_a", "position_b"
    )


def sample_pairs(
    chunks: DataFrame, num_pairs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample independent pairs of distinct chunks and build a question generation `prompt` for each pair."""
    indexed_chunks = materialize(
        with_row_number(chunks, CHUNK_KEYS, "position", start=0)
    )
    n = indexed_chunks.count()
    chunk_cols = {
        "position": col("position"),
        "path": col("file_path"),
        "chunk": col("chunk_no"),
        "title": map_get("metadata", "title", "unknown"),
        "summary": map_get("metadata", "summary", "unknown"),
        "passage": col("chunk_text"),
    }
    sampled_pairs = _sample_index_pairs(chunks.sparkSession, n, num_pairs, seed)
    for side in "ab":
        side_chunks = indexed_chunks.select(
            *[column.alias(f"{name}_{side}") for name, column in chunk_cols.items()]
        )
        sampled_pairs = sampled_pairs.join(side_chunks, f"position_{side}")
    sections = [
        f"{name}_{side}" for side in "ab" for name in ("title", "summary", "passage")
    ]
    return sampled_pairs.select(
        "pair_no",
        lit(n).cast("bigint").alias("n_fresh"),
        *["path_a", "chunk_a", "path_b", "chunk_b"],
        prompt(
            QUESTION_GENERATION_INSTRUCTION, **{name: name for name in sections}
        ).alias("prompt"),
    )


def run_evaluation(
    spark: SparkSession,
    papers: Source,
    output: str,
    models: Models = Models(),
    num_questions: int = 25,
    as_of: date = AS_OF_DATE,
) -> Outputs:
    """Write the judged answers as `verdicts`, and the `scores` for the `basic` and `retrieval` routes.

    `models.examiner` generates each question and its expected answer from two recent chunks. Retrieval searches
    the passages of all papers. An examiner reply without a blank line separator counts as incorrect on both routes.
    """
    chunks = explode_passages(chunk_papers(spark, papers)).withColumn(
        "kind", lit(PASSAGE_KIND)
    )
    store = materialize(
        chunks.withColumn("vector", embed("chunk_text", models.embedder))
    )
    qa_pairs = repartition_across_cores(
        sample_pairs(filter_recent_chunks(store.drop("vector"), as_of), num_questions)
    )
    qa_pairs = materialize(
        qa_pairs.select(
            "pair_no", generate("prompt", models.examiner)["reply"].alias("pair")
        )
    )
    parts = split("pair", PAIR_SEPARATOR)
    eval_set = qa_pairs.withColumns({"text": parts[0], "expected": get(parts, 1)})

    contexts = build_passage_context(store, embed_texts(eval_set, ["pair_no"], models))
    retrieval_answers = answer_questions(
        eval_set, contexts, ["pair_no"], models.generator
    )
    baseline_answer = generate(
        prompt(BASELINE_INSTRUCTION, question="text"), models.generator
    )["reply"]
    answers = retrieval_answers.select(
        *eval_set.columns, lit("retrieval").alias("route"), "answer"
    ).union(eval_set.select("*", lit("basic"), baseline_answer))
    judge_prompt = prompt(
        JUDGE_INSTRUCTION, question="text", expected="expected", given="answer"
    )
    verdict = generate(when(all_not_null("expected"), judge_prompt), models.judge)[
        "reply"
    ]
    outputs = write_outputs(
        output,
        verdicts=answers.select(
            "pair_no", "route", "pair", "answer", verdict.alias("verdict")
        ),
    )
    return outputs | write_outputs(
        output, scores=aggregate_judge_scores(outputs["verdicts"], ["route"])
    )


def fresh_chunk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five pairs of chunks from the past year's papers for generating evaluation questions."""
    chunks = explode_passages(
        chunk_papers(spark, read_table(spark, data_dir, "stored_files"))
    )
    return sample_pairs(materialize(filter_recent_chunks(chunks)), 5)


def answer_quality_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of answers judged correct, with and without retrieval, for questions on recent papers."""
    return run_evaluation(
        spark,
        read_table(spark, data_dir, "stored_files"),
        new_staging_path(spark, "evaluation"),
    )["scores"]


def judge_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and pass/fail status of each route in each logged evaluation run."""
    lines = read_gzip_lines(
        get_latest_uploads(read_table(spark, data_dir, "stored_files"), "evals")
    )
    entry = parse_json_object("line", "route string, pair string, verdict string")
    # Expand the struct with inline() so each line is parsed once, however many fields are referenced.
    entries = lines.select("file_path", inline(array(entry)))
    return aggregate_judge_scores(
        entries.filter(all_not_null("route")), ["file_path", "route"]
    )
