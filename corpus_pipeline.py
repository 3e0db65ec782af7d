"""Corpus preprocessing pipeline: filter toxicity, remove boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes `(spark, docs_df, sf_dir)`, where `docs_df` is the previous stage's output and `sf_dir` is the data
directory containing `documents`, `labels` and `benchmark`. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import stages
from tallyloom.llm.queries import read
from tallyloom.runtime import new_staging_path, temporary_stages
from tallyloom.sources.sinks import save

STAGES = [
    ("toxicity", stages.without_toxic_documents),
    ("line_dedup", stages.without_boilerplate),
    ("simhash_near_dedup", stages.without_near_duplicates),
    ("benchmark_decontamination", stages.without_leaks),
    ("byte_level_bpe", stages.as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the tokens of the documents that pass every stage.

    Each stage's output is written to the shared staging directory and read back, then its intermediate tables are
    deleted.
    """
    docs_df = read(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        with temporary_stages(spark):
            docs_df = save(
                stage(spark, docs_df, sf_dir), new_staging_path(spark, stage_name)
            )
    return docs_df
