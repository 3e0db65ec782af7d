"""Helpers for building small synthetic corpora and reading stored corpora as tuples."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyloom.runtime import create_local_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vä", "sho", "pe", "dri", "né", "zu", "bal"]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random synthetic words of one to three syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def corpus(
    spark, rows: Iterable[Sequence], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(3)


def make_numbered_corpus(spark, texts: Iterable[str | None]) -> DataFrame:
    return corpus(spark, enumerate(texts))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*[values.to_pylist() for values in table.columns]))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())
