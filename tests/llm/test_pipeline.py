"""Each stage removes only its target documents; stages and operators handle empty tables and extra columns."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyloom.llm import queries
from tallyloom.llm.boilerplate import remove_boilerplate
from tallyloom.llm.bpe import Vocabulary, encode_texts
from tallyloom.llm.decontamination import find_leaks
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.personal_data import detect_pii
from tallyloom.llm.repeats import remove_duplicate_substrings
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tallyloom.llm.toxicity import score_toxicity
from tallyloom.runtime import materialize
from tests.llm.corpora import collect_multiset, collect_by_doc_id, corpus, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INTERNAL_COLUMN_NAMES = "id key _key _value _KEY_ _rank _removed _segments row line site group order bytes others a.b".split()
OUTPUT_COLUMN_NAMES = "toxicity leaks spans kept ids findings fingerprint shard slot n_lines n_removed_lines".split()
TOXIC, ONLY_BANNER, NEAR_COPY, LEAKED, NULL_TEXT, EMPTY_TEXT, REPEATED = range(200, 207)
BANNER = "Accept all cookies"


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *[
            lit(name).alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        ],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus and return its path. Every tenth of the first 200 documents has the toxic word `grox`."""
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_item = f"{generate_text(rng, 25)}? {generate_text(rng, 5)}"
    texts = [
        f"{generate_text(rng, 80)} {'grox ka grox' * (i % 10 == 0)}\n{BANNER}"
        for i in range(200)
    ]
    texts[1] = generate_text(rng, 60_000)
    texts += [
        "lo grox mi grox grox",
        BANNER,
        f"{texts[1]} more",
        f"{generate_text(rng, 50)} {benchmark_item}",
    ]
    texts += [None, "", generate_text(rng, 50)]
    rows = [
        (i, text, "xx", f"site{i % 23}", len(text or ""))
        for i, text in enumerate(texts)
    ]
    rows += [rows[REPEATED], (None, generate_text(rng, 50), None, None, None)]
    corpus(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 10 == 0)) for i in range(200)]
    corpus(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    corpus(
        spark, [(0, benchmark_item), (1, None)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, folder):
    docs, removed_ids = (
        with_conflicting_columns(queries.read(spark, folder, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in (
                    collect_multiset(docs, "doc_id")
                    - collect_multiset(filtered_df, "doc_id")
                ).elements()
            )
        )
        docs = filtered_df
    assert removed_ids == [
        [*range(0, 200, 10), TOXIC],
        [ONLY_BANNER],
        [NEAR_COPY, EMPTY_TEXT, REPEATED],
        [LEAKED],
    ]
    rows = docs.collect()
    assert all(
        list(row[5:]) == INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES for row in rows
    )
    assert all(
        BANNER not in row.text and row.n_chars in (len(row.text), None)
        for row in rows
        if row.text
    )

    tokens = Vocabulary.load().tokens
    for result in corpus_pipeline.STAGES[-1][1](
        spark, docs, folder
    ), corpus_pipeline.run(spark, folder):
        decoded = {
            doc_id: b"".join(tokens[token_id] for token_id in ids).decode()
            for doc_id, ids in collect_by_doc_id(result, "ids").items()
        }
        assert decoded == {row.doc_id: row.text or "" for row in rows}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_result_for_empty_input(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, corpus(spark, [], DOCUMENTS_SCHEMA), folder
    ).isEmpty()


OPERATORS = {
    "leaks": lambda docs, folder: find_leaks(
        docs, queries.load_benchmark_items(docs.sparkSession, folder)
    ),
    "shards": lambda docs, folder: assign_shards(docs, 2, "n_chars", "text", "doc_id"),
    "repeats": lambda docs, folder: remove_duplicate_substrings(docs, 4),
    "groups": lambda docs, folder: find_near_duplicate_groups(docs),
    "survivors": lambda docs, folder: drop_near_duplicates(docs),
    "personal data": lambda docs, folder: detect_pii(docs),
    "licences": lambda docs, folder: scan_licenses(docs),
    "tokens": lambda docs, folder: encode_texts(docs, Vocabulary.load()),
    "toxicity": lambda docs, folder: score_toxicity(
        docs, queries.train_toxicity_model(docs.sparkSession, folder)
    ),
    "boilerplate": lambda docs, folder: remove_boilerplate(docs, 2),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(spark, folder, name):
    rows = [
        (1, "grox\n10.0.0.1", "xx", "a", 13),
        (2, "grox\ncc by", "xx", "b", 10),
        [None] * 5,
    ]
    docs = corpus(spark, rows, DOCUMENTS_SCHEMA)
    baseline_df, conflicting_df = (
        OPERATORS[name](df, folder) for df in (docs, with_conflicting_columns(docs))
    )
    rows = [row.asDict() for row in conflicting_df.collect()]
    assert Counter(
        str([row[column] for column in baseline_df.columns]) for row in rows
    ) == Counter(str(list(row)) for row in baseline_df.collect())
    assert len(rows) == 3 and (
        "text" not in baseline_df.columns
        or all(rows[0][column] == column for column in INTERNAL_COLUMN_NAMES)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_leaks,
        queries.balanced_shards,
        queries.repeated_passages,
        queries.simhash_groups,
        queries.personal_data_spans,
        queries.license_labels,
        queries.token_round_trip,
        queries.nearest_embeddings,
        queries.toxicity_scores,
        queries.boilerplate_removal,
    ],
)
def test_query_returns_empty_result_for_empty_tables(spark, medium, tmp_path, query):
    for name in "documents", "labels", "benchmark", "embeddings":
        queries.read(spark, medium, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []
