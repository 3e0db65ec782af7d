"""The filtered join matches a brute-force comparison of blocks and templates, with no Python UDFs in the plan."""

import random
from collections import Counter
from itertools import pairwise

import duckdb
import pytest

from tallyloom.llm import licenses
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.queries import LICENSE_PHRASES_SQL, license_labels
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    collect_multiset,
    collect_by_doc_id,
    corpus,
    make_numbered_corpus,
    generate_text,
)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def generate_words(count):
        return rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=count)

    templates = {f"t{i}": generate_words(rng.randint(2, 10)) for i in range(25)}
    texts = [generate_words(length) for length in range(70)]
    stride = max(map(len, templates.values()))
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for start in range(0, max(len(text) - stride, 1), stride):
            for label, template in templates.items():
                bigrams = set(pairwise(template))
                if (
                    containment := len(
                        bigrams & set(pairwise(text[start : start + 2 * stride]))
                    )
                    / len(bigrams)
                ) >= threshold:
                    expected[doc_id, start, label, containment] += 1
    template_texts = {
        label: [" ".join(template)] for label, template in templates.items()
    }
    result = scan_licenses(
        make_numbered_corpus(spark, map(" ".join, texts)), template_texts, {}, threshold
    )
    assert (
        collect_multiset(result.selectExpr("doc_id", "inline(notices)")) == expected
        and expected
    )


def test_classifies_line_wrapped_and_edited_notices(spark):
    rng = random.Random(1)
    header = """# Permission is hereby granted, free of charge, to any individual obtaining a copy
                # of this software and associated documentation files (the 'Software'), to deal
                # in the Software without restriction"""
    cases = {
        f"{generate_text(rng, 50_000)} {header} {generate_text(rng, 99)}": {"mit"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
        "LICENSED UNDER THE APACHE LICENSE,\nVERSION 2.0": {"apache-2.0"},
        "She released the brake under the bridge, without a license, near MIT.": set(),
    }
    notices_by_doc = collect_by_doc_id(
        scan_licenses(make_numbered_corpus(spark, cases)), "notices"
    )
    assert [
        {notice.label for notice in notices_by_doc[i]} for i in range(len(cases))
    ] == list(cases.values())


def test_phrase_matching_handles_nulls_duplicates_and_unicode(spark):
    rows = [
        (1, "CC-BY cc_by; all rights"),
        (1, "É all\nRights reserved"),
        (3, "cc\u00a0by"),
    ]
    rows += [(None, None), (2, ""), (2, "")]
    result = scan_licenses(corpus(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, *map(tuple, row.mentions)) for row in result
    )
    expected = [
        (1, 6, (0, "cc-by"), (2, "cc-by")),
        (1, 4, (1, "reserved")),
        (None, 0),
        (2, 0),
        (2, 0),
        (3, 1),
    ]
    assert actual == Counter(expected)


def test_query_plan_has_no_python_udfs(spark, medium, monkeypatch):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    plan = get_query_plan(license_labels(spark, medium))
    assert "regexp_extract_all" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_license_labels_query_matches_duckdb(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    rows = license_labels(spark, data_dir).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        conn.sql(LICENSE_PHRASES_SQL).fetchall()
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    mit_doc_ids = conn.sql(
        "SELECT doc_id FROM documents WHERE text LIKE '%under the MIT License%'"
    ).fetchall()
    assert mit_doc_ids and set(mit_doc_ids) <= {
        (row.doc_id,) for row in rows if "mit" in row.labels and row.score == 1
    }
