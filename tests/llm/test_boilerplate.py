"""Boilerplate lines are removed by distinct site count, which is exact near the threshold."""

from collections import Counter

import duckdb

from tallyloom.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tallyloom.llm.queries import BOILERPLATE_REMOVAL_SQL, boilerplate_removal
from tests.llm.corpora import collect_multiset, corpus

SCHEMA = "doc_id long, source string, text string"


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [(i, "hot", f"page {i}\nHot Site Menu\nAccept cookies") for i in range(50)]
    rows += [
        (50, "b", "  Accept cookies\r\n\nsyndicated\n"),
        (51, "c", "syndicated\nAccept cookies\n\nAccept cookies"),
    ]
    result = collect_multiset(
        remove_boilerplate(corpus(spark, rows, SCHEMA), 3),
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
    )
    expected = [(i, f"page {i}\nHot Site Menu", 3, 1) for i in range(50)]
    assert result == Counter(
        [*expected, (50, "\nsyndicated\n", 4, 1), (51, "syndicated\n", 4, 2)]
    )


def test_handles_nulls_duplicate_rows_duplicate_ids_and_long_text(spark):
    unique_lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, "a", "x\ny"),
        (1, "a", "x\ny"),
        (1, "b", "z\nx"),
        (None, None, "y\nx"),
        (2, "b", None),
        (3, "c", ""),
    ]
    rows += [(4, "c", "x"), (5, "c", "\nx\n".join(unique_lines))]
    result = collect_multiset(
        remove_boilerplate(corpus(spark, rows, SCHEMA), 2), "doc_id", "text", "n_lines"
    )
    expected = [
        (1, "y", 2),
        (1, "y", 2),
        (1, "z", 2),
        (None, "y", 2),
        (2, None, 0),
        (3, "", 0),
        (4, "", 1),
    ]
    assert result == Counter([*expected, (5, "\n".join(unique_lines), 39_999)])


def test_site_counts_are_exact_near_threshold_and_estimated_far_above(spark):
    site_counts = [3, 40, *range(290, 311), 3000]
    rows = [
        (site_count, f"{site_count}/{site}")
        for site_count in site_counts
        for site in range(site_count)
    ]
    boilerplate_df = find_boilerplate_lines(
        corpus(spark, rows * 2, "line long, site string"), 300, sketch_bits=7
    )
    assert collect_multiset(boilerplate_df, "line", "site") == Counter(
        row for row in rows * 2 if row[0] >= 300
    )
    line_stats = boilerplate_df.drop("site").distinct().collect()
    assert sorted((row.line, row.sites) for row in line_stats if row.is_exact) == [
        (i, i) for i in range(300, 311)
    ]
    assert [row.line for row in line_stats if not row.is_exact] == [3000]


def test_null_site_documents_are_cleaned_but_not_counted(spark):
    rows = [(1, None, "x\ny"), (2, None, "y"), (3, "a", "x")]
    assert collect_multiset(
        remove_boilerplate(corpus(spark, rows, SCHEMA), 1), "text"
    ) == Counter([("y",), ("y",), ("",)])


def test_empty_site_name_counts_as_a_site(spark):
    rows = [(1, "", "x\ny"), (2, "", "z")]
    assert collect_multiset(
        remove_boilerplate(corpus(spark, rows, SCHEMA), 1), "text"
    ) == Counter([("",), ("",)])


def test_boilerplate_removal_query_matches_duckdb(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = Counter(conn.sql(BOILERPLATE_REMOVAL_SQL).fetchall())
    assert collect_multiset(boilerplate_removal(spark, data_dir)) == expected and any(
        row[2] for row in expected
    )
