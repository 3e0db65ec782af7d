"""Tiled top-k search matches a brute-force ranking of all inner products."""

import math
import random
from collections import Counter

import duckdb
import pytest

from tallyloom.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tallyloom.llm.search import top_inner_products
from tests.llm.corpora import collect_multiset, corpus

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, vectors, k, skip_own=True):
    hits = Counter()
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if not (skip_own and vec_id == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )
    return hits


@pytest.mark.parametrize(("k", "skip_own"), [(1, False), (5, True), (700, True)])
def test_matches_brute_force_with_many_tiles_ties_and_skew(spark, k, skip_own):
    rng = random.Random(k)
    vectors = [
        (i - 50, [2, 2, 1] if i % 3 == 0 else rng.choices(range(-2, 3), k=3))
        for i in range(600)
    ]
    input_dfs = corpus(spark, vectors[::7], INTEGER_VECTOR_SCHEMA), corpus(
        spark, vectors, INTEGER_VECTOR_SCHEMA
    )
    result = top_inner_products(
        *input_dfs, k, skip_own=skip_own, tile_rows=40, fan_in=3
    )
    assert collect_multiset(result) == brute_force_top_k(
        vectors[::7], vectors, k, skip_own
    )


def test_handles_invalid_ragged_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.5]),
        (2, [2.0]),
        (3, []),
        (4, [1.0, 1.0, 9.0]),
        (4, [1.0, 1.0, 9.0]),
        (4, [-1.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    df = corpus(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<double>"
    )
    assert collect_multiset(top_inner_products(df, df, 3)) == brute_force_top_k(
        valid_rows[:4] + valid_rows[5:], valid_rows, 3
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])]
    result = top_inner_products(
        corpus(spark, [(0, [2**30, 1])], INTEGER_VECTOR_SCHEMA),
        corpus(spark, vectors, INTEGER_VECTOR_SCHEMA),
        3,
    )
    assert collect_multiset(result) == Counter(
        [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 1), (0, 3, 1, 2**60)]
    )


def test_integer_scores_are_exact_beyond_single_precision(spark):
    queries = [(0, [2**12, 1])]
    vectors = [(1, [2**12, 0]), (2, [2**12, 1])]
    result = top_inner_products(
        corpus(spark, queries, INTEGER_VECTOR_SCHEMA),
        corpus(spark, vectors, INTEGER_VECTOR_SCHEMA),
        2,
    )
    assert collect_multiset(result) == Counter([(0, 1, 2, 2**24 + 1), (0, 2, 1, 2**24)])


def test_handles_vector_larger_than_tile_component_limit(spark):
    rng = random.Random(0)
    vectors = [
        (i, rng.choices(range(-9, 10), k=5000 if i == 1 else 20)) for i in range(400)
    ]
    input_dfs = corpus(spark, vectors[::3], INTEGER_VECTOR_SCHEMA), corpus(
        spark, vectors, INTEGER_VECTOR_SCHEMA
    )
    assert collect_multiset(
        top_inner_products(*input_dfs, 2, tile_components=1000)
    ) == brute_force_top_k(vectors[::3], vectors, 2)


def test_handles_empty_inputs_and_conflicting_column_names(spark):
    conflicting_cols = [f"0 AS {name}" for name in ("id", "score", "rank", "row")]
    vectors_df = corpus(spark, [(1, [1]), (2, [3])], INTEGER_VECTOR_SCHEMA).selectExpr(
        "*", *conflicting_cols
    )
    empty_df = corpus(spark, [], INTEGER_VECTOR_SCHEMA)
    assert (
        top_inner_products(empty_df, vectors_df, 2).isEmpty()
        and top_inner_products(vectors_df, empty_df, 2).isEmpty()
    )
    assert collect_multiset(top_inner_products(vectors_df, vectors_df, 2)) == Counter(
        [(1, 1, 2, 3), (2, 1, 1, 3)]
    )


def test_nearest_embeddings_query_matches_duckdb(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    result = nearest_embeddings(spark, data_dir)
    assert collect_multiset(result) == Counter(
        conn.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
