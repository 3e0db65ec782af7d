"""Exact top-k inner product search: score query tiles against vector shards, then tree-merge the results."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyloom.llm.columns import column
from tallyloom.runtime import materialize, compute_num_partitions

_MAX_SCORES_PER_BATCH = 1 << 23
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    identifier: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    tile_rows: int = 131_072,
    fan_in: int = 32,
    tile_components: int = 1 << 23,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, 1-based `rank`, the vector id, and `score`.

    Both inputs need an integer id column and an array column. Ties are broken by the smaller id, and `skip_own`
    excludes rows with the query's id. Integer arrays produce exact long scores, clamped to the long range; other
    arrays produce doubles.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are treated as
    zero-padded. Duplicate vector rows are separate candidates, duplicate query rows are deduplicated, and different
    queries that share an id are ranked independently.

    Each task multiplies a tile of queries by a shard of vectors, each limited to about `tile_rows` rows and
    `tile_components` values, and returns `k` hits per query. The hit lists are merged `fan_in` at a time, so no step
    holds more than `k * fan_in` hits per query. Larger tiles use more memory but shuffle fewer copies of each vector.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("need a positive k and a fan-in of two")
    element_types = [
        df.select(column(vector)).schema[0].dataType.elementType
        for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    query_df, corpus_df = (
        _deduplicate_vectors(df, identifier, vector, numeric_type)
        for df in (queries, vectors)
    )
    row_counts, max_dims = zip(
        *[
            df.agg(count("id"), F.max(size("vector"))).first()
            for df in (query_df, corpus_df)
        ]
    )
    # Dimensions beyond the longest vector on the other side do not contribute to any score.
    dim = min(max_dim or 1 for max_dim in max_dims)
    query_df, corpus_df = (
        df.withColumn("vector", F.slice("vector", 1, dim))
        for df in (query_df, corpus_df)
    )
    rows_per_tile = min(tile_rows, math.ceil(tile_components / dim))
    num_tiles = max(math.ceil(row_counts[0] / rows_per_tile), 1)
    num_shards = max(
        math.ceil(row_counts[1] / rows_per_tile),
        math.ceil(compute_num_partitions(vectors.sparkSession) / num_tiles),
    )

    query_df = (
        query_df.withColumn("tile", _hash_partition_id(num_tiles))
        .withColumn("shard", _explode_partition_ids(num_shards))
        .drop("copies")
    )
    corpus_df = (
        corpus_df.withColumn("shard", _hash_partition_id(num_shards))
        .withColumn("tile", _explode_partition_ids(num_tiles))
        .drop("row")
    )
    hit_lists = query_df.groupBy("tile", "shard").cogroup(
        corpus_df.groupBy("tile", "shard")
    )
    schema = f"row long, id long, shard long, hits array<struct<score: {numeric_type}, inverted_id: long>>"
    search = partial(_search_tile, k, skip_own)
    hit_lists = hit_lists.applyInArrow(lambda tile, shard: search(tile, shard), schema)
    while num_shards > 1:
        top_hits = F.slice(sort_array(flatten(collect_list("hits")), asc=False), 1, k)
        hit_lists = hit_lists.groupBy(
            "row", "id", expr(f"shard div {fan_in}").alias("shard")
        ).agg(top_hits.alias("hits"))
        num_shards = math.ceil(num_shards / fan_in)
    hits = hit_lists.select(
        "id", posexplode(sort_array("hits", asc=False)).alias("place", "hit")
    )
    hit_id = bitwise_not("hit.inverted_id").alias(identifier)
    return hits.select(
        col("id").alias("query_id"),
        (col("place") + 1).alias("rank"),
        hit_id,
        "hit.score",
    )


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < math.inf), lit(False)
    )


def _deduplicate_vectors(
    df: DataFrame, identifier: str, vector: str, numeric_type: str
) -> DataFrame:
    """Return the distinct valid rows with a unique row id and a copy count, so duplicates cannot skew a tile."""
    rows = df.select(
        column(identifier).cast("long"), column(vector).cast(f"array<{numeric_type}>")
    ).toDF("id", "vector")
    rows = rows.where(col("id").isNotNull() & is_valid_vector(col("vector")))
    deduplicated = rows.groupBy("id", "vector").agg(count("id").alias("copies"))
    return materialize(deduplicated.withColumn("row", monotonically_increasing_id()))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("row"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _search_tile(k: int, skip_own: bool, tile: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the top `k` hits in a shard for each query in a tile.

    Ids are bitwise inverted so that a descending sort of the hits breaks ties by the smaller id.
    """
    score_dtype = tile.schema.field("vector").type.value_type.to_pandas_dtype()
    hit_counts = np.zeros(len(tile), np.int32)
    scores = [np.empty(0, score_dtype)]
    ids = [np.empty(0, np.int64)]
    if len(tile) and len(shard):
        id_order = np.argsort(shard["id"].to_numpy())
        shard = shard.take(
            np.repeat(id_order, np.minimum(shard["copies"].to_numpy()[id_order], k))
        )
        query_matrix, shard_matrix = _cast_to_exact_dtype(
            _to_padded_matrix(tile["vector"]), _to_padded_matrix(shard["vector"])
        )
        query_ids = tile["id"].to_numpy()
        shard_ids = shard["id"].to_numpy()
        self_match_ranges = np.stack(
            [np.searchsorted(shard_ids, query_ids, side) for side in ("left", "right")],
            axis=1,
        )
        # A Python integer uses about 16 times as much memory as a float.
        batch_size = max(
            _MAX_SCORES_PER_BATCH
            // len(shard)
            // (16 if shard_matrix.dtype == object else 1),
            1,
        )
        for start in range(0, len(tile), batch_size):
            batch_rows = slice(start, start + batch_size)
            products = _clamp_overflows(shard_matrix @ query_matrix[batch_rows].T)
            if skip_own:
                for query_index, (match_start, match_end) in enumerate(
                    self_match_ranges[batch_rows].tolist()
                ):
                    products[match_start:match_end, query_index] = -np.inf
            top_indices, top_scores = _top_k_per_column(products, k)
            is_hit = top_scores > -np.inf
            hit_counts[batch_rows] = is_hit.sum(axis=1)
            scores.append(top_scores[is_hit].astype(score_dtype))
            ids.append(shard_ids[top_indices[is_hit]])
    hits = pa.StructArray.from_arrays(
        [np.concatenate(scores), ~np.concatenate(ids)], ["score", "inverted_id"]
    )
    hit_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(hit_counts)).astype(np.int32), hits
    )
    return tile.select(["row", "id", "shard"]).append_column("hits", hit_lists)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _cast_to_exact_dtype(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Truncate both matrices to their common dimension and cast integers to a dtype that keeps inner products exact.

    Uses the smallest float type that represents every sum exactly, falling back to Python integers.
    """
    dim = min(left.shape[1], right.shape[1])
    matrices = [left[:, :dim], right[:, :dim]]
    if left.dtype == float:
        return matrices
    score_bound = dim * math.prod(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    dtype = (
        np.float32
        if score_bound <= 2**24
        else np.float64 if score_bound <= 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _clamp_overflows(products: np.ndarray) -> np.ndarray:
    """Clamp overflows to the range of the result type, reserving negative infinity as the excluded-row sentinel."""
    if products.dtype == object:
        return np.clip(products, _INT64_INFO.min, _INT64_INFO.max)
    if products.dtype == np.float64 and not np.isfinite(products.sum()):
        return np.nan_to_num(products, copy=False, nan=np.finfo(float).min)
    return products


def _top_k_per_column(products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of the `k` highest products per column. Ties go to the lower row index.

    One pass computes the maximum of each block of rows. The top `k` must lie in the `k` blocks with the highest
    maxima or in the remainder rows, so no other rows are read twice.
    """
    num_rows, num_queries = products.shape
    block_size = max(math.isqrt(num_rows // k), 1)
    remainder_start = num_rows - num_rows % block_size
    top_blocks = _top_k_indices_per_row(
        products[:remainder_start].reshape(-1, block_size, num_queries).max(axis=1).T, k
    )
    candidate_rows = (
        top_blocks[:, :, None] * block_size + np.arange(block_size)
    ).reshape(num_queries, -1)
    candidate_rows = np.hstack(
        [
            candidate_rows,
            np.tile(np.arange(remainder_start, num_rows), (num_queries, 1)),
        ]
    )
    candidate_scores = products[candidate_rows, np.arange(num_queries)[:, None]]
    top_indices = _top_k_indices_per_row(candidate_scores, k)
    return np.take_along_axis(candidate_rows, top_indices, axis=1), np.take_along_axis(
        candidate_scores, top_indices, axis=1
    )


def _top_k_indices_per_row(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores in index order, without sorting. Ties go leftmost."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    top_k_mask = is_above | is_tied & (
        np.cumsum(is_tied, axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )
    return np.nonzero(top_k_mask)[1].reshape(len(scores), -1)
