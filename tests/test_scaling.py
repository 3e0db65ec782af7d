"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, spark_partition_id

from tallyloom.functions.batches import (
    matrices_by,
    apply_batch_udf,
    apply_numpy_udf,
    apply_matrix_udf,
    to_list_array,
)
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import with_row_number
from tallyloom.plans.catalog import discover_queries
from tallyloom.runtime import ARROW_BATCH_BYTES_KEY, small_batches
from tallyloom.sources.files import get_latest_uploads
from tallyloom.sources.tables import read_table
from tests.helpers import get_query_plan, settings


def test_uses_skew_join_when_summary_is_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(60_000).selectExpr(
            "nullif(if(id % 3 = 0, 0, id), -1) AS key", "xxhash64(id) AS filler"
        )
        joined_df = join_group_summary(
            df, df.groupBy("key").agg(F.max("filler").alias("most")), ["key"]
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df)


def test_row_numbering_distributes_single_group_across_partitions(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        numbered_df = with_row_number(
            spark.range(20_000).withColumn("key", lit(None).cast("int")),
            ["id"],
            "rank",
            ["key"],
        )
        partition_ids = (
            numbered_df.where("rank = id + 1")
            .select(spark_partition_id().alias("task"))
            .toPandas()
            .task
        )
    assert (
        len(partition_ids) == 20_000
        and partition_ids.value_counts(normalize=True).max() < 0.2
    )


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("zipcode_price_leaders", "EqualTo(available,t)", "description"),
        ("site_link_graph", "EqualTo(area,site)", "n_bytes"),
        ("weekly_sales_features", "IsNotNull(record_day)", "shipped"),
        ("monthly_review_words", "EqualTo(category,stay)", "rating"),
        ("fund_churn", "In(fund_type, [EQUITY,VARIABLE])", "name1"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, medium, name, pushed, unread):
    plan = get_query_plan(discover_queries()[name](spark, medium))
    assert pushed in plan and unread not in plan


def test_get_latest_uploads_does_not_shuffle_payloads(spark, medium):
    plan = get_query_plan(
        get_latest_uploads(read_table(spark, medium, "stored_files"), "cities")
    )
    assert "payload" in plan and "- Exchange" not in plan


def make_large_rows_df(spark):
    """Return a single-partition DataFrame with 200 rows of 80 kB each."""
    return spark.range(200, numPartitions=1).withColumn(
        "cells", sequence("id", col("id") + 9_999)
    )


def test_batch_udf_converts_large_rows_in_small_batches(spark):
    def get_first_value_and_batch_size(rows):
        return [[row[0], len(rows)] for row in rows]

    actual = (
        make_large_rows_df(spark)
        .select(
            "id",
            apply_batch_udf(get_first_value_and_batch_size, "array<bigint>", "cells"),
        )
        .collect()
    )
    assert len(actual) == 200 and all(
        first == row_id and batch_size <= 13 for row_id, (first, batch_size) in actual
    )


def test_numpy_udf_receives_zero_copy_arrays(spark):
    def is_expected_view(row_id, cells):
        return bool(
            not cells.flags.owndata and (cells == np.arange(10_000) + row_id).all()
        )

    assert (
        make_large_rows_df(spark)
        .select(apply_numpy_udf(is_expected_view, "boolean", "id", "cells"))
        .collect()
        == [(True,)] * 200
    )


@pytest.mark.parametrize("own", [{}, {ARROW_BATCH_BYTES_KEY: "33554432b"}])
def test_small_batches_limits_batch_size_only_within_context(spark, own):
    batch_bytes = apply_matrix_udf(
        lambda rows: np.full((len(rows), 1), float(rows.nbytes)),
        "array<double>",
        "cells",
    )[0]

    def get_max_batch_bytes():
        return max(make_large_rows_df(spark).select(batch_bytes).collect())[0]

    with settings(spark, own):
        with small_batches(spark):
            assert get_max_batch_bytes() < 2.5e6
        assert get_max_batch_bytes() == 16e6 and spark.conf.get(
            ARROW_BATCH_BYTES_KEY, None
        ) == own.get(ARROW_BATCH_BYTES_KEY)


def test_wide_vectors_are_grouped_one_batch_at_a_time():
    vectors = np.random.default_rng(0).random((65_000, 34))
    keys = np.arange(65_000) % 2
    batches = pa.table({"key": keys, "vector": to_list_array(vectors)}).to_batches(
        10_000
    )
    actual = list(matrices_by(batches, "key", "vector"))
    assert max(len(matrix) for _, matrix in actual) == 5_000
    for key in (0, 1):
        assert np.array_equal(
            np.vstack([matrix for group_key, matrix in actual if group_key == key]),
            vectors[keys == key],
        )
