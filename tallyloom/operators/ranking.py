"""Row numbers, running totals and top-k selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tallyloom.functions import ColumnOrName
from tallyloom.runtime import materialize


def running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
    keys: Sequence[str] = (),
    total_col: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, and optionally the group's total.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly, and each
    partition's local cumulative sum is offset by the total of the preceding partitions. The partitioned data is
    materialized because range boundaries are sampled and must be identical for both steps.
    """
    # Structs compare null fields as equal, so a plain join matches null keys and shares its shuffle with the window.
    # The constant field puts all rows in a single group when there are no keys.
    range_cols = {"_group": struct(*keys, lit(0)), "_range": spark_partition_id()}
    ranged_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(range_cols)
    )
    range_keys = list(range_cols)
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = ranged_df.groupBy(*range_keys).agg(F.sum(value).alias("_sum"))
    offsets = offsets.withColumn(
        "_offset", coalesce(F.sum("_sum").over(preceding_window), lit(0))
    )
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_sum").over(group_window))
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.join(offsets, range_keys)
        .withColumn(
            output_col,
            col("_offset") + coalesce(F.sum(value).over(local_window), lit(0)),
        )
        .drop(*range_keys, "_sum", "_offset")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    keys: Sequence[str] = (),
    start: int = 1,
    group_size: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, sorted by `order_by`, and optionally the group's size."""
    numbered = running_total(df, order_by, lit(1), output_col, keys, group_size)
    return numbered.withColumn(output_col, col(output_col) + (start - 1))


def small_table_row_number(*order_by: ColumnOrName) -> Column:
    """Return 1-based row numbers over an unpartitioned window.

    Use only on tables whose size is bounded by the caller's parameters, such as one row per feature.
    """
    return row_number().over(Window.orderBy(*order_by))


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group, numbered in `rank_no`. Each task prunes to `k` before the shuffle."""
    if not keys:
        return (
            df.orderBy(*order_by)
            .limit(k)
            .withColumn("rank_no", small_table_row_number(*order_by))
        )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row for each key, sorted by `order_by`. Null keys are treated as equal."""
    return top_k(df, order_by, 1, keys).drop("rank_no")


def is_best(
    score: Column, tie_breakers: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> Column:
    """Flag the row with the lowest non-null score in each group. Intended for small groups of candidates."""
    is_first = (
        row_number().over(
            Window.partitionBy(*keys).orderBy(score.asc_nulls_last(), *tie_breakers)
        )
        == 1
    )
    return is_first & score.isNotNull()
