"""Partition an ordered corpus into shards, minimizing the largest shard size without splitting a group.

The cumulative sum of group sizes gives each group an end offset. A capacity is feasible if filling the shards
greedily reaches the last offset, and binary search finds the smallest such capacity. The offsets stay in a
distributed table: the search runs on a coarse histogram of them, which Spark refines only near shard boundaries.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)

from tallyloom.llm.columns import (
    column,
    content_hash,
    long_array_literal,
    with_lookup_column,
    text_or_empty,
    unique_column_name,
)
from tallyloom.operators.ranking import with_row_number, running_total
from tallyloom.runtime import create_local_df, materialize


class _OffsetBucket(NamedTuple):
    """A histogram bucket of `groups` end offsets from `first` to `last`, within one aligned range of size `width`."""

    first: int
    last: int
    groups: int
    width: int

    @property
    def is_known(self) -> bool:
        return self.groups <= 2 or self.first == self.last


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: str,
    group: str,
    order: str,
    fan_out: int = 1024,
) -> DataFrame:
    """Add `shard` (zero-based) and `slot` (zero-based, consecutive within the shard) to every row.

    Rows with equal `group`, including null, go to the same shard. Groups are sorted by their minimum `order`, nulls
    first, then by group value; rows within a group are sorted by `order`. Duplicate rows get distinct slots. A null
    or negative `size` counts as 0. Trailing shards stay empty if the minimum capacity needs fewer, e.g. when one
    group exceeds the average shard size. The search reads at most `3 * num_shards * fan_out` summary rows per pass.
    """
    if num_shards < 1 or fan_out < 2:
        raise ValueError("need at least one shard and a fan-out of two")
    row_size = greatest(column(size).cast("long"), lit(0))
    fields = {
        "group": struct(column(group).alias("value")),
        "order": column(order),
        "size": row_size,
    }
    rows_df = materialize(
        df.select(
            struct("*").alias("row"),
            *[value.alias(name) for name, value in fields.items()],
        )
    )
    groups_df = rows_df.groupBy("group").agg(
        F.min("order").alias("lead"), F.sum("size").alias("size")
    )
    groups_df = materialize(running_total(groups_df, ["lead", "group"], "size", "end"))
    boundaries = _find_minimax_boundaries(groups_df.select("end"), num_shards, fan_out)
    lookup_df = groups_df.select(
        "group", struct(_count_below(boundaries, col("end")).alias("shard"), "lead")
    )
    sharded_df = with_lookup_column(rows_df, col("group"), lookup_df, "place").select(
        "row", "group", "order", "place.*"
    )
    numbered_df = with_row_number(
        sharded_df, ["lead", "group", "order"], "slot", ["shard"], start=0
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(*input_cols, "shard", col("slot").cast("long"))


def document_size_bytes(text: str) -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    identifier: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the documents as Parquet, one `shard=<n>` directory per shard, keeping identical texts together.

    `path` must not exist. Rows are range-partitioned by slot, so a shard with one huge group is written by many tasks.
    Reading a shard's files in name order yields its rows in slot order.
    """
    size_col = unique_column_name(docs, "size")
    group_col = unique_column_name(docs, "group")
    sized_df = docs.withColumns(
        {
            size_col: document_size_bytes(text),
            group_col: content_hash(text_or_empty(text)),
        }
    )
    sharded_df = assign_shards(
        sized_df, num_shards, size_col, group_col, identifier
    ).drop(size_col, group_col)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _find_minimax_boundaries(
    offsets_df: DataFrame, num_shards: int, fan_out: int
) -> list[int]:
    """Return each shard's end offset under the minimum feasible capacity.

    Allowing a boundary anywhere inside an unresolved bucket gives a lower bound on the capacity. Once all
    boundaries fall on known offsets, that bound is exact.
    """
    min_offset, total_size, num_groups = offsets_df.agg(
        F.min("end"), F.max("end"), count("end")
    ).first()
    if not num_groups:
        return [0]
    width = 1
    while width <= total_size:
        width *= fan_out
    buckets = [_OffsetBucket(min_offset, total_size, num_groups, width)]
    while True:
        capacity = bisect_left(
            range(total_size + 1),
            total_size,
            key=lambda cap: _fill(buckets, cap, num_shards)[-1],
        )
        boundaries = _fill(buckets, capacity, num_shards)
        bucket_ids = [_find_bucket_index(buckets, boundary) for boundary in boundaries]
        unresolved = [
            i
            for i, boundary in zip(bucket_ids, boundaries)
            if buckets[i].first < boundary < buckets[i].last
        ]
        if not unresolved:
            return boundaries
        # Boundaries shift slightly as the capacity converges, so refine the adjacent buckets in the same pass.
        to_split = {
            bucket
            for i in unresolved
            for bucket in buckets[max(i - 1, 0) : i + 2]
            if not bucket.is_known
        }
        buckets = sorted(
            [*(set(buckets) - to_split), *_split_buckets(offsets_df, to_split, fan_out)]
        )


def _find_bucket_index(buckets: Sequence[_OffsetBucket], offset: int) -> int:
    return bisect_right(buckets, offset, key=lambda bucket: bucket.first) - 1


def _fill(
    buckets: Sequence[_OffsetBucket], capacity: int, num_shards: int
) -> list[int]:
    """Greedily fill each shard up to `capacity` and return the shard end offsets."""
    boundaries, end = [], 0
    for _ in range(num_shards):
        max_end = end + capacity
        if (idx := _find_bucket_index(buckets, max_end)) >= 0:
            bucket = buckets[idx]
            end = (
                bucket.first
                if bucket.is_known and max_end < bucket.last
                else min(max_end, bucket.last)
            )
        boundaries.append(end)
    return boundaries


def _split_buckets(
    offsets_df: DataFrame, buckets: set[_OffsetBucket], fan_out: int
) -> list[_OffsetBucket]:
    """Split each bucket into at most `fan_out` sub-buckets."""
    splits = [
        (width, first // width, width // fan_out if groups > fan_out else 1)
        for first, _, groups, width in buckets
    ]
    splits = create_local_df(
        offsets_df.sparkSession, splits, "width long, cell long, finer long"
    )
    widths = array(
        *[lit(width).cast("long") for width in {bucket.width for bucket in buckets}]
    )
    bucketed_df = offsets_df.withColumn("width", explode(widths)).withColumn(
        "cell", expr("`end` div width")
    )
    sub_buckets = bucketed_df.join(broadcast(splits), ["width", "cell"]).groupBy(
        "finer", expr("`end` div finer")
    )
    summary_df = sub_buckets.agg(
        struct(F.min("end"), F.max("end"), count("end"), "finer").alias("part")
    )
    return [_OffsetBucket(*row.part) for row in summary_df.collect()]


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of `sorted_values` that are less than `value`, using binary search."""

    def advance(idx: Column, step: Column) -> Column:
        return when(
            get(long_array_literal(sorted_values), idx + step - 1) < value, idx + step
        ).otherwise(idx)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]),
        lit(0),
        advance,
    )
