"""Distributed next-fit bin packing of an ordered table, without processing a whole group in one task.

Each batch boundary depends on the previous one. Batches are small, however, so a block of consecutive items only needs
its entry offset: the position at which its first batch starts. Each block computes a transition table over all possible
entry offsets, the driver chains these small tables, and the blocks are then packed in parallel.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    sequence,
    struct,
    transform,
)

from tallyloom.functions.arrays import collect_list_ordered
from tallyloom.functions.batches import per_row
from tallyloom.operators.ranking import with_row_number
from tallyloom.runtime import create_local_df, materialize


def assign_batches(
    df: DataFrame,
    group_col: str,
    order_col: str,
    weight_col: str,
    weight_limit: int,
    item_limit: int,
    items_per_block: int = 50_000,
) -> DataFrame:
    """Pack items in order into numbered batches that never span groups.

    A batch closes when it has `item_limit` items, or when adding the next item would reach `weight_limit`. Expects one
    aggregated row per item, with no nulls or negative weights. Adds `running_weight`, `running_items` and `batch`.
    `items_per_block` does not affect the result. The driver collects `item_limit` integer pairs per block.
    """
    block_size = max(items_per_block, item_limit)

    def find_batch_ends(groups: Sequence, weights: Sequence[int]) -> list[int]:
        """Return the exclusive end index of a batch starting at each item in the block, excluding the overlap."""
        run_ids = [0, *accumulate(int(a != b) for a, b in pairwise(groups))]
        prefix_sums = [0, *accumulate(weights)]
        return [
            min(
                bisect_left(prefix_sums, base + weight_limit, i + 2) - 1,
                bisect_right(run_ids, run_id),
                i + item_limit,
            )
            for i, (run_id, base) in enumerate(zip(run_ids[:block_size], prefix_sums))
        ]

    def build_transitions(ends: Sequence[int]) -> list[tuple[int, int]]:
        """Map each possible entry offset to the next block's entry offset and the number of batches started."""
        transitions = [(0, 0)] * len(ends) + [
            (offset, 0) for offset in range(item_limit)
        ]
        for i in reversed(range(len(ends))):
            offset, n_batches = transitions[ends[i]]
            transitions[i] = offset, n_batches + 1
        return transitions[:item_limit]

    # Each block overlaps the start of the next one, because its last batch may extend into it.
    numbered = with_row_number(
        df.select(group_col, order_col, weight_col),
        [group_col, order_col],
        "_at",
        start=0,
    )
    first_block = expr(f"greatest(_at - {item_limit}, 0) div {block_size}")
    last_block = expr(f"_at div {block_size}")
    blocks = numbered.withColumn(
        "_block", explode(sequence(first_block, last_block))
    ).groupBy("_block")
    blocks = blocks.agg(
        collect_list_ordered(struct(group_col, order_col, weight_col), "_at").alias(
            "items"
        )
    )
    groups = col("items")[group_col]
    weights = col("items")[weight_col]
    blocks = blocks.withColumn(
        "ends", per_row(find_batch_ends, "array<int>", groups, weights)
    )
    blocks = materialize(
        blocks.withColumn(
            "ways",
            per_row(build_transitions, "array<struct<entry int, batches int>>", "ends"),
        )
    )

    block_offsets, offset, batch_count = [], 0, 0
    for block_id, transitions in sorted(blocks.select("_block", "ways").collect()):
        block_offsets.append((block_id, offset, batch_count))
        offset, batch_count = (
            transitions[offset].entry,
            batch_count + transitions[offset].batches,
        )
    joined = blocks.join(
        create_local_df(
            df.sparkSession, block_offsets, "_block long, entry int, opened int"
        ),
        "_block",
    )
    schema = (
        "array<struct<place int, running_weight bigint, running_items int, batch int>>"
    )
    packed = joined.select(
        "items",
        per_row(_pack_block, schema, weights, "ends", "entry", "opened").alias(
            "places"
        ),
    )
    rows = transform(
        "places",
        lambda assignment: assignment.withField(
            "item", col("items")[assignment["place"]]
        ),
    )
    return packed.select(inline(rows)).select(
        "item.*", "running_weight", "running_items", "batch"
    )


def _pack_block(
    weights: Sequence[int], ends: Sequence[int], start: int, batch: int
) -> list[tuple[int, int, int, int]]:
    """Return (index, running weight, running count, batch) for each item whose batch starts in this block."""
    rows = []
    while start < len(ends):
        batch += 1
        running_weights = accumulate(weights[start : ends[start]])
        rows += [
            (start + i, running_weight, i + 1, batch)
            for i, running_weight in enumerate(running_weights)
        ]
        start = ends[start]
    return rows
