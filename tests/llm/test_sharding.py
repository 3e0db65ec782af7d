"""Shards are contiguous, never split a group, and match the optimal maximum size found by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.llm.queries import balanced_shards
from tallyloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import corpus, make_numbered_corpus, stored

SCHEMA = "doc_id long, family string, size long"


def compute_min_capacity(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(min_capacities[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return min_capacities[-1]


def assert_optimal(rows, get_group_key, num_shards):
    groups = defaultdict(list)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.doc_id):
        groups[get_group_key(row)].append(row)
        shard_sizes[row.shard] += row["size"]
        slots_by_shard[row.shard].append(row.slot)
    assignments = [
        (row.shard, row.slot) for members in groups.values() for row in members
    ]
    assert assignments == sorted(assignments) and set(shard_sizes) <= set(
        range(num_shards)
    )
    assert all(len({row.shard for row in members}) == 1 for members in groups.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    group_sizes = [sum(row["size"] for row in members) for members in groups.values()]
    assert max(shard_sizes.values()) == compute_min_capacity(group_sizes, num_shards)


@pytest.mark.parametrize(
    ("shards", "fan_out", "hot_share"),
    [(1, 1024, 0), (7, 8, 0), (5, 16, 1 / 3), (400, 1024, 0)],
)
def test_minimizes_largest_shard_size(spark, shards, fan_out, hot_share):
    rng = random.Random(shards)
    group_keys = [
        "hot" if i > 200 and rng.random() < hot_share else str(rng.randrange(350))
        for i in range(600)
    ]
    rows = [
        (i, group_key, int(rng.lognormvariate(3, 1.5)))
        for i, group_key in enumerate(group_keys)
    ]
    result = assign_shards(
        corpus(spark, rows, SCHEMA), shards, "size", "family", "doc_id", fan_out
    ).collect()
    assert len(result) == 600
    assert_optimal(result, lambda row: row.family, shards)


def test_handles_nulls_negative_sizes_and_duplicate_rows(spark):
    rows = [
        (None, "a", 4),
        (1, None, 2),
        (2, "b", None),
        (3, None, 2),
        (4, "c", -9),
        (5, "d", 2),
        (5, "d", 2),
    ]
    result = assign_shards(
        corpus(spark, rows, SCHEMA), 3, "size", "family", "doc_id"
    ).orderBy("shard", "slot")
    expected = [
        (None, 0, 0),
        (1, 1, 0),
        (3, 1, 1),
        (2, 1, 2),
        (4, 1, 3),
        (5, 2, 0),
        (5, 2, 1),
    ]
    assert [(row.doc_id, row.shard, row.slot) for row in result.collect()] == expected


def read_ids_by_file(output_dir, shard):
    files = sorted(Path(output_dir, f"shard={shard}").glob("part-*.parquet"))
    return [pq.ParquetFile(file).read()["doc_id"].to_pylist() for file in files]


def test_written_shards_contain_all_documents_in_slot_order(spark, output):
    write_shards(
        make_numbered_corpus(spark, ["aaaa", "b", "cccc", "aaaa", None, "d"]), output, 2
    )
    assert [list(chain(*read_ids_by_file(output, shard))) for shard in (0, 1)] == [
        [0, 3],
        [1, 2, 4, 5],
    ]


def test_skewed_shard_is_written_by_multiple_tasks(spark, output):
    write_shards(
        make_numbered_corpus(spark, ["copy"] * 900 + [f"{i:04}" for i in range(100)]),
        output,
        4,
    )
    ids_by_file = read_ids_by_file(output, 0)
    assert (
        list(chain(*ids_by_file)) == list(range(900))
        and max(map(len, ids_by_file)) < 400
    )


def test_balanced_shards_query_is_optimal(spark, data_dir):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
    }
    rows = balanced_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted((*row[:4], row.grown_shard) for row in rows) == expected
    assert_optimal(rows, lambda row: texts[row.doc_id], 16)
