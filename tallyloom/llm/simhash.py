"""Near-duplicate detection with SimHash, using the pigeonring principle for Hamming distance search.

Split the bits into `m` segments on a ring. If two fingerprints differ in at most `d` bits, there is a starting
segment from which every chain of `l` consecutive segments has at most `l * d / m` differing bits (Qin and Xiao,
"Pigeonring", 2018). Most segments of such a chain match exactly, so they serve as the bucket key. Candidate pairs
within a bucket are filtered by each chain's distance limit in turn, and only then compared on all 64 bits.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tallyloom.llm.batches import chunks, get_run_ids, find_run_starts
from tallyloom.llm.columns import (
    column,
    long_array_literal,
    with_lookup_column,
    document_join_key,
    shingle_hashes,
    text_or_empty,
    unique_column_name,
)
from tallyloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tallyloom.runtime import (
    materialize,
    repartition_if_few_files,
    compute_num_partitions,
)


class _Probe(NamedTuple):
    """A match pattern: a pair differs only in the `free` bits and meets the distance limit of each mask in `chains`."""

    free: int
    chains: tuple[int, ...]


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    A fingerprint is a long whose bits are those set in over half of the text's `shingle_hashes`. Fingerprints within
    Hamming distance `max_distance` are linked, transitively. Null and blank texts have fingerprint 0 and are linked
    like any other. Null ids are ignored in the minimum, so a group with only null ids has a null `component_id`.
    Rows with duplicate ids are fingerprinted and grouped independently.
    """
    fingerprints_df = _compute_fingerprints(
        docs, shingle_words, text, column(identifier).alias("id")
    )
    roots_df, min_ids_df = _cluster_fingerprints(fingerprints_df, "id", max_distance)
    lookup_df = materialize(
        with_lookup_column(roots_df, col("root"), min_ids_df, "least").select(
            "fingerprint", "least"
        )
    )
    grouped_df = with_lookup_column(
        fingerprints_df, col("fingerprint"), lookup_df, "least"
    )
    return grouped_df.select(
        col("id").alias(identifier), "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of the row.
    """
    doc_id = column(identifier)
    sort_key = struct(
        doc_id.isNull(),
        doc_id.alias("id"),
        document_join_key(identifier, text).alias("key"),
    )
    fingerprints_df = _compute_fingerprints(
        docs, shingle_words, text, sort_key.alias("standing")
    )
    _, canonical_df = _cluster_fingerprints(fingerprints_df, "standing", max_distance)
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    window = Window.partitionBy(key_col).orderBy(
        xxhash64(*[column(name).cast("string") for name in docs.columns])
    )
    ranked_df = docs.withColumn(
        key_col, document_join_key(identifier, text)
    ).withColumn(rank_col, row_number().over(window))
    deduped_df = ranked_df.filter(col(rank_col) == 1).join(
        canonical_df.select(col("least.key").alias(key_col)), key_col, "left_semi"
    )
    return deduped_df.drop(key_col, rank_col)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    segments: int | None = None,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return edges (`node`, `parent`) with the same connected components as all close pairs of distinct fingerprints.

    Each task emits a spanning forest of its matches instead of all pairs. A bucket larger than `max_bucket` is
    re-bucketed using a ring over the bits its members do not share, so no matches are lost.
    More `segments` (default `max_distance + 3`) give smaller buckets but replicate each fingerprint more often.
    """
    segments = segments or max_distance + 3
    if not 0 <= max_distance < segments <= 64:
        raise ValueError("need 0 <= max_distance < segments <= 64")
    pending_df, rings, edge_dfs = (
        fingerprints_df.select("fingerprint", lit(-1).cast("long").alias("ring")),
        [-1],
        [],
    )
    while rings:
        probes = [
            probe
            for ring in rings
            for probe in _build_probes(ring, segments, max_distance)
        ]
        probes_per_ring = len(probes) // len(rings)
        num_partitions = compute_num_partitions(
            fingerprints_df.sparkSession,
            pending_df.count() * probes_per_ring,
            1_000_000,
        )
        offset = (
            array_position(long_array_literal(rings), col("ring")).cast("int") - 1
        ) * probes_per_ring
        probes_df = pending_df.select(
            "fingerprint",
            explode(sequence(offset, offset + probes_per_ring - 1)).alias("probe"),
        )
        probes_df = probes_df.withColumn(
            "free", long_array_literal(probe.free for probe in probes)[col("probe")]
        )
        probes_df = probes_df.withColumn(
            "shared", col("fingerprint").bitwiseAND(bitwise_not("free"))
        )
        bucket_keys = ["probe", "shared"]
        bucket_sizes_df = (
            probes_df.filter(bit_count("free") > segments)
            .groupBy(*bucket_keys, "free")
            .count()
        )
        oversized_df = materialize(bucket_sizes_df.filter(col("count") > max_bucket))
        rings = [row.free for row in oversized_df.select("free").distinct().collect()]
        if rings:
            pending_df = probes_df.join(oversized_df, bucket_keys, "left_semi").select(
                "fingerprint", col("free").alias("ring")
            )
            pending_df = materialize(pending_df.distinct())
            probes_df = probes_df.join(oversized_df, bucket_keys, "left_anti")
        link_fn = partial(
            _link_buckets,
            np.array([probe.chains for probe in probes], np.int64),
            max_distance,
        )
        edge_dfs.append(
            probes_df.select(*bucket_keys, "fingerprint")
            .repartition(num_partitions, *bucket_keys)
            .mapInArrow(link_fn, EDGE_SCHEMA)
        )
    return reduce(DataFrame.union, edge_dfs)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, text: str, label: Column
) -> DataFrame:
    """Return the `label` column and SimHash `fingerprint` of each row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, batch["hashes"].value_lengths(), 1 << 15):
                yield chunk.drop_columns("hashes").append_column(
                    "fingerprint", pa.array(_majority_bits(chunk["hashes"]))
                )

    texts_df = repartition_if_few_files(
        docs.select(label, text_or_empty(text).alias("text"))
    )
    hashed_df = texts_df.withColumn(
        "hashes", shingle_hashes(col("text"), shingle_words)
    ).drop("text")
    return materialize(
        hashed_df.mapInArrow(
            fingerprint_batches,
            f"{texts_df.drop('text').schema.toDDL()}, fingerprint long",
        )
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, label: str, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the fingerprints, then return each one's component `root` and each root's minimum label (`least`)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(label).alias("least"))
    )
    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    roots_df = with_lookup_column(
        distinct_df, col("fingerprint"), components_df, "root"
    )
    roots_df = materialize(roots_df.withColumn("root", coalesce("root", "fingerprint")))
    return roots_df.select("fingerprint", "root"), materialize(
        roots_df.groupBy("root").agg(F.min("least").alias("least"))
    )


def _majority_bits(hash_lists: pa.ListArray) -> np.ndarray:
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    lengths = hash_lists.value_lengths().to_numpy().astype(np.int64)
    result = np.zeros(len(hash_lists), np.uint64)
    non_empty = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[non_empty]
    threshold = lengths[non_empty] // 2
    for bit in range(32):
        # Count two bit positions per sum, one in each 32-bit half of the word.
        bit_counts = np.add.reduceat(hashes >> bit & (1 << 32 | 1), starts)
        low = bit_counts & 0xFFFFFFFF > threshold
        high = bit_counts >> 32 > threshold
        result[non_empty] |= (high.astype(np.uint64) << 32 | low) << bit
    return result.view(np.int64)


def _build_probes(ring: int, segments: int, max_distance: int) -> list[_Probe]:
    """Build a probe for each chain start on the set bits of `ring` and each allowed choice of differing segments."""
    bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if ring >> bit & 1
    ]
    masks = [
        sum(bits[len(bits) * i // segments : len(bits) * (i + 1) // segments])
        for i in range(segments)
    ]
    limits = _chain_distance_limits(segments, max_distance)
    probes = []
    for start in range(segments if max_distance else 1):
        rotated = masks[start:] + masks[:start]
        for differing in combinations(range(segments), max_distance):
            if all(distance <= limits[i] for distance, i in enumerate(differing, 1)):
                probes.append(
                    _Probe(
                        sum(rotated[i] for i in differing), tuple(accumulate(rotated))
                    )
                )
    return probes


def _chain_distance_limits(segments: int, max_distance: int) -> Sequence[int]:
    """Return the maximum Hamming distance allowed for chains of 1, 2, ... segments."""
    return [length * max_distance // segments for length in range(1, segments + 1)]


def _link_buckets(
    chains: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket, by increasing row offset, and yield a spanning forest of the matches."""
    if not (all_batches := list(batches)):
        return
    table = pa.Table.from_batches(all_batches).sort_by(
        [("probe", "ascending"), ("shared", "ascending")]
    )
    probe_ids, shared_bits, fingerprints = (
        values.to_numpy() for values in table.columns
    )
    starts = find_run_starts(probe_ids, shared_bits)
    ends = np.append(starts[1:], len(fingerprints))[
        get_run_ids(starts, len(fingerprints))
    ]
    union_find = UnionFind(fingerprints)
    active = np.arange(len(fingerprints))
    for offset in count(1):
        if not len(active := active[active + offset < ends[active]]):
            break
        left = active
        diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
            np.uint64
        )
        for masks, limit in zip(
            chains.view(np.uint64).T[:-1],
            _chain_distance_limits(chains.shape[1], max_distance),
        ):
            within_limit = np.bitwise_count(diff_bits & masks[probe_ids[left]]) <= limit
            left = left[within_limit]
            diff_bits = diff_bits[within_limit]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        union_find.unite(union_find.members[left], union_find.members[left + offset])
    yield union_find.links()
