"""Exact substring deduplication: remove long repeated byte strings using a distributed merge sort of suffixes.

Tasks sort their suffixes locally, shuffle them as front-coded runs, and merge the incoming runs with loser trees.
The common prefixes found during the merge are the duplicates.

The suffix array is sparse but the result is exact. In every window of `min_length` bytes, the short seed with the
lowest rank (the minimizer) selects the one suffix to sort (winnowing). Identical windows select the same offset,
adjacent windows usually share a minimizer, and each selected suffix carries the bytes of the windows that selected
it. Hashes therefore only determine which suffixes are sorted and which task merges them; matches are always
verified by comparing bytes.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.batches import to_flat_bytes, find_run_starts
from tallyloom.llm.columns import (
    evaluate_once,
    with_lookup_column,
    document_join_key,
    text_or_empty,
)
from tallyloom.llm.suffix_runs import (
    SPAN_SCHEMA,
    Span,
    Suffix,
    merge_runs,
    serialize_table,
    read_run,
    find_duplicate_spans,
    to_arrow_table,
    unpack,
    write_run,
)
from tallyloom.runtime import materialize, compute_num_partitions

# A block shuffled between merge nodes holds either a sorted run or spans already known to be duplicates.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"node": pa.int32(), "is_run": pa.bool_(), "content": pa.binary()}
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WINDOW_BATCH_SIZE = 1 << 16
# A seed's rank has the frequency class of its hash slot in the high bits and its truncated hash in the low bits.
_SLOT_BITS, _CLASS_BITS = 22, 5


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 200,
    identifier: str = "doc_id",
    text: str = "text",
    suffixes_per_task: int = 120_000,
    fan_out: int = 256,
    skew_sample_interval: int = 1024,
) -> DataFrame:
    """Add `spans`, the maximal ranges of duplicated UTF-8 bytes (`start`, exclusive `end`), and `kept`, the rest.

    A byte is duplicated if it lies in a substring of `min_length` bytes that also starts at another position in the
    input, in any document, including overlapping occurrences in the same one. All occurrences are removed, so
    duplicate rows lose their text like any other copy. Matches never cross document boundaries. Null, empty and
    short texts have no spans. `kept` is binary because a span may end inside a multi-byte character.

    The remaining parameters only tune performance and never affect the result. Each node merges about
    `suffixes_per_task` suffixes and sends to at most `fan_out` nodes; a larger corpus needs more shuffle levels. One
    in `skew_sample_interval` documents is sampled to detect frequent seeds that would cause partition skew.
    """
    if min_length < 1 or fan_out < 2:
        raise ValueError("need a positive min_length and a fan-out of two")
    text_bytes = text_or_empty(text).cast("binary")
    texts = docs.select(
        document_join_key(identifier, text).alias("key"), text_bytes.alias("bytes")
    )
    texts = texts.where(length("bytes") >= min_length)
    total_bytes = texts.agg(F.sum(length("bytes"))).first()[0] or 0

    seed_length = 2 ** int(math.log2(max(min_length // 8, 1)))
    estimated_suffixes = 2 * total_bytes // (min_length - seed_length + 2)
    num_nodes = compute_num_partitions(
        docs.sparkSession, estimated_suffixes, suffixes_per_task
    )
    num_levels = max(math.ceil(math.log(num_nodes, fan_out)), 1)
    sorter = _SuffixMergeSorter(
        min_length,
        seed_length,
        math.ceil(num_nodes ** (1 / num_levels)),
        num_levels,
        suffixes_per_task,
    )
    duplicate_spans = sorter.find_spans(
        texts, _estimate_frequency_classes(texts, seed_length, skew_sample_interval)
    )

    docs_with_spans = with_lookup_column(
        docs,
        document_join_key(identifier, text),
        _materialize_and_clean_shuffles(_merge_spans(duplicate_spans)),
        "spans",
    )
    docs_with_spans = docs_with_spans.withColumn("spans", coalesce("spans", array()))
    return docs_with_spans.withColumn(
        "kept",
        evaluate_once(text_bytes, lambda content: _remove_spans(content, col("spans"))),
    )


@dataclass(frozen=True)
class _SuffixMergeSorter:
    """Distributed merge sort over `radix ** levels` nodes. Each level fixes one digit of a suffix's target node id."""

    min_length: int
    seed_length: int
    radix: int
    levels: int
    run_length: int

    def find_spans(self, texts: DataFrame, frequency_classes: pa.Table) -> DataFrame:
        """Return possibly overlapping (`key`, `start`, `end`) rows that together cover all duplicated bytes."""
        num_nodes = self.radix**self.levels
        schema = from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)

        def sort_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            class_by_slot = np.zeros(1 << _SLOT_BITS, np.uint8)
            class_by_slot[frequency_classes["slot"].to_numpy()] = frequency_classes[
                "class"
            ].to_numpy()
            suffixes = (
                suffix
                for batch in batches
                for suffix in self._marked_suffixes(batch, class_by_slot)
            )
            for chunk_index, chunk in enumerate(batched(suffixes, self.run_length)):
                node = (
                    zlib.crc32(
                        f"{TaskContext.get().partitionId()}/{chunk_index}".encode()
                    )
                    % num_nodes
                )
                distinct, spans = _deduplicate_suffixes(chunk)
                distinct.sort(key=itemgetter(0))
                yield from to_arrow_table(
                    self._deal(distinct, spans, node, 1), _SHUFFLE_BLOCK_SCHEMA
                ).to_batches()

        def make_merge_stage(level: int):
            def merge_and_forward(received: pa.Table) -> pa.Table:
                node = received["node"][0].as_py()
                distinct, spans = _deduplicate_suffixes(
                    suffix for _, suffix in _merge_shuffle_blocks(received)
                )
                span_blocks = [
                    (node, False, payload)
                    for payload in _get_payloads(received, is_run=False)
                ]
                return to_arrow_table(
                    span_blocks + self._deal(distinct, spans, node, level),
                    _SHUFFLE_BLOCK_SCHEMA,
                )

            return merge_and_forward

        def merge_and_emit_spans(received: pa.Table) -> pa.Table:
            spans = list(
                find_duplicate_spans(
                    _merge_shuffle_blocks(received), self.min_length, self.seed_length
                )
            )
            return pa.concat_tables(
                [
                    to_arrow_table(spans, SPAN_SCHEMA),
                    *map(unpack, _get_payloads(received, is_run=False)),
                ]
            )

        # Sort for determinism, so a retried task produces exactly the same shuffle output as its first attempt.
        blocks = texts.sortWithinPartitions("key").mapInArrow(sort_partition, schema)
        for level in range(2, self.levels + 1):
            blocks = (
                blocks.repartitionById(num_nodes, "node")
                .groupBy("node")
                .applyInArrow(make_merge_stage(level), schema)
            )
        return (
            blocks.repartitionById(num_nodes, "node")
            .groupBy("node")
            .applyInArrow(merge_and_emit_spans, from_arrow_schema(SPAN_SCHEMA))
        )

    def _marked_suffixes(
        self, batch: pa.RecordBatch, class_by_slot: np.ndarray
    ) -> Iterator[Suffix]:
        """Yield one suffix for each run of consecutive windows that share a minimizer."""
        (data, offsets), keys = to_flat_bytes(batch["bytes"]), batch["key"].to_pylist()
        window_size = self.min_length
        for chunk_start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
            chunk = data[
                chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window_size - 1
            ]
            hashes = _compute_seed_hashes(chunk, self.seed_length)
            ranks = (
                class_by_slot[_hash_to_slot(hashes)].astype(np.uint32)
                << (32 - _CLASS_BITS)
                | hashes >> _CLASS_BITS
            )
            minimizers = _sliding_window_argmin(
                ranks, window_size - self.seed_length + 1
            )
            starts = find_run_starts(minimizers)
            anchors = minimizers[starts]
            ends = np.append(starts[1:], len(minimizers)) + window_size - 1
            # Drop windows that cross a document boundary.
            doc_indices = np.searchsorted(offsets, chunk_start + anchors, "right") - 1
            starts = np.maximum(starts, offsets[doc_indices] - chunk_start)
            ends = np.minimum(ends, offsets[doc_indices + 1] - chunk_start)
            candidates = np.stack(
                [
                    starts,
                    anchors,
                    ends,
                    doc_indices,
                    chunk_start + anchors - offsets[doc_indices],
                ],
                axis=1,
            )
            chunk_bytes = chunk.tobytes()
            for start, anchor, end, doc_index, position in candidates[
                ends - starts >= window_size
            ].tolist():
                yield chunk_bytes[anchor:end], chunk_bytes[start:anchor], keys[
                    doc_index
                ], position

    def _deal(
        self, sorted_suffixes: list[Suffix], spans: list[Span], node: int, level: int
    ) -> list[tuple]:
        """Build the shuffle blocks that `node` sends at `level`. Suffixes with the same seed reach the same node."""
        num_buckets = self.radix**level
        runs = defaultdict(list)
        for suffix in sorted_suffixes:
            runs[zlib.crc32(suffix[0][: self.seed_length]) % num_buckets].append(suffix)
        blocks = [
            (node - node % num_buckets + bucket, True, write_run(run))
            for bucket, run in runs.items()
        ]
        return [
            *blocks,
            (node, False, serialize_table(to_arrow_table(spans, SPAN_SCHEMA))),
        ]


def _get_payloads(blocks: pa.Table, is_run: bool) -> list[bytes]:
    return sorted(
        blocks["content"]
        .filter(pa.array(blocks["is_run"].to_numpy() == is_run))
        .to_pylist()
    )


def _merge_shuffle_blocks(blocks: pa.Table) -> Iterator[tuple[int, Suffix]]:
    return merge_runs([read_run(run) for run in _get_payloads(blocks, is_run=True)])


def _deduplicate_suffixes(
    suffixes: Iterable[Suffix],
) -> tuple[list[Suffix], list[Span]]:
    """Deduplicate suffixes by content, returning the distinct suffixes and the spans of all duplicate occurrences.

    Exact duplicates need no merge, so a passage with millions of copies is shuffled to its node only once per sender.
    """
    first_by_content, reported, spans = {}, set(), []
    for suffix in suffixes:
        content = suffix[:2]
        if (first := first_by_content.setdefault(content, suffix)) is suffix:
            continue
        for text, left_context, key, position in (
            [suffix] if content in reported else [first, suffix]
        ):
            start = position - len(left_context)
            end = position + len(text)
            if (
                spans
                and spans[-1][0] == key
                and spans[-1][1] <= start <= spans[-1][2] <= end
            ):
                start = spans.pop()[1]
            spans.append((key, start, end))
        reported.add(content)
    return list(first_by_content.values()), spans


def _compute_seed_hashes(data: np.ndarray, seed_length: int) -> np.ndarray:
    """Compute a 32-bit hash of the `seed_length` bytes at each position. `seed_length` must be a power of two."""
    multiplier = np.uint32(0x9E3779B1)
    hashes = data * multiplier
    for exponent in range(seed_length.bit_length() - 1):
        left = hashes[: -(1 << exponent)]
        right = hashes[1 << exponent :]
        hashes = ((left ^ left >> 15) + right) * multiplier
    return hashes


def _sliding_window_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum 32-bit rank in each sliding window of size `width`."""
    minima = ranks.astype(np.uint64) << 32 | np.arange(len(ranks), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.int32)


def _hash_to_slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - _SLOT_BITS)


def _estimate_frequency_classes(
    texts: DataFrame, seed_length: int, sample_interval: int
) -> pa.Table:
    """Estimate the frequency `class` of each hash `slot` as the log2 count of its most frequent seed in a sample.

    Only slots with a repeated seed are returned. Each window selects a seed from its lowest class to avoid skew:
    otherwise a line shared by a third of all documents would send a suffix from each of them to the same node. The
    result has at most one row per slot, regardless of corpus size.
    """

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, _ in (to_flat_bytes(batch["bytes"]) for batch in batches):
            for chunk_start in range(
                0, len(data) - seed_length + 1, _WINDOW_BATCH_SIZE
            ):
                hashes = _compute_seed_hashes(
                    data[
                        chunk_start : chunk_start + _WINDOW_BATCH_SIZE + seed_length - 1
                    ],
                    seed_length,
                )
                yield pa.record_batch(
                    {
                        "slot": _hash_to_slot(hashes).view(np.int32),
                        "hash": hashes.view(np.int32),
                    }
                )

    sample = texts.select("bytes").sample(1 / sample_interval, seed=0)
    counts = (
        sample.mapInArrow(hash_seeds, "slot int, hash int")
        .groupBy("slot", "hash")
        .count()
        .where(col("count") > 1)
    )
    frequency_class = least(floor(log2(F.max("count"))), lit(2**_CLASS_BITS - 1))
    return (
        counts.groupBy("slot")
        .agg(frequency_class.cast("tinyint").alias("class"))
        .toArrow()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per key."""
    window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    longest_spans = spans.groupBy("key", "start").agg(F.max("end").alias("end"))
    flagged = longest_spans.withColumn("opens", col("start") > prev_max_end)
    islands = flagged.withColumn("run", count_if("opens").over(window)).groupBy(
        "key", "run"
    )
    islands = islands.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return islands.groupBy("key").agg(sort_array(collect_list("span")).alias("spans"))


def _materialize_and_clean_shuffles(spans: DataFrame) -> DataFrame:
    """Materialize `spans` with shuffle file cleanup enabled.

    The shuffled runs are larger than the corpus, so Spark should delete them now rather than at a later garbage
    collection.
    """
    conf = spans.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(spans)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of `content` that lie outside the sorted `spans`."""

    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], length(content))
        return substring(content, start + 1, end - start).cast("string")

    return concat_ws("", transform(sequence(lit(0), size(spans)), extract_gap)).cast(
        "binary"
    )
