"""Front coding, k-way merging and duplicate span detection for sorted runs of suffixes.

The merge is the LCP loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

# (suffix bytes, preceding bytes, document key, position). Both byte strings are truncated to the maximum extent of
# a duplicate that must be detected at this position.
Suffix = tuple[bytes, bytes, bytes, int]
# (longest common prefix (LCP) length with the previous suffix in sorted order, suffix).
LcpSuffix = tuple[int, Suffix]
# (document key, start byte offset, end byte offset).
Span = tuple[bytes, int, int]

SPAN_SCHEMA = pa.schema({"key": pa.binary(), "start": pa.int32(), "end": pa.int32()})
_RUN_SCHEMA = pa.schema(
    {
        "shared": pa.int32(),
        "rest": pa.binary(),
        "before": pa.binary(),
        "key": pa.binary(),
        "position": pa.int32(),
    }
)
_EXHAUSTED = (-1, None)


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Return the longest common prefix length. The first `start` bytes are assumed equal and skipped."""
    end = min(len(a), len(b))
    if start == end or a[start] != b[start]:
        return start
    diff_bits = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (diff_bits.bit_length() + 7) // 8


def to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Convert tuples to an Arrow table with the given schema."""
    return (
        pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
        if rows
        else schema.empty_table()
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink,
        table.schema,
        options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6)),
    ) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    return pa.ipc.open_stream(packed).read_all()


def write_run(ordered: Iterable[Suffix]) -> bytes:
    """Serialize sorted suffixes with front coding, omitting the prefix each shares with its predecessor."""
    rows, previous = [], b""
    for text, preceding, key, position in ordered:
        lcp = common_prefix(previous, text)
        rows.append((lcp, text[lcp:], preceding, key, position))
        previous = text
    return serialize_table(to_arrow_table(rows, _RUN_SCHEMA))


def read_run(run: bytes) -> Iterator[LcpSuffix]:
    """Decode a run written by `write_run`, yielding each suffix with its LCP."""
    text = b""
    for lcp, tail, preceding, key, position in zip(
        *[values.to_numpy().tolist() for values in unpack(run).columns]
    ):
        text = text[:lcp] + tail
        yield lcp, (text, preceding, key, position)


def merge_runs(runs: Sequence[Iterator[LcpSuffix]]) -> Iterator[LcpSuffix]:
    """Merge sorted runs using a loser tree that stores each loser's LCP with the winner.

    Both candidates at a node carry their LCP with the last output. If the LCPs differ, the longer one wins without
    a string comparison; otherwise comparison starts at that offset. Bytes known to be equal are never compared again.
    """
    num_runs = len(runs)
    heads = [None] * num_runs
    losers = [None] * num_runs
    lcps = [0] * num_runs
    pending_runs = iter(range(num_runs))
    run = next(pending_runs, None)
    while run is not None:
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        node = (num_runs + run) >> 1
        while node and (other_run := losers[node]) is not None:
            other_lcp = lcps[node]
            if other_lcp > lcp:
                losers[node], lcps[node], run, lcp = run, lcp, other_run, other_lcp
            elif other_lcp == lcp >= 0:
                text = heads[run][0]
                other_text = heads[other_run][0]
                lcps[node] = mismatch = common_prefix(text, other_text, lcp)
                if other_text[mismatch : mismatch + 1] < text[mismatch : mismatch + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        if node:
            # The tree is still being initialized: store this run in the empty node and insert the next one.
            losers[node], lcps[node], run = run, lcp, next(pending_runs)
        elif lcp >= 0:
            yield lcp, heads[run]
        else:
            return


def find_duplicate_spans(
    ordered: Iterable[LcpSuffix], min_length: int, seed_length: int
) -> Iterator[Span]:
    """Yield the span around each suffix covered by matches of at least `min_length` bytes with other suffixes.

    Only suffixes that share their first `seed_length` bytes can match, and these are contiguous in sorted order.
    """
    seed_group = []
    for lcp_suffix in ordered:
        if lcp_suffix[0] < seed_length:
            if len(seed_group) > 1:
                yield from _find_seed_group_spans(seed_group, min_length)
            seed_group = []
        seed_group.append(lcp_suffix)
    yield from _find_seed_group_spans(seed_group, min_length)


def _find_seed_group_spans(
    seed_group: Sequence[LcpSuffix], min_length: int
) -> Iterator[Span]:
    """Extend matches between neighbouring suffixes backwards, without an all-pairs comparison.

    Adjacent sets are merged small-to-large in order of decreasing LCP. Each set is kept sorted by its reversed
    preceding bytes, so a suffix's longest backward match is with an adjacent entry.
    """
    backward = [0] * len(seed_group)
    forward = [0] * len(seed_group)
    stack = []
    for i, (lcp, suffix) in enumerate(seed_group):
        stack.append((lcp if i else -1, [(suffix[1][::-1], i)]))
        next_lcp = seed_group[i + 1][0] if i + 1 < len(seed_group) else 0
        while stack[-1][0] >= next_lcp:
            (depth, right), (outer_depth, left) = stack.pop(), stack.pop()
            smaller, larger = (left, right) if len(left) < len(right) else (right, left)
            for entry in smaller:
                insert_idx = bisect(larger, entry)
                for neighbour in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
                    if (
                        backward_len := common_prefix(entry[0], neighbour[0])
                    ) + depth >= min_length:
                        for j in entry[1], neighbour[1]:
                            backward[j], forward[j] = max(
                                backward[j], backward_len
                            ), max(forward[j], depth)
                larger.insert(insert_idx, entry)
            stack.append((outer_depth, larger))
    for (_, (_, _, key, position)), backward_len, forward_len in zip(
        seed_group, backward, forward
    ):
        if forward_len:
            yield key, position - backward_len, position + forward_len
