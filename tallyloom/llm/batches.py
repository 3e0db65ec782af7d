"""Helpers for running vectorized code over text in Spark tasks, in chunks of about 1 MiB."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_run_ids(run_starts: np.ndarray, length: int) -> np.ndarray:
    """Map each of `length` positions to the index of the run containing it. Runs may be empty."""
    return np.repeat(np.arange(len(run_starts)), np.diff(run_starts, append=length))


def chunks[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, sizes: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of `rows`, each with a total size of about `limit`. Rows are never split."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    for start, end in pairwise(
        [*find_run_starts((np.cumsum(sizes) - sizes) // limit), len(rows)]
    ):
        yield rows.slice(start, end - start)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets. The last offset is the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a `large_string` or `large_binary` array from bytes and offsets. Inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def apply_text_chunk_udf(
    kernel: Callable[..., pa.Array | Sequence],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF. It receives one Arrow array per input column and returns one value per row.

    Each call receives about `limit` bytes of text, with invalid UTF-8 replaced by U+FFFD. Each task has its own copy
    of the kernel, so the kernel can safely keep a cache. The UDF is marked nondeterministic only to stop the optimizer
    from re-evaluating it in a filter.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch, pc.binary_length(batch.field(0)), limit):
                values = kernel(*chunk.flatten())
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    input_cols = [
        col.alias(f"c{i}") for i, col in enumerate([make_valid_utf8(text), *extra_cols])
    ]
    return arrow_udf(apply, data_type).asNondeterministic()(struct(*input_cols))
