"""Arrow UDF helpers for the few operations that Spark's built-in functions cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.functions import ColumnOrName

_MAX_MATRIX_CELLS = 1 << 18
# Python objects use far more memory than Arrow buffers, so limit how much data is converted at a time.
_MAX_SLICE_BYTES = 1 << 20


def _iter_slices(arrays: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """Yield consecutive slices of a batch's columns, each at most `_MAX_SLICE_BYTES` unless it is a single row."""
    midpoint = len(arrays[0]) // 2
    if midpoint and sum(array.nbytes for array in arrays) > _MAX_SLICE_BYTES:
        yield from _iter_slices([array[:midpoint] for array in arrays])
        yield from _iter_slices([array[midpoint:] for array in arrays])
    else:
        yield arrays


def apply_batch_udf(
    func: Callable[..., Sequence], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply `func` as an Arrow UDF. It receives one list per input column and returns one value per row.

    The UDF is marked nondeterministic to stop the optimizer from inlining it into a filter, which would
    evaluate it twice.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_slice(arrays: Sequence[pa.Array]) -> pa.Array:
        values = func(*[array.to_pylist() for array in arrays])
        is_matrix = isinstance(values, np.ndarray) and values.ndim == 2
        return (
            to_list_array(values).cast(arrow_type)
            if is_matrix
            else pa.array(values, arrow_type)
        )

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_slice(batch_slice) for batch_slice in _iter_slices(arrays)]
        )

    return arrow_udf(apply, data_type).asNondeterministic()(*columns)


def per_row(func: Callable, return_type: str, *columns: ColumnOrName) -> Column:
    """Apply a scalar function row by row via `apply_batch_udf`. Rows with any null argument return null."""

    def map_rows(*column_values: list) -> list:
        return [None if None in row else func(*row) for row in zip(*column_values)]

    return apply_batch_udf(map_rows, return_type, *columns)


def apply_numpy_udf(
    func: Callable[..., Sequence], return_type: str, *columns: ColumnOrName
) -> Column:
    """Like `per_row`, but for large arrays without nulls, which `func` receives as read-only NumPy arrays."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def from_arrow(scalar: pa.Scalar) -> object:
        return (
            scalar.values.to_numpy(zero_copy_only=False)
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([func(*map(from_arrow, row))], arrow_type)
                for row in zip(*arrays)
            ]
        )

    return arrow_udf(apply, data_type).asNondeterministic()(*columns)


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], return_type: str, vector: ColumnOrName
) -> Column:
    """Apply a matrix-to-matrix function to each batch of non-null vectors and return an array column."""

    def apply(vectors: pa.Array) -> pa.Array:
        return to_list_array(func(to_matrix(vectors)))

    return arrow_udf(apply, return_type).asNondeterministic()(vector)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length, non-null vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat_values = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat_values.astype(float, copy=False).reshape(len(vectors), -1)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], vector: str, cells: int
) -> Iterator[pa.Table]:
    buffer, buffered_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_cells += len(batch[vector].flatten())
        if buffered_cells >= cells:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_cells = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def matrices_by(
    batches: Iterable[pa.RecordBatch],
    key: str,
    vector: str,
    cells: int = _MAX_MATRIX_CELLS,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a task's vectors as `(key, matrix)` pairs, grouped by integer key within each buffer of batches.

    The buffer is flushed once it reaches `cells` elements, so wider vectors mean fewer rows in memory.
    """
    for table in _coalesce_batches(batches, vector, cells):
        keys = table[key].to_numpy()
        vectors = to_matrix(table[vector])
        for group_key in np.unique(keys):
            yield int(group_key), vectors[keys == group_key]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
