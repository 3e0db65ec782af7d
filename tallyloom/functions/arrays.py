"""Vector operations on array columns, plus one-hot and multi-hot encoding."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    collect_list,
    concat_ws,
    expr,
    lit,
    raise_error,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from tallyloom.functions import ColumnOrName, as_column


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal from finite numbers, using one JVM call rather than one per element."""
    elements_sql = ", ".join(f"{float(value)!r}D" for value in values)
    return expr(f"array({elements_sql})").cast("array<double>")


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array's elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the dot product of two equal-length vectors."""
    return array_sum(zip_with(a, b, lambda x, y: x.cast("double") * y))


def squared_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two equal-length vectors."""
    return array_sum(zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y, 2)))


def cosine_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return one minus the cosine similarity of two vectors, or null if either is a zero vector."""
    return 1 - try_divide(dot(a, b), sqrt(dot(a, a) * dot(b, b)))


def row_mean(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the given columns, ignoring nulls."""
    values = array_compact(array(*columns))
    return try_divide(array_sum(values), size(values))


def collect_list_ordered(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Collect a group's values into an array sorted by `order_by`. Use only for groups of bounded size."""
    entries = collect_list(struct(*order_by, as_column(value).alias("_entry")))
    return sort_array(entries)["_entry"]


def aggregate_elementwise(agg_name: str, vector: str, dim: int) -> Column:
    """Aggregate a group's vectors element-wise with the named SQL function, such as `avg`."""
    elements_sql = ", ".join(f"{agg_name}({vector}[{i}])" for i in range(dim))
    return expr(f"array({elements_sql})")


def one_hot(value: ColumnOrName, categories: Sequence, strict: bool = False) -> Column:
    """One-hot encode a value. Unknown categories encode as all zeros, or raise an error if `strict` is set."""
    value = as_column(value)
    encoded = array(
        *[value.eqNullSafe(category).cast("int") for category in categories]
    )
    if not strict:
        return encoded
    error_message = concat_ws(" ", lit("unknown category"), value.cast("string"))
    return when(array_contains(encoded, 1), encoded).otherwise(
        raise_error(error_message)
    )


def multi_hot(value: ColumnOrName, categories: Sequence) -> Column:
    """Multi-hot encode a comma-separated string. Items must match exactly, so `10` does not match `1`."""
    value = as_column(value)
    return array(
        *[
            value.rlike(rf"(^|,) *\Q{category}\E *(,|\z)").cast("int")
            for category in categories
        ]
    )
