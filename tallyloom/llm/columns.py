"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyloom.functions import quoted

DIGEST_BYTES = 16


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_hash(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits: cheap to shuffle in place of the text, with negligible collision risk."""
    return unhex(substring(sha2(text, 256), 1, 2 * DIGEST_BYTES))


def document_join_key(identifier: str, text: str) -> Column:
    """Build a non-null document join key that matches only when both the id and the text match."""
    return content_hash(
        concat(text_or_empty(identifier), lit("\0"), text_or_empty(text))
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an array literal of longs in a single JVM call rather than one call per element."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Spark would otherwise recompute it in every lambda."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns with the same names."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add column `name` by left joining a (key, value) lookup table with unique keys. Unmatched rows get null.

    Pass a materialized table so that Spark can broadcast it if it is small, or otherwise split skewed keys in `df`.
    """
    key_name = unique_column_name(df, "key")
    value_name = unique_column_name(df, "value")
    joined = df.withColumn(key_name, key).join(
        lookup_df.toDF(key_name, value_name), key_name, "left"
    )
    return joined.withColumn(name, col(value_name)).drop(key_name, value_name)


def shingle_hashes(text: Column, size: int) -> Column:
    """Return the XXH64 hash (seed 42) of each `size`-word shingle, ASCII-lowercased and joined with spaces.

    Words are split on ASCII whitespace. A text with fewer than `size` words yields one shingle, and a text with no
    words yields none.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - (size - 1), lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(concat_ws(" ", F.slice(words, start, size)))
        )
        return when(F.size(words) > 0, hashes).otherwise(array())

    return evaluate_once(
        regexp_extract_all(ascii_lower(text), lit(r"[^\x20\x09-\x0D]+"), 0),
        hash_shingles,
    )
