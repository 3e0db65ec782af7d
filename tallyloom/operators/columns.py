"""Schema normalization: column names, data types and missing columns."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyloom.functions import quoted
from tallyloom.functions.numbers import finite_or_null

_TYPES_BY_KIND = {"numeric": (NumericType,), "categorical": (StringType, BooleanType)}


def sanitize_column_name(name: str) -> str:
    """Convert a header to a column name, e.g. `Bill-To Name` to `billto_name`."""
    return name.lower().replace("-", "").replace(" ", "_")


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Sanitize every column name. Raises `ValueError` if this produces duplicate names."""
    names = [sanitize_column_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names clash once cleaned: {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(
    df: DataFrame,
    schema: str,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Select and cast columns to match `schema`; values that cannot be cast become null.

    `renames` maps old names to new ones. A column still missing after renaming is filled from `defaults` (None is
    allowed), or raises `ValueError` if it has no entry. `keep_others` preserves extra columns and the input order.
    """
    df = df.withColumnsRenamed(dict(renames)) if renames else df
    source_types = {field.name: field.dataType for field in df.schema}
    target_schema = StructType.fromDDL(schema)
    defaults = defaults or {}
    missing = [
        name
        for name in target_schema.names
        if name not in source_types and name not in defaults
    ]
    if missing:
        raise ValueError(f"the input lacks the columns {missing}")

    def cast_field(field: StructField) -> Column:
        value = (
            col(quoted(field.name))
            if field.name in source_types
            else lit(defaults[field.name])
        )
        return value.try_cast(field.dataType)

    casts = {
        field.name: cast_field(field)
        for field in target_schema
        if source_types.get(field.name) != field.dataType
    }
    df = df.withColumns(casts) if casts else df
    return df if keep_others else df.select(*map(quoted, target_schema.names))


def get_columns_by_kind(
    df: DataFrame, kind: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the `numeric` or `categorical` columns, in schema order."""
    matching = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
    )
    return [name for name in matching if name not in exclude]


def union_by_name(dfs: Sequence[DataFrame], fill: object = None) -> DataFrame:
    """Union DataFrames with different columns. `fill` populates missing columns only; existing nulls are kept."""
    fields = {}
    for df in dfs:
        for field in df.schema:
            fields.setdefault(field.name.lower(), field)

    def add_missing_columns(df: DataFrame) -> DataFrame:
        existing_names = {name.lower() for name in df.columns}
        missing_fields = [
            field for name, field in fields.items() if name not in existing_names
        ]
        return df.withColumns(
            {field.name: lit(fill).cast(field.dataType) for field in missing_fields}
        )

    return reduce(DataFrame.unionByName, map(add_missing_columns, dfs))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a grouped aggregation returns rows even for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row."""
    non_null_counts = df.agg(*[F.count(quoted(name)) for name in df.columns]).first()
    return df.select(
        *[quoted(name) for name, count in zip(df.columns, non_null_counts) if count]
    )


def profile_nulls(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """Return one row of null statistics per column: `column_name`, `n_filled`, `n_missing` and `n_rows`."""

    def build_count_expr(name: str, data_type: str) -> str:
        if nan_is_missing and data_type in ("float", "double"):
            return f"count(nanvl({quoted(name)}, NULL)) AS {quoted(name)}"
        return f"count({quoted(name)}) AS {quoted(name)}"

    counts = df.selectExpr(
        "count(*) AS _rows", *[build_count_expr(*column) for column in df.dtypes]
    )
    return counts.unpivot("_rows", None, "column_name", "n_filled").select(
        "column_name",
        "n_filled",
        (col("_rows") - col("n_filled")).alias("n_missing"),
        col("_rows").alias("n_rows"),
    )


def melt_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to long format: `keys`, `measure` and a double `value`. Non-finite values become null."""
    long_df = df.unpivot(list(keys), list(measures), "measure", "value")
    return long_df.withColumn("value", finite_or_null(col("value").cast("double")))
