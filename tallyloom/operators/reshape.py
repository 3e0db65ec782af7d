"""Pivots, crosstabs and other aggregations that reshape long-format tables for reporting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    grouping,
    sort_array,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.numbers import total
from tallyloom.runtime import collect_bounded


def pivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_cols: Mapping[str, str],
    labels: Mapping[object, str] | None = None,
    max_periods: int = 1_000,
) -> DataFrame:
    """Pivot to one row per key, with a `<prefix>_<label>` sum per value column and period. Missing periods are 0.

    `value_cols` maps prefixes to columns, and `labels` maps periods to labels. If `labels` is omitted, the periods
    in the data are used in ascending order. Exceeding `max_periods` then raises an error, as each becomes a column.
    """
    if labels is None:
        period_rows = collect_bounded(
            df.select(period_col).dropna().distinct(), max_periods, "periods to pivot"
        )
        labels = {row[0]: str(row[0]) for row in sorted(period_rows)}
    agg_exprs = [
        total(when(col(period_col) == period, col(column))).alias(f"{prefix}_{label}")
        for prefix, column in value_cols.items()
        for period, label in labels.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def string_agg(value: ColumnOrName, separator: str = ",") -> Column:
    """Aggregate a group's distinct non-null strings into one sorted, delimited string."""
    return array_join(sort_array(collect_set(value)), separator)


def crosstab_with_margins(
    df: DataFrame, row: str, column: str, margin_label: str = "all"
) -> DataFrame:
    """Return the count `n` of each combination of two columns, cast to strings, with row, column and grand totals."""
    labels = [
        when(grouping(name) == 1, margin_label)
        .otherwise(col(name).cast("string"))
        .alias(f"_{name}")
        for name in (row, column)
    ]
    counts_df = df.cube(row, column).agg(*labels, count("*").alias("n"))
    return counts_df.select(
        col(f"_{row}").alias(row), col(f"_{column}").alias(column), "n"
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each value of each column per group, as `column_name`, `value` and `n`."""
    unpivoted_df = df.unpivot(list(keys), list(columns), "column_name", "value")
    return unpivoted_df.groupBy(*keys, "column_name", "value").agg(
        count("*").alias("n")
    )
