"""Reconciliation of two data sources, and control checks that fail the job on violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when

from tallyloom.functions import ColumnOrName, as_column, all_not_null
from tallyloom.functions.numbers import MONEY, safe_ratio, total
from tallyloom.operators.joins import flag_matches
from tallyloom.runtime import ControlCheckError, new_staging_path
from tallyloom.sources.sinks import save

_MAX_FAILURE_EXAMPLES = 20


def reconcile_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_amounts: Sequence[str],
    right_amounts: Sequence[str],
    statuses: tuple[str, str, str] = ("both", "left_only", "right_only"),
) -> DataFrame:
    """Return one row per key with its match `status` and each side's summed amounts (null for a missing side).

    Equivalent to a full outer join of two aggregates, but needs only one shuffle with partial aggregation. Keys
    containing a null are grouped within each side, but never match the other side.
    """
    combined_df = left.select(
        *keys, *left_amounts, lit(True).alias("_left")
    ).unionByName(
        right.select(*keys, *right_amounts, lit(False).alias("_left")),
        allowMissingColumns=True,
    )
    in_left = bool_or("_left")
    in_right = bool_or(~col("_left"))
    status = (
        when(in_left & in_right, statuses[0])
        .when(in_left, statuses[1])
        .otherwise(statuses[2])
    )
    return (
        combined_df.groupBy(
            *keys, when(~all_not_null(*keys), col("_left")).alias("_unmatchable")
        )
        .agg(
            status.alias("status"),
            *[when(in_left, total(name, MONEY)).alias(name) for name in left_amounts],
            *[when(in_right, total(name, MONEY)).alias(name) for name in right_amounts],
        )
        .drop("_unmatchable")
    )


def flag_within_tolerance(
    amount: ColumnOrName,
    base: ColumnOrName,
    percent: int = 10,
    zero_threshold: float = 0.5,
) -> Column:
    """Return 1 if `amount` is strictly within `percent` percent of `base` or both are near zero, else 0.

    Near zero means an absolute value below `zero_threshold`. Avoids division so that decimals are compared exactly.
    """
    amount, base = as_column(amount), as_column(base)
    both_near_zero = (F.abs(amount) < zero_threshold) & (F.abs(base) < zero_threshold)
    return (both_near_zero | (F.abs(amount - base) * 100 < F.abs(base) * percent)).cast(
        "int"
    )


def compute_match_coverage(
    df: DataFrame, lookup_df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of distinct non-null join keys found in `lookup_df`, per group.

    Returns the key count `n_keys`, the matched count `n_covered` and their ratio `coverage`.
    """
    distinct_keys_df = df.filter(all_not_null(key)).select(*group_cols, key).distinct()
    return (
        flag_matches(distinct_keys_df, lookup_df, [key], "covered")
        .groupBy(*group_cols)
        .agg(count("*").alias("n_keys"), count_if("covered").alias("n_covered"))
        .withColumn("coverage", safe_ratio("n_covered", "n_keys"))
    )


def compare_totals(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Compare the row counts and summed amounts of two tables per key; `agrees` is true when both match."""
    sides = {"expected": expected_df, "found": actual_df}
    combined_df = DataFrame.union(
        *[
            df.select(*keys, amount_col, lit(side).alias("side"))
            for side, df in sides.items()
        ]
    )
    totals_df = combined_df.groupBy(*keys).agg(
        *[count_if(col("side") == side).alias(f"rows_{side}") for side in sides],
        *[
            total(when(col("side") == side, col(amount_col)), MONEY).alias(
                f"amount_{side}"
            )
            for side in sides
        ],
    )
    return totals_df.withColumn(
        "agrees", expr("rows_expected = rows_found AND amount_expected = amount_found")
    )


def check_grain(
    source_df: DataFrame, result_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single-row summary of whether `result_df` has exactly one row per `source_df` key and no other keys."""
    combined_df = source_df.select(*keys, lit(True).alias("_source")).union(
        result_df.select(*keys, lit(False))
    )
    key_counts_df = combined_df.groupBy(*keys).agg(
        bool_or("_source").alias("in_source"), count_if(~col("_source")).alias("n_rows")
    )
    return key_counts_df.agg(
        count_if("in_source").alias("input_keys"),
        total("n_rows", "bigint").alias("output_rows"),
        count_if(col("n_rows") > 0).alias("output_keys"),
        (count_if(~col("in_source") | (col("n_rows") != 1)) == 0).alias("agrees"),
    )


def assert_all_rows(df: DataFrame, condition: ColumnOrName, message: str) -> None:
    """Raise `ControlCheckError` unless every row satisfies `condition`. Invalid rows are saved to the error's `path`."""
    invalid_df = df.filter(~as_column(condition).eqNullSafe(True))
    if not invalid_df.isEmpty():
        saved_df = save(
            invalid_df, path := new_staging_path(df.sparkSession, "offending")
        )
        examples = [row.asDict() for row in saved_df.take(_MAX_FAILURE_EXAMPLES)]
        raise ControlCheckError(
            f"{message}: {saved_df.count()} rows, all saved in {path}, such as {examples}",
            path,
        )
