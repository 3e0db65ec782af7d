"""Compute ownership shares over time and track the holders that reach a threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, greatest, lit, when

from tallyloom.functions.numbers import safe_ratio, total
from tallyloom.operators.joins import join_group_summary, flag_matches
from tallyloom.runtime import materialize

ACCOUNT_KEYS = ["fund", "account"]


def with_share_of_total(
    df: DataFrame, keys: Sequence[str], value_col: str, total_col: str
) -> DataFrame:
    """Add each group's total and each row's `share` of it. The share is 0 when the total is 0."""
    totals = materialize(df.groupBy(*keys).agg(total(value_col).alias(total_col)))
    return join_group_summary(df, totals, keys).withColumn(
        "share", safe_ratio(value_col, total_col, default=0)
    )


def is_pooled(holder_code_col: str, pooled_codes: Sequence[int]) -> Column:
    """Return whether a row has a pooled holder code (false for null). An account is pooled if all its rows are."""
    return col(holder_code_col).isin(*pooled_codes).eqNullSafe(True)


def flag_tracked_accounts(
    shares_df: DataFrame, prior_df: DataFrame, n_periods: int, threshold: float
) -> DataFrame:
    """Return `max_share`, `tracked` and the three flags that determine it for each fund and account.

    `shares_df` has one row with `share` and `pooled` for each period in which the account appears. Its share
    counts as 0 in the rest of the `n_periods`. Pooled accounts hold on behalf of many owners and are never tracked.
    """
    missing_period_share = when(count("*") < n_periods, 0.0)
    accounts = shares_df.groupBy(*ACCOUNT_KEYS).agg(
        greatest(F.max("share"), missing_period_share).alias("max_share"),
        bool_and("pooled").alias("pooled"),
    )
    pooled = col("pooled")
    meets_threshold = col("max_share") >= threshold
    was_tracked = col("was_tracked")
    return flag_matches(accounts, prior_df, ACCOUNT_KEYS, "was_tracked").select(
        *ACCOUNT_KEYS,
        "max_share",
        pooled.cast("int").alias("flag_pooled"),
        meets_threshold.cast("int").alias("flag_threshold"),
        was_tracked.cast("int").alias("flag_prior"),
        (~pooled & (meets_threshold | was_tracked)).cast("int").alias("tracked"),
    )


def compare_membership(
    current_df: DataFrame,
    reference_df: DataFrame,
    key: str,
    statuses: tuple[str, str, str],
) -> DataFrame:
    """Full outer join `current_df` to the distinct non-null keys of `reference_df` and add a `status`.

    `statuses` gives the labels for keys found in both, only in `current_df` and only in `reference_df`.
    """
    reference_keys = (
        reference_df.select(key).dropna().distinct().withColumn("_listed", lit(True))
    )
    joined = current_df.withColumn("_current", lit(True)).join(
        reference_keys, key, "full"
    )
    status = when(col("_current") & col("_listed"), statuses[0]).when(
        col("_current"), statuses[1]
    )
    return joined.withColumn("status", status.otherwise(statuses[2])).drop(
        "_current", "_listed"
    )
