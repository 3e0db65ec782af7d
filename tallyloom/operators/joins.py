"""Skew-tolerant lookup joins that enrich a large table without forcing a broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallyloom.functions import all_not_null


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `fact_df`, whose join keys may be heavily skewed, to a `lookup_df` with one row per key.

    Spark broadcasts the lookup if its measured size is small, and otherwise splits skewed partitions across
    tasks. Skew handling requires both sides to be shuffled specifically for the join, which is not the case
    for a lookup just aggregated by the same keys. The null-safe comparison gives the join its own shuffle
    keys, so skew handling can always apply. Null keys still do not match unless `match_nulls` is set.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*keys))
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return fact_df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's row in `summary_df`, treating null keys as a group.

    Unlike a window function, this does not require a whole group in one task. Rows whose group has no summary
    are dropped. Without keys, the summary is a single row, evaluated once as a scalar subquery.
    """
    if keys:
        return join_lookup(df, summary_df, keys, "inner", match_nulls=True)
    summary_struct = summary_df.select(struct(*summary_df.columns)).scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other_df`, which may contain duplicates."""
    distinct_keys = other_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return join_lookup(df, distinct_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )
