"""Copy a table or query result into another table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions import quoted
from tallyloom.operators.columns import drop_empty_columns, profile_nulls
from tallyloom.runtime import materialize, new_staging_path
from tallyloom.sources.sinks import write_table
from tallyloom.sources.tables import is_path, read_source, table_path


def run_copy(
    spark: SparkSession,
    target: str,
    table: str | None = None,
    query: str | None = None,
    source_format: str | None = None,
    source_options: Mapping[str, str] | None = None,
    target_format: str = "parquet",
    target_options: Mapping[str, str] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Copy the source without its entirely empty columns, then read the target back and profile it.

    Returns one row per source column: `column_name`, `kept`, `n_filled` and the target's `n_rows`. The source
    is materialized once, so column selection and the copy see the same data even if a remote store changes.
    """
    source_df = materialize(
        read_source(spark, table, query, source_format, source_options)
    )
    target_df = drop_empty_columns(source_df)
    if target_df.columns:
        write_table(target_df, target, replace, target_format, target_options)
        read_format = (
            target_format if is_path(target) or target_format == "jdbc" else None
        )
        target_df = read_source(
            spark, target, data_format=read_format, options=target_options
        )
    else:
        target_df = target_df.limit(0)
    dropped_columns = {
        name: lit(None) for name in source_df.columns if name not in target_df.columns
    }
    profile = profile_nulls(
        target_df.withColumns(dropped_columns).select(*map(quoted, source_df.columns)),
        nan_is_missing=False,
    )
    return profile.select(
        "column_name",
        col("column_name").isin(target_df.columns).alias("kept"),
        "n_filled",
        "n_rows",
    )


def table_query_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy reviews in the `stay` category into a new table, dropping columns that are always empty."""
    query = f"SELECT * FROM parquet.{quoted(table_path(data_dir, 'reviews'))} WHERE category = 'stay'"
    return run_copy(spark, new_staging_path(spark, "stay-reviews"), query=query)
