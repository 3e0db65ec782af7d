"""Aggregate daily sales records in accounting format into weekly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, row_number

from tallyloom.functions import all_not_null
from tallyloom.functions.dates import calendar_parts, one_hot_month, week_start
from tallyloom.functions.numbers import MONEY, parse_amount, total
from tallyloom.operators.columns import union_by_name
from tallyloom.operators.ranking import with_row_number
from tallyloom.operators.series.shaping import (
    series_window,
    difference,
    fill_gaps,
    linear_fit_residual,
    pack_series,
    rolling_mean,
    drop_last_points,
)
from tallyloom.runtime import map_concurrently, materialize, new_staging_path
from tallyloom.sources.schemas import SALES_AMOUNT_COLUMNS
from tallyloom.sources.sinks import save
from tallyloom.sources.tables import read_json_lines, read_table, stream_table
from tallyloom.streaming.changes import upsert_aggregates

MANUFACTURER_KEYS = ["manufacturer"]
WEEK_COL = "week_start"
UNKNOWN = "UNKNOWN"
WEEKS_PER_YEAR = 52
HOLDOUT_WEEKS = 42


def weekly_totals(sales: DataFrame, key: str, amounts: Sequence[str]) -> DataFrame:
    """Count records and sum amounts per key and week, treating unparseable amounts as 0. Supports streaming input."""
    return (
        sales.filter(all_not_null("record_day"))
        .groupBy(
            coalesce(key, lit(UNKNOWN)).alias(key),
            week_start("record_day").alias(WEEK_COL),
        )
        .agg(
            count("*").alias("n_rows"),
            *[total(parse_amount(name), MONEY).alias(name) for name in amounts],
        )
    )


def weekly_rollup(
    sales: DataFrame, key: str = "manufacturer", amounts: Sequence[str] = ("ordered",)
) -> DataFrame:
    """Compute `weekly_totals` and fill gaps so that every key covers the table's full range of weeks."""
    weeks = sales.select(week_start("record_day").alias(WEEK_COL))
    return fill_gaps(weekly_totals(sales, key, amounts), [key], WEEK_COL, span_of=weeks)


def weekly_series(
    sales: DataFrame, key: str = "manufacturer", amounts: Sequence[str] = ("ordered",)
) -> DataFrame:
    """Pack the weekly rollup into one row per key, with an array column per amount."""
    return pack_series(weekly_rollup(sales, key, amounts), [key], WEEK_COL, amounts)


def export_series(
    series: DataFrame,
    key: str,
    value_col: str,
    output_dir: str,
    holdout: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Write `train` and `test` JSON Lines and a `series` index, and return the written records with their keys.

    Each record contains the series' `start` date, its `target` values and `cat`, the zero-based index of its key.
    """
    spark = series.sparkSession
    records = materialize(
        series.select(
            key, col("times")[0].alias("start"), col(value_col).alias("target")
        )
    )
    series_index = save(
        with_row_number(records.select(key), [key], "cat", start=0),
        f"{output_dir}/series",
    )
    targets = {"train": drop_last_points("target", holdout), "test": col("target")}

    def write_split(split: str) -> DataFrame:
        path = f"{output_dir}/{split}"
        records.join(series_index, key).select(
            "start", targets[split].alias("target"), "cat"
        ).write.json(path, "overwrite")
        written = read_json_lines(
            spark, path, "start date, target array<double>, cat bigint"
        )
        return written.withColumn("split", lit(split))

    written = union_by_name(map_concurrently(spark, write_split, targets))
    return written.join(series_index, "cat").select(
        key, "split", "cat", "start", "target"
    )


def run_weekly_stream(
    sales: DataFrame, output_dir: str, key: str = "product_group"
) -> DataFrame:
    """Upsert weekly totals of the available stream records into the table in `output_dir`, and return the table."""
    return upsert_aggregates(
        weekly_totals(sales, key, ["ordered", "shipped", "refunded"]),
        [key, WEEK_COL],
        output_dir,
    )


def weekly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five sales amounts per manufacturer and week, filling missing weeks with zeros."""
    return weekly_rollup(
        read_table(spark, data_dir, "daily_sales"), amounts=SALES_AMOUNT_COLUMNS
    )


def weekly_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weekly sales per product group from a stream, including arbitrarily late records."""
    return run_weekly_stream(
        stream_table(spark, data_dir, "daily_sales"),
        new_staging_path(spark, "weekly-sales"),
    )


def sales_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each manufacturer's weekly orders as training and test files for a forecasting service."""
    series = weekly_series(read_table(spark, data_dir, "daily_sales"))
    return export_series(
        series, "manufacturer", "ordered", new_staging_path(spark, "series-export")
    )


def weekly_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly order features: differences, rolling mean, running total, detrended values and calendar regressors."""
    window = series_window(MANUFACTURER_KEYS, WEEK_COL)
    # Compute differences and totals on decimals before casting, so they are exact.
    weekly_df = weekly_rollup(read_table(spark, data_dir, "daily_sales")).select(
        *MANUFACTURER_KEYS,
        WEEK_COL,
        col("ordered").cast("double").alias("ordered"),
        difference("ordered", window).cast("double").alias("diff1"),
        difference("ordered", window, 2).cast("double").alias("diff2"),
        rolling_mean("ordered", window, 4).cast("double").alias("mean4"),
        F.sum("ordered")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("double")
        .alias("running_total"),
        row_number().over(window).alias("position"),
    )
    return weekly_df.withColumns(
        {
            "log10_ordered": log10("ordered"),
            "detrended": coalesce(
                linear_fit_residual("ordered", "position", MANUFACTURER_KEYS), lit(0.0)
            ),
            "iso_week": calendar_parts(WEEK_COL)["iso_week"],
            "month_flags": one_hot_month(WEEK_COL),
        }
    ).drop("position")
