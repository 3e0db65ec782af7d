"""Classical seasonal decomposition of long-format series, implemented entirely with window functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from tallyloom.operators.series.shaping import series_window

MODELS = ("additive", "multiplicative")


def seasonal_decompose(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    period: int,
    models: Sequence[str] = MODELS,
    min_periods: int = 3,
) -> DataFrame:
    """Decompose each series into `trend`, `seasonal` and `residual`, returning one row per point and `model`.

    Series shorter than `min_periods` full periods are dropped; `min_periods` must be at least 2. The multiplicative
    model requires positive values and trends.
    """
    components_df = _decompose(
        _index_series(df, keys, time_col, min_periods * period, models),
        keys,
        value_col,
        period,
    )
    residual = _remove_component(col("_detrended"), col("seasonal"))
    return components_df.select(
        *keys,
        "model",
        *df.drop(*keys).columns,
        "trend",
        "seasonal",
        residual.alias("residual")
    )


def seasonal_adjust(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    period: int,
    models: Sequence[str] = MODELS,
    min_periods: int = 3,
) -> DataFrame:
    """Remove the trend to get `detrended`, then decompose that and remove its seasonal component to get `adjusted`."""
    first_pass_df = _decompose(
        _index_series(df, keys, time_col, min_periods * period, models),
        keys,
        value_col,
        period,
    )
    second_pass_df = _decompose(
        first_pass_df.withColumnRenamed("_detrended", "detrended"),
        keys,
        "detrended",
        period,
    )
    adjusted = _remove_component(col("detrended"), col("seasonal"))
    return second_pass_df.select(
        *keys, "model", *df.drop(*keys).columns, "detrended", adjusted.alias("adjusted")
    )


def _index_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    min_length: int,
    models: Sequence[str],
) -> DataFrame:
    indexed_df = df.select(
        "*",
        (row_number().over(series_window(keys, time_col)) - 1).alias("_position"),
        count("*").over(Window.partitionBy(*keys)).alias("_length"),
    )
    return indexed_df.filter(col("_length") >= min_length).withColumn(
        "model", explode(lit(list(models)))
    )


def _remove_component(value: Column, component: Column) -> Column:
    return when(col("model") == "additive", value - component).otherwise(
        try_divide(value, component)
    )


def _decompose(
    df: DataFrame, keys: Sequence[str], value_col: str, period: int
) -> DataFrame:
    full_window = Window.partitionBy(*keys, "model")
    position = col("_position")
    half_period = period // 2

    # Centred moving average over one period, null near the edges. For an even period, both endpoints get half weight.
    ordered_window = full_window.orderBy(position)
    endpoint_sum = lag(value_col, half_period).over(ordered_window) + lead(
        value_col, half_period
    ).over(ordered_window)
    moving_avg = (
        F.sum(value_col).over(ordered_window.rowsBetween(-half_period, half_period))
        - endpoint_sum * (0 if period % 2 else 0.5)
    ) / period

    def extrapolate_trend(edge_distance: Column) -> Column:
        edge_avg = when(edge_distance < half_period + period, col("_average"))
        coefficients = regr_intercept(edge_avg, edge_distance).over(
            full_window
        ), regr_slope(edge_avg, edge_distance).over(full_window)
        return when(
            edge_distance < half_period,
            coefficients[0] + coefficients[1] * edge_distance,
        )

    trend = coalesce(
        "_average",
        extrapolate_trend(position),
        extrapolate_trend(col("_length") - 1 - position),
    )
    phase_window = Window.partitionBy(*keys, "model", "_phase")
    is_valid = (col("model") == "additive") | (
        F.min(least(value_col, "trend")).over(full_window) > 0
    )
    seasonal_mean = (
        F.sum(col("_phase_mean") / col("_phase_size")).over(full_window) / period
    )
    return (
        df.withColumn("_average", moving_avg)
        .withColumn("trend", trend)
        .withColumns(
            {
                "_detrended": _remove_component(col(value_col), col("trend")),
                "_phase": position % period,
            }
        )
        .withColumns(
            {
                "_phase_mean": avg("_detrended").over(phase_window),
                "_phase_size": count("*").over(phase_window),
            }
        )
        .withColumns(
            {
                "seasonal": _remove_component(col("_phase_mean"), seasonal_mean),
                "_usable": is_valid,
            }
        )
        .filter("_usable")
    )
