"""Forecasts of each group's median net assets, after multiplicative trend and seasonal adjustment."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, array_max, col, last_day, size

from tallyloom.functions import all_not_null
from tallyloom.operators.series.accuracy import backtest, forecast_metrics
from tallyloom.operators.series.arima import (
    Order,
    arima_grid_search,
    holdout_rows,
    sarimax_forecast,
)
from tallyloom.operators.series.diagnostics import adf_test, granger_matrix, kpss_test
from tallyloom.operators.series.seasonal import seasonal_adjust
from tallyloom.operators.series.shaping import (
    pack_series,
    pad_with_nulls,
    drop_last_points,
)
from tallyloom.operators.series.smoothing import holt_winters
from tallyloom.plans.banks.filings import (
    DATE_COL,
    GROUP_COL,
    group_medians,
    read_filings,
)
from tallyloom.plans.banks.trends import HOLDOUT_QUARTERS, MIN_FORECAST_POINTS, QUARTERS
from tallyloom.runtime import repartition_across_cores, materialize, new_staging_path
from tallyloom.sources.schemas import FILINGS_SCHEMA
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input

GROUP_ARIMA_ORDER = Order(0, 1, 3, 1, 0, 1, QUARTERS)
BACKTEST_ARIMA_ORDER = Order(0, 1, 3, 1, 0, 0, QUARTERS)
BACKTEST_REGRESSORS = ("deposits", "efficiency")
OUTLOOK_ARIMA_ORDER = Order(0, 1, 1, 0, 1, 1, QUARTERS)
OUTLOOK_QUARTERS = 10


def build_adjusted_group_series(
    filings: DataFrame, regressors: Sequence[str] = ()
) -> DataFrame:
    """Pack median `net_asset`, its `adjusted` values and regressor medians into arrays, for groups with enough dates."""
    medians = (
        group_medians(filings, ["net_asset", *regressors])
        .filter(all_not_null("net_asset"))
        .drop("n_banks")
    )
    adjusted_df = seasonal_adjust(
        medians, [GROUP_COL], DATE_COL, "net_asset", QUARTERS, ["multiplicative"]
    )
    series = pack_series(
        adjusted_df, [GROUP_COL], DATE_COL, ["net_asset", "adjusted", *regressors]
    )
    return series.filter(size("times") >= MIN_FORECAST_POINTS)


def run_net_asset_forecast(
    spark: SparkSession,
    filings: Source,
    output: str,
    order: Order = GROUP_ARIMA_ORDER,
    holdout: int = HOLDOUT_QUARTERS,
) -> Outputs:
    """Write the `forecast`, per-group fit summaries (`models`), and `unit_root` and `level_stationarity` tests.

    The tests run on each series both before and after adjustment.
    """
    series = repartition_across_cores(
        build_adjusted_group_series(read_input(spark, filings, FILINGS_SCHEMA))
    )
    fitted_df = materialize(
        series.withColumn("forecast", sarimax_forecast("adjusted", order, holdout))
    )
    forecast = holdout_rows(
        fitted_df,
        [GROUP_COL],
        holdout,
        0.95,
        report_date="times",
        median_net_asset="net_asset",
        adjusted="adjusted",
    ).select(
        GROUP_COL,
        DATE_COL,
        "step",
        "median_net_asset",
        "adjusted",
        "prediction",
        "lower_bound",
        "upper_bound",
    )
    fit_summaries = fitted_df.select(
        GROUP_COL,
        "forecast.model",
        "forecast.coefficients",
        "forecast.aic",
        "forecast.converged",
    )
    rmse_df = forecast_metrics(forecast, [GROUP_COL], actual="adjusted").select(
        GROUP_COL, "rmse"
    )
    series_by_stage = fitted_df.unpivot(
        GROUP_COL, ["net_asset", "adjusted"], "stage", "values"
    )
    return write_outputs(
        output,
        forecast=forecast,
        models=fit_summaries.join(rmse_df, GROUP_COL, "left"),
        unit_root=adf_test(series_by_stage, [GROUP_COL, "stage"], "values"),
        level_stationarity=kpss_test(series_by_stage, [GROUP_COL, "stage"], "values"),
    )


def bank_net_asset_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last eight quarters of each group's adjusted median net assets with seasonal ARIMA."""
    return run_net_asset_forecast(
        spark, read_filings(spark, data_dir), new_staging_path(spark, "net-assets")
    )["forecast"]


def bank_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 256 seasonal ARIMA orders on each group's training quarters, reporting each AIC and the best order."""
    series = build_adjusted_group_series(read_filings(spark, data_dir))
    train_df = series.withColumn(
        "adjusted", drop_last_points("adjusted", HOLDOUT_QUARTERS)
    )
    pdq_grid = list(product(range(2), range(2), range(4)))
    orders = [
        Order(*nonseasonal, *seasonal, QUARTERS)
        for nonseasonal, seasonal in product(pdq_grid, pdq_grid)
    ]
    return arima_grid_search(train_df, [GROUP_COL], "adjusted", orders).drop(
        "converged"
    )


def bank_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three candidate models per group, refitting each at three cut-offs and scoring by holdout error."""
    models = {
        "sarima": lambda horizon: sarimax_forecast(
            "adjusted", BACKTEST_ARIMA_ORDER, horizon
        ),
        "sarimax": lambda horizon: sarimax_forecast(
            "adjusted", BACKTEST_ARIMA_ORDER, horizon, BACKTEST_REGRESSORS
        ),
        "smoothing": lambda horizon: holt_winters("adjusted", QUARTERS, True, horizon),
    }
    series = build_adjusted_group_series(
        read_filings(spark, data_dir), BACKTEST_REGRESSORS
    )
    return backtest(series, [GROUP_COL], "adjusted", models, horizons=(8, 4, 2))


def bank_net_asset_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each group's median net assets for ten quarters after its last filing, with a 95% prediction interval."""
    medians = group_medians(read_filings(spark, data_dir), ["net_asset"]).filter(
        all_not_null("net_asset")
    )
    series = pack_series(medians, [GROUP_COL], DATE_COL, ["net_asset"]).filter(
        size("times") >= MIN_FORECAST_POINTS
    )
    forecast = sarimax_forecast(
        pad_with_nulls("net_asset", OUTLOOK_QUARTERS),
        OUTLOOK_ARIMA_ORDER,
        OUTLOOK_QUARTERS,
    )
    fitted_df = repartition_across_cores(series).withColumns(
        {"last_date": array_max("times"), "forecast": forecast}
    )
    forecast_df = holdout_rows(
        fitted_df, [GROUP_COL, "last_date"], OUTLOOK_QUARTERS, 0.95
    )
    return forecast_df.withColumn(
        "forecast_date", last_day(add_months("last_date", 3 * col("step")))
    )


def bank_granger_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each group's deposits or efficiency Granger-cause its net assets at a one-quarter lag."""
    columns = ["net_asset", *BACKTEST_REGRESSORS]
    series = pack_series(
        group_medians(read_filings(spark, data_dir), columns).dropna(),
        [GROUP_COL],
        DATE_COL,
        columns,
    )
    test_results = granger_matrix(series, [GROUP_COL], columns, max_lag=1).filter(
        col("effect") == "net_asset"
    )
    return test_results.select(
        GROUP_COL,
        "cause",
        col("chi2_lag1").alias("chi2"),
        col("min_p").alias("p_value"),
    )
