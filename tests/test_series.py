"""Tests for time series diagnostics and decomposition against NumPy references that fit each regression separately."""

import math

import numpy as np
import pytest
from tallyloom.operators.series.seasonal import seasonal_decompose
from tallyloom.operators.series.shaping import trend_scan
from tallyloom.plans.banks.forecasts import bank_granger_tests
from tallyloom.sources.schemas import SALES_AMOUNT_COLUMNS
from tests.helpers import assert_rows_equal, query_pandas


def load_weekly_sales(data_dir):
    pdf = query_pandas(data_dir, "weekly_sales_rollup").astype(
        dict.fromkeys(SALES_AMOUNT_COLUMNS, float)
    )
    return pdf.sort_values("week_start").groupby("manufacturer")


def load_quarterly_filings(data_dir):
    return (
        query_pandas(data_dir, "bank_filings_clean")
        .dropna(subset="net_asset")
        .sort_values("report_date")
        .groupby("cert")
    )


def fit_ols(y, *regressors) -> tuple[float, float, np.ndarray]:
    """Fit OLS with an intercept; return the residual sum of squares, first regressor's t-statistic and residuals."""
    design = np.column_stack([*regressors, np.ones(len(y))])
    pseudoinverse = np.linalg.pinv(design)
    residuals = y - design @ (pseudoinverse @ y)
    rss = residuals @ residuals
    std_error = math.sqrt(
        rss / (len(y) - design.shape[1]) * (pseudoinverse[0] @ pseudoinverse[0])
    )
    return rss, pseudoinverse[0] @ y / std_error if std_error else 0.0, residuals


def build_lags(values, n_lags, n_rows):
    return [values[-n_rows - lag : -lag] for lag in range(1, n_lags + 1)]


def acf(values, lag):
    centred = values - values.mean()
    return centred[lag:] @ centred[: len(values) - lag] / (centred @ centred)


def chi_square_tail(x: float, dof: int) -> float:
    if dof <= 0:
        return 0.0
    if dof == 1:
        return math.erfc(math.sqrt(x / 2))
    return chi_square_tail(x, dof - 2) + (x / 2) ** (dof / 2 - 1) * math.exp(
        -x / 2
    ) / math.gamma(dof / 2)


def decompose(y, remove_component):
    n = len(y)
    trend = np.pad(np.convolve(y, np.array([1, 2, 2, 2, 1]) / 8, "valid"), 2)
    trend[:2] = np.polyval(np.polyfit(range(2, 6), trend[2:6], 1), [0, 1])
    trend[-2:] = np.polyval(
        np.polyfit(range(n - 6, n - 2), trend[-6:-2], 1), [n - 2, n - 1]
    )
    if remove_component is np.divide and min(y.min(), trend.min()) <= 0:
        return None
    seasonal_means = np.array(
        [remove_component(y, trend)[phase::4].mean() for phase in range(4)]
    )
    return trend, np.resize(remove_component(seasonal_means, seasonal_means.mean()), n)


@pytest.mark.parametrize("season", [(2, -1, -1), (3, -1, 0, -2)])
def test_decomposition_recovers_known_seasonality(spark, season):
    rows = [(None, t, 2.0 * t - 9 + season[t % len(season)]) for t in range(13)] + [
        ("short", 0, 1.0)
    ]
    series_df = spark.createDataFrame(rows, "id string, t int, y double")
    result_df = seasonal_decompose(series_df, ["id"], "t", "y", len(season)).select(
        "model", "t", "trend", "seasonal", "residual"
    )
    assert_rows_equal(
        result_df,
        [("additive", t, 2.0 * t - 9, season[t % len(season)], 0) for t in range(13)],
    )


def test_trend_scan_reports_no_trend_for_perfect_linear_fit(spark):
    rows = [(slope, t, 0.3 + 0.1 * slope * t) for slope in (0, 1) for t in range(4)]
    result_df = trend_scan(
        spark.createDataFrame(rows, "id int, t int, y double"), ["id"], "t", "y"
    )
    assert_rows_equal(result_df, [(slope, 0, 3, 3, 0.0, 0) for slope in (0, 1)])


def test_bank_granger_tests(spark, data_dir):
    expected = []
    for group_code, rows in (
        query_pandas(data_dir, "bank_quarterly_medians")
        .sort_values("report_date")
        .groupby("group_code")
    ):
        rows = rows.dropna(subset=["net_asset", "deposits", "efficiency"])
        y = rows.net_asset.to_numpy()
        for cause in ("deposits", "efficiency"):
            chi2 = (len(y) - 1) * (
                fit_ols(y[1:], y[:-1])[0] / fit_ols(y[1:], y[:-1], rows[cause][:-1])[0]
                - 1
            )
            expected.append((group_code, cause, chi2, chi_square_tail(chi2, 1)))
    assert_rows_equal(bank_granger_tests(spark, data_dir), expected, tolerance=1e-7)


def test_decomposition_accepts_two_periods_when_min_periods_is_two(spark):
    season = (3, -1, 0, -2)
    series_df = spark.createDataFrame(
        [(1, t, 2.0 * t + season[t % 4]) for t in range(8)], "id int, t int, y double"
    )
    result_df = seasonal_decompose(
        series_df, ["id"], "t", "y", 4, ["additive"], min_periods=2
    )
    assert_rows_equal(
        result_df.select("t", "trend", "seasonal"),
        [(t, 2.0 * t, season[t % 4]) for t in range(8)],
    )
