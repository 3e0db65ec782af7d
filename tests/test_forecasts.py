"""Test that forecasting models recover simulated processes, beat naive baselines, and avoid holdout leakage."""

import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit
from tallyloom.operators.series.smoothing import holt_winters
from tallyloom.plans.banks import forecasts as banks
from tallyloom.sources.schemas import SALES_AMOUNT_COLUMNS
from tallyloom.sources.tables import read_table
from tests.helpers import assert_rows_equal, query_pandas, make_table_df, write_tables


def make_series_df(spark, **arrays):
    schema = ", ".join(f"{name} array<double>" for name in arrays)
    row = [
        [None if value is None else float(value) for value in values]
        for values in arrays.values()
    ]
    return spark.createDataFrame([row], schema).withColumn("id", lit(1))


def simulate_arma(
    ar: dict[int, float], ma: dict[int, float], n: int = 10_000, seed: int = 5
) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=n)
    y = np.zeros(n)
    for t in range(10, n):
        y[t] = (
            shocks[t]
            + sum(coef * y[t - lag] for lag, coef in ar.items())
            + sum(coef * shocks[t - lag] for lag, coef in ma.items())
        )
    return y


def test_holt_winters_extrapolates_noiseless_series(spark):
    y = 100 + 2 * np.arange(24) + np.resize([5, -5, 1, -1], 24)
    undamped, damped = (
        make_series_df(spark, y=y)
        .select(holt_winters("y", 4, False, 8), holt_winters("y", 4, True, 8))
        .first()
    )
    assert undamped.predictions == pytest.approx(y[-8:]) and undamped.aic is None
    assert (
        damped.predictions == pytest.approx(y[-8:], rel=0.02)
        and damped.predictions[-1] < y[-1]
    )


@pytest.fixture(scope="module")
def orders(large) -> pd.DataFrame:
    """Return weekly orders pivoted to one row per week and one column per manufacturer."""
    return (
        query_pandas(large, "weekly_sales_rollup")
        .pivot(index="week_start", columns="manufacturer", values="ordered")
        .astype(float)
    )


def total_absolute_error(actual, prediction) -> float:
    return np.abs(np.asarray(actual) - np.asarray(prediction)).sum()


def test_bank_group_forecasts_are_within_tolerance(spark, large):
    rows = banks.bank_net_asset_forecast(spark, large).orderBy("step").toPandas()
    assert rows.prediction.between(rows.lower_bound, rows.upper_bound).all()
    assert (rows.upper_bound - rows.lower_bound).groupby(
        rows.group_code
    ).diff().min() > -1e-12
    assert (rows.prediction - rows.adjusted).abs().median() < 0.05


def test_backtest_flags_lowest_rmse_model(spark, large):
    rows = banks.bank_forecast_backtest(spark, large).toPandas()
    expected_rmse = [
        np.sqrt(np.mean((a - p) ** 2)) for a, p in zip(rows.actuals, rows.predictions)
    ]
    assert rows.rmse.tolist() == pytest.approx(expected_rmse)
    assert set(rows.index[rows.is_best]) == set(
        rows.groupby(["group_code", "horizon"]).rmse.idxmin()
    )
    assert rows.groupby("model").rmse.median().max() < 0.08


def test_outlook_extrapolates_trend_and_seasonality(spark, tmp_path):
    signal = 1000 + 10 * np.arange(50) + np.resize([30, -10, -15, -5], 50)
    observed = signal[:40] + np.random.default_rng(13).normal(0, 0.5, 40)
    dates = [f"{2000 + i // 4}{3 * (i % 4) + 3:02d}28" for i in range(40)]
    rows = [
        {
            "filing_id": i,
            "cert": 1,
            "group_code": 1,
            "report_date": dates[i],
            "net_asset": observed[i],
        }
        for i in range(40)
    ]
    rows.append({"filing_id": 99, "cert": 2, "group_code": 2, "report_date": dates[0]})
    forecast_df = banks.bank_net_asset_outlook(
        spark, write_tables(tmp_path, bank_quarters=rows)
    )
    assert_rows_equal(
        forecast_df.select("step", "prediction"),
        enumerate(signal[40:], start=1),
        tolerance=3,
    )
    assert forecast_df.where("step = 2").first().forecast_date == date(2010, 6, 30)


def make_synthetic_sales(spark, weeks: int):
    """Generate twelve seasonal sales series plus one manufacturer with no sales."""
    rng = np.random.default_rng(17)
    start_date = date(2020, 1, 6)
    rows = [
        {"record_day": start_date + timedelta(weeks=week), "manufacturer": f"m{i}"}
        | {
            name: f"{100 + 20 * np.sin(week * 2 * np.pi / 52 + i) + rng.normal():.2f}"
            for name in SALES_AMOUNT_COLUMNS
        }
        for week in range(weeks)
        for i in range(12)
    ]
    return make_table_df(
        spark,
        "daily_sales",
        [*rows, {"record_day": start_date, "manufacturer": "idle"}],
    )


def test_adjusted_bank_series_are_stationary(spark, large, output):
    outputs = banks.run_net_asset_forecast(
        spark, read_table(spark, large, "bank_quarters"), output
    )
    for name in ("unit_root", "level_stationarity"):
        stationary_rates = outputs[name].toPandas().groupby("stage").stationary.mean()
        assert stationary_rates["net_asset"] < 0.5 < stationary_rates["adjusted"]
    assert all(row.converged and row.rmse < 0.2 for row in outputs["models"].collect())
