"""Tests for the supplementary tables written by the rental market report."""

from tallyloom.plans.rentals.market import run_market_report
from tallyloom.sources.tables import read_table
from tests.helpers import assert_rows_equal, query_pandas


def test_daily_prices_match_mean_nightly_price_per_date(spark, medium, output):
    tables = [read_table(spark, medium, name) for name in ("listings", "listing_days")]
    calendar = query_pandas(medium, "priced_calendar")
    expected = (
        calendar.night_price.astype(float).groupby(calendar.stay_date).mean().dropna()
    )
    assert_rows_equal(
        run_market_report(spark, *tables, output)["daily_prices"].dropna(),
        expected.items(),
    )
