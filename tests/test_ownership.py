"""Tests for the ownership monitoring cycle, using data small enough to verify by hand."""

import random
from datetime import date
from pathlib import Path

import pytest

from tallyloom.operators.packing import assign_batches
from tallyloom.plans.ownership.cycle import MonitoringCycle, report_months
from tallyloom.plans.ownership.monitoring import (
    fund_holder_counts_approx,
    run_monitoring,
    run_yearly_cycles,
)
from tallyloom.runtime import ControlCheckError, create_local_df
from tallyloom.sources.snapshots import read_period
from tallyloom.sources.tables import read_table
from tests.helpers import assert_rows_equal, query_pandas, make_table_df, get_query_plan

YEAR_END = date(2021, 12, 31)


def make_holding(account, holder_code, shares, **overrides) -> dict:
    defaults = {"fund": 1001, "price_date": YEAR_END, "fund_type": "EQUITY"}
    return (
        defaults
        | {"account": account, "holder_code": holder_code, "shares": shares}
        | overrides
    )


# One fund with 100 shares. Accounts 1 and 5 are pooled; account 2 is only partly pooled and holds exactly 5%.
HOLDINGS = [
    make_holding(1, 9, 60),
    make_holding(2, 9, 3, name1="b"),
    make_holding(2, None, 2, name1="B", fund=1901),
    make_holding(3, 1, 4, name1="other"),
    make_holding(3, 1, float("nan")),
    make_holding(4, 1, 1),
    make_holding(5, 9, 20),
    make_holding(5, 995, 10),
    make_holding(6, 1, 500, fund_type="MONEY"),
    make_holding(None, 1, 500),
]
LOOKUP_ROWS = [
    *[
        {
            "list_name": "tracked",
            "as_of": date(2020, 12, 1),
            "fund": 1001,
            "account": account,
        }
        for account in (1, 4, 4)
    ],
    {"list_name": "tracked", "as_of": date(2019, 12, 31), "fund": 1001, "account": 3},
    *[
        {"list_name": "roster", "as_of": YEAR_END, "fund": fund}
        for fund in (1001, 7777, None)
    ],
]


def make_input_tables(spark, holdings=HOLDINGS):
    return make_table_df(spark, "holdings", holdings), make_table_df(
        spark, "lookup_lists", LOOKUP_ROWS
    )


def test_monitoring_cycle_is_idempotent(spark, output):
    for _ in range(2):
        outputs = run_monitoring(spark, *make_input_tables(spark), output)
        flags = outputs["accounts"].select(
            "account", "flag_pooled", "flag_threshold", "flag_prior", "tracked"
        )
        assert_rows_equal(
            flags,
            [
                (1, 1, 1, 1, 0),
                (2, 0, 1, 0, 1),
                (3, 0, 0, 0, 0),
                (4, 0, 0, 1, 1),
                (5, 1, 1, 0, 0),
            ],
        )
        history = outputs["fund_history"].select("fund", "status", "gate_passed")
        assert_rows_equal(
            history, [(1001, "both", False), (7777, "roster_only", False)]
        )
        assert_rows_equal(
            outputs["prior_tracked"].drop("fund", "as_of"),
            [(2, "2022.12", "B,b", 5.0), (4, "2022.12", "", 1.0)],
        )
        assert read_period(
            spark, f"{output}/snapshots/holdings", "2022.12", years_back=1
        ).count() == len(HOLDINGS)
        assert (
            spark.read.csv(f"{output}/extracts/report/batch=1", header=True).count()
            == 5
        )


def test_strict_mode_raises_on_missing_fund_and_writes_no_output(spark, output):
    with pytest.raises(ControlCheckError, match="7777"):
        run_monitoring(spark, *make_input_tables(spark), output, strict=True)
    assert not Path(output).exists()


def test_missing_month_counts_as_zero_share(spark):
    november = date(2021, 11, 3)
    rows = [
        make_holding(1, 1, -1),
        make_holding(2, 1, -1),
        make_holding(3, 1, 12),
        make_holding(2, 1, -1, price_date=november),
        make_holding(3, 1, 3, price_date=november),
    ]
    assert_rows_equal(
        MonitoringCycle(*make_input_tables(spark, rows)).accounts.select(
            "account", "max_share"
        ),
        [(1, 0.0), (2, -0.1), (3, 1.5)],
    )


def test_report_columns_are_derived_from_report_date():
    months = report_months(date(2023, 3, 15))
    assert len(set(months.values())) == 13
    assert [
        months[date(2022, 3, 1)],
        months[date(2022, 4, 1)],
        months[date(2023, 3, 1)],
    ] == ["py_mar", "apr", "mar"]


def test_new_batch_starts_on_weight_limit_item_limit_or_group_change(spark):
    funds = [
        ("X", 1, 30_000),
        ("X", 2, 29_999),
        ("X", 3, 1),
        ("X", 4, 70_000),
        *[("Y", fund, 5) for fund in range(5, 9)],
    ]
    funds_df = spark.createDataFrame(
        funds[::-1], "kind string, fund int, accounts bigint"
    )
    batched_df = assign_batches(
        funds_df, "kind", "fund", "accounts", 60_000, 3
    ).orderBy("fund")
    assert [row.batch for row in batched_df.collect()] == [1, 1, 2, 3, 4, 4, 4, 5]


@pytest.mark.parametrize(
    ("item_limit", "block_items"), [(1, 9), (6, 1), (6, 17), (500, 1)]
)
def test_blockwise_batching_matches_sequential_reference(
    spark, item_limit, block_items
):
    rng = random.Random(block_items)
    funds = sorted(
        (rng.choice("XXXXYZ"), fund, rng.choice([0, 0, 1, 5, 20, 50, 99, 250]))
        for fund in range(409)
    )
    expected = []
    prev_kind = None
    weight = 0
    count = 0
    batch = 0
    for kind, fund, accounts in funds:
        if kind != prev_kind or count == item_limit or weight + accounts >= 100:
            prev_kind = kind
            weight = 0
            count = 0
            batch = batch + 1
        weight, count = weight + accounts, count + 1
        expected.append((kind, fund, accounts, weight, count, batch))
    funds_df = create_local_df(
        spark, funds[::-1], "kind string, fund int, accounts bigint"
    )
    assert_rows_equal(
        assign_batches(
            funds_df, "kind", "fund", "accounts", 100, item_limit, block_items
        ),
        expected,
    )


def test_approx_holder_counts_are_within_tolerance(spark, large):
    exact = query_pandas(
        large,
        """SELECT fund, coalesce(month, 'all') AS year_month, count(*) AS n_rows, count(DISTINCT account) AS exact
           FROM (SELECT *, strftime(price_date, '%Y_%m') AS month FROM holdings WHERE fund + account IS NOT NULL)
           WHERE month IS NOT NULL GROUP BY fund, ROLLUP (month)""",
    )
    merged = (
        fund_holder_counts_approx(spark, large).toPandas().merge(exact, how="outer")
    )
    assert len(merged) == len(exact)
    assert ((merged.n_accounts - merged.exact).abs() <= 0.05 * merged.exact).all()


def test_strict_mode_saves_every_missing_fund(spark, output):
    roster = [
        {"list_name": "roster", "as_of": YEAR_END, "fund": fund} for fund in range(30)
    ]
    with pytest.raises(ControlCheckError, match="30 rows") as exc_info:
        run_monitoring(
            spark,
            make_input_tables(spark)[0],
            make_table_df(spark, "lookup_lists", roster),
            output,
            strict=True,
        )
    assert sorted(
        row.fund for row in spark.read.parquet(exc_info.value.path).collect()
    ) == list(range(30))


def test_cycle_outputs_do_not_rescan_holdings(spark, medium):
    cycle = MonitoringCycle(
        read_table(spark, medium, "holdings"), read_table(spark, medium, "lookup_lists")
    )
    cycle.holdings = None
    for df in (
        cycle.roster_check,
        cycle.churn,
        cycle.report(YEAR_END),
        cycle.rollforward,
    ):
        assert "holdings.parquet" not in get_query_plan(df)


def make_year_end_holdings(shares_by_year: dict[int, tuple]) -> list[dict]:
    return [
        make_holding(account, 1, shares, price_date=date(year, 12, 31))
        for year, account_shares in shares_by_year.items()
        for account, shares in enumerate(account_shares, start=1)
    ]


def test_next_year_uses_only_saved_tracked_accounts(spark, output):
    run_monitoring(
        spark,
        *make_input_tables(spark, make_year_end_holdings({2020: (1, 50, 48, 1)})),
        output,
    )
    accounts = run_monitoring(
        spark,
        *make_input_tables(spark, make_year_end_holdings({2021: (1, 1, 97, 1)})),
        output,
    )["accounts"]
    assert_rows_equal(
        accounts.select("account", "flag_prior", "tracked"),
        [(1, 0, 0), (2, 1, 1), (3, 1, 1), (4, 0, 0)],
    )


@pytest.mark.parametrize("runs", [[None], [{2020}, {2021, 2022}, {2024}]])
def test_yearly_cycles_carry_forward_tracking_until_a_year_is_missing(
    spark, output, runs
):
    shares = (1, 1, 1, 97)
    inputs = make_input_tables(
        spark,
        make_year_end_holdings(
            {2020: (1, 9, 1, 89), 2021: shares, 2022: shares, 2024: shares}
        ),
    )
    rows = [
        row
        for years in runs
        for row in run_yearly_cycles(spark, *inputs, output, years=years).collect()
    ]
    flags = {
        (row.period, row.account): (row.flag_threshold, row.flag_prior)
        for row in rows
        if row.tracked
    }
    assert len(rows) == 16 and flags == {
        **{("2020.12", 2): (1, 0), ("2020.12", 3): (0, 1), ("2020.12", 4): (1, 0)},
        **{("2021.12", 2): (1, 1), ("2021.12", 3): (0, 1), ("2021.12", 4): (1, 1)},
        **{
            ("2022.12", 2): (0, 1),
            ("2022.12", 3): (0, 1),
            ("2022.12", 4): (1, 1),
            ("2024.12", 4): (1, 0),
        },
    }
