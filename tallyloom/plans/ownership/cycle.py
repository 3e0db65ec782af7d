"""Derive the tables of one monitoring cycle from the holdings and the manually maintained lookup lists."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct, count_if, lit

from tallyloom.functions import all_not_null
from tallyloom.functions.dates import MONTH_NAMES, month_start, period_label
from tallyloom.functions.numbers import finite_or_null, total
from tallyloom.functions.strings import recode
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.ownership import (
    ACCOUNT_KEYS,
    compare_membership,
    is_pooled,
    with_share_of_total,
    flag_tracked_accounts,
)
from tallyloom.operators.packing import assign_batches
from tallyloom.operators.reshape import pivot_periods, string_agg
from tallyloom.runtime import materialize
from tallyloom.sources.snapshots import PERIOD_PATTERN
from tallyloom.sources.tables import get_lookup_list

FLAG_COLUMNS = ["flag_pooled", "flag_threshold", "flag_prior", "tracked"]


@dataclass(frozen=True)
class MonitoringPolicy:
    """Configuration for fund scope, account tracking rules and export batch limits."""

    fund_types: Sequence[str] = ("EQUITY", "VARIABLE")
    single_funds: Sequence[tuple[str, int]] = (("INTERVAL", 3001),)
    renumbered_funds: Mapping[int, int] = field(
        default_factory=lambda: {1901: 1001, 1902: 1002, 2901: 2001}
    )
    pooled_codes: Sequence[int] = (9, 995)
    threshold: float = 0.05
    batch_accounts: int = 60_000
    batch_funds: int = 20

    def in_scope(self, holdings: DataFrame) -> DataFrame:
        """Filter to monitored holdings and add `month`. The filter is applied before funds are renumbered."""
        is_monitored = col("fund_type").isin(*self.fund_types)
        for fund_type, fund in self.single_funds:
            is_monitored |= (col("fund_type") == fund_type) & (col("fund") == fund)
        return holdings.filter(
            all_not_null("fund", "account", "price_date") & is_monitored
        ).withColumns(
            {
                "fund": recode("fund", self.renumbered_funds),
                "month": month_start("price_date"),
                "shares": finite_or_null("shares"),
            }
        )


def report_months(report_date: date) -> dict[date, str]:
    """Map the 13 months through `report_date` to month names, prefixing the earliest with `py_` (prior year)."""
    end_index = 12 * report_date.year + report_date.month - 1
    return {
        date(index // 12, index % 12 + 1, 1): ("py_" if index == end_index - 12 else "")
        + MONTH_NAMES[index % 12]
        for index in range(end_index - 12, end_index + 1)
    }


class MonitoringCycle:
    """A monitoring cycle as of the latest in-scope holding date. Shared intermediate tables are materialized once.

    `prior` holds the accounts tracked a year earlier and defaults to the manually maintained list. Holdings are
    scanned once and materialized at monthly grain. Set `funds_only` to skip this if no account-level output is needed.
    """

    def __init__(
        self,
        holdings: DataFrame,
        lookup_lists: DataFrame,
        policy: MonitoringPolicy = MonitoringPolicy(),
        prior: DataFrame | None = None,
        funds_only: bool = False,
    ):
        self.holdings = policy.in_scope(holdings)
        self.lists = lookup_lists
        self.policy = policy
        self.prior = prior
        row_metrics = {
            "n_rows": lit(1),
            "pooled": is_pooled("holder_code", policy.pooled_codes),
        }
        self._rows = self.holdings.withColumns(row_metrics)
        if not funds_only:
            monthly_holdings = self._rows.groupBy(
                *ACCOUNT_KEYS, "month", "fund_type", "name1"
            ).agg(
                F.max("price_date").alias("price_date"),
                F.sum("n_rows").alias("n_rows"),
                total("shares").alias("shares"),
                bool_and("pooled").alias("pooled"),
            )
            self._rows = materialize(monthly_holdings)

    @cached_property
    def _calendar(self) -> Row:
        return self._rows.agg(
            F.max("price_date").alias("last_date"),
            count_distinct("month").alias("n_months"),
        ).first()

    @property
    def cycle_date(self) -> date | None:
        """The latest in-scope price date, or None if no holdings are in scope."""
        return self._calendar.last_date

    @property
    def _date_column(self) -> Column:
        return lit(self.cycle_date).cast("date")

    def _listed(self, list_name: str, shift_years: int = 0) -> DataFrame:
        return get_lookup_list(self.lists, list_name).filter(
            month_start("as_of") == month_start(self._date_column, shift_years)
        )

    @property
    def _funds(self) -> DataFrame:
        # min() on a string column forces a sort-based aggregation, so pre-aggregate without it first.
        totals_by_type = self._rows.groupBy("fund", "fund_type").agg(
            F.sum("n_rows").alias("n"), total("shares").alias("held")
        )
        return totals_by_type.groupBy("fund").agg(
            F.min("fund_type").alias("fund_type"),
            F.sum("n").alias("n_rows"),
            F.sum("held").alias("total_shares"),
        )

    @cached_property
    def roster_check(self) -> DataFrame:
        """Comparison of the funds in the data with the roster. `gate_passed` is false if a roster fund has no data."""
        statuses = ("both", "data_only", "roster_only")
        funds = materialize(
            compare_membership(self._funds, self._listed("roster"), "fund", statuses)
        )
        quality_gate = funds.agg(
            (count_if(col("status") == "roster_only") == 0).alias("gate_passed")
        )
        return join_group_summary(funds.fillna({"n_rows": 0}), quality_gate).select(
            "fund",
            self._date_column.alias("cycle_date"),
            *["status", "fund_type", "n_rows", "total_shares", "gate_passed"],
        )

    @property
    def churn(self) -> DataFrame:
        """Funds that are new or discontinued relative to the prior year's roster."""
        statuses = ("Continued", "New", "Discontinued")
        funds = compare_membership(
            self._funds, self._listed("roster", -1), "fund", statuses
        )
        return funds.filter(col("status") != "Continued").select(
            "fund",
            "status",
            "fund_type",
            self._date_column.alias("cycle_date"),
            period_label(self._date_column, PERIOD_PATTERN, -1).alias("prior_period"),
        )

    @cached_property
    def positions(self) -> DataFrame:
        """Each account's share count and ownership share of the fund, for the months in which it has data."""
        monthly_positions = self._rows.groupBy(*ACCOUNT_KEYS, "month").agg(
            total("shares").alias("shares"), bool_and("pooled").alias("pooled")
        )
        return with_share_of_total(
            materialize(monthly_positions), ["fund", "month"], "shares", "fund_shares"
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """Each account's maximum ownership share and tracking flags."""
        prior_tracked = (
            self._listed("tracked", -1) if self.prior is None else self.prior
        )
        flagged = flag_tracked_accounts(
            self.positions,
            prior_tracked,
            self._calendar.n_months,
            self.policy.threshold,
        )
        return materialize(
            flagged.select(
                *ACCOUNT_KEYS,
                self._date_column.alias("cycle_date"),
                "max_share",
                *FLAG_COLUMNS,
            )
        )

    @cached_property
    def batches(self) -> DataFrame:
        """The export batch assigned to each fund."""
        return materialize(assign_export_batches(self._rows, self.policy))

    def report(self, report_date: date) -> DataFrame:
        """Build one row per account with its name, batch, 13 months of share counts and ownership shares, and flags."""
        value_columns = {"shares": "shares", "pct": "share"}
        pivoted = pivot_periods(
            self.positions,
            ACCOUNT_KEYS,
            "month",
            value_columns,
            report_months(report_date),
        )
        account_names = self._rows.groupBy(*ACCOUNT_KEYS).agg(
            F.min("name1").alias("account_name")
        )
        report_rows = pivoted.join(account_names, ACCOUNT_KEYS).join(
            self.accounts, ACCOUNT_KEYS
        )
        return join_lookup(
            report_rows, self.batches.select("fund", "batch"), ["fund"]
        ).select(
            *ACCOUNT_KEYS,
            "account_name",
            "batch",
            *pivoted.drop(*ACCOUNT_KEYS).columns,
            *FLAG_COLUMNS,
        )

    @property
    def rollforward(self) -> DataFrame:
        """Tracked accounts with all their names, used as the prior list for next year's cycle."""
        tracked_keys = self.accounts.filter(col("tracked") == 1).select(*ACCOUNT_KEYS)
        return (
            join_lookup(self._rows, tracked_keys, ACCOUNT_KEYS, "left_semi")
            .groupBy(*ACCOUNT_KEYS)
            .agg(
                self._date_column.alias("as_of"),
                period_label(self._date_column, PERIOD_PATTERN, 1).alias("for_period"),
                string_agg("name1").alias("names"),
                total("shares").alias("shares"),
            )
        )


def assign_export_batches(
    in_scope_holdings: DataFrame, policy: MonitoringPolicy
) -> DataFrame:
    """Assign funds to spreadsheet-sized batches by fund type and number, without splitting a fund."""
    accounts = in_scope_holdings.select(*ACCOUNT_KEYS, "fund_type").distinct()
    funds = accounts.groupBy("fund").agg(
        F.min("fund_type").alias("fund_type"),
        count_distinct("account").alias("n_accounts"),
    )
    batched_funds = assign_batches(
        funds,
        "fund_type",
        "fund",
        "n_accounts",
        policy.batch_accounts,
        policy.batch_funds,
    )
    return batched_funds.select(
        *["fund", "fund_type", "n_accounts", "batch"],
        col("running_weight").alias("running_accounts"),
        col("running_items").alias("running_funds"),
    )
