"""Run a monitoring cycle: roster validation, extracts, control checks and snapshots."""

from collections.abc import Container
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    last_day,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.dates import month_start, period_label
from tallyloom.functions.numbers import safe_ratio, total
from tallyloom.operators.columns import union_by_name
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.ownership import ACCOUNT_KEYS
from tallyloom.operators.reconciliation import check_grain, assert_all_rows
from tallyloom.plans.ownership.cycle import (
    MonitoringCycle,
    MonitoringPolicy,
    assign_export_batches,
)
from tallyloom.runtime import (
    map_concurrently,
    materialize,
    new_staging_path,
    run_concurrently,
)
from tallyloom.sources import schemas
from tallyloom.sources.sinks import Outputs, write_partitioned_csv, write_outputs
from tallyloom.sources.snapshots import (
    append_if_absent,
    read_period_if_exists,
    format_period,
    read_period,
    shift_period,
    write_period,
)
from tallyloom.sources.tables import Source, read_input, read_table

REPORT_DATE = date(2021, 12, 31)
SKETCH_RELATIVE_ERROR = 0.02


def check_roster(
    cycle: MonitoringCycle, output: str, strict: bool = False
) -> DataFrame:
    """Append the roster check to `fund_history`, once per cycle, and return the full history.

    In strict mode, a roster fund with no data fails the job before the write, so a corrected rerun can be recorded.
    """
    if strict:
        funds = cycle.roster_check.select("fund", "status")
        assert_all_rows(
            funds,
            col("status") != "roster_only",
            "funds on the roster have no holdings",
        )
    return append_if_absent(cycle.roster_check, f"{output}/fund_history", "cycle_date")


def write_extracts(cycle: MonitoringCycle, report_date: date, output: str) -> Outputs:
    """Write `report` and `batch_sizes`, and export the funds, names and report as CSV partitioned by batch."""
    spark = cycle.holdings.sparkSession
    batches, _ = run_concurrently(spark, lambda: cycle.batches, lambda: cycle.accounts)
    batch_sizes = batches.groupBy("batch").agg(
        count("*").alias("n_funds"), F.sum("n_accounts").alias("n_accounts")
    )
    outputs = write_outputs(
        output, report=cycle.report(report_date), batch_sizes=batch_sizes
    )
    extracts = {
        "funds": batches,
        "names": outputs["report"].select(*ACCOUNT_KEYS, "account_name", "batch"),
        "report": outputs["report"],
    }
    map_concurrently(
        spark,
        lambda name: write_partitioned_csv(
            extracts[name], "batch", f"{output}/extracts/{name}"
        ),
        extracts,
    )
    return outputs


def save_rollforward(cycle: MonitoringCycle, output: str) -> DataFrame:
    """Write the tracked accounts to `prior_tracked` under next year's period, and read them back."""
    tracked_accounts = cycle.rollforward
    if cycle.cycle_date is None:
        return tracked_accounts
    path = f"{output}/prior_tracked"
    period = shift_period(format_period(cycle.cycle_date), 1)
    write_period(tracked_accounts, path, period, "for_period")
    return read_period(
        tracked_accounts.sparkSession, path, period, column="for_period"
    ).select(*tracked_accounts.columns)


def load_prior_tracked_accounts(
    spark: SparkSession, output: str, cycle_date: date
) -> DataFrame | None:
    """Load the tracked accounts saved by the cycle one year before `cycle_date`, or None if it did not run."""
    return read_period_if_exists(
        spark, f"{output}/prior_tracked", format_period(cycle_date), "for_period"
    )


def run_monitoring(
    spark: SparkSession,
    holdings: Source,
    lookup_lists: Source,
    output: str,
    policy: MonitoringPolicy = MonitoringPolicy(),
    strict: bool = False,
) -> Outputs:
    """Run a full cycle. Reruns are idempotent: each write either overwrites its earlier result or is skipped.

    If the prior year's cycle wrote to the same `output`, its tracked accounts replace the manually maintained list.
    """
    holdings = read_input(spark, holdings, schemas.HOLDINGS_SCHEMA)
    cycle = MonitoringCycle(
        holdings, read_input(spark, lookup_lists, schemas.LOOKUP_LISTS_SCHEMA), policy
    )
    outputs = {"fund_history": check_roster(cycle, output, strict)}
    if cycle.cycle_date is None:
        return outputs | {"accounts": cycle.accounts}
    cycle.prior = load_prior_tracked_accounts(spark, output, cycle.cycle_date)
    outputs |= write_extracts(cycle, cycle.cycle_date, output)
    grain_check = check_grain(cycle.holdings, outputs["report"], ACCOUNT_KEYS)
    assert_all_rows(grain_check, "agrees", "the report loses or repeats accounts")
    snapshot_tasks = [
        partial(
            write_period,
            df,
            f"{output}/snapshots/{name}",
            format_period(cycle.cycle_date),
        )
        for name, df in {
            "holdings": holdings,
            "accounts": cycle.accounts,
            "churn": cycle.churn,
        }.items()
    ]
    prior_tracked, *_ = run_concurrently(
        spark, partial(save_rollforward, cycle, output), *snapshot_tasks
    )
    return outputs | {"accounts": cycle.accounts, "prior_tracked": prior_tracked}


def run_yearly_cycles(
    spark: SparkSession,
    holdings: Source,
    lookup_lists: Source,
    output: str,
    policy: MonitoringPolicy = MonitoringPolicy(),
    years: Container[int] | None = None,
) -> DataFrame:
    """Run one cycle per year, optionally limited to `years`, and return the accounts of all cycles.

    Cycles end in the same calendar month as the latest in-scope holding; years with no data for that month are
    skipped. Each cycle covers its end month and the 12 months before it. The earliest reads its prior list from
    `lookup_lists`; later cycles use only the list saved by the prior year's cycle. Each cycle writes its snapshot
    and next year's prior list.
    """
    holdings = read_input(spark, holdings, schemas.HOLDINGS_SCHEMA)
    lookup_lists = read_input(spark, lookup_lists, schemas.LOOKUP_LISTS_SCHEMA)
    months = policy.in_scope(holdings).agg(sort_array(collect_set("month"))).first()[0]
    end_months = [month for month in months if month.month == months[-1].month]
    results = []
    for end_month in [
        month for month in end_months if years is None or month.year in years
    ]:
        cycle_holdings = holdings.filter(
            col("price_date").between(
                add_months(lit(end_month), -12), last_day(lit(end_month))
            )
        )
        prior_tracked = (
            None
            if end_month == end_months[0]
            else load_prior_tracked_accounts(spark, output, end_month)
            or lookup_lists.limit(0)
        )
        cycle = MonitoringCycle(cycle_holdings, lookup_lists, policy, prior_tracked)
        path = f"{output}/snapshots/accounts"
        snapshot_task = partial(
            write_period, cycle.accounts, path, format_period(end_month)
        )
        run_concurrently(spark, snapshot_task, partial(save_rollforward, cycle, output))
        results.append(read_period(spark, path, format_period(end_month)))
    if not results:
        results = [
            MonitoringCycle(
                holdings.limit(0), lookup_lists, policy
            ).accounts.withColumn("period", lit(""))
        ]
    return union_by_name(results).select("period", *results[0].drop("period").columns)


def _load_cycle(
    spark: SparkSession, data_dir: str, funds_only: bool = False
) -> MonitoringCycle:
    holdings = read_table(spark, data_dir, "holdings")
    lookup_lists = read_table(spark, data_dir, "lookup_lists")
    return MonitoringCycle(holdings, lookup_lists, funds_only=funds_only)


def ownership_monitoring_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the accounts to track: those that reached 5% ownership of a fund in any month, or were tracked last year."""
    holdings = read_table(spark, data_dir, "holdings")
    lookup_lists = read_table(spark, data_dir, "lookup_lists")
    return run_monitoring(
        spark, holdings, lookup_lists, new_staging_path(spark, "monitoring")
    )["accounts"]


def ownership_yearly_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the accounts to track in each yearly cycle, starting from the list saved by the previous cycle."""
    holdings = read_table(spark, data_dir, "holdings")
    lookup_lists = read_table(spark, data_dir, "lookup_lists")
    return run_yearly_cycles(
        spark, holdings, lookup_lists, new_staging_path(spark, "yearly-cycles")
    )


def fund_roster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the funds that have holdings with the cycle's roster, and record the result."""
    return check_roster(
        _load_cycle(spark, data_dir, funds_only=True), new_staging_path(spark, "roster")
    )


def fund_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds that are new or discontinued since the prior year."""
    return _load_cycle(spark, data_dir, funds_only=True).churn


def fund_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign funds of the same type to batches of at most 20 funds and under 60,000 accounts."""
    return assign_export_batches(
        MonitoringPolicy().in_scope(read_table(spark, data_dir, "holdings")),
        MonitoringPolicy(),
    )


def ownership_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cycle's wide report, with one row per account and months pivoted to columns, and export it by batch."""
    return write_extracts(
        _load_cycle(spark, data_dir), REPORT_DATE, new_staging_path(spark, "report")
    )["report"]


def tracking_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save this cycle's tracked accounts, with names and shares, as next year's prior list."""
    return save_rollforward(
        _load_cycle(spark, data_dir), new_staging_path(spark, "rollforward")
    )


def monthly_ownership_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly ownership share of its fund, zero-filling months in which it has no holdings."""
    holdings = MonitoringPolicy().in_scope(read_table(spark, data_dir, "holdings"))
    fund_totals = materialize(
        holdings.groupBy("fund", "month").agg(total("shares").alias("fund_shares"))
    )
    # The number of months per account is bounded, so they fit in one map column and gaps can be filled without a join.
    accounts = (
        holdings.groupBy(*ACCOUNT_KEYS, "month")
        .agg(total("shares").alias("shares"))
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            map_from_entries(collect_list(struct("month", "shares"))).alias("by_month")
        )
    )
    account_months = join_group_summary(
        accounts, fund_totals.agg(collect_set("month").alias("months"))
    )
    account_months = account_months.withColumn("month", explode("months"))
    account_months = account_months.select(
        *ACCOUNT_KEYS, "month", try_element_at("by_month", col("month")).alias("shares")
    )
    zero_filled = join_lookup(account_months, fund_totals, ["fund", "month"]).fillna(
        0.0, ["shares", "fund_shares"]
    )
    return zero_filled.select(
        *ACCOUNT_KEYS,
        period_label("month").alias("year_month"),
        "shares",
        "fund_shares",
        safe_ratio("shares", "fund_shares", default=0).alias("share"),
    )


def fund_holder_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per fund, by month and overall, using HyperLogLog sketches built in one scan."""
    return (
        read_table(spark, data_dir, "holdings")
        .filter(all_not_null("fund", "account", "price_date"))
        .withColumn("month", explode(array(month_start("price_date"), lit(None))))
        .groupBy("fund", "month")
        .agg(
            count("*").alias("n_rows"),
            approx_count_distinct("account", SKETCH_RELATIVE_ERROR).alias("n_accounts"),
        )
        .select(
            "fund",
            coalesce(period_label("month"), lit("all")).alias("year_month"),
            "n_rows",
            "n_accounts",
        )
    )
