"""Reconcile invoices and amounts between the ledger and the invoice lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tallyloom.functions import all_not_null
from tallyloom.functions.numbers import MONEY, total
from tallyloom.operators.joins import flag_matches, join_lookup
from tallyloom.operators.reconciliation import (
    compute_match_coverage,
    reconcile_by_key,
    flag_within_tolerance,
)
from tallyloom.plans.receivables.inputs import (
    INVOICE_KEYS,
    LINE_INVOICE_KEYS,
    normalize_keys,
    filter_intra_entity_lines,
)
from tallyloom.runtime import new_staging_path
from tallyloom.sources import schemas
from tallyloom.sources.sinks import Outputs, save
from tallyloom.sources.tables import Source, read_input, read_table

# The ledger has one entity per invoice, which must match both the account and source entity of a line.
LEDGER_KEYS = ("entity", *INVOICE_KEYS)
MATCH_STATUSES = ("both", "ledger_only", "lines_only")
LINE_AMOUNT_COLUMNS = ("amount_due", "price", "tax")


def reconcile(
    ledger: DataFrame,
    lines: DataFrame,
    ledger_keys: Sequence[str] = LEDGER_KEYS,
    line_keys: Sequence[str] = LINE_INVOICE_KEYS,
) -> DataFrame:
    """Join ledger and lines on keys paired by position, and check three candidate line totals against the balance."""
    aliased_keys = [
        col(ledger_key).alias(line_key)
        for ledger_key, line_key in zip(ledger_keys, line_keys, strict=True)
    ]
    ledger = normalize_keys(ledger, ledger_keys).select(*aliased_keys, "outstanding")
    reconciled = reconcile_by_key(
        ledger,
        normalize_keys(lines, line_keys),
        line_keys,
        ["outstanding"],
        LINE_AMOUNT_COLUMNS,
        MATCH_STATUSES,
    )
    candidate_amounts = {
        "ties_due": "amount_due",
        "ties_price_tax": col("price") + col("tax"),
        "ties_price": "price",
    }
    return reconciled.withColumns(
        {
            name: flag_within_tolerance(amount, "outstanding")
            for name, amount in candidate_amounts.items()
        }
    )


def run_reconciliation(
    spark: SparkSession,
    ledger: Source,
    lines: Source,
    output_dir: str,
    ledger_keys: Sequence[str] = LEDGER_KEYS,
    line_keys: Sequence[str] = LINE_INVOICE_KEYS,
) -> Outputs:
    """Write `invoices` partitioned by status, and return the full table plus one DataFrame per status."""
    ledger = read_input(spark, ledger, schemas.LEDGER_SCHEMA, multiline=True)
    lines = read_input(spark, lines, schemas.INVOICE_LINES_SCHEMA, multiline=True)
    invoices = save(
        reconcile(ledger, lines, ledger_keys, line_keys),
        f"{output_dir}/invoices",
        ["status"],
    )
    return {"invoices": invoices} | {
        status: invoices.filter(col("status") == status) for status in MATCH_STATUSES
    }


def receivables_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice in the ledger or the invoice lines, with its match status and whether its amounts tie out."""
    ledger = read_table(spark, data_dir, "ar_ledger")
    lines = read_table(spark, data_dir, "ar_lines")
    return run_reconciliation(
        spark, ledger, lines, new_staging_path(spark, "reconciliation")
    )["invoices"]


def service_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per entity, how many of the sales orders on matched invoices have a service rate."""
    invoices = (
        normalize_keys(read_table(spark, data_dir, "ar_ledger"), INVOICE_KEYS)
        .select(*INVOICE_KEYS)
        .distinct()
    )
    lines = filter_intra_entity_lines(read_table(spark, data_dir, "ar_lines")).filter(
        all_not_null("sales_order")
    )
    matched_lines = join_lookup(lines, invoices, INVOICE_KEYS, "left_semi")
    coverage = compute_match_coverage(
        matched_lines,
        read_table(spark, data_dir, "service_rates"),
        "sales_order",
        ["entity"],
    )
    return coverage.withColumnRenamed("n_keys", "n_orders")


def receivables_unmatched_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the open balance has no matching invoice lines, per reporting entity and aging bucket."""
    ledger = normalize_keys(read_table(spark, data_dir, "ar_ledger"), INVOICE_KEYS)
    lines = filter_intra_entity_lines(read_table(spark, data_dir, "ar_lines"))
    is_unmatched = ~col("has_lines")
    return (
        flag_matches(ledger, lines, INVOICE_KEYS, "has_lines")
        .groupBy("reporting_entity", "aging_bucket")
        .agg(
            count("*").alias("n_instalments"),
            total("outstanding", MONEY).alias("balance"),
            count_if(is_unmatched).alias("n_unmatched"),
            total(when(is_unmatched, col("outstanding")), MONEY).alias(
                "unmatched_balance"
            ),
        )
    )
