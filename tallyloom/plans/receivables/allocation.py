"""Allocate open receivable balances to product categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, when

from tallyloom.functions.numbers import MONEY, finite_or_null, total
from tallyloom.functions.strings import composite_key
from tallyloom.operators.allocation import (
    RESIDUAL_CATEGORY,
    allocate_waterfall,
    compute_control_totals,
    compute_category_mix,
    tag_by_precedence,
)
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.reconciliation import assert_all_rows
from tallyloom.plans.receivables.inputs import (
    INVOICE_KEYS,
    normalize_keys,
    filter_intra_entity_lines,
)
from tallyloom.runtime import new_staging_path
from tallyloom.sources import schemas
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input, read_table

# Join keys for each waterfall tier: invoice, customer within the entity, then entity.
ALLOCATION_LEVELS = (INVOICE_KEYS, ("entity", "customer"), ("entity",))
IN_SCOPE_CATEGORIES = ["primary_a", "primary_b", "override", "support", "advisory"]
CATEGORIES = [*IN_SCOPE_CATEGORIES, RESIDUAL_CATEGORY]
SERVICE_RATE_COLUMNS = {"support": "support_rate", "advisory": "advisory_rate"}
FREIGHT_MARKER = "FREIGHT"
SHARE_TOLERANCE = 1e-9


def exclude_freight(lines: DataFrame) -> DataFrame:
    """Filter out lines with a freight or null product, and trim the `product` column."""
    return lines.filter(~col("product").contains(FREIGHT_MARKER)).withColumn(
        "product", trim("product")
    )


def tag_products(df: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Add each product's `category`. The lookup lists take precedence in this order: override, service, scope."""
    list_name = col("list_name")
    detail = col("detail")
    rules = {
        "override": list_name == "override",
        "advisory": (list_name == "service") & (detail == "advisory"),
        "support": (list_name == "service") & (detail == "support"),
        "primary_a": (list_name == "scope") & (detail == "primary_a"),
        "primary_b": (list_name == "scope") & (detail == "primary_b"),
    }
    product_lookup = lookup_lists.filter(
        list_name.isin("override", "service", "scope")
    ).withColumn("product", trim("term"))
    return tag_by_precedence(df, product_lookup, "product", rules)


def compute_invoice_mix(
    lines: DataFrame,
    rates: DataFrame,
    lookup_lists: DataFrame,
    keys: Sequence[str] = INVOICE_KEYS,
) -> DataFrame:
    """Compute each invoice's share per category, and label it as fully in scope, fully out of scope, or mixed."""
    max_rates = rates.groupBy("sales_order").agg(
        *[
            F.max(finite_or_null(rate_column)).alias(rate_column)
            for rate_column in SERVICE_RATE_COLUMNS.values()
        ]
    )
    tagged_lines = tag_products(
        exclude_freight(filter_intra_entity_lines(lines, keys)), lookup_lists
    )
    category_mix = compute_category_mix(
        join_lookup(tagged_lines, max_rates, ["sales_order"]),
        keys,
        IN_SCOPE_CATEGORIES,
        SERVICE_RATE_COLUMNS,
    )
    scope_label = (
        when(
            F.abs(col("primary_a") + col("primary_b") - 1) <= SHARE_TOLERANCE, "all_in"
        )
        .when(F.abs(col(RESIDUAL_CATEGORY) - 1) <= SHARE_TOLERANCE, "all_out")
        .otherwise("mixed")
    )
    return category_mix.withColumn("scope_label", scope_label)


def allocate(
    ledger: DataFrame,
    lines: DataFrame,
    rates: DataFrame,
    lookup_lists: DataFrame,
    levels: Sequence[Sequence[str]] = ALLOCATION_LEVELS,
    max_tier: int = len(ALLOCATION_LEVELS),
) -> DataFrame:
    """Return one row per ledger invoice with its allocation tier and the amount allocated to each category."""
    if max_tier < 1:
        raise ValueError("the deepest tier must be at least 1")
    keys = list(dict.fromkeys(key for level in levels for key in level))
    balances = (
        normalize_keys(ledger, keys)
        .groupBy(*keys)
        .agg(total("outstanding", MONEY).alias("balance"))
    )
    category_mix = compute_invoice_mix(lines, rates, lookup_lists, levels[0])
    allocation = allocate_waterfall(
        balances, category_mix, levels[:max_tier], CATEGORIES
    )
    return allocation.select(*keys, "tier", "balance", *CATEGORIES, "unallocated")


def validate_allocation_total(allocation: DataFrame, ledger: DataFrame) -> None:
    """Raise an error unless the allocation reconciles to the ledger total."""
    amounts = [col(name) for name in [*CATEGORIES, "unallocated"]]
    totals = allocation.agg(
        total("balance", MONEY).alias("balance"),
        total(sum(amounts) - col("balance")).alias("drift"),
        total(sum(map(F.abs, amounts))).alias("volume"),
    )
    totals = join_group_summary(
        totals, ledger.agg(total("outstanding", MONEY).alias("ledger_total"))
    )
    # Amounts are doubles, so scale the tolerance with the allocated volume to allow for floating-point error.
    within_tolerance = F.abs("drift") <= 0.005 + 1e-12 * col("volume")
    assert_all_rows(
        totals,
        (col("balance") == col("ledger_total")) & within_tolerance,
        "allocation lost money",
    )


def run_allocation(
    spark: SparkSession,
    ledger: Source,
    lines: Source,
    rates: Source,
    lookup_lists: Source,
    output_dir: str,
    levels: Sequence[Sequence[str]] = ALLOCATION_LEVELS,
    max_tier: int = len(ALLOCATION_LEVELS),
    multiline: bool = True,
) -> Outputs:
    """Allocate the ledger, overwrite the `allocation` table, and validate it against the ledger total.

    Also returns the `unallocated` invoices for follow-up. Disable `multiline` for CSV with no line breaks inside
    quoted fields, so that Spark can split large files across tasks.
    """
    ledger = read_input(spark, ledger, schemas.LEDGER_SCHEMA, multiline=multiline)
    lines = read_input(spark, lines, schemas.INVOICE_LINES_SCHEMA, multiline=multiline)
    rates = read_input(spark, rates, schemas.SERVICE_RATES_SCHEMA)
    lookup_lists = read_input(spark, lookup_lists, schemas.LOOKUP_LISTS_SCHEMA)
    outputs = write_outputs(
        output_dir,
        allocation=allocate(ledger, lines, rates, lookup_lists, levels, max_tier),
    )
    validate_allocation_total(outputs["allocation"], ledger)
    unallocated = outputs["allocation"].filter(col("unallocated") != 0)
    return outputs | {
        "unallocated": unallocated.select(
            composite_key(levels[0]).alias("invoice_key"), "balance"
        )
    }


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("ar_lines", "service_rates", "lookup_lists")
    ]


def receivables_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each open invoice to product categories by its lines, falling back to the customer or entity mix."""
    ledger = read_table(spark, data_dir, "ar_ledger")
    output_dir = new_staging_path(spark, "allocation")
    return run_allocation(spark, ledger, *_read_inputs(spark, data_dir), output_dir)[
        "allocation"
    ]


def allocation_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocation control totals by tier and entity, including subtotals and over-allocated invoices."""
    allocation = allocate(
        read_table(spark, data_dir, "ar_ledger"), *_read_inputs(spark, data_dir)
    )
    return compute_control_totals(allocation, "entity", CATEGORIES)


def invoice_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's share per product category, weighting service lines by their sales order's rate."""
    return compute_invoice_mix(*_read_inputs(spark, data_dir))


def product_scope_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, line count and total price of each invoiced product."""
    products = (
        exclude_freight(read_table(spark, data_dir, "ar_lines"))
        .groupBy("product")
        .agg(count("*").alias("n_lines"), total("price", MONEY).alias("price"))
    )
    tagged_products = tag_products(
        products, read_table(spark, data_dir, "lookup_lists")
    )
    return tagged_products.select("product", "category", "n_lines", "price")
