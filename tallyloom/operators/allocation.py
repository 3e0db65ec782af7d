"""Allocate balances to categories from an item's own line detail, falling back to a broader group's category mix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping,
    lit,
    struct,
    when,
)

from tallyloom.functions.numbers import MONEY, safe_ratio, total
from tallyloom.operators.columns import append_null_row
from tallyloom.operators.joins import join_lookup
from tallyloom.runtime import materialize

RESIDUAL_CATEGORY = "out_of_scope"
UNALLOCATED_TIER = 0
NEGATIVE_SHARE_THRESHOLD = -1e-6


def tag_by_precedence(
    df: DataFrame, lookup_df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Add `category`: the first rule matched by a `lookup_df` row with the same key, or the residual category.

    The lookup is aggregated to one row per key first, so duplicate or conflicting entries cannot fan out the join.
    """
    priority = coalesce(
        *[when(rule, position) for position, rule in enumerate(rules.values())]
    )
    tags = lookup_df.groupBy(key).agg(
        get(lit(list(rules)), F.min(priority)).alias("category")
    )
    return join_lookup(df, tags, [key]).fillna({"category": RESIDUAL_CATEGORY})


def compute_category_mix(
    line_items: DataFrame,
    keys: Sequence[str],
    categories: Sequence[str],
    weight_cols: Mapping[str, str] | None = None,
    price_col: str = "price",
) -> DataFrame:
    """Compute `total_price`, each category's share of it, and the residual share for each key.

    `weight_cols` optionally maps a category to a column with the fraction of each line to include; null counts as 0.
    The residual is 1 minus the sum of the category shares, so it is negative when they exceed the total.
    """
    weight_cols = weight_cols or {}

    def category_share(category: str) -> Column:
        amount = (
            col(price_col) * col(weight_cols[category])
            if category in weight_cols
            else col(price_col)
        )
        return safe_ratio(
            F.sum(when(col("category") == category, amount)),
            F.sum(price_col),
            default=0,
        )

    mix = line_items.groupBy(*keys).agg(
        total(price_col, MONEY).alias("total_price"),
        *[category_share(name).alias(name) for name in categories],
    )
    return mix.withColumn(RESIDUAL_CATEGORY, 1 - sum(map(col, categories)))


def allocate_direct(
    balances: DataFrame, mix: DataFrame, keys: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Allocate each `balance` by its own category shares (tier 1). Unmatched rows get zeros and `UNALLOCATED_TIER`."""
    shares = mix.select(*keys, lit(1).alias("tier"), *categories)
    amounts = {
        name: coalesce(col("balance") * col(name), lit(0.0)) for name in categories
    }
    return (
        balances.join(shares, list(keys), "left")
        .withColumns(amounts)
        .fillna({"tier": UNALLOCATED_TIER})
    )


def allocate_fallback(
    pools: DataFrame, keys: Sequence[str], categories: Sequence[str], tier: int
) -> DataFrame:
    """Allocate the remaining balances by the mix of allocated balances with the same `keys`, stored in `_mix`.

    If a group's allocated balances net to zero it has no mix, and its unallocated rows fall through to the next tier.
    """
    is_unallocated = col("tier") == UNALLOCATED_TIER
    allocated = pools.filter(~is_unallocated)
    ratios = struct(
        *[safe_ratio(F.sum(name), F.sum("balance")).alias(name) for name in categories]
    )
    mixes = allocated.groupBy(*keys).agg(
        when(F.sum("balance") != 0, ratios).alias("_mix")
    )
    new_tier = when(col("_mix").isNotNull(), tier).otherwise(UNALLOCATED_TIER)
    joined = join_lookup(pools.filter(is_unallocated).drop("_mix"), mixes, keys)
    return allocated.unionByName(
        joined.withColumns({**_allocate_by_mix(categories), "tier": new_tier}),
        allowMissingColumns=True,
    )


def _allocate_by_mix(categories: Sequence[str]) -> dict[str, Column]:
    return {
        name: coalesce(col("balance") * col("_mix")[name], name) for name in categories
    }


def allocate_waterfall(
    balances: DataFrame,
    mix: DataFrame,
    tier_keys: Sequence[Sequence[str]],
    categories: Sequence[str],
) -> DataFrame:
    """Allocate by `tier_keys[0]`, then fall back through the later tiers; any remainder goes to `unallocated`.

    The first tier is materialized because it is read twice. Later tiers run on its totals, aggregated by the
    fallback keys, and the resulting mixes are joined back once.
    """
    allocation = allocate_direct(balances, mix, tier_keys[0], categories)
    if pool_keys := list(dict.fromkeys(key for keys in tier_keys[1:] for key in keys)):
        allocation = materialize(allocation)
        sums = [F.sum(name).alias(name) for name in ["balance", *categories]]
        pools = materialize(allocation.groupBy(*pool_keys, "tier").agg(*sums))
        for tier, keys in enumerate(tier_keys[1:], start=2):
            pools = allocate_fallback(pools, keys, categories, tier)
        mixes = pools.filter(col("tier") > 1).select(
            *pool_keys, "_mix", col("tier").alias("_reached")
        )
        mixes = mixes.withColumn("tier", lit(UNALLOCATED_TIER))
        joined = join_lookup(allocation, mixes, [*pool_keys, "tier"], match_nulls=True)
        allocation = joined.withColumns(
            {**_allocate_by_mix(categories), "tier": coalesce("_reached", "tier")}
        )
        allocation = allocation.drop("_mix", "_reached")
    unallocated = when(
        col("tier") == UNALLOCATED_TIER, col("balance").cast("double")
    ).otherwise(0.0)
    return allocation.withColumn("unallocated", unallocated)


def compute_control_totals(
    allocation: DataFrame, group_col: str, categories: Sequence[str]
) -> DataFrame:
    """Roll up totals by tier and group, with the count and balance of items whose residual share is negative."""
    is_negative = safe_ratio(RESIDUAL_CATEGORY, "balance") < NEGATIVE_SHARE_THRESHOLD
    level = (
        when(grouping("tier") == 1, "all")
        .when(grouping(group_col) == 1, "tier")
        .otherwise(group_col)
    )
    # A rollup of an empty DataFrame has no grand total row, but a control report should show one even if it is zero.
    totals = (
        append_null_row(allocation.withColumn("counted", lit(True)))
        .rollup("tier", group_col)
        .agg(
            level.alias("total_level"),
            count("counted").alias("n_invoices"),
            total("balance", MONEY).alias("balance"),
            *[total(name).alias(name) for name in [*categories, "unallocated"]],
            count_if(is_negative).alias("n_negative"),
            total(when(is_negative, col("balance")), MONEY).alias("negative_balance"),
        )
    )
    totals = totals.filter((col("n_invoices") > 0) | (col("total_level") == "all"))
    return totals.select("total_level", *totals.drop("total_level").columns)
