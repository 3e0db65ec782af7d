"""0/1 knapsack selection under an uncertain budget, with one problem instance per row."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tallyloom.functions.batches import per_row
from tallyloom.functions.numbers import safe_ratio
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import running_total

_SELECTION_SCHEMA = "struct<capacity int, reward double, expected_payoff double, total_size int, chosen array<int>>"


def select_under_budget(instances_df: DataFrame, budgets: range) -> DataFrame:
    """Maximize the expected payoff for each row's `sizes` and `rewards`, assuming all `budgets` are equally likely.

    A selection pays off only if it fits the budget, so a larger capacity trades feasibility for reward. Adds the
    optimal `capacity`, its `reward`, the `expected_payoff`, and the `chosen` item indices with their `total_size`.
    """
    capacities = np.array(budgets)
    fit_probabilities = np.arange(len(capacities), 0, -1) / len(capacities)

    def solve_knapsack(sizes: list[int], rewards: list[float]) -> tuple:
        # A single dynamic programming table gives the maximum reward at every capacity.
        max_rewards = np.zeros(capacities[-1] + 1)
        take_item = {}
        for item, (size, reward) in enumerate(zip(sizes, rewards)):
            if size < len(max_rewards):
                rewards_with_item = max_rewards[:-size] + reward
                take_item[item] = rewards_with_item > max_rewards[size:]
                np.maximum(
                    max_rewards[size:], rewards_with_item, out=max_rewards[size:]
                )
        payoffs = max_rewards[capacities] * fit_probabilities
        # Use a relative tolerance, since tied payoffs may differ by floating-point rounding error.
        best_idx = int(np.argmax(payoffs >= payoffs.max() * (1 - 1e-13)))
        remaining, chosen = int(capacities[best_idx]), []
        for item in reversed(take_item):
            if remaining >= sizes[item] and take_item[item][remaining - sizes[item]]:
                chosen.append(item)
                remaining -= sizes[item]
        return (
            capacities[best_idx],
            max_rewards[capacities[best_idx]],
            payoffs[best_idx],
            capacities[best_idx] - remaining,
            chosen[::-1],
        )

    solved_df = instances_df.withColumn(
        "_choice", per_row(solve_knapsack, _SELECTION_SCHEMA, "sizes", "rewards")
    )
    return solved_df.select(*instances_df.columns, "_choice.*")


def score_selections(
    selections_df: DataFrame, scenarios_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `mean_payoff`: `reward` times the fraction of scenarios with the same `keys` whose `budget` covers `total_size`.

    Sizes and budgets are unioned and sorted in descending order, so a running total counts the budgets that each
    size fits. This avoids a many-to-many join between selections and scenarios.
    """
    sizes_df = selections_df.select(
        *keys, col("total_size").cast("double"), lit(0).alias("n")
    ).distinct()
    budgets_df = (
        scenarios_df.dropna(subset="budget")
        .groupBy(*keys, col("budget").cast("double"))
        .count()
    )
    cumulative_df = running_total(
        sizes_df.union(budgets_df),
        [desc("total_size"), desc("n")],
        "n",
        "fits",
        keys,
        "all",
    )
    probabilities_df = cumulative_df.filter(col("n") == 0).select(
        *keys, "total_size", safe_ratio("fits", "all").alias("chance")
    )
    scored_df = join_group_summary(
        selections_df, probabilities_df, [*keys, "total_size"]
    )
    return scored_df.withColumn("mean_payoff", col("reward") * col("chance")).drop(
        "chance"
    )
