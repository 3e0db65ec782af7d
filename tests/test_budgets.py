"""Test selection under an uncertain budget against brute-force and dynamic programming references."""

from fractions import Fraction
from itertools import compress, product

import numpy as np
import pytest

from tallyloom.plans.budgets.selection import budget_selection, run_budget_selection
from tests.helpers import (
    assert_rows_equal,
    get_latest_payloads,
    make_table_df,
    make_upload_rows,
)


def find_optimal_plan(options) -> tuple[int, float]:
    """Return the capacity and reward that maximize expected payoff, given (size, reward) options."""
    max_rewards = {
        capacity: max(reward for size, reward in options if size <= capacity)
        for capacity in range(100, 150)
    }
    capacity = max(
        max_rewards, key=lambda capacity: max_rewards[capacity] * (150 - capacity)
    )
    return capacity, float(max_rewards[capacity])


def run(spark, output, *lines, **options):
    files_df = make_table_df(
        spark,
        "stored_files",
        make_upload_rows("budgets", {"/budgets/1.csv": "\n".join(lines)}),
    )
    return run_budget_selection(spark, files_df, output, **options)


def test_small_instances_match_brute_force(spark, output):
    instances = np.random.default_rng(12).integers(1, 160, (15, 2, 9)).tolist()
    outputs = run(
        spark,
        output,
        *[",".join(map(str, line)) for instance in instances for line in instance]
    )
    expected = [
        (
            instance_no,
            *find_optimal_plan(
                [
                    (sum(compress(sizes, mask)), sum(compress(rewards, mask)))
                    for mask in product((0, 1), repeat=9)
                ]
            ),
        )
        for instance_no, (sizes, rewards) in enumerate(instances, start=1)
    ]
    assert_rows_equal(
        outputs["selections"].select("instance_no", "capacity", "reward"), expected
    )
    assert_rows_equal(
        outputs["scores"].select("instance_no", "mean_payoff"),
        outputs["selections"].select("instance_no", "expected_payoff"),
    )


def test_malformed_pairs_preserve_numbering_and_ties_use_lowest_capacity(spark, output):
    lines = [
        "100,140",
        "",
        "10,30",
        "1,2",
        "1",
        "0",
        "1",
        "1",
        "-1",
        "100,140",
        "0.14,0.7",
        "9" * 30,
        "5",
        "1",
    ]
    scenarios_df = spark.createDataFrame(
        [(1, 99.5), (1, 100.0), (1, 100.0), (1, 160.0), (1, None)],
        "instance_no int, budget double",
    )
    outputs = run(spark, output, *lines, scenarios=scenarios_df)
    expected = [
        (1, 100, 10.0, 10.0, 100, [0]),
        (5, 100, 0.14, 0.14, 100, [0]),
        (6, 100, 0.0, 0.0, 0, []),
    ]
    assert_rows_equal(outputs["selections"].drop("file_path"), expected)
    assert_rows_equal(
        outputs["scores"].select("instance_no", "mean_payoff"),
        [(1, 7.5), (5, None), (6, None)],
    )


def test_stored_instances_match_exact_arithmetic(spark, medium):
    lines_by_path = {
        path: payload.decode().split()
        for path, payload in get_latest_payloads(medium, "budgets").items()
    }
    selections = budget_selection(spark, medium).collect()
    assert len(selections) == sum(
        a.count(",") == b.count(",")
        for lines in lines_by_path.values()
        for a, b in zip(lines[::2], lines[1::2])
    )
    for row in selections:
        sizes, rewards = (
            list(
                map(
                    Fraction,
                    lines_by_path[row.file_path][2 * row.instance_no - i].split(","),
                )
            )
            for i in (2, 1)
        )
        reward_by_size = {0: 0}
        for size, reward in zip(sizes, rewards):
            reward_by_size |= {
                s + size: max(r + reward, reward_by_size.get(s + size, 0))
                for s, r in reward_by_size.items()
                if s + size < 150
            }
        assert (row.capacity, row.reward) == pytest.approx(
            find_optimal_plan(reward_by_size.items())
        )
        assert sum(sizes[i] for i in row.chosen) == row.total_size <= row.capacity
        assert sum(rewards[i] for i in row.chosen) == pytest.approx(row.reward)
