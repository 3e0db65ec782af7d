"""Tests for distributions, hypothesis tests and matrix summaries against published values and direct computation."""

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import isnull, spark_partition_id
from tallyloom.operators.statistics import hypotheses
from tallyloom.operators.statistics.isolation import isolation_forest
from tallyloom.operators.statistics.matrices import correlation_matrix
from tallyloom.operators.statistics.summaries import (
    box_summary,
    describe,
    histogram,
    kernel_density,
)
from tallyloom.plans.banks import groups
from tallyloom.plans.banks.features import bank_anomaly_scores
from tallyloom.plans.experiments.conversion import conversion_ab_test
from tallyloom.sources.schemas import BANK_MEASURE_COLUMNS
from tests.helpers import assert_rows_equal, query_pandas

NORMAL = NormalDist()


def make_grouped_df(spark, samples: dict):
    rows = [
        (group, None if x is None else float(x))
        for group, values in samples.items()
        for x in values
    ]
    return spark.createDataFrame(rows, "g int, x double")


def net_assets(data_dir) -> dict[int, np.ndarray]:
    pdf = query_pandas(
        data_dir,
        "FROM bank_quarters WHERE group_code IS NOT NULL AND isfinite(net_asset)",
    )
    return {
        group_code: rows.net_asset.to_numpy()
        for group_code, rows in pdf.groupby("group_code")
    }


def sums_of_squares(samples) -> tuple[float, float]:
    ss_within = sum(x.var() * len(x) for x in samples)
    pooled = np.concatenate(samples)
    return pooled.var() * len(pooled) - ss_within, ss_within


def test_anova_matches_worked_example_and_ignores_invalid_rows(spark):
    df = make_grouped_df(
        spark,
        {
            1: [1, 2, 3, None],
            2: [2, 3, 4, math.nan],
            3: [6, 7, 8, math.inf],
            None: [50],
        },
    )
    anova_df = hypotheses.anova_oneway(hypotheses.group_moments(df, "g", "x"))
    assert_rows_equal(anova_df, [(21.0, 2, 6, 42.0, 6.0, 1 / 512)])


def test_statistics_are_undefined_for_zero_variance_groups(spark):
    df = make_grouped_df(spark, {1: [0.1] * 3, 2: [0.7] * 7, 3: [5]})
    moments_df = hypotheses.group_moments(df, "g", "x")
    assert_rows_equal(
        hypotheses.welch_pairs(moments_df, "g"), [(1, 2, 3, 7, None, None, None, None)]
    )
    assert hypotheses.tukey_hsd(moments_df, "g").isEmpty()
    assert hypotheses.variance_tests(df, moments_df, "g", "x").isEmpty()


def test_levene_statistic_is_null_when_within_group_deviations_are_equal(spark):
    result = hypotheses.levene(
        make_grouped_df(spark, {1: [0.1, 0.4], 2: [1.1, 3.3]}), "g", "x"
    ).first()
    assert (result.ss_within, result.statistic, result.p_value) == (0, None, None)


def test_variance_tests_match_direct_computation(spark, data_dir):
    samples = list(net_assets(data_dir).values())
    dof_between = len(samples) - 1
    dof_within = sum(len(x) - 1 for x in samples)
    expected = []
    for name, values in {
        "anova": samples,
        "levene": [abs(x - np.median(x)) for x in samples],
    }.items():
        ss_between, ss_within = sums_of_squares(values)
        expected.append(
            (
                name,
                ss_between / dof_between / ss_within * dof_within,
                dof_between,
                dof_within,
                ss_between,
                ss_within,
            )
        )
    uncorrected = dof_within * math.log(expected[0][-1] / dof_within) - sum(
        (len(x) - 1) * math.log(x.var(ddof=1)) for x in samples
    )
    correction = 1 + (sum(1 / (len(x) - 1) for x in samples) - 1 / dof_within) / (
        3 * dof_between
    )
    expected.append(
        ("bartlett", uncorrected / correction, dof_between, None, None, None)
    )
    assert_rows_equal(
        groups.bank_variance_tests(spark, data_dir).drop("p_value"), expected
    )


def shapiro_w(values: np.ndarray) -> float:
    n = len(values)
    m = np.array([NORMAL.inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)])
    last = m[-1] / math.sqrt(m @ m) + np.polyval(
        [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], n**-0.5
    )
    second_last = m[-2] / math.sqrt(m @ m) + np.polyval(
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5
    )
    weights = m * math.sqrt(
        (1 - 2 * last**2 - 2 * second_last**2) / (m[2:-2] @ m[2:-2])
    )
    weights[[0, 1, -2, -1]] = -last, -second_last, second_last, last
    return (weights @ np.sort(values)) ** 2 / (values.var() * n)


def test_normality_matches_direct_computation(spark, data_dir):
    residuals = {
        group_code: x - x.mean() for group_code, x in net_assets(data_dir).items()
    }
    residuals[None] = np.concatenate(list(residuals.values()))
    expected = [
        (group_code, len(x), shapiro_w(x))
        for group_code, x in residuals.items()
        if len(x) >= 12
    ]
    assert_rows_equal(
        groups.bank_residual_normality(spark, data_dir).drop("p_value"), expected
    )


def test_normality_p_values_are_uniform_for_normal_samples(spark):
    samples = dict(enumerate(np.random.default_rng(1).normal(size=(4000, 30))))
    df = make_grouped_df(spark, samples | {-1: [1] * 20, -2: range(11)})
    p_values = hypotheses.shapiro_wilk(df, ["g"], "x").toPandas().p_value
    assert len(p_values) == 4000
    assert np.abs(np.sort(p_values) - np.linspace(0, 1, 4000)).max() < 0.03


def test_ab_test_matches_direct_computation(spark, data_dir):
    trials = query_pandas(
        data_dir,
        """SELECT user_id % 2 AS arm, coalesce(bool_or(event_type = 'purchase'), false)::INT AS won FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts::DATE""",
    )
    a = trials.won[trials.arm == 0]
    b = trials.won[trials.arm == 1]
    std_error = math.sqrt(trials.won.var(ddof=0) * (1 / len(a) + 1 / len(b)))
    z = (b.mean() - a.mean()) / std_error
    p = 2 * NORMAL.cdf(-abs(z))
    power = NORMAL.cdf(abs(z) - 1.959964)
    expected = (
        len(a),
        len(b),
        a.mean(),
        b.mean(),
        z * std_error,
        std_error,
        z,
        p,
        power,
        p < 0.05,
    )
    assert_rows_equal(conversion_ab_test(spark, data_dir), [expected], tolerance=1e-7)


def test_correlations_match_pandas(spark, data_dir):
    pdf = query_pandas(data_dir, "FROM bank_quarters")[
        sorted(["net_asset", "value_change", *BANK_MEASURE_COLUMNS])
    ]
    pdf = pdf.where(np.isfinite(pdf))
    matrix = pdf.corr()
    expected = [
        (a, b, len(pdf[[a, b]].dropna()), matrix.at[a, b])
        for a, b in combinations(pdf, 2)
    ]
    assert_rows_equal(groups.bank_correlation_matrix(spark, data_dir), expected)


def test_correlation_uses_pairwise_complete_rows_and_is_numerically_stable(spark):
    rows = [
        (1e9 + 1, 0.1, 2.0),
        (1e9 + 2, 0.1, 4.0),
        (1e9 + 3, 0.1, 6.0),
        (None, 7.0, math.inf),
    ]
    result_df = correlation_matrix(
        spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    assert_rows_equal(
        result_df, [("a", "b", 3, None), ("a", "c", 3, 1.0), ("b", "c", 3, None)]
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, large):
    pdf = query_pandas(large, "FROM bank_quarters")
    quantiles = groups.bank_quantiles_approx(spark, large).collect()
    assert len(quantiles) == 4 * len(BANK_MEASURE_COLUMNS)
    for measure, permille, n, estimate in quantiles:
        values = pdf[measure][np.isfinite(pdf[measure])].to_numpy()
        assert n == len(values) and estimate in values
        assert (values < estimate).mean() <= (permille + 1) / 1000
        assert (values <= estimate).mean() >= (permille - 1) / 1000


def test_summaries_of_degenerate_groups(spark):
    df = make_grouped_df(
        spark, {1: [4, 4], 2: [None, math.nan], None: [1, 2, 3, 4, 100]}
    )
    profile_df = describe(df, ["g"], ["x"]).select(
        "g", "n", "n_missing", "median", "std", isnull("skew")
    )
    assert_rows_equal(
        profile_df,
        [
            (1, 2, 0, 4.0, 0.0, True),
            (2, 0, 2, None, None, True),
            (None, 5, 0, 3.0, 1902.5**0.5, False),
        ],
    )
    assert_rows_equal(
        histogram(df.where("g = 1"), ["g"], "x"), [(1, 0, 1, 4.0, 0.0, 2, None)]
    )
    assert_rows_equal(
        histogram(df, [], "x", bins=2).select("bin_no", "n_values"), [(0, 6), (1, 1)]
    )
    assert_rows_equal(
        box_summary(df, ["g"], "x").where("g IS NULL"),
        [(None, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)],
    )
    assert kernel_density(df.where("g = 1"), ["g"], "x").isEmpty()


def test_isolation_forest_detects_injected_outlier(spark):
    points = [
        *np.random.default_rng(2).normal(size=(37, 2)).tolist(),
        [0.0, 0.0],
        [0.0, 0.0],
        [30.0, -30.0],
    ]
    df = spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points)], "id int, a double, b double"
    )
    scored = isolation_forest(df, "id", ["a", "b"]).orderBy("id").toPandas()
    assert scored.score.idxmax() == 39 and scored.score[37] == scored.score[38]
    assert (scored.label == -1).sum() == 4
    assert scored.equals(
        isolation_forest(df.repartition(3), "id", ["a", "b"]).orderBy("id").toPandas()
    )


def test_isolation_forest_flags_most_extreme_filings(spark, large):
    pdf = query_pandas(large, "FROM bank_quarters").set_index("filing_id")[
        BANK_MEASURE_COLUMNS
    ]
    pdf = pdf[np.isfinite(pdf).all(axis=1)]
    outlier_ids = (
        (((pdf - pdf.mean()) / pdf.std()) ** 2)
        .sum(axis=1)
        .nlargest(len(pdf) // 100)
        .index
    )
    scored = bank_anomaly_scores(spark, large).toPandas().set_index("filing_id")
    assert len(scored) == len(pdf) and scored.score.between(0, 1, "right").all()
    assert (scored.label[outlier_ids] == -1).mean() > 0.6


def test_tukey_hsd_distributes_all_pairs_across_partitions(spark):
    df = spark.range(3_600).selectExpr(
        "int(id % 1200) AS g", "double(id * id % 101) AS x"
    )
    pairs = hypotheses.tukey_hsd(hypotheses.group_moments(df, "g", "x"), "g")
    pairs = pairs.select(
        "group_a", "group_b", "p_adjusted", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        len(pairs)
        == len(pairs.drop_duplicates(["group_a", "group_b"]))
        == math.comb(1200, 2)
    )
    assert (pairs.group_a < pairs.group_b).all() and pairs.p_adjusted.between(
        0, 1
    ).all()
    assert pairs.task.value_counts(normalize=True).max() < 0.25


def test_group_comparison_saves_assumption_checks(spark, output):
    rng = np.random.default_rng(1)
    samples = {1: rng.normal(size=200), 2: rng.exponential(4, 200)}
    outputs = groups.run_group_comparison(
        spark, make_grouped_df(spark, samples), "g", "x", output
    )
    normality_df = (
        outputs["normality"]
        .where("g IS NOT NULL")
        .selectExpr("g", "w", "p_value < 0.001")
    )
    assert_rows_equal(
        normality_df,
        [
            (group_code, shapiro_w(x - x.mean()), group_code == 2)
            for group_code, x in samples.items()
        ],
    )
    assert_rows_equal(
        outputs["anova"].select("ss_between", "ss_within"),
        [sums_of_squares(list(samples.values()))],
    )
    assert outputs["variance_tests"].where("p_value < 0.001").count() == 3
