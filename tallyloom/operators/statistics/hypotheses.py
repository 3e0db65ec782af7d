"""Hypothesis tests that compare groups. All rows are aggregated into per-group moments, without sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    signum,
    sqrt,
    var_pop,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.distributions import (
    StudentizedRange,
    chi_square_tail,
    critical_z,
    f_tail,
    normal_cdf,
    normal_quantile,
    t_two_sided,
)
from tallyloom.functions.draws import random_int
from tallyloom.functions.numbers import all_finite, polynomial, safe_ratio
from tallyloom.operators.columns import union_by_name
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.quantiles import MEDIAN, group_quantiles
from tallyloom.operators.ranking import with_row_number
from tallyloom.runtime import materialize

_GROUPS_PER_BLOCK = 256
# Relative tolerance: a sum of squares below this fraction of the data's own is treated as rounding error.
_VARIANCE_EPSILON = 1e-22

# Polynomial coefficients from Royston (1992), constant term first: corrections to the two outermost Shapiro-Wilk
# weights in 1 / sqrt(n), then the mean and log standard deviation of log(1 - W) in log(n), valid for the range below.
_OUTERMOST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_W_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_W_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)
_W_SAMPLE_SIZE_RANGE = (12, 5_000)


def filter_valid_observations(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the group and value of each row with a non-null group and a finite value."""
    return df.filter(all_not_null(group_col) & all_finite([value_col])).select(
        group_col, col(value_col).cast("double")
    )


def group_moments(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Materialize each group's `n`, `mean` and sum of squares `ss`. For a constant group, `ss` is exactly 0."""
    is_constant = F.min(value_col) == F.max(value_col)
    moments = (
        filter_valid_observations(df, group_col, value_col)
        .groupBy(group_col)
        .agg(
            count("*").alias("n"),
            when(is_constant, F.min(value_col)).otherwise(avg(value_col)).alias("mean"),
            when(is_constant, 0.0)
            .otherwise(var_pop(value_col) * count("*"))
            .alias("ss"),
        )
    )
    return materialize(moments)


def anova_oneway(moments: DataFrame) -> DataFrame:
    """Run a one-way ANOVA. Returns one row, or no rows if there are fewer than two groups."""
    n, mean = col("n"), col("mean")
    with_grand_mean = join_group_summary(
        moments, moments.agg(safe_ratio(F.sum(n * mean), F.sum(n)).alias("grand_mean"))
    )
    has_variance = F.sum("ss") > _VARIANCE_EPSILON * F.sum(n * mean * mean)
    result = with_grand_mean.agg(
        (count("*") - 1).alias("df1"),
        (F.sum(n) - count("*")).alias("df2"),
        F.sum(n * F.pow(mean - col("grand_mean"), 2)).alias("ss_between"),
        when(has_variance, F.sum("ss")).otherwise(0.0).alias("ss_within"),
    )
    statistic = safe_ratio(
        safe_ratio("ss_between", "df1"), safe_ratio("ss_within", "df2")
    )
    result = result.filter(col("df1") > 0).select(statistic.alias("statistic"), "*")
    return result.withColumn("p_value", f_tail("statistic", "df1", "df2"))


def levene(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Run Levene's test for equal variances: an ANOVA of the absolute deviations from each group's median."""
    valid_df = filter_valid_observations(df, group_col, value_col)
    medians = materialize(group_quantiles(valid_df, [group_col], value_col, MEDIAN))
    deviations = join_group_summary(valid_df, medians, [group_col]).withColumn(
        value_col, F.abs(col(value_col) - col("median"))
    )
    return anova_oneway(group_moments(deviations, group_col, value_col))


def bartlett(moments: DataFrame) -> DataFrame:
    """Run Bartlett's test for equal variances on non-constant groups. Returns one row, or none for fewer than two."""
    dof = col("n") - 1
    pooled_dof, df1 = F.sum(dof), count("*") - 1
    numerator = pooled_dof * log(safe_ratio(F.sum("ss"), pooled_dof)) - F.sum(
        dof * log(safe_ratio("ss", dof))
    )
    correction = 1 + safe_ratio(F.sum(1 / dof) - 1 / pooled_dof, 3 * df1)
    result = moments.filter(col("ss") > 0).agg(
        greatest(numerator / correction, lit(0.0)).alias("statistic"), df1.alias("df1")
    )
    return result.filter(col("df1") > 0).withColumn(
        "p_value", chi_square_tail("statistic", "df1")
    )


def variance_tests(
    df: DataFrame, moments: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Run an ANOVA on the non-constant groups, with Levene's and Bartlett's tests of its equal-variance assumption."""
    non_constant = moments.filter(col("ss") > 0)
    results = {
        "anova": anova_oneway(non_constant),
        "levene": levene(
            join_group_summary(df, non_constant.select(group_col), [group_col]),
            group_col,
            value_col,
        ),
        "bartlett": bartlett(non_constant),
    }
    return union_by_name(
        [
            result.select(lit(name).alias("test_name"), "*")
            for name, result in results.items()
        ]
    )


def _group_pairs(moments: DataFrame, group_col: str) -> DataFrame:
    """Self-join the moments into one row per pair of groups. Groups are hashed into blocks, with a task per block pair."""
    n_blocks = moments.count() // _GROUPS_PER_BLOCK + 1
    join_keys = ["block_a", "block_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        replicated = moments.select(
            col(group_col).alias(f"group_{suffix}"),
            *[col(name).alias(f"{name}_{suffix}") for name in ("n", "mean", "ss")],
            random_int(n_blocks, group_col, purpose="pairs")
            .cast("int")
            .alias(f"block_{suffix}"),
            explode(sequence(lit(0), lit(n_blocks - 1))).alias(f"block_{other_suffix}"),
        )
        return replicated.repartition(n_blocks**2, *join_keys)

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .filter(col("group_a") < col("group_b"))
        .drop(*join_keys)
    )


def welch_pairs(moments: DataFrame, group_col: str, alpha: float = 0.01) -> DataFrame:
    """Run Welch's unequal-variance t-test on each pair of groups that have at least two values each."""
    n_a, n_b = col("n_a"), col("n_b")
    var_a = col("ss_a") / (n_a - 1) / n_a
    var_b = col("ss_b") / (n_b - 1) / n_b
    tests = _group_pairs(moments.filter(col("n") > 1), group_col).select(
        *["group_a", "group_b", "n_a", "n_b"],
        safe_ratio(col("mean_a") - col("mean_b"), sqrt(var_a + var_b)).alias("t"),
        safe_ratio(
            (var_a + var_b) ** 2, var_a**2 / (n_a - 1) + var_b**2 / (n_b - 1)
        ).alias("df"),
    )
    return tests.withColumn("p_value", t_two_sided("t", "df")).withColumn(
        "reject", col("p_value") < alpha
    )


def tukey_hsd(moments: DataFrame, group_col: str, alpha: float = 0.05) -> DataFrame:
    """Run pairwise Tukey-Kramer comparisons of group means. Returns no rows if the within-group variance is zero."""
    pairs = _group_pairs(moments, group_col)
    anova = anova_oneway(moments).first()
    if anova and anova.statistic is not None:
        distribution = StudentizedRange(anova.df1 + 1, anova.df2)
        mse = anova.ss_within / anova.df2
        f_statistic = anova.statistic
    else:
        pairs = pairs.limit(0)
        distribution = StudentizedRange(2, 2)
        mse = 1.0
        f_statistic = 0.0
    std_error = sqrt(mse / 2 * (1 / col("n_a") + 1 / col("n_b")))
    mean_diff = col("mean_b") - col("mean_a")
    half_width = std_error * distribution.quantile(1 - alpha)
    return pairs.select(
        *["group_a", "group_b", "n_a", "n_b"],
        mean_diff.alias("mean_diff"),
        (F.abs(mean_diff) / std_error).alias("q"),
        half_width.alias("half_width"),
        distribution.tail(F.abs(mean_diff) / std_error).alias("p_adjusted"),
        (F.abs(mean_diff) > half_width).alias("differs"),
        lit(f_statistic).alias("anova_f"),
    )


def shapiro_wilk(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the Shapiro-Wilk `w` of each non-constant group of at least 12 values; `p_value` is null above 5,000."""
    ranked = with_row_number(
        df.select(*keys, col(value_col).alias("x")), ["x"], "i", keys, group_size="n"
    )
    i, n, x = col("i"), col("n"), col("x")
    plotting_positions = ranked.filter(n >= _W_SAMPLE_SIZE_RANGE[0]).withColumn(
        "below", (i - 0.375) / (n + 0.25)
    )
    normal_scores = plotting_positions.withColumn("m", normal_quantile("below"))
    depth, m = least(i, n + 1 - i), col("m")
    sums = normal_scores.groupBy(*keys, "n").agg(
        when(F.min(x) < F.max(x), var_pop(x) * count("*")).alias("ss"),
        F.sum(m * m).alias("mm"),
        F.sum(when(depth > 2, m * m)).alias("inner_mm"),
        F.sum(when(depth > 2, m * x)).alias("inner_mx"),
        *[F.max(when(depth == d, m)).alias(f"m{d}") for d in (1, 2)],
        *[F.sum(when(depth == d, signum(m) * x)).alias(f"range{d}") for d in (1, 2)],
    )
    a1 = col("m1") / sqrt("mm") + polynomial(1 / sqrt(n), _OUTERMOST_WEIGHT_COEFFS)
    a2 = col("m2") / sqrt("mm") + polynomial(1 / sqrt(n), _SECOND_WEIGHT_COEFFS)
    inner_sum = col("inner_mx") * sqrt((1 - 2 * a1**2 - 2 * a2**2) / col("inner_mm"))
    w = (a1 * col("range1") + a2 * col("range2") + inner_sum) ** 2 / col("ss")
    result = sums.filter(col("ss") > 0).select(
        *keys, "n", least(w, lit(1.0)).alias("w")
    )
    log_one_minus_w = log(greatest(1 - col("w"), lit(1e-300)))
    z = (log_one_minus_w - polynomial(log(n), _W_MEAN_COEFFS)) / exp(
        polynomial(log(n), _W_LOG_STD_COEFFS)
    )
    return result.withColumn(
        "p_value", when(n <= _W_SAMPLE_SIZE_RANGE[1], normal_cdf(-z))
    )


def residual_normality(
    df: DataFrame, moments: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Run Shapiro-Wilk tests on the residuals from the group means, per group and pooled (under a null group)."""
    residuals = join_group_summary(
        filter_valid_observations(df, group_col, value_col),
        moments.select(group_col, "mean"),
        [group_col],
    ).select(
        explode(array(col(group_col), lit(None))).alias(group_col),
        (col(value_col) - col("mean")).alias("residual"),
    )
    return shapiro_wilk(residuals, [group_col], "residual")


def ab_test(
    trials: DataFrame, in_b: Column, converted: Column, alpha: float = 0.05
) -> DataFrame:
    """Compare the conversion rate of arm B with arm A using a pooled two-sided z-test. Returns one row."""
    success = converted.cast("double")
    arm_stats = trials.agg(
        count_if(~in_b).alias("n_a"),
        count_if(in_b).alias("n_b"),
        avg(when(~in_b, success)).alias("rate_a"),
        avg(when(in_b, success)).alias("rate_b"),
        avg(success).alias("pooled"),
    )
    lift = col("rate_b") - col("rate_a")
    pooled_rate = col("pooled")
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (safe_ratio(lit(1), "n_a") + safe_ratio(lit(1), "n_b"))
    )
    return (
        arm_stats.withColumns(
            {"lift": lift, "std_error": std_error, "z": safe_ratio(lift, std_error)}
        )
        .withColumn("p_value", 2 * normal_cdf(-F.abs("z")))
        .withColumn("power", normal_cdf(F.abs("z") - critical_z(1 - alpha)))
        .withColumn("significant", col("p_value") < alpha)
        .drop("pooled")
    )
