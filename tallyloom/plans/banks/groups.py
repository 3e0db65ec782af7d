"""Distributions of bank metrics, and hypothesis tests for differences between specialization groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions import all_not_null
from tallyloom.operators.quantiles import approximate_quantiles
from tallyloom.operators.statistics.hypotheses import (
    anova_oneway,
    group_moments,
    filter_valid_observations,
    residual_normality,
    tukey_hsd,
    variance_tests,
    welch_pairs,
)
from tallyloom.operators.statistics.matrices import correlation_matrix
from tallyloom.operators.statistics.summaries import (
    box_summary,
    describe,
    histogram,
    kernel_density,
)
from tallyloom.plans.banks.filings import (
    DATE_COL,
    GROUP_COL,
    get_latest_filings,
    read_filings,
)
from tallyloom.runtime import materialize, new_staging_path, repartition_if_few_files
from tallyloom.sources.schemas import BANK_MEASURE_COLUMNS
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input

# Market value changes of more than 25% in either direction are treated as data errors.
PLAUSIBLE_CHANGE_RANGE = (-0.25, 0.25)


def run_group_comparison(
    spark: SparkSession, dataset: Source, group_col: str, value_col: str, output: str
) -> Outputs:
    """Compare the groups in any dataset; write `summary`, `anova`, `pairs`, `normality` and `variance_tests`."""
    valid_df = filter_valid_observations(
        read_input(spark, dataset, f"{value_col} double"), group_col, value_col
    )
    moments = group_moments(valid_df, group_col, value_col)
    return write_outputs(
        output,
        summary=lambda: describe(valid_df, [group_col], [value_col]),
        anova=anova_oneway(moments),
        pairs=lambda: tukey_hsd(moments, group_col),
        normality=lambda: residual_normality(valid_df, moments, group_col, value_col),
        variance_tests=lambda: variance_tests(valid_df, moments, group_col, value_col),
    )


def bank_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean net assets between groups using Tukey's HSD, which corrects for multiple comparisons."""
    filings = read_filings(spark, data_dir)
    output = new_staging_path(spark, "group-comparison")
    return run_group_comparison(spark, filings, GROUP_COL, "net_asset", output)["pairs"]


def bank_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's unequal-variance t-test on net assets for each pair of groups."""
    return welch_pairs(
        group_moments(read_filings(spark, data_dir), GROUP_COL, "net_asset"), GROUP_COL
    )


def bank_variance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ANOVA on net assets by group, along with Levene's and Bartlett's tests."""
    filings = read_filings(spark, data_dir)
    return variance_tests(
        filings, group_moments(filings, GROUP_COL, "net_asset"), GROUP_COL, "net_asset"
    )


def bank_residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the normality of net asset residuals from the group mean, per group and overall."""
    filings = read_filings(spark, data_dir)
    return residual_normality(
        filings, group_moments(filings, GROUP_COL, "net_asset"), GROUP_COL, "net_asset"
    )


def bank_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of assets, liabilities and net assets per group."""
    return describe(
        read_filings(spark, data_dir), [GROUP_COL], ["asset", "liability", "net_asset"]
    )


def bank_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and the 99.5th percentile of every measure in a single scan."""
    measures_df = repartition_if_few_files(
        read_filings(spark, data_dir).select(*BANK_MEASURE_COLUMNS)
    )
    return approximate_quantiles(
        measures_df, BANK_MEASURE_COLUMNS, [250, 500, 750, 995]
    )


def net_asset_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of net assets per group, with the bin count chosen from the group's data."""
    return histogram(
        read_filings(spark, data_dir).filter(all_not_null(GROUP_COL)),
        [GROUP_COL],
        "net_asset",
    )


def net_asset_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of net assets per group."""
    return kernel_density(
        read_filings(spark, data_dir).filter(all_not_null(GROUP_COL)),
        [GROUP_COL],
        "net_asset",
    )


def valuation_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the change in market value per reporting date."""
    panel = get_latest_filings(read_filings(spark, data_dir), ["value_change"])
    changes_df = panel.filter(
        col("value_change").between(*PLAUSIBLE_CHANGE_RANGE)
    ).select(DATE_COL, "value_change")
    return box_summary(materialize(changes_df), [DATE_COL], "value_change")


def bank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of numeric columns, using pairwise-complete observations."""
    return correlation_matrix(
        read_filings(spark, data_dir),
        ["net_asset", "value_change", *BANK_MEASURE_COLUMNS],
    )
