"""Clean raw filings, which contain amendments and three date formats, into a panel keyed by bank and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from tallyloom.functions import all_not_null
from tallyloom.functions.dates import parse_date
from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.columns import profile_nulls
from tallyloom.operators.quantiles import column_medians
from tallyloom.runtime import materialize
from tallyloom.sources.tables import read_table

BANK_KEYS = ["cert"]
GROUP_COL = "group_code"
DATE_COL = "report_date"
MEDIAN_COLUMNS = ["net_asset", "asset", "liability", "deposits", "efficiency"]


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw filings from a data directory."""
    return read_table(spark, data_dir, "bank_quarters")


def get_latest_filings(filings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the latest filing per bank and parseable date, replacing non-finite numbers with null."""
    dtypes = dict(filings.dtypes)
    value_cols = [
        finite_or_null(name).alias(name) if dtypes[name] == "double" else name
        for name in columns
    ]
    return (
        filings.groupBy(*BANK_KEYS, parse_date(DATE_COL).alias(DATE_COL))
        .agg(
            F.max("filing_id").alias("filing_id"),
            count("*").alias("n_versions"),
            max_by(struct(*value_cols), "filing_id").alias("last"),
        )
        .filter(all_not_null(DATE_COL))
        .select(*BANK_KEYS, DATE_COL, "filing_id", "n_versions", "last.*")
    )


def net_asset_series(filings: DataFrame) -> DataFrame:
    """Return the non-null net assets per bank and date."""
    return (
        get_latest_filings(filings, ["net_asset"])
        .filter(all_not_null("net_asset"))
        .select(*BANK_KEYS, DATE_COL, "net_asset")
    )


def group_medians(
    filings: DataFrame, columns: Sequence[str] = MEDIAN_COLUMNS
) -> DataFrame:
    """Return the bank count and the exact median of each column, per group and date."""
    panel = materialize(
        get_latest_filings(filings, [GROUP_COL, *columns]).filter(
            all_not_null(GROUP_COL)
        )
    )
    bank_counts = panel.groupBy(GROUP_COL, DATE_COL).agg(count("*").alias("n_banks"))
    return bank_counts.join(
        column_medians(panel, [GROUP_COL, DATE_COL], columns),
        [GROUP_COL, DATE_COL],
        "left",
    )


def bank_filings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate filings to one typed row per bank and reporting date, keeping the latest amendment."""
    return get_latest_filings(
        read_filings(spark, data_dir), [GROUP_COL, "net_asset", "value_change"]
    )


def bank_quarterly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median financial metrics per group and reporting date."""
    return group_medians(read_filings(spark, data_dir))


def bank_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or NaN values in each column of the filings."""
    return profile_nulls(read_filings(spark, data_dir))
