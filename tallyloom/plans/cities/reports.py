"""Merge statistical reports, one per region and indicator, into one row per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    regexp_extract,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.numbers import parse_number
from tallyloom.sources.delimited import get_field_by_name, parse_report_rows
from tallyloom.sources.files import load_files
from tallyloom.sources.tables import Source, read_table

CITY_KEYS = ["region", "city"]
INDICATORS = ["gdp", "retail"]
YEARS = range(2010, 2019)
_REPORT_PATH_PATTERN = rf"^/cities/([^/]+)/({'|'.join(INDICATORS)})\.csv\z"


def merge_reports(spark: SparkSession, reports: Source) -> DataFrame:
    """Return the cities present in both of a region's reports, with an array of annual values per indicator.

    Missing values are filled with 0. `reports` is an upload log or a directory with one subdirectory per region.
    """
    files = load_files(spark, reports, "cities").filter(
        col("file_path").rlike(_REPORT_PATH_PATTERN)
    )
    path_cols = {
        "region": regexp_extract("file_path", _REPORT_PATH_PATTERN, 1),
        "indicator": regexp_extract("file_path", _REPORT_PATH_PATTERN, 2),
    }
    values = array(
        *[
            coalesce(parse_number(get_field_by_name(str(year))), lit(0.0))
            for year in YEARS
        ]
    )
    rows = parse_report_rows(
        files.withColumns(path_cols), list(path_cols), preamble=3, footer=1
    )
    rows = rows.withColumns(
        {"city": coalesce(get_field_by_name("City"), lit("")), "values": values}
    )
    indicator_aggs = [
        min_by("values", when(col("indicator") == name, col("line_no"))).alias(name)
        for name in INDICATORS
    ]
    return (
        rows.groupBy(*CITY_KEYS).agg(*indicator_aggs).filter(all_not_null(*INDICATORS))
    )


def city_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's GDP and retail sales for 2010-2018, keeping the first row of any duplicate city."""
    return merge_reports(spark, read_table(spark, data_dir, "stored_files"))
