"""Historical snapshots by period. All writes are idempotent."""

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.runtime import materialize

PERIOD_PATTERN = "yyyy.MM"


def format_period(day: date) -> str:
    """Format a date as a period, such as `2021.12`."""
    return f"{day.year:04d}.{day.month:02d}"


def shift_period(period: str, years: int) -> str:
    """Shift a period such as `2021.12` forward or backward by whole years."""
    year, month = period.split(".")
    return f"{int(year) + years:04d}.{month}"


def write_period(df: DataFrame, path: str, period: str, column: str = "period") -> None:
    """Overwrite the partition for `period` with `df`, leaving other partitions unchanged."""
    df.drop(column).write.parquet(f"{path}/{column}={period}", mode="overwrite")


def read_period(
    spark: SparkSession,
    path: str,
    period: str,
    years_back: int = 0,
    column: str = "period",
) -> DataFrame:
    """Read the partition for `period`, or the same month `years_back` years earlier, without listing the others."""
    period = shift_period(period, -years_back)
    return spark.read.parquet(f"{path}/{column}={period}").withColumn(
        column, lit(period)
    )


def read_period_if_exists(
    spark: SparkSession, path: str, period: str, column: str = "period"
) -> DataFrame | None:
    """Like `read_period`, but return None if the partition does not exist."""
    try:
        return read_period(spark, path, period, column=column)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_if_absent(df: DataFrame, path: str, period: str) -> DataFrame:
    """Append rows whose value in the `period` column is not yet in the table, and return the full table."""
    df.limit(0).write.parquet(path, mode="ignore")
    reader = df.sparkSession.read.schema(df.schema)
    existing_periods_df = (
        reader.parquet(path).select(col(period).alias("_known")).distinct()
    )
    new_rows_df = materialize(
        df.join(existing_periods_df, col(period).eqNullSafe(col("_known")), "left_anti")
    )
    new_rows_df.write.parquet(path, mode="append")
    return reader.parquet(path)
