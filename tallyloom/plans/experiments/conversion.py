"""A/B test of user conversion rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, pmod

from tallyloom.functions import all_not_null
from tallyloom.operators.statistics.hypotheses import ab_test
from tallyloom.sources.tables import read_table


def conversion_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift, significance and power for odd versus even user IDs, with one trial per active user-day."""
    trials = (
        read_table(spark, data_dir, "events")
        .filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", col("ts").cast("date"))
        .agg(bool_or(col("event_type").eqNullSafe("purchase")).alias("converted"))
    )
    return ab_test(
        trials, in_b=pmod("user_id", lit(2)) == 1, converted=col("converted")
    )
