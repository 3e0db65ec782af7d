"""Host, availability and price analytics for a rental market."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    median,
    min_by,
    stddev_pop,
    stddev_samp,
    struct,
    trim,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.dates import is_weekend
from tallyloom.functions.numbers import (
    exact_mean,
    finite_or_null,
    parse_price,
    safe_ratio,
    total,
)
from tallyloom.functions.strings import parse_list
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import top_k
from tallyloom.operators.statistics.summaries import tag_prevalence
from tallyloom.runtime import new_staging_path
from tallyloom.sources import schemas
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input, read_table

DateRange = tuple[date, date]

FIRST_MONTH = (date(2020, 1, 1), date(2020, 2, 1))
FIRST_QUARTER = (date(2020, 1, 1), date(2020, 4, 1))
TOP_N = 5
# Zipcodes with fewer listings are too noisy to rank.
MIN_LISTINGS = 30


@dataclass(frozen=True)
class ReportPeriods:
    """Date ranges for the market report. Start and end dates are inclusive."""

    listing_prices: DateRange = (date(2020, 1, 1), date(2020, 3, 1))
    holiday: DateRange = (date(2019, 11, 23), date(2019, 12, 1))
    january: DateRange = (date(2020, 1, 1), date(2020, 1, 31))


def get_daily_listing_prices(
    calendar: DataFrame, period: DateRange | None = None, available_only: bool = False
) -> DataFrame:
    """Return one row per listing and day with a numeric `price`. Rows per listing are bounded by the calendar length."""
    if period:
        calendar = calendar.filter(col("stay_date").between(*period))
    if available_only:
        calendar = calendar.filter(col("available") == "t")
    return calendar.select(
        "listing_id", "stay_date", parse_price("price").alias("price")
    ).distinct()


def _mean_and_std(prefix: str, column: Column | str) -> list[Column]:
    return [
        avg(column).alias(f"{prefix}_mean"),
        stddev_samp(column).alias(f"{prefix}_std"),
    ]


def summarize_host_portfolios(listings: DataFrame) -> DataFrame:
    """Summarize listings per host in a single row, overall and by superhost status."""
    host_counts = listings.groupBy("host_id").agg(
        count("*").alias("n"),
        F.sum(when(col("is_superhost") == "t", 1)).alias("n_super"),
        F.sum(when(col("is_superhost") == "f", 1)).alias("n_regular"),
    )
    return host_counts.agg(
        total("n", "bigint").alias("n_listings"),
        count("*").alias("n_hosts"),
        *_mean_and_std("per_host", "n"),
        # The exact median stores one counter per distinct portfolio size: fewer than sqrt(2N) for N listings.
        median("n").alias("per_host_median"),
        F.min("n").alias("per_host_min"),
        F.max("n").alias("per_host_max"),
        *_mean_and_std("super", "n_super"),
        *_mean_and_std("regular", "n_regular"),
    )


def run_market_report(
    spark: SparkSession,
    listings: Source,
    calendar: Source,
    output_dir: str,
    periods: ReportPeriods = ReportPeriods(),
) -> Outputs:
    """Write the market's mean `daily_prices` and a single-row `report` of summary metrics."""
    listings = read_input(spark, listings, schemas.LISTINGS_SCHEMA, multiline=True)
    calendar = read_input(spark, calendar, schemas.LISTING_DAYS_SCHEMA, multiline=True)
    daily_prices = (
        get_daily_listing_prices(calendar)
        .groupBy("stay_date")
        .agg(exact_mean("price").alias("price"))
    )
    outputs = write_outputs(output_dir, daily_prices=daily_prices)
    stay_date = col("stay_date")
    price = col("price")
    by_listing = get_daily_listing_prices(
        calendar, periods.listing_prices, available_only=True
    ).groupBy("listing_id")
    listing_stats = by_listing.agg(exact_mean(price).alias("price")).agg(
        avg(price).alias("price_mean"), stddev_pop(price).alias("price_std")
    )
    daily_stats = (
        outputs["daily_prices"]
        .filter(all_not_null("price"))
        .agg(
            min_by(
                stay_date,
                when(stay_date.between(*periods.holiday), struct(-price, stay_date)),
            ).alias("peak_date"),
            *_mean_and_std("january", when(stay_date.between(*periods.january), price)),
        )
    )
    report = join_group_summary(
        join_group_summary(summarize_host_portfolios(listings), listing_stats),
        daily_stats,
    )
    return outputs | write_outputs(output_dir, report=report)


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "listings"), read_table(
        spark, data_dir, "listing_days"
    )


def _aggregate_zipcode_prices(
    listings: DataFrame,
    daily_prices: DataFrame,
    price_exprs: dict[str, Column],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute `n_listings` and the mean of each expression in `price_exprs` per zipcode.

    Zipcodes with fewer than `MIN_LISTINGS` listings in `daily_prices` are dropped. Prices are pre-aggregated
    by listing, so only one row per listing is joined.
    """
    partial_aggs = [
        struct(F.sum(expr).alias("total"), count(expr).alias("n")).alias(name)
        for name, expr in price_exprs.items()
    ]
    per_listing = daily_prices.groupBy("listing_id").agg(
        lit(True).alias("listed"), *partial_aggs
    )
    return (
        listings.filter(all_not_null("zipcode"))
        .join(per_listing, "listing_id", "left")
        .groupBy(trim("zipcode").alias("zipcode"))
        .agg(
            count("listed").alias("n_listings"),
            *[
                safe_ratio(F.sum(f"{name}.total"), F.sum(f"{name}.n")).alias(name)
                for name in price_exprs
            ],
            *extra_aggs,
        )
        .filter((col("n_listings") >= MIN_LISTINGS) & all_not_null(*price_exprs))
    )


def rental_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the market's hosts, portfolio sizes and prices."""
    return run_market_report(
        spark, *_read_tables(spark, data_dir), new_staging_path(spark, "market")
    )["report"]


def host_verification_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hosts with each verification type, based on each host's first listing."""
    hosts = read_table(spark, data_dir, "listings").groupBy("host_id")
    hosts = hosts.agg(min_by("verifications", "listing_id").alias("verifications"))
    shares = tag_prevalence(
        hosts, array_remove(parse_list("verifications"), "None"), "verification"
    )
    return shares.withColumnRenamed("n_entities", "n_hosts").withColumn(
        "top_five", col("rank_no") <= TOP_N
    )


def zipcode_price_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zipcodes by mean price of available nights in January."""
    listings, calendar = _read_tables(spark, data_dir)
    daily_prices = get_daily_listing_prices(calendar, FIRST_MONTH, available_only=True)
    zipcodes = _aggregate_zipcode_prices(
        listings,
        daily_prices,
        {"mean_price": col("price")},
        [count_distinct("host_id").alias("n_hosts")],
    )
    top_zipcodes = top_k(zipcodes, [desc("mean_price"), "zipcode"], TOP_N)
    return top_zipcodes.select(
        "zipcode",
        "rank_no",
        "mean_price",
        col("n_listings").alias("n_active"),
        "n_hosts",
    )


def weekend_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zipcodes by absolute difference between weekend and weekday prices in the first quarter."""
    listings, calendar = _read_tables(spark, data_dir)
    weekend = is_weekend("stay_date")
    price = col("price")
    price_exprs = {
        "weekend_price": when(weekend, price),
        "weekday_price": when(~weekend, price),
    }
    zipcodes = _aggregate_zipcode_prices(
        listings, get_daily_listing_prices(calendar, FIRST_QUARTER), price_exprs
    )
    gaps = zipcodes.withColumn(
        "gap", F.abs(col("weekend_price") - col("weekday_price"))
    )
    return top_k(gaps, [desc("gap"), "zipcode"], TOP_N).select(
        "zipcode", "rank_no", "n_listings", *price_exprs, "gap"
    )


def daily_bed_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily available beds and price per bed in the first quarter, with their mean and standard deviation."""
    listings, calendar = _read_tables(spark, data_dir)
    daily_capacity = (
        get_daily_listing_prices(calendar, FIRST_QUARTER, available_only=True)
        .join(
            listings.filter(finite_or_null("beds") > 0).select("listing_id", "beds"),
            "listing_id",
        )
        .groupBy("stay_date")
        .agg(
            F.sum("beds").alias("capacity"),
            avg(col("price") / col("beds")).alias("price_per_bed"),
        )
    )
    # An unpartitioned window is safe here: the aggregation leaves only one row per day of the quarter.
    quarter_window = Window.partitionBy()
    return daily_capacity.withColumns(
        {
            f"{prefix}_{name}": agg_func(column).over(quarter_window)
            for prefix, column in {
                "capacity": "capacity",
                "price": "price_per_bed",
            }.items()
            for name, agg_func in {"mean": avg, "std": stddev_samp}.items()
        }
    )


def neighbourhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing count, mean price, mean size and distinct value counts per neighbourhood."""
    return (
        read_table(spark, data_dir, "listings")
        .filter(all_not_null("neighbourhood"))
        .groupBy("neighbourhood")
        .agg(
            count("*").alias("n_listings"),
            count_distinct("host_id").alias("n_hosts"),
            exact_mean(parse_price("price")).alias("mean_price"),
            avg(finite_or_null("square_feet")).alias("mean_square_feet"),
            count_distinct("description").alias("n_descriptions"),
            count_distinct(finite_or_null("reviews_per_month")).alias("n_review_rates"),
        )
    )
