"""Gap filling, reshaping, feature engineering and sliding-window sampling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    expr,
    greatest,
    lead,
    lit,
    map_from_entries,
    posexplode,
    regr_slope,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.operators.joins import join_group_summary, join_lookup

# A fit is treated as perfect if its residual sum of squares is at most this fraction of the total sum of squares.
PERFECT_FIT_TOLERANCE = 1e-12


def series_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    """Return a window partitioned by series and ordered by time."""
    return Window.partitionBy(*keys).orderBy(time_col)


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step: str = "7 days",
    span_of: DataFrame | None = None,
) -> DataFrame:
    """Reindex every series to the table's full time range, filling missing values with zeros.

    If `span_of` is given, the time range is taken from that table instead, e.g. because it is cheaper to scan.
    """
    measure_schema = df.drop(*keys, time_col).schema
    times = F.sequence(F.min(time_col), F.max(time_col), expr(f"INTERVAL {step}"))
    calendar_df = (df if span_of is None else span_of).agg(times.alias("_calendar"))
    entries = collect_list(struct(time_col, struct(*measure_schema.names)))
    packed_df = join_group_summary(
        df.groupBy(*keys).agg(map_from_entries(entries).alias("_known")), calendar_df
    )
    filled_df = packed_df.withColumn(time_col, explode("_calendar"))
    filled_df = filled_df.select(
        *keys, time_col, try_element_at("_known", col(time_col)).alias("_row")
    )
    values = [
        coalesce(col("_row")[field.name], lit(0).cast(field.dataType)).alias(field.name)
        for field in measure_schema
    ]
    return filled_df.select(*keys, time_col, *values)


def pack_series(
    df: DataFrame, keys: Sequence[str], time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Convert long format to packed format: one row per series, with `times` and an array of doubles per measure."""
    point = struct(
        time_col, *[col(name).cast("double").alias(name) for name in measures]
    )
    packed_df = df.groupBy(*keys).agg(sort_array(collect_list(point)).alias("_points"))
    points = col("_points")
    return packed_df.select(
        *keys,
        points[time_col].alias("times"),
        *[points[name].alias(name) for name in measures],
    )


def drop_last_points(values: ColumnOrName, count: Column | int) -> Column:
    """Return the training split of a packed series: all but its last `count` points."""
    return F.slice(values, 1, greatest(size(values) - count, lit(0)))


def take_last_points(values: ColumnOrName, count: Column | int) -> Column:
    """Return the holdout split of a packed series: its last `count` points."""
    return F.slice(values, greatest(size(values) - count, lit(0)) + 1, count)


def pad_with_nulls(values: ColumnOrName, count: int) -> Column:
    """Append `count` nulls to a packed series. Use them as the holdout to forecast beyond the end of the data."""
    return concat(values, array_repeat(lit(None), count))


def unpack_series(
    df: DataFrame, id_cols: Sequence[ColumnOrName], **arrays: Column
) -> DataFrame:
    """Convert packed format to long format: one row per array position, with a 1-based `step`. Null arrays yield nulls."""
    entries = arrays_zip(
        *[coalesce(values, array()).alias(name) for name, values in arrays.items()]
    )
    exploded_df = df.select(*id_cols, posexplode(entries).alias("step", "_entry"))
    return (
        exploded_df.withColumn("step", col("step") + 1)
        .select("*", "_entry.*")
        .drop("_entry")
    )


def difference(value: ColumnOrName, window: WindowSpec, order: int = 1) -> Column:
    """Return the discrete difference of the given `order`; null for the first `order` points."""
    values = [
        as_column(value),
        *[F.lag(value, lag).over(window) for lag in range(1, order + 1)],
    ]
    for _ in range(order):
        values = [current - previous for current, previous in zip(values, values[1:])]
    return values[0]


def rolling_mean(value: ColumnOrName, window: WindowSpec, length: int) -> Column:
    """Return the mean of the last `length` points; null unless the window holds that many non-null values."""
    trailing_window = window.rowsBetween(1 - length, 0)
    return when(
        F.count(value).over(trailing_window) == length, avg(value).over(trailing_window)
    )


def linear_fit_residual(y: str, x: str, keys: Sequence[str]) -> Column:
    """Return the residual of each series' least-squares regression of `y` on `x`; null if `x` is constant."""
    full_window = Window.partitionBy(*keys)
    slope = regr_slope(y, x).over(full_window)
    return (
        col(y) - avg(y).over(full_window) - slope * (col(x) - avg(x).over(full_window))
    )


def filter_balanced_panel(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Keep only the series that have a point at every timestamp in the table."""
    lengths_df = join_group_summary(
        df.groupBy(*keys).count(), df.agg(count_distinct(time_col).alias("n_times"))
    )
    return join_lookup(
        df,
        lengths_df.filter(col("count") == col("n_times")).select(*keys),
        keys,
        "left_semi",
    )


def build_sequence_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    feature_cols: Sequence[str],
    length: int,
) -> DataFrame:
    """Add `features`, a sliding window of the last `length` feature vectors, oldest first. Drops incomplete windows."""
    sequence = collect_list(array(*feature_cols)).over(
        series_window(keys, time_col).rowsBetween(1 - length, 0)
    )
    return df.withColumn("features", sequence).filter(size("features") == length)


def trend_scan(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    horizons: Sequence[int] = (3, 4),
) -> DataFrame:
    """Label each point with the sign of the most significant linear trend over its forward-looking horizons.

    Returns the `end_time` of the longest horizon, the selected `horizon` (the shortest on ties), its slope's
    `t_value` and the `label`. Points without enough following data for the longest horizon are dropped.
    """
    window = series_window(keys, time_col)
    max_horizon = max(horizons)
    # Subtract the first value so that a constant segment is exactly zero.
    lead_deltas = [
        (lead(value_col, i).over(window) - col(value_col)).alias(f"_y{i}")
        for i in range(max_horizon)
    ]
    segments_df = df.select(
        *keys,
        time_col,
        lead(time_col, max_horizon - 1).over(window).alias("end_time"),
        *lead_deltas,
    )
    t_stats_df = segments_df.filter(col("end_time").isNotNull()).withColumns(
        {f"_t{h}": _slope_t_statistic(h) for h in horizons}
    )
    candidates = [
        expr(
            f"struct(-round(abs(_t{h}), 9) AS weakness, {h} AS horizon, _t{h} AS t_value)"
        )
        for h in horizons
    ]
    best_df = t_stats_df.withColumn("_best", array_min(array(*candidates)))
    label = signum("_best.t_value").cast("int").alias("label")
    return best_df.select(
        *keys, time_col, "end_time", "_best.horizon", "_best.t_value", label
    )


def _slope_t_statistic(horizon: int) -> Column:
    ys = [col(f"_y{i}") for i in range(horizon)]
    xs = [i - (horizon - 1) / 2 for i in range(horizon)]
    sxx = sum(x * x for x in xs)
    mean = sum(ys) / horizon
    slope = sum(x * y for x, y in zip(xs, ys)) / sxx
    rss = sum((y - mean - slope * x) ** 2 for x, y in zip(xs, ys))
    has_residual_variance = rss > PERFECT_FIT_TOLERANCE * (rss + slope**2 * sxx)
    return when(
        has_residual_variance, slope / sqrt(rss / (horizon - 2) / sxx)
    ).otherwise(0.0)
