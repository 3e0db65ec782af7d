"""Summary statistics for profiles, histograms, box plots and density curves. Only finite values are used."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    cbrt,
    ceil,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    length,
    lit,
    rint,
    sequence,
    skewness,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.numbers import all_finite, polynomial, safe_ratio
from tallyloom.operators.columns import melt_measures
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.quantiles import QUARTILES, group_quantiles
from tallyloom.operators.ranking import with_row_number
from tallyloom.runtime import materialize

FENCE_TOLERANCE = 1e-9
# Kernel density expansion: cells per bandwidth, number of Taylor terms, and kernel cutoff radius in bandwidths.
_CELLS, _TERMS, _REACH = 4, 18, 12


def iqr_fences(iqr_multiplier: float = 1.5) -> tuple[Column, Column]:
    """Return the lower and upper fences, `iqr_multiplier` interquartile ranges outside the `q1` and `q3` columns."""
    margin = iqr_multiplier * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def describe(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Profile each group and `measure`: counts, mean, std, exact quartiles, and bias-corrected skewness and kurtosis."""
    long_df = melt_measures(df, keys, columns)
    group_keys = [*keys, "measure"]
    n = count("value").cast("double")
    has_variance = F.min("value") < F.max("value")
    skew = skewness("value") * sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * F.kurtosis("value") + 6) * (n - 1) / ((n - 2) * (n - 3))
    moments = long_df.groupBy(*group_keys).agg(
        count("value").alias("n"),
        count_if(col("value").isNull()).alias("n_missing"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        when(has_variance & (n > 2), skew).alias("skew"),
        when(has_variance & (n > 3), kurtosis).alias("kurtosis"),
    )
    profile = join_lookup(
        moments,
        group_quantiles(long_df, group_keys, "value", QUARTILES),
        group_keys,
        match_nulls=True,
    )
    return profile.select(
        *group_keys,
        "n",
        "n_missing",
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
        "skew",
        "kurtosis",
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int | None = None
) -> DataFrame:
    """Compute the count and density of each group's non-empty bins. The last bin includes the maximum.

    If `bins` is omitted, each group uses the larger of the Sturges and Freedman-Diaconis bin counts.
    """
    values = df.filter(all_finite([value_col])).select(
        *keys, col(value_col).cast("double").alias("x")
    )
    bin_params = values.groupBy(*keys).agg(
        count("*").alias("n"),
        F.min("x").alias("low"),
        (F.max("x") - F.min("x")).alias("span"),
    )
    span = col("span")
    if bins is None:
        bin_params = join_group_summary(
            bin_params, group_quantiles(values, keys, "x", QUARTILES), keys
        )
        # The bit length of n - 1 is ceil(log2(n)), without the rounding error at powers of two.
        sturges = length(F.bin(col("n") - 1)) + 1
        bins = greatest(
            sturges, ceil(try_divide(span * cbrt("n"), 2 * (col("q3") - col("q1"))))
        )
    bin_params = materialize(
        bin_params.withColumn(
            "n_bins", when(span > 0, bins).otherwise(1).cast("bigint")
        )
    )
    bin_index = floor(try_divide((col("x") - col("low")) * col("n_bins"), span))
    counts = (
        join_group_summary(values, bin_params, keys)
        .groupBy(
            *keys,
            "n",
            "low",
            "span",
            "n_bins",
            least(bin_index, col("n_bins") - 1).alias("bin_no"),
        )
        .agg(count("*").alias("n_values"))
    )
    bin_width = span / col("n_bins")
    return counts.select(
        *keys,
        "bin_no",
        "n_bins",
        (col("low") + col("bin_no") * bin_width).alias("bin_start"),
        bin_width.alias("bin_width"),
        "n_values",
        safe_ratio("n_values", col("n") * bin_width).alias("density"),
    )


def box_summary(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's quartiles, whiskers (the extreme values inside the IQR fences) and outlier count."""
    values = df.filter(all_finite([value_col])).select(*keys, value_col)
    lower, upper = iqr_fences()
    in_bounds = col(value_col).between(lower - FENCE_TOLERANCE, upper + FENCE_TOLERANCE)
    return (
        join_group_summary(
            values,
            materialize(group_quantiles(values, keys, value_col, QUARTILES)),
            keys,
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *[first(name).alias(name) for name in QUARTILES],
            F.min(when(in_bounds, col(value_col))).alias("whisker_low"),
            F.max(when(in_bounds, col(value_col))).alias("whisker_high"),
            count_if(~in_bounds).alias("n_outliers"),
        )
    )


def kernel_density(
    df: DataFrame, keys: Sequence[str], value_col: str, n_points: int = 1000
) -> DataFrame:
    """Estimate each group's Gaussian kernel density, with Scott's bandwidth, on a grid spanning twice its range.

    Direct evaluation would cost `n_points` kernel evaluations per row. Instead, values are binned into narrow
    cells, and each cell is aggregated into a few moments of a Taylor series that gives the sum of its kernels to
    machine precision (the fast Gauss transform of Yang, Duraiswami, Gumerov and Davis, 2003).
    """
    values = df.filter(all_finite([value_col])).select(
        *keys, col(value_col).cast("double").alias("v")
    )
    span = F.max("v") - F.min("v")
    grid_params = values.groupBy(*keys).agg(
        count("*").alias("n"),
        (F.min("v") - span / 2).alias("start"),
        (2 * span / (n_points - 1)).alias("step"),
        (stddev_samp("v") * F.pow(count("*"), -0.2)).alias("bandwidth"),
    )
    grid_params = materialize(grid_params.filter(col("step") > 0))

    # Positions are in bandwidths from the grid's start; `offset` is a value's distance from its cell's centre.
    position = (col("v") - col("start")) / col("bandwidth")
    centre = rint(position * _CELLS) / _CELLS
    binned = join_group_summary(values, grid_params, keys).select(
        *keys,
        (col("step") / col("bandwidth")).alias("pitch"),
        centre.alias("centre"),
        (position - centre).alias("offset"),
    )
    moment_exprs = (
        f"sum(exp(-offset * offset / 2){' * offset' * j}) / {math.factorial(j)}D"
        for j in range(_TERMS)
    )
    cells = binned.groupBy(*keys, "pitch", "centre").agg(
        expr(f"array({', '.join(moment_exprs)})").alias("moments")
    )

    first_point = greatest(floor((col("centre") - _REACH) / col("pitch")), lit(0)).cast(
        "int"
    )
    last_point = least(
        ceil((col("centre") + _REACH) / col("pitch")), lit(n_points - 1)
    ).cast("int")
    cell_points = cells.withColumn(
        "point_no", explode(sequence(first_point, last_point))
    )
    distance = col("point_no") * col("pitch") - col("centre")
    series = polynomial(distance, [col("moments")[j] for j in range(_TERMS)])
    kernel_sums = cell_points.groupBy(*keys, "point_no").agg(
        F.sum(exp(-distance * distance / 2) * series).alias("kernels")
    )

    grid = grid_params.withColumn(
        "point_no", explode(sequence(lit(0), lit(n_points - 1)))
    )
    normalizer = col("n") * col("bandwidth") * math.sqrt(2 * math.pi)
    return join_lookup(grid, kernel_sums, [*keys, "point_no"], match_nulls=True).select(
        *keys,
        "point_no",
        (col("start") + col("point_no") * col("step")).alias("x"),
        safe_ratio("kernels", normalizer, default=0).alias("density"),
        "bandwidth",
    )


def tag_prevalence(
    entities: DataFrame, tags: ColumnOrName, output_col: str = "tag"
) -> DataFrame:
    """Compute each tag's `n_entities`, `share` of all entities and `rank_no`, given one row per entity with a tag array."""
    entity_tags = entities.select(explode(array_distinct(tags)).alias(output_col))
    counts = entity_tags.groupBy(output_col).agg(count("*").alias("n_entities"))
    ranked = with_row_number(counts, [desc("n_entities"), output_col], "rank_no")
    return join_group_summary(ranked, entities.agg(count("*").alias("n_all"))).select(
        output_col,
        "n_entities",
        safe_ratio("n_entities", "n_all").alias("share"),
        col("rank_no").cast("int"),
    )
