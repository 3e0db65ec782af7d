"""Exact and approximate quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    percentile,
    percentile_approx,
    struct,
    when,
)

from tallyloom.functions import ColumnOrName, as_column, all_not_null
from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.columns import melt_measures
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import running_total
from tallyloom.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}
MAX_ROWS_PER_TASK = 100_000
SKETCH_ACCURACY = 10_000


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    discrete: bool = False,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each group's finite values, one column per probability.

    Spark's `percentile` holds all of a group's values in one task, so it is used only if no group exceeds
    `task_rows`. Otherwise a distributed selection algorithm gives the same result. Both paths scan the input twice.
    Set `discrete` for low-cardinality values to scan the input only once and work from value counts.
    """
    values = df.select(
        *keys, finite_or_null(as_column(value).cast("double")).alias("_value")
    ).filter(all_not_null("_value"))
    counts = (
        materialize(values.groupBy(*keys, "_value").count())
        if discrete
        else values.withColumn("count", lit(1))
    )
    size_aggs = [count("*").alias("_rows"), F.sum("count").alias("_n")]
    edges = _bracket_probabilities(probabilities)
    sketch = percentile_approx("_value", edges, SKETCH_ACCURACY).alias("_edges")
    grouped = counts.groupBy(*keys)
    group_stats = (
        grouped.agg(*size_aggs)
        if discrete
        else materialize(grouped.agg(*size_aggs, sketch))
    )
    if (group_stats.agg(F.max("_rows")).first()[0] or 0) <= task_rows:
        quantiles = grouped.agg(
            percentile("_value", list(probabilities.values()), col("count")).alias(
                "_found"
            )
        )
        return quantiles.select(
            *keys,
            *[col("_found")[i].alias(name) for i, name in enumerate(probabilities)],
        )
    counts = join_group_summary(counts, group_stats, keys)
    if not discrete:
        counts = counts.groupBy(
            *keys, "_n", _snap_to_bracket_edge(len(edges)).alias("_value")
        ).count()
    ranked = running_total(counts, ["_value"], "count", "_reached", keys)
    return ranked.groupBy(*keys).agg(
        *[_interpolate_quantile(p).alias(name) for name, p in probabilities.items()]
    )


def _bracket_probabilities(probabilities: Mapping[str, float]) -> list[float]:
    """Return a lower and upper probability per quantile whose approximate values are guaranteed to bracket it."""
    # The sketch's rank error is at most n / accuracy. The rest of the margin covers the two ranks that a quantile
    # is interpolated between, for groups of at least `accuracy` rows. Smaller groups keep all their values.
    margin = 4 / SKETCH_ACCURACY
    return [
        min(max(p + sign * margin, 0.0), 1.0)
        for p in sorted(probabilities.values())
        for sign in (-1, 1)
    ]


def _snap_to_bracket_edge(n_edges: int) -> Column:
    """Snap values that fall outside every bracket to a bracket edge.

    This preserves ranks inside the brackets and lets partial aggregation collapse nearly all rows before the shuffle.
    """
    value, edges = col("_value"), col("_edges")
    snapped = when(col("_n") < SKETCH_ACCURACY, value)
    for i in reversed(range(0, n_edges, 2)):
        snapped = snapped.when(value >= edges[i], least(value, edges[i + 1]))
    return snapped.otherwise(edges[0])


def _interpolate_quantile(probability: float) -> Column:
    position = (col("_n") - 1) * float(probability)
    lower = F.min(when(col("_reached") > floor(position), col("_value")))
    upper = F.min(when(col("_reached") > ceil(position), col("_value")))
    return lower + F.max(position - floor(position)) * (upper - lower)


def column_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], discrete: bool = False
) -> DataFrame:
    """Return each column's exact median per group, under the same name. Groups with no finite values are omitted."""
    medians = group_quantiles(
        melt_measures(df, keys, columns), [*keys, "measure"], "value", MEDIAN, discrete
    )
    median_maps = medians.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("measure", "median"))).alias("_medians")
    )
    return median_maps.select(
        *keys, *[col("_medians")[name].alias(name) for name in columns]
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], permilles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of multiple columns in one scan, returning `measure`, `permille`, `n` and `estimate`."""
    probabilities = [permille / 1000 for permille in permilles]
    sketches = (
        melt_measures(df, [], columns)
        .dropna(subset="value")
        .groupBy("measure")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, SKETCH_ACCURACY).alias("found"),
        )
    )
    entries = arrays_zip(
        lit(list(permilles)).alias("permille"), col("found").alias("estimate")
    )
    return sketches.select("measure", "n", inline(entries)).select(
        "measure", "permille", "n", "estimate"
    )
