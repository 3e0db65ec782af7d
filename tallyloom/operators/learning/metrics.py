"""Evaluation metrics for regression and classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    var_pop,
    when,
)

from tallyloom.functions.numbers import safe_ratio
from tallyloom.operators.ranking import is_best
from tallyloom.operators.reshape import crosstab_with_margins
from tallyloom.runtime import create_local_df

MARGIN_LABEL = "all"


def regression_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_rows`, `mse`, `rmse` and `r2`, overall or per group."""
    mse = avg((col(label_col) - col(prediction_col)) ** 2)
    r2 = 1 - safe_ratio(mse, var_pop(label_col))
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence[object]
) -> DataFrame:
    """Return the confusion matrix with margins in long format: `actual`, `predicted` and `n`.

    Diagonal rows also hold each class's `precision`, `recall` and `f1`, and the grand total row holds `accuracy`.
    """
    labels = [*map(str, classes), MARGIN_LABEL]
    cells = create_local_df(
        df.sparkSession,
        [(a, p) for a in labels for p in labels],
        "actual string, predicted string",
    )
    counts = crosstab_with_margins(
        df.select(label_col, prediction_col).toDF(*cells.columns),
        *cells.columns,
        MARGIN_LABEL,
    )
    actual = col("actual")
    predicted = col("predicted")
    n = col("n")
    n_actual = F.max(when(predicted == MARGIN_LABEL, n)).over(
        Window.partitionBy(actual)
    )
    n_predicted = F.max(when(actual == MARGIN_LABEL, n)).over(
        Window.partitionBy(predicted)
    )
    is_diagonal = (actual == predicted) & (actual != MARGIN_LABEL)
    is_grand_total = (actual == MARGIN_LABEL) & (predicted == MARGIN_LABEL)
    n_correct = F.sum(when(is_diagonal, n)).over(
        Window.partitionBy(actual == predicted)
    )
    return (
        cells.join(counts, cells.columns, "left")
        .fillna({"n": 0})
        .select(
            "*",
            when(is_diagonal, safe_ratio(n, n_predicted)).alias("precision"),
            when(is_diagonal, safe_ratio(n, n_actual)).alias("recall"),
            when(is_diagonal, safe_ratio(2 * n, n_actual + n_predicted)).alias("f1"),
            when(is_grand_total, safe_ratio(n_correct, n)).alias("accuracy"),
        )
    )


def threshold_sweep(
    df: DataFrame,
    score_col: str,
    is_positive: Column,
    low: float,
    high: float,
    n_thresholds: int,
) -> DataFrame:
    """Compute accuracy, precision and recall of `score >= threshold` for evenly spaced thresholds.

    The lowest threshold that maximizes each metric is flagged. Each row is counted once, in the bucket of the
    highest threshold it meets, and the metrics are derived from cumulative sums over the buckets.
    """

    def threshold_at(index: Column) -> Column:
        return low + (high - low) * index.cast("double") / (n_thresholds - 1)

    nearest_index = F.round((col(score_col) - low) / (high - low) * (n_thresholds - 1))
    floor_index = nearest_index - (threshold_at(nearest_index) > col(score_col)).cast(
        "int"
    )
    bucket = least(greatest(floor_index, lit(-1)), lit(n_thresholds - 1)).cast("int")
    counts = df.groupBy(bucket.alias("point_no")).agg(
        count("*").alias("n"), count_if(is_positive).alias("n_true")
    )
    grid = df.sparkSession.range(-1, n_thresholds, numPartitions=1).select(
        col("id").cast("int").alias("point_no")
    )
    cumulative_window = Window.orderBy(desc("point_no")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_predicted = F.sum("n").over(cumulative_window)
    true_positives = F.sum("n_true").over(cumulative_window)
    n_total = F.sum("n").over(full_window)
    n_positive = F.sum("n_true").over(full_window)
    metrics = {
        "accuracy": safe_ratio(
            n_total - n_positive - n_predicted + 2 * true_positives, n_total
        ),
        "precision": safe_ratio(true_positives, n_predicted),
        "recall": safe_ratio(true_positives, n_positive),
    }
    return (
        grid.join(counts, "point_no", "left")
        .fillna(0)
        .withColumns(
            {
                "threshold": threshold_at(col("point_no")),
                "n_predicted": n_predicted,
                **metrics,
            }
        )
        .filter(col("point_no") >= 0)
        .withColumns(
            {f"best_{name}": is_best(-col(name), ["point_no"]) for name in metrics}
        )
        .drop("n", "n_true")
    )
