"""Cross-validation of MLlib regressors or classifiers on a shared set of folds."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, col, desc, lit, rank

from tallyloom.operators.columns import union_by_name
from tallyloom.operators.learning.encoding import impute_median
from tallyloom.operators.learning.splits import assign_folds
from tallyloom.operators.learning.trees import VECTOR_COL, fit_models, predict
from tallyloom.runtime import map_concurrently, materialize


class ScoringMetric(NamedTuple):
    """A metric computed per row from the label and prediction, then averaged over each fold."""

    of_row: Callable[[Column, Column], Column]
    higher_is_better: bool


SQUARED_ERROR = ScoringMetric(
    lambda label, prediction: (label - prediction) ** 2, False
)
ACCURACY = ScoringMetric(
    lambda label, prediction: (label == prediction).cast("double"), True
)


def out_of_fold_predictions(
    df: DataFrame,
    id_cols: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    estimators: Mapping[str, Estimator],
    n_folds: int = 5,
) -> DataFrame:
    """Return a `prediction` for each row and `model`, fitted on all folds except the row's own `fold`.

    Missing feature values are imputed with the median of the training folds. The result is empty if there are
    fewer rows than folds.
    """
    df = materialize(
        assign_folds(df.select(*id_cols, label_col, *feature_cols), id_cols, n_folds)
    )
    if df.count() < n_folds:
        df = df.limit(0)
    configured = [
        est.copy().setFeaturesCol(VECTOR_COL).setLabelCol(label_col)
        for est in estimators.values()
    ]

    def predict_fold(fold: int) -> list[DataFrame]:
        is_held_out = col("fold") == fold
        imputed_df = impute_median(df, feature_cols, fit_on=df.filter(~is_held_out))
        imputed_df = imputed_df.select(
            *id_cols, "fold", label_col, array(*feature_cols).alias("features")
        )
        models = fit_models(configured, imputed_df.filter(~is_held_out), id_cols)
        test_df = imputed_df.filter(is_held_out)
        return [
            predict(model, test_df).withColumn("model", lit(name))
            for name, model in zip(estimators, models)
        ]

    fold_results = map_concurrently(df.sparkSession, predict_fold, range(n_folds))
    output_cols = [*id_cols, "model", "fold", label_col, "prediction"]
    return union_by_name(
        [
            model_df.select(*output_cols)
            for fold_dfs in fold_results
            for model_df in fold_dfs
        ]
    )


def compute_fold_scores(
    predictions: DataFrame, label_col: str, metric: ScoringMetric = SQUARED_ERROR
) -> DataFrame:
    """Return `fold_score`, the model's `mean_score` and `is_best` for each `model` and `fold`.

    Ties for the best model are broken by name.
    """
    scores = predictions.groupBy("model", "fold").agg(
        avg(metric.of_row(col(label_col), col("prediction"))).alias("fold_score")
    )
    # Sum in fold order so that identical scores produce identical floating-point means.
    model_window = (
        Window.partitionBy("model")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank_window = Window.orderBy(
        desc("mean_score") if metric.higher_is_better else "mean_score", "model"
    )
    scores = scores.withColumn("mean_score", avg("fold_score").over(model_window))
    return scores.withColumn("is_best", rank().over(rank_window) == 1)
