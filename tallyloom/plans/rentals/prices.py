"""Tree ensemble models of nightly listing prices, with feature importance and partial dependence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc

from tallyloom.functions import all_not_null
from tallyloom.functions.numbers import finite_or_null, parse_price
from tallyloom.operators.learning.encoding import impute_median
from tallyloom.operators.learning.metrics import regression_metrics
from tallyloom.operators.learning.splits import SPLIT_50_50, filter_split, split_rows
from tallyloom.operators.learning.trees import (
    build_gbt_regressor,
    fit_models,
    build_random_forest_regressor,
    partial_dependence,
    permutation_importance,
    predict,
    with_feature_vector,
)
from tallyloom.operators.learning.validation import (
    SQUARED_ERROR,
    ScoringMetric,
    compute_fold_scores,
    out_of_fold_predictions,
)
from tallyloom.operators.ranking import small_table_row_number
from tallyloom.operators.statistics.matrices import column_statistics
from tallyloom.runtime import create_local_df, materialize, new_staging_path
from tallyloom.sources.schemas import LISTING_PREDICTORS, LISTINGS_SCHEMA
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input, read_table

LISTING_KEYS = ["listing_id"]
GRID_POINTS = 100
TREE_COUNT_STEP = 5


@dataclass(frozen=True)
class PriceModelConfig:
    """Hyperparameters for the three candidate models."""

    trees: int = 30
    depth: int = 7
    tried: int = 6
    boosted_trees: int = 25
    boosted_depth: int = 4
    shrinkage: float = 0.2

    def estimators(self) -> dict[str, Estimator]:
        """Build the bagging (all predictors considered at each split), random forest and boosting estimators."""
        return {
            "bagging": build_random_forest_regressor(
                "price", self.trees, self.depth, "all"
            ),
            "forest": build_random_forest_regressor(
                "price", self.trees, self.depth, self.tried
            ),
            "boosting": build_gbt_regressor(
                "price", self.boosted_trees, self.boosted_depth, self.shrinkage
            ),
        }


def split_priced_listings(listings: DataFrame) -> DataFrame:
    """Assign listings with a valid price to a 50/50 train/test split."""
    parsed = listings.select(
        *LISTING_KEYS,
        finite_or_null(parse_price("price", "double")).alias("price"),
        *LISTING_PREDICTORS
    )
    return split_rows(parsed.filter(all_not_null("price")), LISTING_KEYS, SPLIT_50_50)


def build_listing_features(listings: DataFrame) -> DataFrame:
    """Materialize `features` for the priced listings, imputing missing predictors with the training median."""
    priced = split_priced_listings(listings)
    imputed = impute_median(
        priced, LISTING_PREDICTORS, fit_on=filter_split(priced, "train")
    )
    return materialize(
        imputed.select(
            *LISTING_KEYS,
            "price",
            "split",
            array(*LISTING_PREDICTORS).alias("features")
        )
    )


def run_price_models(
    spark: SparkSession,
    listings: Source,
    output_dir: str,
    config: PriceModelConfig = PriceModelConfig(),
) -> Outputs:
    """Fit all three models and write their `predictions`, test `accuracy` and the `boosting_curve` by tree count."""
    features_df = build_listing_features(
        read_input(spark, listings, LISTINGS_SCHEMA, multiline=True)
    )
    estimators = config.estimators()
    models = dict(
        zip(
            estimators,
            fit_models(
                list(estimators.values()),
                filter_split(features_df, "train"),
                LISTING_KEYS,
            ),
        )
    )
    scored = features_df
    for name, model in models.items():
        scored = predict(model, scored, name)

    def build_boosting_curve() -> DataFrame:
        test_df = with_feature_vector(filter_split(features_df, "test"))
        model = models["boosting"]
        errors = (
            model.evaluateEachIteration(test_df, "squared")
            if model and not test_df.isEmpty()
            else []
        )
        points = list(enumerate(errors, start=1))[
            TREE_COUNT_STEP - 1 :: TREE_COUNT_STEP
        ]
        return create_local_df(spark, points, "n_trees int, test_mse double")

    outputs = write_outputs(
        output_dir,
        predictions=scored.drop("features"),
        boosting_curve=build_boosting_curve,
    )
    test_predictions = filter_split(outputs["predictions"], "test").unpivot(
        "price", list(models), "model", "prediction"
    )
    return outputs | write_outputs(
        output_dir,
        accuracy=regression_metrics(test_predictions, "price", keys=["model"]),
    )


def run_cross_validation(
    df: DataFrame,
    output_dir: str,
    estimators: Mapping[str, Estimator],
    folds: int = 5,
    metric: ScoringMetric = SQUARED_ERROR,
    label_col: str = "price",
    predictors: Sequence[str] = LISTING_PREDICTORS,
    id_cols: Sequence[str] = tuple(LISTING_KEYS),
) -> Outputs:
    """Cross-validate regressors or classifiers and write their out-of-fold `predictions` and per-fold `scores`."""
    outputs = write_outputs(
        output_dir,
        predictions=out_of_fold_predictions(
            df, id_cols, predictors, label_col, estimators, folds
        ),
    )
    return outputs | write_outputs(
        output_dir,
        scores=compute_fold_scores(outputs["predictions"], label_col, metric),
    )


def listing_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold price predictions from linear, forest and boosting models, flagging the lowest-MSE model."""
    tree_estimators = PriceModelConfig().estimators()
    candidates = {
        "linear": LinearRegression(),
        "forest": tree_estimators["forest"],
        "boosting": tree_estimators["boosting"],
    }
    listings = split_priced_listings(read_table(spark, data_dir, "listings"))
    outputs = run_cross_validation(
        listings, new_staging_path(spark, "cross-validation"), candidates
    )
    scores = outputs["scores"].withColumnsRenamed(
        {"fold_score": "fold_mse", "mean_score": "mean_mse"}
    )
    scored = outputs["predictions"].join(scores, ["model", "fold"])
    return scored.select(
        *outputs["predictions"].columns, "fold_mse", "mean_mse", "is_best"
    )


def listing_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's price with bagged trees, a random forest and gradient-boosted trees."""
    listings = read_table(spark, data_dir, "listings")
    return run_price_models(spark, listings, new_staging_path(spark, "price-models"))[
        "predictions"
    ]


def listing_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank predictors by the increase in the random forest's test error when each one is permuted."""
    features_df = build_listing_features(read_table(spark, data_dir, "listings"))
    [forest] = fit_models(
        [PriceModelConfig().estimators()["forest"]],
        filter_split(features_df, "train"),
        LISTING_KEYS,
    )
    importance_df = permutation_importance(
        forest,
        filter_split(features_df, "test"),
        "listing_id",
        "price",
        LISTING_PREDICTORS,
    )
    return importance_df.withColumn(
        "rank_no", small_table_row_number(desc("increase_pct"), "predictor")
    )


def listing_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the boosted model's predicted price on bedrooms and distance to transit."""
    listings = read_table(spark, data_dir, "listings")
    train_df = filter_split(build_listing_features(listings), "train")
    [model] = fit_models(
        [PriceModelConfig().estimators()["boosting"]], train_df, LISTING_KEYS
    )
    ranges = column_statistics(
        split_priced_listings(listings),
        ["bedrooms", "transit_km"],
        low=F.min("value"),
        high=F.max("value"),
    )
    grids = {
        name: np.linspace(low, high, GRID_POINTS)
        for name, low, high in ranges.dropna().itertuples()
    }
    return partial_dependence(model, train_df, LISTING_PREDICTORS, grids)
