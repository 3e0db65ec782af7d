"""Predict whether a respondent wants financial advice from their other survey answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, element_at, lit

from tallyloom.operators.learning.metrics import classification_report
from tallyloom.operators.learning.oversampling import smote
from tallyloom.operators.learning.splits import (
    SPLIT_80_20,
    assign_folds,
    filter_split,
    split_rows,
)
from tallyloom.operators.learning.trees import (
    BINARY_LABEL_METADATA,
    cross_validate_depths,
    build_decision_tree_classifier,
    fit_models,
    importances,
    predict,
)
from tallyloom.plans.surveys.answers import (
    RESPONDENT,
    encoded_answers,
    option_names,
    read_answers,
)
from tallyloom.runtime import create_local_df, materialize, new_staging_path
from tallyloom.sources.schemas import ANSWER_CODE_COUNTS
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_table

# Financial advice is the last service option (1-based index).
ADVICE_OPTION = 5
FEATURES = [
    *option_names("services")[:-1],
    *option_names("interests"),
    *option_names("channels"),
    *ANSWER_CODE_COUNTS,
]


def build_labelled_features(answers: DataFrame) -> DataFrame:
    """Materialize complete responses with the advice flag as `label` and all other answers as `features`."""
    other_services = F.slice("service_flags", 1, ADVICE_OPTION - 1)
    features = concat(
        other_services, "interest_flags", "channel_flags", array(*ANSWER_CODE_COUNTS)
    )
    features_df = encoded_answers(answers).select(
        "survey_id",
        RESPONDENT,
        element_at("service_flags", ADVICE_OPTION).alias("label"),
        features.cast("array<double>").alias("features"),
    )
    return materialize(features_df)


def run_advisory_tree(
    spark: SparkSession, answers: Source, output_dir: str, max_depth: int = 4
) -> Outputs:
    """Fit a decision tree and write `predictions` for both splits, feature `importances` and the `test_report`."""
    features_df = split_rows(
        build_labelled_features(read_answers(spark, answers)), [RESPONDENT], SPLIT_80_20
    )
    train_df = filter_split(features_df, "train").withMetadata(
        "label", BINARY_LABEL_METADATA
    )
    [tree] = fit_models(
        [build_decision_tree_classifier("label", max_depth)], train_df, [RESPONDENT]
    )
    leaf = col("leaf") if tree else lit(None)
    scored = predict(tree, features_df).select(
        RESPONDENT,
        "label",
        "split",
        leaf.cast("int").alias("leaf"),
        col("prediction").cast("int"),
    )
    feature_importances = zip(FEATURES, importances(tree, len(FEATURES)))
    return write_outputs(
        output_dir,
        predictions=scored,
        importances=create_local_df(
            spark, feature_importances, "feature string, importance double"
        ),
        test_report=classification_report(
            filter_split(scored, "test"), "label", "prediction", [0, 1]
        ),
    )


def survey_advisory_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's leaf and predicted financial advice label from a shallow decision tree."""
    answers = read_table(spark, data_dir, "survey_answers")
    return run_advisory_tree(spark, answers, new_staging_path(spark, "advice"))[
        "predictions"
    ]


def survey_tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation accuracy for tree depths 3 to 19 and identify the best depth."""
    folds_df = assign_folds(
        build_labelled_features(read_table(spark, data_dir, "survey_answers")),
        [RESPONDENT],
        5,
    )
    return cross_validate_depths(
        materialize(folds_df), [RESPONDENT], "label", range(3, 20), 5
    )


def survey_minority_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic respondents with SMOTE to balance the advice label within each survey."""
    return smote(
        build_labelled_features(read_table(spark, data_dir, "survey_answers")),
        ["survey_id"],
        RESPONDENT,
        "label",
    )
