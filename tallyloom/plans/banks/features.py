"""Outlier screening, feature encoding and feature selection for modelling changes in market value."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, when

from tallyloom.functions import all_not_null
from tallyloom.functions.numbers import all_finite
from tallyloom.operators.columns import get_columns_by_kind, profile_nulls
from tallyloom.operators.learning.encoding import FeatureEncoder, MinMax
from tallyloom.operators.learning.linear import pca_reduce, select_rfe, truncated_svd
from tallyloom.operators.learning.metrics import regression_metrics
from tallyloom.operators.learning.splits import SPLIT_80_20, filter_split, split_rows
from tallyloom.operators.learning.trees import (
    fit_models,
    build_random_forest_regressor,
    importances,
    predict,
)
from tallyloom.operators.ranking import small_table_row_number
from tallyloom.operators.statistics.isolation import isolation_forest
from tallyloom.operators.statistics.outliers import (
    count_sigma_outliers,
    flag_within_iqr_fences,
    flag_within_trim_bounds,
)
from tallyloom.plans.banks.filings import GROUP_COL, read_filings
from tallyloom.runtime import create_local_df, materialize, new_staging_path
from tallyloom.sources.schemas import (
    BANK_CATEGORICAL_COLUMNS,
    BANK_MEASURE_COLUMNS,
    FILINGS_SCHEMA,
)
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input

FILING_ID_COL = "filing_id"
LABEL_COL = "value_change"
NON_MEASURE_COLUMNS = (FILING_ID_COL, "cert", GROUP_COL, "net_asset", LABEL_COL)
MAX_SELECTED_FEATURES = 20


def _forest_importances(
    df: DataFrame, label_col: str, num_features: int, trees: int, depth: int
) -> tuple[list[float], DataFrame]:
    """Train a random forest on an 80/20 split and return its feature importances and test metrics."""
    df = split_rows(df, [FILING_ID_COL], SPLIT_80_20)
    [forest] = fit_models(
        [build_random_forest_regressor(label_col, trees, depth)],
        filter_split(df, "train"),
        [FILING_ID_COL],
    )
    return importances(forest, num_features), regression_metrics(
        predict(forest, filter_split(df, "test")), label_col
    )


def run_feature_selection(
    spark: SparkSession,
    filings: Source,
    output: str,
    label_col: str = LABEL_COL,
    exclude: Sequence[str] = NON_MEASURE_COLUMNS,
    trees: int = 100,
    depth: int = 6,
) -> Outputs:
    """Rank numeric columns by feature importance; write `selection`, `missing`, `screening` and `accuracy`.

    A measure is selected if its importance is at least 1 / (number of measures) and it ranks in the top 20.
    """
    filings = read_input(spark, filings, FILINGS_SCHEMA)
    measures = get_columns_by_kind(
        filings, "numeric", [FILING_ID_COL, label_col, *exclude]
    )
    flagged_df = count_sigma_outliers(
        flag_within_iqr_fences(filings, label_col, "inside_fences"),
        measures,
        "n_extreme",
    )
    outcome = (
        when(~all_finite([label_col, *measures]).eqNullSafe(True), "incomplete")
        .when(~col("inside_fences"), "label_outside_fences")
        .when(col("n_extreme") > 0, "extreme_measure")
        .otherwise("kept")
    )
    screened_df = materialize(
        flagged_df.select(
            FILING_ID_COL,
            label_col,
            array(*measures).alias("features"),
            outcome.alias("outcome"),
        )
    )
    valid_df = screened_df.filter(col("outcome") == "kept")
    feature_importances, test_metrics = _forest_importances(
        valid_df, label_col, len(measures), trees, depth
    )
    n_rows = valid_df.count()
    rows = [
        (name, n_rows, importance)
        for name, importance in zip(measures, feature_importances)
    ]
    selection = (
        create_local_df(spark, rows, "measure string, n_rows bigint, importance double")
        .withColumn("rank_no", small_table_row_number(desc("importance"), "measure"))
        .withColumn(
            "selected",
            (col("importance") >= 1 / len(measures))
            & (col("rank_no") <= MAX_SELECTED_FEATURES),
        )
    )
    outcome_counts = screened_df.groupBy("outcome").agg(count("*").alias("n_rows"))
    return write_outputs(
        output,
        selection=selection,
        missing=profile_nulls(filings),
        screening=outcome_counts,
        accuracy=test_metrics,
    )


def run_feature_matrix(spark: SparkSession, filings: Source, output: str) -> Outputs:
    """Write `features` for complete filings, plus the `slots` and `categories` needed to reuse or invert the encoding."""
    complete_df = read_input(spark, filings, FILINGS_SCHEMA).filter(
        all_not_null(*BANK_CATEGORICAL_COLUMNS) & all_finite(BANK_MEASURE_COLUMNS)
    )
    encoder = FeatureEncoder.fit(
        complete_df, BANK_CATEGORICAL_COLUMNS, BANK_MEASURE_COLUMNS
    )
    features = encoder.transform(complete_df).select(FILING_ID_COL, "features")
    return write_outputs(
        output, features=features, slots=encoder.slots(), categories=encoder.categories
    )


def scale_measures(filings: DataFrame) -> DataFrame:
    """Keep filings with a finite label and measures, and min-max scale the measures to [0, 1] as `features`."""
    complete_df = filings.filter(all_finite([LABEL_COL, *BANK_MEASURE_COLUMNS]))
    return complete_df.select(
        FILING_ID_COL,
        LABEL_COL,
        MinMax.fit(complete_df, BANK_MEASURE_COLUMNS).scaled().alias("features"),
    )


def run_principal_components(
    spark: SparkSession, filings: Source, output: str, explained_variance: float = 0.95
) -> Outputs:
    """Run PCA with enough components to reach `explained_variance`; write the `loadings` and per-filing `scores`."""
    scaled_df = scale_measures(read_input(spark, filings, FILINGS_SCHEMA))
    components = pca_reduce(
        scaled_df, "features", len(BANK_MEASURE_COLUMNS), explained_variance
    )
    component_stats = zip(
        components.axes, components.shares, components.shares.cumsum()
    )
    loadings = [
        (component_no, measure, loading, variance_ratio, cumulative_ratio)
        for component_no, (axis, variance_ratio, cumulative_ratio) in enumerate(
            component_stats, start=1
        )
        for measure, loading in zip(BANK_MEASURE_COLUMNS, axis)
    ]
    schema = "component int, measure string, loading double, variance_ratio double, cumulative_ratio double"
    scores = scaled_df.select(
        FILING_ID_COL, components.scores("features").alias("scores")
    )
    return write_outputs(
        output, loadings=create_local_df(spark, loadings, schema), scores=scores
    )


def bank_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check filings against three outlier rules: label IQR fences, three-sigma limits and per-group trim bounds."""
    flagged_df = flag_within_iqr_fences(
        read_filings(spark, data_dir), LABEL_COL, "inside_fences"
    )
    flagged_df = count_sigma_outliers(flagged_df, BANK_MEASURE_COLUMNS, "n_extreme")
    flagged_df = flag_within_trim_bounds(
        flagged_df, [GROUP_COL], "net_asset", "inside_trim"
    )
    is_inlier = col("inside_fences") & col("inside_trim") & (col("n_extreme") == 0)
    return flagged_df.select(
        FILING_ID_COL,
        "inside_fences",
        "n_extreme",
        "inside_trim",
        is_inlier.alias("keep"),
    )


def bank_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score complete filings with an isolation forest, labelling the most anomalous 10% as -1."""
    return isolation_forest(
        read_filings(spark, data_dir).filter(all_finite(BANK_MEASURE_COLUMNS)),
        FILING_ID_COL,
        BANK_MEASURE_COLUMNS,
    )


def bank_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures by random forest importance for predicting the change in market value, excluding outliers."""
    return run_feature_selection(
        spark, read_filings(spark, data_dir), new_staging_path(spark, "selection")
    )["selection"]


def bank_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete filing as a feature vector of category indices and scaled measures."""
    return run_feature_matrix(
        spark, read_filings(spark, data_dir), new_staging_path(spark, "features")
    )["features"]


def bank_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the fewest principal components that explain 95% of the scaled measures' variance."""
    return run_principal_components(
        spark, read_filings(spark, data_dir), new_staging_path(spark, "components")
    )["loadings"]


def bank_low_rank_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project filings onto two dimensions using a truncated SVD of the uncentred measures."""
    scaled_df = scale_measures(read_filings(spark, data_dir))
    projected_df = scaled_df.withColumn(
        "x",
        truncated_svd(scaled_df, "features", len(BANK_MEASURE_COLUMNS), 2).scores(
            "features"
        ),
    )
    return projected_df.select(
        FILING_ID_COL, col("x")[0].alias("x1"), col("x")[1].alias("x2")
    )


def bank_recursive_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 measures for a linear model of market value by recursive feature elimination, dropping 10 per step."""
    scaled_df = scale_measures(read_filings(spark, data_dir))
    return select_rfe(
        scaled_df,
        "features",
        BANK_MEASURE_COLUMNS,
        LABEL_COL,
        keep=MAX_SELECTED_FEATURES,
        step=10,
    )


def bank_component_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank principal components by random forest importance, labelling each with its highest-loading measure."""
    scaled_df = scale_measures(read_filings(spark, data_dir))
    components = pca_reduce(scaled_df, "features", len(BANK_MEASURE_COLUMNS))
    rows = []
    if num_components := len(components.axes):
        projected_df = materialize(
            scaled_df.withColumn("features", components.scores("features"))
        )
        feature_importances, test_metrics = _forest_importances(
            projected_df, LABEL_COL, num_components, trees=40, depth=8
        )
        main_measures = np.array(BANK_MEASURE_COLUMNS)[
            np.abs(components.axes).argmax(axis=1)
        ]
        r2 = test_metrics.first().r2
        rows = [
            (i + 1, str(main_measures[i]), feature_importances[i], r2)
            for i in range(num_components)
        ]
    rank = small_table_row_number(desc("importance"), "component")
    return create_local_df(
        spark,
        rows,
        "component int, main_measure string, importance double, test_r2 double",
    ).select(
        *["component", "main_measure", "importance"],
        rank.alias("rank_no"),
        (rank <= MAX_SELECTED_FEATURES).alias("top_twenty"),
        "test_r2",
    )
