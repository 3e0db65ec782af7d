"""Regression models that predict a bank's quarterly change in market value from its recent history."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    lit,
    year,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.operators.columns import union_by_name
from tallyloom.operators.learning.metrics import regression_metrics
from tallyloom.operators.learning.splits import (
    filter_split,
    split_by_group,
    cached_training_set,
)
from tallyloom.operators.series.shaping import (
    series_window,
    filter_balanced_panel,
    build_sequence_windows,
)
from tallyloom.plans.banks.filings import (
    BANK_KEYS,
    DATE_COL,
    GROUP_COL,
    get_latest_filings,
    read_filings,
)
from tallyloom.plans.banks.groups import PLAUSIBLE_CHANGE_RANGE
from tallyloom.runtime import map_concurrently, materialize, new_staging_path
from tallyloom.sources.schemas import BANK_CATEGORICAL_COLUMNS, FILINGS_SCHEMA
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input

FEATURES = """
    return_on_equity operating_margin asset tier1_capital core_deposits loan_ratio county_gdp_growth
    labor_force_change unemployment income_change population_growth education_growth
""".split()
CATEGORICAL_COLUMNS = [*BANK_CATEGORICAL_COLUMNS, GROUP_COL]
PANEL_YEARS = (2012, 2018)
HISTORY_QUARTERS = 4
SPLIT_FRACTIONS = {"train": 0.6, "validation": 0.2, "test": 0.2}


def build_panel(filings: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a balanced panel of complete filings within `PANEL_YEARS`, keeping banks that have one for every date."""
    latest_df = get_latest_filings(filings, ["value_change", *FEATURES, *extra_cols])
    is_valid = all_not_null(*FEATURES) & col("value_change").between(
        *PLAUSIBLE_CHANGE_RANGE
    )
    return filter_balanced_panel(
        materialize(latest_df.filter(is_valid & year(DATE_COL).between(*PANEL_YEARS))),
        BANK_KEYS,
        DATE_COL,
    )


def build_model_inputs(panel: DataFrame) -> DataFrame:
    """Replace the feature columns with a `history` vector of current and lagged values, and encode categories as strings.

    Lags that precede a bank's first quarter are backfilled with that quarter's values.
    """
    window = series_window(BANK_KEYS, DATE_COL)
    feature_array = array(*FEATURES)
    lagged_features = [
        coalesce(
            F.lag(feature_array, lag).over(window), first(feature_array).over(window)
        )
        for lag in range(HISTORY_QUARTERS)
    ]
    category_cols = {
        name: concat_ws(":", lit("is"), col(name).cast("string"))
        for name in CATEGORICAL_COLUMNS
    }
    return panel.withColumns(
        {"history": array_to_vector(concat(*lagged_features)), **category_cols}
    ).drop(*FEATURES)


def default_candidates() -> dict[str, Estimator]:
    """Return regularized linear and random forest estimators that predict `actual` from the `inputs` vector."""
    return {
        "ridge": LinearRegression(
            featuresCol="inputs", labelCol="actual", regParam=0.0005
        ),
        "strong_ridge": LinearRegression(
            featuresCol="inputs", labelCol="actual", regParam=0.01
        ),
        "lasso": LinearRegression(
            featuresCol="inputs", labelCol="actual", regParam=0.0005, elasticNetParam=1
        ),
        "forest": RandomForestRegressor(
            featuresCol="inputs", labelCol="actual", maxDepth=6, seed=DEFAULT_SEED
        ),
    }


def score_saved_model(path: str, inputs: DataFrame) -> DataFrame:
    """Add a `prediction` to `build_model_inputs` rows using a saved pipeline, which includes its encoding and scaling."""
    return (
        PipelineModel.load(path).transform(inputs).select(*inputs.columns, "prediction")
    )


def build_encoding_pipeline() -> Pipeline:
    """Build the pipeline that assembles `inputs` from the scaled history and one-hot categories seen in training."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_COLUMNS]
        for suffix in ("code", "flags")
    )
    stages = [
        MinMaxScaler(inputCol="history", outputCol="scaled", min=-1, max=1),
        StringIndexer(
            inputCols=CATEGORICAL_COLUMNS,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        # The last index is reserved for unseen values, so dropping it encodes them as all zeros.
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
        VectorAssembler(inputCols=["scaled", *one_hot_cols], outputCol="inputs"),
    ]
    return Pipeline(stages=stages)


def _select_and_save_best_model(
    inputs: DataFrame, n_train: int, candidates: Mapping[str, Estimator], output: str
) -> Outputs:
    with cached_training_set(
        filter_split(inputs, "train"), [*BANK_KEYS, DATE_COL], n_train
    ) as train_df:
        encoder = build_encoding_pipeline().fit(train_df)
        encoded_df = encoder.transform(train_df)
        fitted_models = map_concurrently(
            inputs.sparkSession,
            lambda estimator: estimator.fit(encoded_df),
            candidates.values(),
        )
    models = dict(zip(candidates, fitted_models))
    train_val_df = encoder.transform(inputs.filter(col("split") != "test"))
    predictions = union_by_name(
        [
            models[name].transform(train_val_df).withColumn("candidate", lit(name))
            for name in models
        ]
    )
    outputs = write_outputs(
        output,
        losses=regression_metrics(predictions, "actual", keys=["candidate", "split"]),
    )
    # Fall back to the training loss when there are too few banks for a validation split.
    best_candidate = (
        outputs["losses"]
        .orderBy(col("split") == "train", "mse", "candidate")
        .first()
        .candidate
    )
    PipelineModel([*encoder.stages, models[best_candidate]]).write().overwrite().save(
        f"{output}/model"
    )
    return outputs


def run_valuation_model(
    spark: SparkSession,
    filings: Source,
    output: str,
    candidates: Mapping[str, Estimator] | None = None,
) -> Outputs:
    """Train the candidates; write their `losses`, the best `model`, and its `predictions` and `accuracy` per split."""
    panel = build_panel(
        read_input(spark, filings, FILINGS_SCHEMA), *CATEGORICAL_COLUMNS
    ).withColumnRenamed("value_change", "actual")
    inputs = materialize(
        split_by_group(build_model_inputs(panel), BANK_KEYS, SPLIT_FRACTIONS)
    )
    outputs = {}
    scored_df = inputs.withColumn("prediction", lit(None).cast("double"))
    if n_train := filter_split(inputs, "train").count():
        outputs = _select_and_save_best_model(
            inputs, n_train, candidates or default_candidates(), output
        )
        scored_df = score_saved_model(f"{output}/model", inputs)
    scored_df = scored_df.select(*BANK_KEYS, DATE_COL, "actual", "split", "prediction")
    return outputs | write_outputs(
        output,
        predictions=scored_df,
        accuracy=regression_metrics(scored_df, "actual", keys=["split"]),
    )


def bank_panel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four-quarter sliding windows over the balanced panel, labelled with the last quarter's market value change."""
    windows_df = build_sequence_windows(
        build_panel(read_filings(spark, data_dir)),
        BANK_KEYS,
        DATE_COL,
        FEATURES,
        HISTORY_QUARTERS,
    )
    return windows_df.select(
        *BANK_KEYS,
        col(DATE_COL).alias("end_date"),
        "features",
        col("value_change").alias("label"),
    )


def bank_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict changes in market value for the whole panel, including banks held out from training."""
    return run_valuation_model(
        spark, read_filings(spark, data_dir), new_staging_path(spark, "valuation")
    )["predictions"]
