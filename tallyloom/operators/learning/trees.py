"""MLlib tree models and model inspection utilities. Input rows must have a `features` array."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    first,
    get,
    inline,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from tallyloom.functions.draws import DEFAULT_SEED, random_int, random_key
from tallyloom.functions.numbers import safe_ratio
from tallyloom.operators.columns import union_by_name
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.learning.splits import cached_training_set
from tallyloom.runtime import (
    create_local_df,
    map_concurrently,
    materialize,
    new_staging_path,
    repartition_if_few_files,
)

VECTOR_COL = "vector"
# MLlib reads the number of classes from this metadata, so training still works when one class is missing.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_SHUFFLE_BLOCK_ROWS = 10_000
_CROSS_VALIDATION_SCHEMA = """
    max_depth int, fold int, n_rows bigint, n_fold bigint, accuracy double, mean_accuracy double,
    is_best boolean
"""


def build_random_forest_regressor(
    label_col: str,
    n_trees: int,
    max_depth: int,
    max_features: int | str = "onethird",
    seed: int = DEFAULT_SEED,
) -> Estimator:
    """Build a random forest that considers `max_features` features per split. Using `all` gives bagging."""
    return RandomForestRegressor(
        featuresCol=VECTOR_COL,
        labelCol=label_col,
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        featureSubsetStrategy=str(max_features),
        seed=seed,
    )


def build_gbt_regressor(
    label_col: str,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    seed: int = DEFAULT_SEED,
) -> Estimator:
    """Build a gradient-boosted tree regressor with squared loss."""
    return GBTRegressor(
        featuresCol=VECTOR_COL,
        labelCol=label_col,
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        seed=seed,
    )


def build_decision_tree_classifier(
    label_col: str, max_depth: int, seed: int = DEFAULT_SEED
) -> Estimator:
    """Build a decision tree classifier that splits on entropy and also outputs each row's `leaf` index."""
    return DecisionTreeClassifier(
        featuresCol=VECTOR_COL,
        labelCol=label_col,
        maxDepth=max_depth,
        impurity="entropy",
        leafCol="leaf",
        seed=seed,
    )


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add an MLlib vector column built from the `features` array."""
    return df.withColumn(VECTOR_COL, array_to_vector("features"))


def fit_models(
    estimators: Sequence[Estimator], train_df: DataFrame, id_cols: Sequence[str]
) -> list[Model | None]:
    """Fit estimators that share a label column concurrently on one cached training set.

    Returns None for each estimator if the training set is empty.
    """
    n_rows = train_df.count()
    if not n_rows:
        return [None] * len(estimators)
    input_df = with_feature_vector(train_df).select(
        *id_cols, estimators[0].getLabelCol(), VECTOR_COL
    )
    with cached_training_set(input_df, id_cols, n_rows) as cached_df:
        return map_concurrently(
            train_df.sparkSession,
            lambda estimator: estimator.fit(cached_df),
            estimators,
        )


def predict(
    model: Model | None, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction as `output_col`, or null if `model` is None."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    return model.transform(
        with_feature_vector(df), {model.predictionCol: output_col}
    ).drop(VECTOR_COL)


def importances(model: Model | None, n_features: int) -> list[float]:
    """Return impurity-based feature importances, or uniform values if the model is None or has no splits."""
    scores = model.featureImportances.toArray() if model else np.zeros(n_features)
    return (
        scores if scores.any() else np.full(n_features, 1 / max(n_features, 1))
    ).tolist()


def _nodes(spark: SparkSession, model: Model) -> DataFrame:
    """Save a tree or tree ensemble to a staging path and read back its nodes in MLlib's storage format."""
    model.save(path := new_staging_path(spark, "tree"))
    nodes = spark.read.parquet(f"{path}/data")
    return nodes.select("nodeData.*") if "nodeData" in nodes.columns else nodes


def _replace_feature(feature_index: Column, value: Column) -> Column:
    return transform(
        "features", lambda x, i: when(i == feature_index, value).otherwise(x)
    )


def permutation_importance(
    model: Model | None,
    test_df: DataFrame,
    id_col: str,
    label_col: str,
    feature_names: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each `predictor`'s impurity importance and the test MSE before and after permuting it alone.

    Rows are partitioned into random blocks of bounded size, and each row takes the feature value of the next row
    in its block, wrapping around at the end. This gives a true permutation at the cost of a single shuffle.
    """
    n_blocks = test_df.count() // _SHUFFLE_BLOCK_ROWS + 1
    window = Window.partitionBy(
        random_int(n_blocks, id_col, purpose="block", seed=seed)
    )
    window = window.orderBy(random_key(id_col, purpose="ring", seed=seed), id_col)
    paired = test_df.withColumn(
        "donor", coalesce(lead("features").over(window), first("features").over(window))
    )
    # Index -1 matches no feature, so it gives the baseline error.
    variants = paired.withColumn(
        "slot", explode(sequence(lit(-1), lit(len(feature_names) - 1)))
    )
    variants = variants.withColumn(
        "features", _replace_feature(col("slot"), get("donor", "slot"))
    )
    errors = (
        predict(model, variants)
        .groupBy("slot")
        .agg(avg((col(label_col) - col("prediction")) ** 2))
    )
    mse_by_index = dict(errors.collect())
    rows = [
        (name, mse_by_index.get(-1), mse_by_index.get(i), importance)
        for i, (name, importance) in enumerate(
            zip(feature_names, importances(model, len(feature_names)))
        )
    ]
    result = create_local_df(
        test_df.sparkSession,
        rows,
        "predictor string, base_mse double, shuffled_mse double, impurity_share double",
    )
    increase_pct = 100 * (safe_ratio("shuffled_mse", "base_mse") - 1)
    return result.select(
        "predictor",
        "base_mse",
        "shuffled_mse",
        increase_pct.alias("increase_pct"),
        "impurity_share",
    )


def partial_dependence(
    model: Model | None,
    df: DataFrame,
    feature_names: Sequence[str],
    grids: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Compute the `mean_prediction` over all rows with one `predictor` fixed at each `grid_value` in turn.

    Tree predictions are constant between adjacent split thresholds, so only one value per interval is scored.
    """
    thresholds, points = {}, []
    if model:
        splits = (
            _nodes(df.sparkSession, model)
            .filter(col("leftChild") >= 0)
            .groupBy("split.featureIndex")
        )
        thresholds = dict(
            splits.agg(collect_set(col("split.leftCategoriesOrThreshold")[0])).collect()
        )
    for name, grid in grids.items():
        feature_index = feature_names.index(name)
        intervals = np.searchsorted(sorted(thresholds.get(feature_index, [])), grid)
        representatives = dict(zip(intervals, grid))
        points += [
            (name, i, grid[i], feature_index, representatives[interval])
            for i, interval in enumerate(intervals)
        ]
    schema = (
        "predictor string, point_no int, grid_value double, slot int, stand_in double"
    )
    points = create_local_df(df.sparkSession, points, schema)
    overrides = points.agg(collect_set(struct("slot", "stand_in")).alias("settings"))
    variants = (
        join_group_summary(repartition_if_few_files(df.select("features")), overrides)
        .select("features", inline("settings"))
        .withColumn("features", _replace_feature(col("slot"), col("stand_in")))
    )
    means = (
        predict(model, variants)
        .groupBy("slot", "stand_in")
        .agg(avg("prediction").alias("mean_prediction"))
    )
    return points.join(means, ["slot", "stand_in"]).drop("slot", "stand_in")


def _encode_leaf_paths(spark: SparkSession, tree: Model, max_depth: int) -> list[int]:
    """Encode each root-to-leaf path as `max_depth` bits (0 = left), in MLlib's left-to-right leaf order."""
    internal_nodes = _nodes(spark, tree).filter(col("leftChild") >= 0)
    children = dict(
        internal_nodes.select("id", array("leftChild", "rightChild")).collect()
    )

    def traverse(node: int, path: int, remaining_depth: int) -> Iterator[int]:
        if node not in children:
            yield path << remaining_depth
        for branch, child in enumerate(children.get(node, ())):
            yield from traverse(child, 2 * path + branch, remaining_depth - 1)

    return list(traverse(0, 0, max_depth))


def cross_validate_depths(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    depths: Sequence[int],
    n_folds: int,
) -> DataFrame:
    """Compute the `accuracy` of an entropy-based decision tree for each `max_depth` and `fold`.

    `df` must have a `fold` column and a 0/1 label. Trees are grown greedily, so a shallow tree is a truncated
    deep tree. Only one deep tree is fitted per fold, and its leaf label counts are rolled up to the ancestor
    nodes at each depth.
    """
    spark = df.sparkSession
    max_depth = max(depths)
    n_rows = df.count()
    if n_rows < n_folds:
        return create_local_df(spark, [], _CROSS_VALIDATION_SCHEMA)
    df = with_feature_vector(df).withMetadata(label_col, BINARY_LABEL_METADATA)
    with cached_training_set(df, id_cols, n_rows) as cached_df:
        trees = map_concurrently(
            spark,
            lambda fold: build_decision_tree_classifier(label_col, max_depth).fit(
                cached_df.filter(col("fold") != fold)
            ),
            range(n_folds),
        )
    leaf_assignments = union_by_name(
        [
            tree.transform(df).select(
                lit(fold).alias("model"),
                (col("fold") == fold).alias("held_out"),
                "leaf",
                label_col,
            )
            for fold, tree in enumerate(trees)
        ]
    )
    paths = map_concurrently(
        spark, lambda tree: _encode_leaf_paths(spark, tree, max_depth), trees
    )
    paths = [
        (fold, leaf, path)
        for fold, tree_paths in enumerate(paths)
        for leaf, path in enumerate(tree_paths)
    ]
    is_held_out = col("held_out")
    is_positive = col(label_col) == 1
    leaf_counts = leaf_assignments.groupBy("model", "leaf").agg(
        (
            count_if(~is_held_out & is_positive) - count_if(~is_held_out & ~is_positive)
        ).alias("lead"),
        count_if(is_held_out & is_positive).alias("ones"),
        count_if(is_held_out & ~is_positive).alias("zeros"),
    )
    node_counts = (
        leaf_counts.join(
            create_local_df(spark, paths, "model int, leaf int, path bigint"),
            ["model", "leaf"],
        )
        .withColumn("max_depth", explode(lit(list(depths))))
        .groupBy(
            "max_depth",
            col("model").alias("fold"),
            expr(f"shiftright(path, {max_depth} - max_depth)"),
        )
        .agg(
            when(F.sum("lead") > 0, F.sum("ones"))
            .otherwise(F.sum("zeros"))
            .alias("correct"),
            F.sum(col("ones") + col("zeros")).alias("n"),
        )
    )
    scores = node_counts.groupBy("max_depth", "fold").agg(
        lit(n_rows).cast("bigint").alias("n_rows"),
        F.sum("n").alias("n_fold"),
        safe_ratio(F.sum("correct"), F.sum("n")).alias("accuracy"),
    )
    return _flag_best_depth(materialize(scores))


def _flag_best_depth(scores: DataFrame) -> DataFrame:
    # Sum in fold order so that identical accuracies produce identical floating-point means.
    depth_window = Window.partitionBy("max_depth").orderBy("fold")
    depth_window = depth_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scores = scores.withColumn("mean_accuracy", avg("accuracy").over(depth_window))
    best = scores.agg(
        min_by("max_depth", struct(-col("mean_accuracy"), "max_depth")).alias("best")
    )
    return (
        join_group_summary(scores, best)
        .withColumn("is_best", col("max_depth") == col("best"))
        .drop("best")
    )
