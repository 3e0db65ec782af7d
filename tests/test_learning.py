"""Tests for encoding, dimensionality reduction and supervised models, using NumPy references and holdout data."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit, when

from tallyloom.operators.learning import splits, trees
from tallyloom.operators.learning.encoding import FeatureEncoder, MinMax, impute_median
from tallyloom.operators.learning.linear import pca_reduce, select_rfe
from tallyloom.operators.learning.metrics import classification_report, threshold_sweep
from tallyloom.operators.learning.networks import NetworkConfig, evaluate_networks
from tallyloom.operators.learning.validation import ACCURACY
from tallyloom.plans.banks import features
from tallyloom.plans.banks.valuation import (
    CATEGORICAL_COLUMNS,
    build_encoding_pipeline,
    run_valuation_model,
)
from tallyloom.plans.digits.networks import parse_images, network_architecture_sweep
from tallyloom.plans.rentals import prices
from tallyloom.plans.reviews.corpus import review_stratified_split
from tallyloom.plans.surveys import advice
from tallyloom.sources.schemas import BANK_MEASURE_COLUMNS
from tallyloom.sources.tables import read_table
from tests.helpers import (
    assert_rows_equal,
    query_pandas,
    make_table_df,
    settings,
    make_upload_rows,
)


def load_scaled_filings(data_dir):
    filings = query_pandas(data_dir, "FROM bank_quarters").set_index("filing_id")[
        [*BANK_MEASURE_COLUMNS, "value_change"]
    ]
    filings = filings[np.isfinite(filings).all(axis=1)]
    measures = filings[BANK_MEASURE_COLUMNS]
    return (measures - measures.min()) / (
        measures.max() - measures.min()
    ), filings.value_change


def normalize_sign(vector):
    return vector * np.sign(vector[np.abs(vector).argmax()])


def test_pca_matches_covariance_eigendecomposition(spark, data_dir):
    eigenvalues, eigenvectors = np.linalg.eigh(load_scaled_filings(data_dir)[0].cov())
    expected, cumulative_ratio = [], 0
    for component_no, (variance_ratio, vector) in enumerate(
        zip(eigenvalues[::-1] / eigenvalues.sum(), eigenvectors.T[::-1]), start=1
    ):
        if cumulative_ratio < 0.95:
            cumulative_ratio += variance_ratio
            expected += [
                (component_no, name, loading, variance_ratio, cumulative_ratio)
                for name, loading in zip(BANK_MEASURE_COLUMNS, normalize_sign(vector))
            ]
    assert_rows_equal(features.bank_principal_components(spark, data_dir), expected)


def test_low_rank_projection_matches_numpy_svd(spark, data_dir):
    scaled, _ = load_scaled_filings(data_dir)
    components = np.linalg.svd(scaled, full_matrices=False)[2]
    expected = zip(
        scaled.index,
        scaled @ normalize_sign(components[0]),
        scaled @ normalize_sign(components[1]),
    )
    assert_rows_equal(features.bank_low_rank_projection(spark, data_dir), expected)


def test_rfe_matches_least_squares_refit(spark, data_dir):
    scaled, label = load_scaled_filings(data_dir)
    expected = []
    for round_no, n_dropped in enumerate((10, 2, 20), start=1):
        coefficients = np.linalg.lstsq(scaled - scaled.mean(), label - label.mean())[0]
        drop_indices = np.abs(coefficients).argsort()[:n_dropped]
        expected += [
            (scaled.columns[i], round_no, coefficients[i], round_no == 3)
            for i in drop_indices
        ]
        scaled = scaled.drop(columns=scaled.columns[drop_indices])
    assert_rows_equal(features.bank_recursive_elimination(spark, data_dir), expected)


def test_rfe_splits_weight_between_duplicate_features_and_drops_the_last(spark):
    df = spark.createDataFrame(
        [([x, x, 1.0], 2 * x + 5) for x in (0.0, 0.3, 1.0)], "v array<double>, y double"
    )
    actual = select_rfe(df, "v", ["a", "copy", "flat"], "y", keep=1, step=1)
    assert_rows_equal(
        actual, [("flat", 1, 0.0, False), ("copy", 2, 1.0, False), ("a", 3, 2.0, True)]
    )


def test_constant_data_has_no_components(spark):
    assert not len(
        pca_reduce(spark.range(9).select(lit([0.1, 7.0]).alias("v")), "v", 2).axes
    )


def test_min_max_scaling_is_invertible_and_applies_to_new_data(spark):
    df = spark.createDataFrame(
        [("b", 2.0, 5.0), ("B", 4.0, 5.0), (None, 10.0, 5.0)],
        "kind string, x double, y double",
    )
    scaler = MinMax.fit(df, ["x", "y"])
    scaled = df.select("x", scaler.scaled(-1, 1).alias("v")).withColumn(
        "back", scaler.restored("v", -1, 1)
    )
    assert_rows_equal(
        scaled,
        [(2.0, [-1, -1], [2, 5]), (4.0, [-0.5, -1], [4, 5]), (10.0, [1, -1], [10, 5])],
    )
    unseen_df = spark.createDataFrame([("b", 18.0, 6.0), ("new", 2.0, None)], df.schema)
    encoded = (
        FeatureEncoder.fit(df, ["kind"], ["x", "y"])
        .transform(unseen_df)
        .select("kind", "features")
    )
    assert_rows_equal(encoded, [("b", [1, 2, 0]), ("new", [None, 0, None])])


def test_imputation_uses_training_medians(spark):
    df = spark.createDataFrame(
        [(1.0, None), (2.0, None), (90.0, None), (math.nan, None)], "x double, y double"
    )
    imputed = impute_median(df, ["x", "y"], fit_on=df.where("x < 50"))
    assert_rows_equal(imputed, [(x, 0.0) for x in (1.0, 2.0, 90.0, 1.5)])


def test_splits_do_not_depend_on_row_order(spark):
    input_df = spark.range(103).withColumn("owner", col("id") % 10)
    for split in (
        lambda df: splits.split_rows(df, ["id"], splits.SPLIT_50_50),
        lambda df: splits.split_by_group(
            df, ["owner"], {"train": 0.6, "validation": 0.2, "test": 0.2}
        ),
        lambda df: splits.assign_folds(df, ["id"], 5),
    ):
        assert_rows_equal(
            split(input_df), split(input_df.orderBy(desc("id")).repartition(7))
        )
    assert sorted(
        row[1]
        for row in splits.assign_folds(input_df, ["id"], 5)
        .groupBy("fold")
        .count()
        .collect()
    ) == [20, 20, 21, 21, 21]


def test_stratified_split_is_exact_and_unbiased_by_id_order(spark, large):
    for _, stratum in (
        review_stratified_split(spark, large).toPandas().groupby(["category", "label"])
    ):
        is_test = (stratum.sort_values("review_id").split == "test").to_numpy()
        assert set(stratum.n_stratum) == {len(is_test)} and is_test.sum() == math.ceil(
            len(is_test) / 2
        )
        assert 0.4 < is_test[: len(is_test) // 2].mean() < 0.6


def test_classification_report_and_threshold_sweep(spark):
    df = spark.createDataFrame(
        [(1, 1, 0.5), (1, 1, 1.5), (0, 1, -2.0)], "truth int, guess int, score double"
    )
    report = classification_report(df, "truth", "guess", [0, 1]).where(
        "actual = predicted"
    )
    expected = [
        ("0", "0", 0, None, 0.0, 0.0, None),
        ("1", "1", 2, 2 / 3, 1.0, 0.8, None),
        ("all", "all", 3, None, None, None, 2 / 3),
    ]
    assert_rows_equal(report, expected)
    sweep = threshold_sweep(df, "score", col("truth") == 1, 0, 1, 3).select(
        "threshold", "n_predicted", "best_accuracy"
    )
    assert_rows_equal(sweep, [(0.0, 2, True), (0.5, 2, False), (1.0, 1, False)])


def test_price_models_halve_baseline_mse(spark, large, output):
    outputs = prices.run_price_models(
        spark, read_table(spark, large, "listings"), output
    )
    predictions = outputs["predictions"].toPandas()
    test = predictions[predictions.split == "test"]
    assert 0.45 < len(test) / len(predictions) < 0.55
    baseline_mse = (
        (test.price - predictions.price[predictions.split == "train"].mean()) ** 2
    ).mean()
    mse_by_model = {
        name: ((test.price - test[name]) ** 2).mean()
        for name in ("bagging", "forest", "boosting")
    }
    assert max(mse_by_model.values()) < baseline_mse / 2
    assert_rows_equal(outputs["accuracy"].select("model", "mse"), mse_by_model.items())
    assert outputs["boosting_curve"].orderBy(
        desc("n_trees")
    ).first().test_mse == pytest.approx(mse_by_model["boosting"])


def test_price_models_do_not_leak_test_labels(spark, tmp_path):
    rows = [
        {
            "listing_id": i,
            "price": f"${50 + i * i % 97}.00",
            "beds": i % 7 or None,
            "guests": i % 5,
        }
        for i in range(80)
    ]
    listings = make_table_df(
        spark, "listings", [*rows, {"listing_id": 99, "price": "n/a"}]
    )
    perturbed = splits.split_rows(listings, ["listing_id"], splits.SPLIT_50_50)
    perturbed = perturbed.withColumn(
        "price", expr("if(split = 'test', replace(price, '$', '$9'), price)")
    ).drop("split")
    config = prices.PriceModelConfig(trees=3, boosted_trees=3)
    runs = [
        prices.run_price_models(spark, df, str(tmp_path / str(i)), config)
        for i, df in enumerate([listings, perturbed])
    ]
    assert_rows_equal(*[run["predictions"].drop("price") for run in runs])


def test_permutation_importance_ranks_bedrooms_first(spark, large):
    importances = (
        prices.listing_permutation_importance(spark, large)
        .toPandas()
        .set_index("predictor")
    )
    assert (
        importances.rank_no["bedrooms"] == 1
        and importances.rank_no["transit_km"] < importances.rank_no["building_age"]
    )
    assert (
        importances.impurity_share.sum() == pytest.approx(1)
        and importances.base_mse.nunique() == 1
    )


def test_partial_dependence_rises_with_bedrooms_and_falls_with_distance(spark, large):
    curves = prices.listing_partial_dependence(spark, large).toPandas()
    curves = curves.pivot(
        index="point_no", columns="predictor", values="mean_prediction"
    )
    assert curves.shape == (100, 2)
    assert (
        curves.bedrooms[50] > curves.bedrooms[0]
        and curves.transit_km[50] < curves.transit_km[0]
    )


def test_feature_selection_finds_informative_features(spark, data_dir):
    result = (
        features.bank_feature_selection(spark, data_dir).toPandas().set_index("measure")
    )
    outlier_flags = (
        query_pandas(data_dir, "bank_outlier_screen")
        .set_index("filing_id")
        .loc[load_scaled_filings(data_dir)[0].index]
    )
    assert set(result.n_rows) == {
        (outlier_flags.inside_fences & (outlier_flags.n_extreme == 0)).sum()
    }
    assert result.selected[
        ["return_on_equity", "efficiency", "county_gdp_growth"]
    ].all()
    assert not result.selected["liquidity"]
    assert result.importance.sum() == pytest.approx(1)


def test_principal_components_predict_holdout_value_changes(spark, large):
    result = features.bank_component_importance(spark, large).toPandas()
    assert result.test_r2.min() > 0.3 and result.importance.sum() == pytest.approx(1)


def test_valuation_model_generalizes_to_unseen_banks(spark, large, output):
    outputs = run_valuation_model(
        spark, read_table(spark, large, "bank_quarters"), output
    )
    predictions = outputs["predictions"].toPandas()
    assert set(predictions.cert) == set(query_pandas(large, "bank_panel_windows").cert)
    assert predictions.groupby("cert").split.nunique().max() == 1
    assert predictions.split.value_counts(normalize=True).to_dict() == pytest.approx(
        {"train": 0.6, "validation": 0.2, "test": 0.2}, abs=0.01
    )
    test = predictions[predictions.split == "test"]
    baseline_mse = (
        (test.actual - predictions.actual[predictions.split == "train"].mean()) ** 2
    ).mean()
    assert ((test.actual - test.prediction) ** 2).mean() < 0.7 * baseline_mse
    min_validation_mse = splits.filter_split(outputs["losses"], "validation").agg(
        F.min("mse")
    )
    assert_rows_equal(
        splits.filter_split(outputs["accuracy"], "validation").select("mse"),
        min_validation_mse,
    )


def test_advisory_tree_is_small_and_accurate(spark, large):
    predictions = advice.survey_advisory_tree(spark, large).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert (
        predictions.leaf.nunique() <= 16
        and (train.label == train.prediction).groupby(train.leaf).mean().min() >= 0.5
    )
    assert (
        0.15 < len(test) / len(predictions) < 0.25
        and (test.label == test.prediction).mean() >= 0.87
    )


def test_cross_validation_matches_fitting_each_depth_separately(spark, medium):
    df = advice.build_labelled_features(read_table(spark, medium, "survey_answers"))
    df = splits.assign_folds(df, ["response_id"], 2).cache()
    expected = []
    for depth in (1, 3, 8):
        for fold in range(2):
            [tree] = trees.fit_models(
                [trees.build_decision_tree_classifier("label", depth)],
                df.where(col("fold") != fold),
                ["response_id"],
            )
            predictions = trees.predict(tree, df.where(col("fold") == fold))
            expected.append(
                (
                    depth,
                    fold,
                    predictions.selectExpr("avg(double(prediction = label))").first()[
                        0
                    ],
                )
            )
    actual = trees.cross_validate_depths(df, ["response_id"], "label", (1, 3, 8), 2)
    assert_rows_equal(actual.select("max_depth", "fold", "accuracy"), expected)


def test_cross_validation_selects_most_accurate_depth(spark, large):
    scores = advice.survey_tree_cross_validation(spark, large).toPandas()
    assert (
        len(scores) == 85 and np.ptp(scores.n_fold) <= 1 and scores.is_best.sum() == 5
    )
    assert (
        0.87
        < scores.mean_accuracy[scores.is_best].min()
        == scores.mean_accuracy.max()
        < 0.96
    )


def test_oversampling_interpolates_between_nearest_minority_neighbours(spark, data_dir):
    responses = (
        advice.build_labelled_features(read_table(spark, data_dir, "survey_answers"))
        .toPandas()
        .set_index("response_id")
    )
    synthetic = advice.survey_minority_oversampling(spark, data_dir).toPandas()
    for survey_id, group in responses.groupby("survey_id"):
        minority = group[group.label == int(group.label.mean() < 0.5)]
        samples = synthetic[synthetic.survey_id == survey_id]
        assert sorted(samples.sample_no) == list(
            range(1, len(group) - 2 * len(minority) + 1 if len(minority) > 1 else 0)
        )
        for row in samples.itertuples():
            base = minority.features[row.base_id]
            neighbours = sorted(
                (((point - base) ** 2).sum(), i)
                for i, point in minority.features.items()
                if i != row.base_id
            )
            assert (
                row.neighbour_id in [i for _, i in neighbours[:3]]
                and row.label == minority.label.iloc[0]
            )
            assert row.features == pytest.approx(
                base + row.gap * (minority.features[row.neighbour_id] - base)
            )
    assert 0.4 < synthetic.gap.mean() < 0.6


def test_parse_images_drops_malformed_lines(spark):
    # One valid line, then three malformed ones: an empty label, too few fields and a two-digit pixel.
    lines = ["7" + ",9" * 64, ",9" * 64, "1,2,3", "7" + ",9" * 63 + ",10"]
    files = make_table_df(
        spark,
        "stored_files",
        make_upload_rows("digits", {"/digits/1.csv": "\r\n".join(lines)}),
    )
    assert_rows_equal(
        parse_images(files).select("label", "features"), [(7, [1.0] * 64)]
    )


def test_network_sweep_classifies_digits_accurately(spark, large):
    scores = (
        network_architecture_sweep(spark, large)
        .toPandas()
        .set_index(["sweep", "setting"])
    )
    assert len(scores) == 21 and (3 * scores.n_test <= scores.n_rows).all()
    assert (
        scores.accuracy["epochs", 1] < scores.accuracy["epochs", 10]
        and scores.accuracy.max() > 0.8
    )
    assert scores.n_correct["depth", 0] == scores.n_correct["epochs", 1]


def test_training_is_independent_of_partitioning_other_networks_and_holdout(
    spark, monkeypatch
):
    df = spark.range(9_000).selectExpr("id", "array(sin(id), cos(id * 7)) AS features")
    df = df.withColumn("label", expr("int(features[0] * features[1] > 0)"))
    train = df.where("id >= 500")
    test = df.where("id < 500")
    config = NetworkConfig((2, 16, 2), 1)

    def fit_and_evaluate(
        num_partitions: int, holdout_df, *extra_configs: NetworkConfig
    ):
        monkeypatch.setattr(
            type(spark.sparkContext), "defaultParallelism", num_partitions
        )
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            [forest] = trees.fit_models(
                [trees.build_random_forest_regressor("label", 3, 4)],
                train.repartition(num_partitions),
                ["id"],
            )
            correct_counts = evaluate_networks(
                train.repartition(num_partitions),
                holdout_df,
                ["id"],
                [config, *extra_configs],
            )
        return correct_counts[config], trees.predict(forest, test)

    n_correct, predictions = fit_and_evaluate(1, test)
    flipped = test.withColumn("label", 1 - col("label"))
    n_incorrect, repartitioned_predictions = fit_and_evaluate(
        7, flipped, config._replace(epochs=2), NetworkConfig((2, 2), 1)
    )
    assert n_correct == 500 - n_incorrect > 400
    assert_rows_equal(predictions, repartitioned_predictions)


def test_one_hot_encoding_is_unique_per_county_and_zero_for_unseen(spark):
    values = dict.fromkeys(CATEGORICAL_COLUMNS, lit("same")) | {
        "county": col("id").cast("string")
    }
    df = spark.range(3_001).withColumns(
        values | {"history": array_to_vector(array(lit(1.0)))}
    )
    encoded = (
        build_encoding_pipeline()
        .fit(df.where("id < 3000"))
        .transform(df)
        .orderBy("id")
        .collect()
    )
    active_indices = [frozenset(row.inputs.indices) for row in encoded]
    assert len(set(active_indices)) == 3_001 and active_indices[
        -1
    ] == frozenset.intersection(*active_indices)


def test_valuation_model_does_not_leak_test_labels(spark, medium, tmp_path):
    filings = read_table(spark, medium, "bank_quarters")
    first_run = run_valuation_model(spark, filings, str(tmp_path / "first"))[
        "predictions"
    ]
    is_test = col("cert").isin(
        {row.cert for row in splits.filter_split(first_run, "test").collect()}
    )
    has_valid_label = F.abs("value_change") < 0.1
    perturbed = filings.withColumn(
        "value_change",
        when(is_test & has_valid_label, 0.0).otherwise(col("value_change")),
    )
    second_run = run_valuation_model(spark, perturbed, str(tmp_path / "second"))[
        "predictions"
    ]
    assert (
        second_run.where("actual = 0").count() > first_run.where("actual = 0").count()
    )
    assert_rows_equal(
        first_run.drop("actual"), second_run.drop("actual"), tolerance=1e-6
    )


def test_advisory_tree_reports_feature_importance_and_does_not_leak_test_labels(
    spark, medium, tmp_path
):
    answers = splits.split_rows(
        read_table(spark, medium, "survey_answers"), ["response_id"], splits.SPLIT_80_20
    )
    rules = ["age_code > 2", "(age_code > 2) = (split = 'train')"]
    variants = [
        answers.withColumn("services", expr(f"if({rule}, '1,5', '1')"))
        for rule in rules
    ]
    runs = [
        advice.run_advisory_tree(spark, variant, f"{tmp_path}/{i}")
        for i, variant in enumerate(variants)
    ]
    assert_rows_equal(*[run["predictions"].drop("label") for run in runs])
    assert_rows_equal(
        runs[0]["importances"].where("importance > 0"), [("age_code", 1.0)]
    )
    assert [run["test_report"].agg(F.max("accuracy")).first()[0] for run in runs] == [
        1,
        0,
    ]


def test_cross_validation_matches_numpy_refit(spark, output):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(2, 41))
    x[:5], y = np.nan, y + 3 * x
    df = spark.createDataFrame(
        list(zip(range(41), x.tolist(), y.tolist())),
        "listing_id int, x double, price double",
    )
    estimators = {"line": LinearRegression(), "flat": LinearRegression(regParam=1e9)}
    outputs = prices.run_cross_validation(
        df, output, estimators, folds=3, predictors=["x"]
    )
    actual = (
        outputs["predictions"].where("model = 'line'").orderBy("listing_id").toPandas()
    )
    scores = []
    for fold in range(3):
        is_holdout = (actual.fold == fold).to_numpy()
        imputed = np.nan_to_num(x, nan=np.nanmedian(x[~is_holdout]))
        expected = np.polyval(
            np.polyfit(imputed[~is_holdout], y[~is_holdout], 1), imputed[is_holdout]
        )
        assert is_holdout.sum() in (13, 14) and actual.prediction[
            is_holdout
        ].to_numpy() == pytest.approx(expected)
        scores.append(np.mean((expected - y[is_holdout]) ** 2))
    expected_best = [
        ("line", fold, score, np.mean(scores), True)
        for fold, score in enumerate(scores)
    ]
    assert_rows_equal(outputs["scores"].where("is_best"), expected_best)


def test_classifiers_are_cross_validated_by_accuracy(spark, output):
    df = spark.range(90).selectExpr(
        "id AS listing_id", "double(id % 3) AS x", "int(id % 3 = 1) AS middle"
    )
    estimators = {
        "logistic": LogisticRegression(maxIter=5),
        "tree": DecisionTreeClassifier(),
    }
    scores = prices.run_cross_validation(
        df, output, estimators, 2, ACCURACY, "middle", ["x"]
    )["scores"]
    assert_rows_equal(
        scores.where("is_best").select("model", "fold", "fold_score"),
        [("tree", 0, 1.0), ("tree", 1, 1.0)],
    )


def test_out_of_fold_mse_is_below_half_the_price_variance(spark, large):
    result = prices.listing_model_cross_validation(spark, large).toPandas()
    expected_mse = (
        ((result.price - result.prediction) ** 2)
        .groupby([result.model, result.fold])
        .transform("mean")
    )
    assert (
        result.fold_mse.to_numpy() == pytest.approx(expected_mse)
        and result.groupby("listing_id").fold.nunique().max() == 1
    )
    assert (
        result.mean_mse[result.is_best].max() == result.mean_mse.min()
        and result.mean_mse.max() < result.price.var() / 2
    )


def test_feature_selection_accounts_for_every_filing(spark, medium, output):
    outputs = features.run_feature_selection(
        spark, read_table(spark, medium, "bank_quarters"), output, trees=5
    )
    filings = query_pandas(medium, "FROM bank_quarters")
    complete_ids = load_scaled_filings(medium)[0].index
    outlier_flags = (
        query_pandas(medium, "bank_outlier_screen")
        .set_index("filing_id")
        .loc[complete_ids]
    )
    is_inlier = outlier_flags.inside_fences.astype(bool)
    assert dict(outputs["screening"].collect()) == {
        "incomplete": len(filings) - len(complete_ids),
        "label_outside_fences": (~is_inlier).sum(),
        "extreme_measure": (is_inlier & (outlier_flags.n_extreme > 0)).sum(),
        "kept": (is_inlier & (outlier_flags.n_extreme == 0)).sum(),
    }
