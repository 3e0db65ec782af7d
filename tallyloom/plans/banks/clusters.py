"""K-means clustering of filings by size and balance-sheet metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from tallyloom.functions.numbers import all_finite
from tallyloom.operators.learning.kmeans import (
    assign_clusters,
    centroids_to_df,
    compute_elbow_curve,
    fit_kmeans,
    seed_centroids,
)
from tallyloom.plans.banks.filings import read_filings
from tallyloom.runtime import materialize, new_staging_path, repartition_if_few_files
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_input

FEATURES = tuple("""
    net_asset asset_growth intangibles money_market surplus premises goodwill tier1_capital loss_reserve
    employees deposits efficiency
    """.split())


def _points(
    df: DataFrame, id_col: str = "filing_id", features: Sequence[str] = FEATURES
) -> DataFrame:
    return materialize(
        repartition_if_few_files(
            df.filter(all_finite(features)).select(
                id_col, array(*features).alias("features")
            )
        )
    )


def run_clustering(
    spark: SparkSession,
    dataset: Source,
    output: str,
    features: Sequence[str] = FEATURES,
    k: int = 4,
    id_col: str = "filing_id",
) -> Outputs:
    """Cluster the rows of any dataset that have finite features; write `assignments`, `centres` and `sums_of_squares`."""
    dataset = read_input(
        spark, dataset, ", ".join(f"{name} double" for name in features)
    )
    points = _points(dataset, id_col, features)
    models = fit_kmeans(points, [id_col], len(features), [k])
    return write_outputs(
        output,
        assignments=assign_clusters(points, models.get(k)).drop("features"),
        centres=centroids_to_df(spark, models.get(k)),
        sums_of_squares=compute_elbow_curve(spark, models),
    )


def bank_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete filing to one of four clusters, with its squared distance to the centroid."""
    return run_clustering(
        spark, read_filings(spark, data_dir), new_staging_path(spark, "bank-clusters")
    )["assignments"]


def bank_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for k = 1 to 15, to help choose k."""
    points = _points(read_filings(spark, data_dir))
    return compute_elbow_curve(
        spark, fit_kmeans(points, ["filing_id"], len(FEATURES), range(1, 16))
    )


def bank_centroid_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five well-separated filings as initial centroids."""
    return seed_centroids(_points(read_filings(spark, data_dir)), "filing_id", 5)
