"""Cluster cities by economic indicators and evaluate cluster quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat, count

from tallyloom.operators.learning.cluster_quality import gap_statistic, silhouette
from tallyloom.operators.learning.kmeans import (
    assign_clusters,
    centroids_to_df,
    compute_elbow_curve,
    fit_kmeans,
)
from tallyloom.operators.learning.linear import pca_reduce
from tallyloom.operators.retrieval.metrics import euclidean
from tallyloom.operators.retrieval.neighbours import nearest_others
from tallyloom.plans.cities.reports import CITY_KEYS, INDICATORS, YEARS, merge_reports
from tallyloom.runtime import materialize, new_staging_path, repartition_if_few_files
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_table

NUM_FEATURES = len(INDICATORS) * len(YEARS)
RESTARTS = 36


def build_city_features(spark: SparkSession, reports: Source) -> DataFrame:
    """Materialize each city's unscaled annual indicator values as a `features` array."""
    return materialize(
        repartition_if_few_files(
            merge_reports(spark, reports).select(
                *CITY_KEYS, concat(*INDICATORS).alias("features")
            )
        )
    )


def run_city_clustering(
    spark: SparkSession,
    reports: Source,
    output: str,
    k: int = 3,
    comparison_ks: Sequence[int] = (2, 3, 4, 5),
) -> Outputs:
    """Write k-means `assignments`, `centres`, an elbow curve (`comparison`) and 2D PCA `scores` for plotting."""
    points = build_city_features(spark, reports)
    models = fit_kmeans(
        points, CITY_KEYS, NUM_FEATURES, sorted({k, *comparison_ks}), restarts=RESTARTS
    )

    def compute_pca_scores() -> DataFrame:
        projected = points.withColumn(
            "scores",
            pca_reduce(points, "features", NUM_FEATURES, k=2).scores("features"),
        )
        return projected.select(
            *CITY_KEYS, col("scores")[0].alias("pc1"), col("scores")[1].alias("pc2")
        )

    return write_outputs(
        output,
        assignments=assign_clusters(points, models.get(k)).drop("features"),
        centres=centroids_to_df(spark, models.get(k)),
        comparison=compute_elbow_curve(spark, models),
        scores=compute_pca_scores,
    )


def run_city_silhouette(
    spark: SparkSession, reports: Source, output: str, k: int = 3
) -> Outputs:
    """Write per-city `silhouettes` for `k` clusters and their `means` per cluster and overall (null `cluster`)."""
    points = build_city_features(spark, reports)
    assignments = materialize(
        assign_clusters(
            points,
            fit_kmeans(points, CITY_KEYS, NUM_FEATURES, [k], restarts=RESTARTS).get(k),
        )
    )
    outputs = write_outputs(
        output,
        silhouettes=silhouette(assignments, CITY_KEYS, NUM_FEATURES).select(
            *CITY_KEYS, "cluster", "silhouette"
        ),
    )
    means = (
        outputs["silhouettes"]
        .rollup("cluster")
        .agg(count("*").alias("n"), avg("silhouette").alias("silhouette"))
    )
    return outputs | write_outputs(output, means=means)


def city_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's cluster assignment (k=3) and its squared distance to the centroid."""
    uploads = read_table(spark, data_dir, "stored_files")
    return run_city_clustering(
        spark, uploads, new_staging_path(spark, "city-clusters")
    )["assignments"]


def city_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's silhouette coefficient, from -1 to 1."""
    uploads = read_table(spark, data_dir, "stored_files")
    return run_city_silhouette(
        spark, uploads, new_staging_path(spark, "city-silhouettes")
    )["silhouettes"]


def city_gap_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the number of city clusters using the gap statistic with a uniform reference distribution."""
    return gap_statistic(
        build_city_features(spark, read_table(spark, data_dir, "stored_files")),
        CITY_KEYS,
        NUM_FEATURES,
    )


def city_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five nearest neighbours within its region, by Euclidean distance."""
    points = build_city_features(
        spark, read_table(spark, data_dir, "stored_files")
    ).withColumnRenamed("features", "vector")
    peers = nearest_others(points, "city", 5, euclidean, ["region"])
    return peers.select(
        *CITY_KEYS, "rank_no", col("neighbour_id").alias("peer"), "distance"
    )
