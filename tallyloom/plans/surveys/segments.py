"""K-means segmentation of respondents by service usage, channel usage and demographics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, count

from tallyloom.operators.columns import profile_nulls
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.learning.kmeans import (
    assign_clusters,
    centroids_to_df,
    fit_kmeans,
)
from tallyloom.operators.reshape import value_counts
from tallyloom.operators.statistics.matrices import correlation_matrix
from tallyloom.plans.surveys.answers import (
    RESPONDENT,
    encoded_answers,
    option_names,
    read_answers,
)
from tallyloom.plans.surveys.recommendations import filled_ratings, recommend
from tallyloom.runtime import materialize, new_staging_path, repartition_if_few_files
from tallyloom.sources.schemas import ANSWER_CODE_COUNTS
from tallyloom.sources.sinks import Outputs, write_outputs
from tallyloom.sources.tables import Source, read_table

FEATURE_COLUMNS = [
    *option_names("services"),
    *option_names("channels"),
    *ANSWER_CODE_COUNTS,
]


def run_segmentation(
    spark: SparkSession, answers: Source, output_dir: str, k: int = 4
) -> Outputs:
    """Write `segments`, the `missing` answer profile, and per-segment `distributions`, `correlations` and `products`."""
    answers = read_answers(spark, answers)
    features = concat(
        "service_flags", "channel_flags", array(*ANSWER_CODE_COUNTS)
    ).cast("array<double>")
    features_df = materialize(
        repartition_if_few_files(
            encoded_answers(answers).select(RESPONDENT, features.alias("features"))
        )
    )
    model = fit_kmeans(features_df, [RESPONDENT], len(FEATURE_COLUMNS), [k]).get(k)
    assignments = materialize(assign_clusters(features_df, model))
    wide_df = assignments.select(
        "cluster",
        *[col("features")[i].alias(name) for i, name in enumerate(FEATURE_COLUMNS)]
    )
    segments = join_lookup(assignments, centroids_to_df(spark, model), ["cluster"])

    def count_recommended_products() -> DataFrame:
        recommendations = recommend(filled_ratings(answers)).join(
            assignments, RESPONDENT
        )
        return recommendations.groupBy("cluster", "product_no").agg(
            count("*").alias("n")
        )

    return write_outputs(
        output_dir,
        products=count_recommended_products,
        segments=segments.select(RESPONDENT, "cluster", "cluster_size", "centre"),
        missing=profile_nulls(answers),
        distributions=value_counts(wide_df, ["cluster"], FEATURE_COLUMNS),
        correlations=lambda: correlation_matrix(wide_df, FEATURE_COLUMNS, "cluster"),
    )


def survey_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each respondent with complete answers to one of four clusters, with the cluster's size and centroid."""
    answers = read_table(spark, data_dir, "survey_answers")
    return run_segmentation(spark, answers, new_staging_path(spark, "segments"))[
        "segments"
    ]
