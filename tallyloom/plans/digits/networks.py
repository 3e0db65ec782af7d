"""Hyperparameter sweep over a digit classifier's depth, width and number of epochs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode, split, transform

from tallyloom.functions.numbers import safe_ratio
from tallyloom.operators.learning.networks import NetworkConfig, evaluate_networks
from tallyloom.operators.learning.splits import filter_split, split_stratified
from tallyloom.runtime import create_local_df, materialize
from tallyloom.sources.files import load_files, split_payload_lines
from tallyloom.sources.tables import Source, read_table

IMAGE_KEYS = ["file_path", "line_no"]
PIXELS, BRIGHTEST, DIGITS = 64, 9, 10
DEPTHS, DEPTH_WIDTH = range(6), 288
LAYER_WIDTHS = (302, 317, 331, 346, 360)
EPOCHS = range(1, 11)


def parse_images(files: DataFrame) -> DataFrame:
    """Parse each valid line into a `label` and a `features` array of pixel values scaled to [0, 1]."""
    lines = files.select(
        "file_path", posexplode(split_payload_lines("payload")).alias("line_no", "line")
    )
    values = split("line", ",").try_cast("array<int>")
    pixels = transform(F.slice(values, 2, PIXELS), lambda pixel: pixel / BRIGHTEST)
    valid_lines = lines.filter(col("line").rlike(rf"^[0-9](?:,[0-9]){{{PIXELS}}}\z"))
    return valid_lines.select(
        *IMAGE_KEYS, values[0].alias("label"), pixels.alias("features")
    )


def run_architecture_sweep(
    spark: SparkSession, files: Source, base_epochs: int = 1
) -> DataFrame:
    """Return each configuration's accuracy on a shared 20% holdout set. `files` is an upload log or a directory."""
    configs = {
        ("depth", depth): NetworkConfig(
            (PIXELS, *[DEPTH_WIDTH] * depth, DIGITS), base_epochs
        )
        for depth in DEPTHS
    }
    configs |= {
        ("width", width): NetworkConfig((PIXELS, width, DIGITS), base_epochs)
        for width in LAYER_WIDTHS
    }
    configs |= {
        ("epochs", epochs): NetworkConfig((PIXELS, DIGITS), epochs * base_epochs)
        for epochs in EPOCHS
    }
    images = materialize(
        split_stratified(
            parse_images(load_files(spark, files, "digits")),
            IMAGE_KEYS,
            {"train": 0.8, "test": 0.2},
        )
    )
    row_counts = images.agg(count("*"), count_if(col("split") == "test")).first()
    correct_counts = evaluate_networks(
        filter_split(images, "train"),
        filter_split(images, "test"),
        IMAGE_KEYS,
        configs.values(),
    )
    results = [
        (*setting, *row_counts, correct_counts[config])
        for setting, config in configs.items()
    ]
    schema = "sweep string, setting int, n_rows bigint, n_test bigint, n_correct bigint"
    return create_local_df(spark, results, schema).withColumn(
        "accuracy", safe_ratio("n_correct", "n_test")
    )


def network_architecture_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a digit classifier's holdout accuracy for six depths, five widths and ten epoch counts."""
    return run_architecture_sweep(spark, read_table(spark, data_dir, "stored_files"))
