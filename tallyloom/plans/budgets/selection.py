"""Select the items that maximize expected reward under a budget for each problem instance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    floor,
    forall,
    lit,
    posexplode,
    split,
    transform,
    when,
)

from tallyloom.functions.arrays import dot
from tallyloom.operators.selection import score_selections, select_under_budget
from tallyloom.runtime import materialize, new_staging_path, repartition_if_few_files
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.files import load_files, split_payload_lines
from tallyloom.sources.sinks import Outputs, write_outputs, write_delimited
from tallyloom.sources.tables import Source, read_table

INSTANCE_KEYS = ["file_path", "instance_no"]
BUDGETS = range(100, 150)
_MAX_ITEM_SIZE = 2**63 - 1


def parse_instances(files: DataFrame) -> DataFrame:
    """Parse line pairs into `sizes` and `rewards`. Malformed pairs are dropped, leaving gaps in `instance_no`."""
    lines = files.select(
        "file_path", posexplode(split_payload_lines("payload")).alias("line_no", "line")
    )
    pairs = lines.groupBy(
        "file_path", (floor(col("line_no") / 2) + 1).cast("int").alias("instance_no")
    ).agg(
        *[
            split(F.max(when(col("line_no") % 2 == offset, col("line"))), ",").alias(
                name
            )
            for offset, name in enumerate(["sizes", "rewards"])
        ]
    )
    is_valid = (
        (F.size("sizes") == F.size("rewards"))
        & forall("sizes", lambda size: size.rlike(r"^ *0*[1-9][0-9]* *\z"))
        & forall("rewards", lambda reward: reward.rlike(r"^ *[0-9]+(\.[0-9]+)? *\z"))
    )
    sizes = transform(
        "sizes", lambda size: coalesce(size.try_cast("bigint"), lit(_MAX_ITEM_SIZE))
    )
    return pairs.filter(is_valid).withColumns(
        {"sizes": sizes, "rewards": col("rewards").cast("array<double>")}
    )


def run_budget_selection(
    spark: SparkSession,
    files: Source,
    output: str,
    budgets: range = BUDGETS,
    scenarios: DataFrame | None = None,
) -> Outputs:
    """Write `selections`, export them as CSV to `choices`, and write `scores` computed by reading that CSV back.

    `scenarios` has a `budget` column and optional instance key columns. It defaults to one row per budget.
    """
    solutions = materialize(
        select_under_budget(
            repartition_if_few_files(
                parse_instances(load_files(spark, files, "budgets"))
            ),
            budgets,
        )
    )
    choices = transform(
        "sizes", lambda _, position: array_contains("chosen", position).cast("int")
    )
    array_cols = {"sizes": col("sizes"), "rewards": col("rewards"), "choices": choices}
    serialized_cols = [
        array_join(values.cast("array<string>"), ",").alias(name)
        for name, values in array_cols.items()
    ]
    write_delimited(
        solutions.select(*INSTANCE_KEYS, *serialized_cols), f"{output}/choices"
    )

    parsed_cols = {name: split(name, ",").cast("array<double>") for name in array_cols}
    totals = read_delimited(spark, f"{output}/choices", multiline=True).select(
        "file_path",
        col("instance_no").cast("int"),
        dot(parsed_cols["sizes"], parsed_cols["choices"]).alias("total_size"),
        dot(parsed_cols["rewards"], parsed_cols["choices"]).alias("reward"),
    )
    if scenarios is None:
        scenarios = spark.range(budgets.start, budgets.stop, budgets.step, 1).toDF(
            "budget"
        )
    scores = score_selections(
        totals, scenarios, [name for name in INSTANCE_KEYS if name in scenarios.columns]
    )
    return write_outputs(
        output, selections=solutions.drop("sizes", "rewards"), scores=scores
    )


def budget_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that maximize each instance's expected reward under a budget from 100 to 149."""
    uploads = read_table(spark, data_dir, "stored_files")
    return run_budget_selection(spark, uploads, new_staging_path(spark, "budgets"))[
        "selections"
    ]
