"""SMOTE: synthetic minority oversampling (Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence, zip_with

from tallyloom.functions.draws import DEFAULT_SEED, random_int, uniform
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.ranking import with_row_number
from tallyloom.operators.retrieval.metrics import squared_euclidean
from tallyloom.operators.retrieval.neighbours import nearest_others
from tallyloom.runtime import repartition_across_cores, materialize

_SAMPLES_PER_ROW = 10_000


def smote(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    label_col: str,
    k: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic rows that balance a 0/1 label within each group that has at least two minority rows.

    Each sample (`sample_no`) is interpolated at a random fraction (`gap`) between a random minority row
    (`base_id`) and a randomly chosen one of its `k` nearest minority neighbours (`neighbour_id`).
    """
    n_pos = count_if(col(label_col) == 1)
    n_neg = count_if(col(label_col) == 0)
    groups = df.groupBy(*keys).agg(
        (n_pos < n_neg).cast("int").alias(label_col),
        least(n_pos, n_neg).alias("n"),
        F.abs(n_pos - n_neg).alias("wanted"),
    )
    groups = materialize(groups.filter((col("n") > 1) & (col("wanted") > 0)))
    minority = join_group_summary(df, groups, [*keys, label_col]).select(
        *keys, id_col, col("features").alias("vector")
    )
    minority = materialize(
        with_row_number(minority, [id_col], "position", keys, start=0)
    )
    neighbour_pairs = (
        nearest_others(minority, id_col, k, squared_euclidean, keys)
        .join(minority.select(id_col, "position", "vector"), id_col)
        .join(
            minority.select(id_col, "vector").toDF("neighbour_id", "other"),
            "neighbour_id",
        )
    )

    # Explode sample numbers in two steps so that a large group's samples are generated across many tasks.
    chunks = groups.withColumn(
        "first", explode(sequence(lit(1), "wanted", lit(_SAMPLES_PER_ROW)))
    )
    sample_numbers = sequence(
        "first", least(col("first") + _SAMPLES_PER_ROW - 1, "wanted")
    )
    sample_keys = [*keys, "sample_no"]
    draws = {
        "position": random_int(col("n"), *sample_keys, purpose="base", seed=seed),
        "rank_no": 1
        + random_int(
            least(col("n") - 1, lit(k)), *sample_keys, purpose="neighbour", seed=seed
        ),
        "gap": uniform(*sample_keys, purpose="gap", seed=seed),
    }
    samples = (
        repartition_across_cores(chunks)
        .withColumn("sample_no", explode(sample_numbers))
        .withColumns(draws)
    )
    interpolated = zip_with(
        "vector",
        "other",
        lambda base, neighbour: base + col("gap") * (neighbour - base),
    )
    return join_lookup(
        samples,
        neighbour_pairs,
        [*keys, "position", "rank_no"],
        "inner",
        match_nulls=True,
    ).select(
        *sample_keys,
        label_col,
        col(id_col).alias("base_id"),
        "neighbour_id",
        "gap",
        interpolated.alias("features"),
    )
