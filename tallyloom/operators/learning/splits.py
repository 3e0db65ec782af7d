"""Reproducible random splits, cross-validation folds and cached training sets."""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyloom.functions.draws import DEFAULT_SEED, random_key, uniform
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import with_row_number
from tallyloom.runtime import cached

SPLIT_50_50 = {"test": 0.5, "train": 0.5}
SPLIT_80_20 = {"test": 0.2, "train": 0.8}
_FEW_TASKS, _MAX_TASK_ROWS = 8, 500_000


def _split_name_for_position(
    position: Column, fractions: Mapping[str, float]
) -> Column:
    *names, last_name = fractions
    cutoffs = accumulate(fractions.values())
    return coalesce(
        *[when(position < cutoff, name) for name, cutoff in zip(names, cutoffs)],
        lit(last_name),
    )


def split_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    fractions: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random `split` per row. Needs no shuffle, and assignments stay stable as the table grows."""
    return df.withColumn(
        "split",
        _split_name_for_position(
            uniform(*id_cols, purpose="split", seed=seed), fractions
        ),
    )


def split_stratified(
    df: DataFrame,
    id_cols: Sequence[str],
    fractions: Mapping[str, float],
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `n_stratum` and `split`, using exact fractions within each stratum. Earlier splits are rounded up."""
    order_by = [random_key(*id_cols, purpose="split", seed=seed), *id_cols]
    ranked = with_row_number(
        df, order_by, "_rank", strata, start=0, group_size="n_stratum"
    )
    return ranked.withColumn(
        "split", _split_name_for_position(col("_rank") / col("n_stratum"), fractions)
    ).drop("_rank")


def split_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    fractions: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, assigning each group to a single split to prevent leakage between train and test."""
    group_splits = split_stratified(
        df.select(*group_cols).distinct(), group_cols, fractions, seed=seed
    )
    return join_group_summary(df, group_splits.drop("n_stratum"), group_cols)


def assign_folds(
    df: DataFrame, id_cols: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign every row a random `fold` number. Fold sizes differ by at most one."""
    ranked = with_row_number(
        df, [random_key(*id_cols, purpose="fold", seed=seed), *id_cols], "fold"
    )
    return ranked.withColumn("fold", (col("fold") % n_folds).cast("int"))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)


def cached_training_set(
    df: DataFrame, id_cols: Sequence[str], n_rows: int, min_rows_per_task: int = 4_000
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches a training set of roughly `n_rows` rows for iterative fitting.

    Rows are partitioned and sorted by `id_cols`, and the partition count is derived from `n_rows` rather than
    cluster size. MLlib's random sampling depends on row position, so this makes fits reproducible on any cluster
    and keeps a partition identical when it is recomputed after executor loss. Each task returns a full gradient
    or histogram on every pass, so partitions are sized to hold roughly `min_rows_per_task` rows or more.
    """
    n_partitions = max(
        min(n_rows // min_rows_per_task + 1, _FEW_TASKS),
        math.ceil(n_rows / _MAX_TASK_ROWS),
    )
    return cached(df.repartition(n_partitions, *id_cols).sortWithinPartitions(*id_cols))
