"""Latent Dirichlet allocation by batch variational Bayes (Blei, Ng and Jordan, 2003), one model per group.

MLlib would need a separate training run for every group and restart. Here the models are stored in a DataFrame
and joined to blocks of documents, so a single pass updates all groups, regardless of their number or skew. One
random block per group is used to warm-start the restarts. Every restart then trains on all documents, and the
one with the highest log-likelihood over all documents is selected.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zip_with,
)

from tallyloom.functions.arrays import array_sum, collect_list_ordered
from tallyloom.functions.batches import apply_numpy_udf
from tallyloom.functions.draws import DEFAULT_SEED, random_int
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import deduplicate_by_key
from tallyloom.runtime import repartition_across_cores, materialize

_DOCUMENTS_PER_BLOCK = 1_000
_BLOCK_COLUMNS = ["documents", "terms", "counts"]
_DOCUMENT_STEPS, _START_STEPS = 20, 20


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) using four recurrence steps followed by the asymptotic series."""
    shifted = x + 3.5
    return (shifted + 1 / (24 * shifted) - 37 / (5760 * shifted**3)) * np.exp(
        -sum(1 / (x + step) for step in range(4))
    )


class _DocumentTermBlock:
    """A block of a sparse document-term matrix in coordinate (COO) format, sorted by document."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.ids, self.starts, self.rows = np.unique(
            documents, return_index=True, return_inverse=True
        )
        self.terms = terms.astype(int)
        self.counts = counts.astype(float)

    def explain(self, model: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step given topic-term counts; return document mixtures and this block's expected counts."""
        likelihoods = _exp_digamma(model + prior) / _exp_digamma(
            (model + prior).sum(axis=1, keepdims=True)
        )
        likelihoods = likelihoods[:, self.terms]
        mixtures = np.ones((len(model), len(self.ids)))
        for _ in range(_DOCUMENT_STEPS):
            responsibilities = (
                _exp_digamma(mixtures).take(self.rows, axis=1) * likelihoods
            )
            responsibilities *= self.counts / responsibilities.sum(axis=0)
            mixtures = prior + np.add.reduceat(responsibilities, self.starts, axis=1)
        expected_counts = np.array(
            [np.bincount(self.terms, row, model.shape[1]) for row in responsibilities]
        )
        return mixtures / mixtures.sum(axis=0), expected_counts

    def log_likelihood(
        self, model: np.ndarray, mixtures: np.ndarray, prior: float
    ) -> float:
        """Return the log-likelihood of this block's terms under the given topics and mixtures."""
        term_probs = (model + prior) / (model + prior).sum(axis=1, keepdims=True)
        return self.counts @ np.log(
            (mixtures[:, self.rows] * term_probs[:, self.terms]).sum(axis=0)
        )


def _initialize_models(
    blocks: DataFrame,
    group_col: str,
    num_topics: int,
    prior: float,
    num_restarts: int,
    seed: int,
) -> DataFrame:
    def warm_start(
        restart: int, vocab_size: int, *block_arrays: np.ndarray
    ) -> np.ndarray:
        block = _DocumentTermBlock(*block_arrays)
        model = (
            np.random.default_rng([seed, restart]).gamma(1, 1, (num_topics, vocab_size))
            + 1
        )
        for _ in range(_START_STEPS):
            _, model = block.explain(model, prior)
        return model.ravel()

    restarts_df = repartition_across_cores(
        blocks.filter(col("block") == 0).withColumn(
            "restart", explode(lit(list(range(num_restarts))))
        )
    )
    initial_model = apply_numpy_udf(
        warm_start, "array<double>", "restart", "width", *_BLOCK_COLUMNS
    )
    return restarts_df.select(group_col, "restart", initial_model.alias("model"))


def _run_training_pass(
    blocks: DataFrame, models: DataFrame, group_col: str, num_topics: int, prior: float
) -> DataFrame:
    """Return each restart's updated `model`, the old model's log `likelihood`, and the fraction of counts `moved`."""

    def compute_block_stats(model: np.ndarray, *block_arrays: np.ndarray) -> np.ndarray:
        block = _DocumentTermBlock(*block_arrays)
        model = np.reshape(model, (num_topics, -1))
        mixtures, expected_counts = block.explain(model, prior)
        return np.append(block.log_likelihood(model, mixtures, prior), expected_counts)

    model_keys = [group_col, "restart"]
    stats_df = (
        join_group_summary(blocks, models.select(*model_keys, "model"), [group_col])
        .select(
            *model_keys,
            apply_numpy_udf(
                compute_block_stats, "array<double>", "model", *_BLOCK_COLUMNS
            ).alias("sums"),
        )
        .select(*model_keys, posexplode("sums").alias("cell", "n"))
        .groupBy(*model_keys, "cell")
        .agg(F.sum("n").alias("n"))
        .groupBy(*model_keys)
        .agg(collect_list_ordered("n", "cell").alias("sums"))
    )
    updated_model = F.slice("sums", 2, size("sums"))
    moved_fraction = (
        array_sum(zip_with(updated_model, "model", lambda new, old: F.abs(new - old)))
        / array_sum(updated_model)
        / 2
    )
    return join_group_summary(
        stats_df, models.select(*model_keys, "model"), model_keys
    ).select(
        *model_keys,
        updated_model.alias("model"),
        col("sums")[0].alias("likelihood"),
        moved_fraction.alias("moved"),
    )


def fit_topic_model(
    counts: DataFrame,
    id_col: str,
    group_col: str,
    num_topics: int = 2,
    prior: float = 0.25,
    num_restarts: int = 4,
    tolerance: float = 0.01,
    max_passes: int = 50,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Fit one LDA model per group on materialized `bag_of_words` counts.

    Returns two DataFrames: the `topic`, `term` and `weight` rows per group, and the topic `mixture` per document.
    A restart is marked `converged` in the first once a pass reassigns at most a `tolerance` fraction of the group's
    term occurrences to another topic.
    """
    group_sizes = counts.groupBy(group_col).agg(
        ceil(count_distinct(id_col) / _DOCUMENTS_PER_BLOCK).alias("blocks"),
        (F.max("term_no") + 1).alias("width"),
    )
    entries = sort_array(collect_list(struct(id_col, "term_no", "n")))
    blocks = (
        join_group_summary(counts, materialize(group_sizes), [group_col])
        .groupBy(
            group_col,
            "width",
            random_int(col("blocks"), id_col, purpose="topics", seed=seed).alias(
                "block"
            ),
        )
        .agg(
            *[
                entries[field].alias(name)
                for field, name in zip([id_col, "term_no", "n"], _BLOCK_COLUMNS)
            ]
        )
    )
    blocks = materialize(repartition_across_cores(blocks))

    models = active_models = materialize(
        _initialize_models(blocks, group_col, num_topics, prior, num_restarts, seed)
    )
    has_converged = col("moved") <= tolerance
    for iteration in range(max_passes):
        updated_models = _run_training_pass(
            blocks, active_models, group_col, num_topics, prior
        )
        models = materialize(
            updated_models.union(models.filter(has_converged))
            if iteration
            else updated_models
        )
        if (active_models := models.filter(~has_converged)).isEmpty():
            break
    best_models = deduplicate_by_key(
        models, [group_col], [col("likelihood").cast("float").desc(), "restart"]
    )
    best_models = materialize(
        best_models.select(group_col, "model", has_converged.alias("converged"))
    )

    def infer_mixtures(model: np.ndarray, *block_arrays: np.ndarray) -> list:
        return (
            _DocumentTermBlock(*block_arrays)
            .explain(np.reshape(model, (num_topics, -1)), prior)[0]
            .T.tolist()
        )

    mixtures = apply_numpy_udf(
        infer_mixtures, "array<array<double>>", "model", *_BLOCK_COLUMNS
    )
    mixtures_df = join_group_summary(blocks, best_models, [group_col]).withColumn(
        "mixture", mixtures
    )
    document_mixtures = arrays_zip(array_distinct("documents").alias(id_col), "mixture")
    return _term_weights(
        best_models, counts, group_col, num_topics, prior
    ), mixtures_df.select(group_col, inline(document_mixtures))


def _term_weights(
    models: DataFrame, counts: DataFrame, group_col: str, num_topics: int, prior: float
) -> DataFrame:
    vocab_size = (size("model") / num_topics).cast("int")
    topic_rows = array(
        *[
            F.slice("model", topic * vocab_size + 1, vocab_size)
            for topic in range(num_topics)
        ]
    )
    weights = (
        models.select(
            group_col, "converged", posexplode(topic_rows).alias("topic", "row")
        )
        .withColumn("total", array_sum("row") + prior * size("row"))
        .select(
            group_col,
            "converged",
            "topic",
            "total",
            posexplode("row").alias("term_no", "n"),
        )
    )
    with_terms_df = join_group_summary(
        weights,
        counts.select(group_col, "term_no", "term").distinct(),
        [group_col, "term_no"],
    )
    return with_terms_df.select(
        group_col,
        "topic",
        "term",
        ((col("n") + prior) / col("total")).alias("weight"),
        "converged",
    )
