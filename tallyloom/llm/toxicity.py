"""Detect toxic passages as maximal-scoring segments of word log-odds, tested with extreme-value statistics.

Averaging over a document dilutes a toxic paragraph in a long clean text, while taking the maximum word score
causes false positives on long texts. Segment scores avoid the first problem. The second is avoided by testing each
score against the best segment of a clean text of the same length, which follows a Gumbel distribution (Karlin and
Altschul, 1990).
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from tallyloom.functions.draws import uniform
from tallyloom.llm.batches import apply_text_chunk_udf
from tallyloom.llm.columns import (
    column,
    shingle_hashes,
    text_or_empty,
    unique_column_name,
)
from tallyloom.llm.segments import STEM_LENGTHS, SegmentScanner, candidate_stems
from tallyloom.llm.words import TokenizedChunk
from tallyloom.runtime import materialize, repartition_if_few_files

# A stem is scored only if it is at least ten times as frequent in toxic texts as in clean ones.
_MIN_LOG_ODDS = math.log(10)


@dataclass(frozen=True)
class SegmentNullModel:
    """Null distribution of segment scores.

    Clean text has `rate * exp(-decay * excess)` segments per word that exceed the minimum score by `excess`.
    """

    rate: float
    decay: float
    significance: float

    def judged(self, scan: Column) -> Column:
        """Return the segments with `surprise` added: the negative log p-value for a clean text of the same length."""

        def neg_log_p(segment: Column) -> Column:
            log_expected = log(scan["n_words"] * self.rate) - self.decay * (
                segment["score"] - _MIN_LOG_ODDS
            )
            return when(log_expected < -30, -log_expected).otherwise(
                -log(-expm1(-exp(log_expected)))
            )

        return transform(
            scan["segments"],
            lambda segment: segment.withField("surprise", neg_log_p(segment)),
        )

    def significant(self, segments: Column) -> Column:
        """Return the statistically significant segments."""
        return F.filter(
            segments,
            lambda segment: segment["surprise"] >= -math.log(self.significance),
        )

    def evidence(self, segments: Column) -> Column:
        """Return log1p of the total `surprise` of significant segments, or of the maximum if none is significant."""
        total = aggregate(
            self.significant(segments),
            lit(0.0),
            lambda acc, segment: acc + segment["surprise"],
        )
        return log1p(greatest(total, array_max(segments["surprise"])))


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null model of segment scores, and the logistic calibration from evidence to probability."""

    scanner: SegmentScanner
    chance: SegmentNullModel
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identifier: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 40_000,
    prior_weight: float = 1.0,
    significance: float = 0.05,
    num_folds: int = 4,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose id has a label, using only their text as features.

    `max_examples` caps the labelled ids, sampled by hash, and therefore the model size. Null labels and ids are
    ignored, and an id with conflicting labels is treated as toxic. Exact and most near duplicates count once, so the
    neutral words of a heavily duplicated text do not inherit its label. Unless both classes are present, the model
    flags nothing.

    `prior_weight` is the Dirichlet pseudo-count of a stem, split between the classes in proportion to their sizes.
    The null model and Platt scaling are both fitted on out-of-fold scores from `num_folds` folds.
    """
    examples_df = _build_training_examples(
        docs, labels, identifier, text, label, max_examples, num_folds
    )
    scanner = _fit_segment_scanner(examples_df, num_folds, prior_weight)
    scanned_df = materialize(
        repartition_if_few_files(examples_df).select(
            "toxic", scanner.scan(col("text"), col("fold")).alias("scan")
        )
    )

    scores = col("scan.segments.score")
    excesses = aggregate(
        scores, lit(0.0), lambda acc, score: acc + score - _MIN_LOG_ODDS
    )
    sums = (
        scanned_df.filter(~col("toxic"))
        .agg(F.sum("scan.n_words"), F.sum(size(scores)), F.sum(excesses))
        .first()
    )
    # Add-one smoothing keeps the fit defined and shrinks the decay towards 1, its value for true log-odds.
    num_words, num_segments, total_excess = ((value or 0) + 1 for value in sums)
    null_model = SegmentNullModel(
        num_segments / num_words, num_segments / total_excess, significance
    )

    points_df = scanned_df.groupBy(
        F.round(null_model.evidence(null_model.judged(col("scan"))), 2), "toxic"
    ).count()
    final_scanner = replace(scanner, log_odds=scanner.log_odds[:, num_folds:])
    return ToxicityModel(
        final_scanner,
        null_model,
        *_fit_platt_scaling(
            np.array(sorted(points_df.collect()), float).reshape(-1, 3)
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `toxicity` (the probability of a toxic label) and `toxic_passages` (all significant segments).

    Each passage has `start` and exclusive `end` offsets in code points, a `score` and a `surprise`. Null and empty
    texts get the minimum probability, like any text without a scored word. Identical texts get identical results.
    """
    temp_col = unique_column_name(docs, "segments")
    scanned_df = repartition_if_few_files(docs).withColumn(
        temp_col, model.scanner.scan(text_or_empty(text), lit(0))
    )
    scored_df = scanned_df.withColumn(temp_col, model.chance.judged(col(temp_col)))
    probability = 1 / (
        1 + exp(-model.intercept - model.slope * model.chance.evidence(col(temp_col)))
    )
    output_cols = {
        "toxicity": probability,
        "toxic_passages": model.chance.significant(col(temp_col)),
    }
    return scored_df.withColumns(output_cols).drop(temp_col)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    identifier: str,
    text: str,
    label: str,
    max_examples: int,
    num_folds: int,
) -> DataFrame:
    """Sample and deduplicate the labelled documents, returning `text`, `toxic` and `fold`."""
    labels_df = labels.select(
        column(identifier).alias("id"), column(label).cast("boolean").alias("toxic")
    ).dropna()
    sample_key = uniform("id", purpose="examples")
    labels_df = labels_df.groupBy("id").agg(F.max("toxic").alias("toxic"))
    # Pre-filter so that each task does not send `max_examples` rows to the single task that computes the global top-k.
    sample_df = (
        labels_df.filter(sample_key * labels_df.count() < 2 * max_examples)
        .orderBy(sample_key, "id")
        .limit(max_examples)
    )
    texts_df = docs.select(
        column(identifier).alias("id"), text_or_empty(text).alias("text")
    ).join(broadcast(sample_df), "id")
    # Near duplicates usually share their minimum shingle hash (MinHash).
    minhash_groups = texts_df.groupBy(
        array_min(shingle_hashes(col("text"), 5)).alias("family"), "toxic"
    )
    fold = pmod(xxhash64("family"), lit(num_folds))
    return materialize(
        minhash_groups.agg(F.min("text").alias("text")).select(
            "text", "toxic", fold.alias("fold")
        )
    )


def _fit_segment_scanner(
    examples_df: DataFrame, num_folds: int, prior_weight: float
) -> SegmentScanner:
    """Fit a scanner whose variant `f` holds out fold `f`; the last variant uses all. A word counts once per text."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = TokenizedChunk(texts)
        return pa.ListArray.from_arrays(words.bounds.astype(np.int32), words.strings())

    tokenized_df = repartition_if_few_files(examples_df).withColumn(
        "words", apply_text_chunk_udf(tokenize, "array<string>", col("text"))
    )
    words_df = tokenized_df.select(
        "toxic", "fold", explode(array_distinct("words")).alias("word")
    )
    conditions = {
        f"n{fold}_{label}": (col("fold") == fold) & (col("toxic") == bool(label))
        for fold, label in product(range(num_folds), range(2))
    }
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    word_counts_df = materialize(words_df.groupBy("word").agg(*count_exprs))
    sums = array(*[coalesce(F.sum(name), lit(0)) for name in conditions]).alias(
        "counts"
    )
    vocab_size, totals = word_counts_df.agg(count("word"), sums).first()

    def out_of_fold_counts(per_fold: list[int]) -> np.ndarray:
        """Return a row of clean counts and a row of toxic counts, with one column per scanner variant."""
        held_out = np.reshape([*per_fold, 0, 0], (num_folds + 1, 2)).T
        return held_out.sum(axis=1, keepdims=True) - held_out

    # Only collect stems that recur in toxic texts at no less than twice their rate in clean ones.
    totals = out_of_fold_counts(totals) + 1
    n_clean, n_toxic = (
        sum(col("counts")[2 * fold + label] for fold in range(num_folds))
        for label in range(2)
    )
    stems_df = (
        word_counts_df.withColumn("stem", explode(candidate_stems(col("word"))))
        .groupBy("stem")
        .agg(sums)
    )
    candidates = stems_df.filter(
        (n_toxic > 2)
        & (n_toxic / int(totals[1, -1]) >= 2 * n_clean / int(totals[0, -1]))
    ).collect()
    return _select_stems(
        {stem: out_of_fold_counts(counts) for stem, counts in candidates},
        totals,
        vocab_size,
        prior_weight,
    )


def _select_stems(
    counts: dict[str, np.ndarray],
    totals: np.ndarray,
    vocab_size: int,
    prior_weight: float,
) -> SegmentScanner:
    """Select stems from longest to shortest, evaluating each on the words not covered by a longer selected stem.

    For example, `wor` gets no counts from `worthless`. To correct for multiple comparisons, a stem's likelihood
    ratio must exceed the vocabulary size.
    """
    class_priors = totals / totals.sum(axis=0)
    residual = totals.copy()
    selected = {}
    for stem in sorted(counts, key=lambda stem: (-len(stem), stem)):
        observed = counts[stem]
        clean_rate, toxic_rate = observed / class_priors + prior_weight
        log_odds = np.log(toxic_rate / clean_rate)
        llr = (
            observed
            * np.log(observed.clip(1) / (observed.sum(axis=0).clip(1) * class_priors))
        ).sum(axis=0)
        if (
            is_selected := (log_odds >= _MIN_LOG_ODDS) & (llr >= math.log1p(vocab_size))
        ).any():
            selected[stem], residual = (
                log_odds * is_selected,
                residual - observed * is_selected,
            )
            for prefix in counts.keys() & {
                stem[:length] for length in STEM_LENGTHS if length < len(stem)
            }:
                counts[prefix] -= observed * is_selected
    clean_residual, toxic_residual = residual[:, -1].clip(1) / totals[:, -1]
    weights = np.reshape(list(selected.values()), (len(selected), totals.shape[1]))
    return SegmentScanner(
        pa.array(list(selected), pa.string()),
        weights,
        min(math.log(toxic_residual / clean_residual), 0.0),
    )


def _fit_platt_scaling(points: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope to rows of (evidence, label, count), using Platt scaling with smoothed labels."""
    evidence, labels, counts = points.T
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    if not (n_toxic and n_clean and evidence.any()):
        return -math.inf, 0.0
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.stack([np.ones_like(evidence), evidence], axis=1)
    coefs = np.zeros(2)

    def loss(params: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ params) - targets * (design @ params))

    while True:
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (counts * (targets - probs))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-7:
            return float(coefs[0]), float(coefs[1])
