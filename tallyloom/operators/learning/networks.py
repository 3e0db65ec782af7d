"""Train and compare dense neural network classifiers across architectures and epoch counts.

MLlib's multilayer perceptron only supports sigmoid hidden layers and needs a full pass over the data per step, so
deep models barely learn. These networks use ReLU and are trained with iterative parameter mixing (McDonald, Hall and
Mann, 2010): each task runs mini-batch Adam on its partition, and Spark averages the weights and optimizer states
several times per epoch. Rows are hash-partitioned, so results do not depend on cluster size. All architectures
are trained in the same pass. Input rows must have a `features` array and an integer `label`.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.functions.batches import to_matrix
from tallyloom.functions.draws import DEFAULT_SEED, random_int, random_key
from tallyloom.operators.learning.splits import cached_training_set

_MINI_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
# State vectors are averaged in chunks of this size to spread the work for a large network across many tasks.
_STATE_CHUNK_SIZE = 1 << 14

LayerSizes = tuple[int, ...]


class NetworkConfig(NamedTuple):
    """Layer sizes, from input features to output classes, and the number of training epochs."""

    layers: LayerSizes
    epochs: int


def _initialize_state(layers: LayerSizes, seed: int) -> np.ndarray:
    """Return a flat initial state vector: weights, Adam's first and second moments, then the step count."""
    rng = np.random.default_rng(seed)
    layer_weights = [
        np.append(rng.normal(0, fan_in**-0.5, fan_in * fan_out), [0] * fan_out)
        for fan_in, fan_out in pairwise(layers)
    ]
    weights = np.concatenate(layer_weights).astype(np.float32)
    return np.pad(weights, (0, 2 * len(weights) + 1))


def _unflatten_weights(weights: np.ndarray, layers: LayerSizes) -> list[np.ndarray]:
    """Split a flat weight vector into one matrix view per layer, with the biases in the last row."""
    offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layers)]
    )
    return [
        flat.reshape(-1, fan_out)
        for flat, fan_out in zip(np.split(weights, offsets), layers[1:])
    ]


def _forward_pass(
    matrices: Sequence[np.ndarray], features: np.ndarray
) -> list[np.ndarray]:
    activations = [features]
    for matrix in matrices:
        pre_activation = activations[-1] @ matrix[:-1] + matrix[-1]
        activations.append(
            pre_activation if matrix is matrices[-1] else np.maximum(pre_activation, 0)
        )
    return activations


class _LocalTrainer:
    """A task-local copy of a network and its Adam optimizer state."""

    def __init__(self, layers: LayerSizes, state: np.ndarray):
        self.state = state.copy()
        (self.weights, self.momentum, self.energy), self.steps = (
            self.state[:-1].reshape(3, -1),
            self.state[-1:],
        )
        self.gradient = np.zeros_like(self.weights)
        self.matrices, self.slopes = _unflatten_weights(
            self.weights, layers
        ), _unflatten_weights(self.gradient, layers)

    def learn(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Run one Adam step on a mini-batch's cross-entropy loss. Deeper networks use a lower learning rate."""
        *layer_inputs, logits = _forward_pass(self.matrices, features)
        delta = np.exp(logits - logits.max(axis=1, keepdims=True))
        delta /= delta.sum(axis=1, keepdims=True)
        delta[np.arange(len(labels)), labels] -= 1
        for matrix, layer_grad, activations in zip(
            self.matrices[::-1], self.slopes[::-1], layer_inputs[::-1]
        ):
            layer_grad[:-1], layer_grad[-1] = activations.T @ delta, delta.sum(axis=0)
            delta = delta @ matrix[:-1].T * (activations > 0)
        self.steps += 1
        self.momentum += 0.1 * (self.gradient - self.momentum)
        self.energy += 0.001 * (self.gradient**2 - self.energy)
        step_size = (
            _LEARNING_RATE
            / len(self.matrices) ** 1.5
            * (1 - 0.999**self.steps) ** 0.5
            / (1 - 0.9**self.steps)
        )
        self.weights -= step_size * self.momentum / (np.sqrt(self.energy) + 1e-8)


def _train_and_average(
    train_df: DataFrame, states: Mapping[LayerSizes, np.ndarray]
) -> dict[LayerSizes, np.ndarray]:
    bc_states = train_df.sparkSession.sparkContext.broadcast(states)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainers = [_LocalTrainer(*network) for network in bc_states.value.items()]
        n_rows = 0.0
        for batch in batches:
            features = to_matrix(batch["features"]).astype(np.float32)
            labels = batch["label"].to_numpy()
            n_rows += len(labels)
            for trainer in trainers:
                for i in range(0, len(labels), _MINI_BATCH_SIZE):
                    trainer.learn(
                        features[i : i + _MINI_BATCH_SIZE],
                        labels[i : i + _MINI_BATCH_SIZE],
                    )
        for network_id, trainer in enumerate(trainers if n_rows else []):
            for start in range(0, len(trainer.state), _STATE_CHUNK_SIZE):
                chunk = trainer.state[start : start + _STATE_CHUNK_SIZE]
                yield pa.record_batch(
                    {
                        "number": [network_id],
                        "start": [start],
                        "seen": [n_rows],
                        "piece": [chunk],
                    }
                )

    chunks = train_df.mapInArrow(
        train_partition, "number bigint, start bigint, seen double, piece array<float>"
    )
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("piece"), col("seen")), "float32"
    )
    averaged = (
        chunks.groupBy("number", "start")
        .agg(mean.alias("piece"))
        .toArrow()
        .to_pandas()
        .sort_values("start")
    )
    bc_states.destroy()
    return {
        layers: np.concatenate(pdf.piece.tolist())
        for layers, (_, pdf) in zip(states, averaged.groupby("number"))
    }


def _count_correct(
    test_df: DataFrame, states: Mapping[NetworkConfig, np.ndarray]
) -> dict[NetworkConfig, int]:
    bc_weights = test_df.sparkSession.sparkContext.broadcast(
        [_unflatten_weights(states[c], c.layers) for c in states]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        networks = bc_weights.value
        for batch in batches:
            features, labels = (
                to_matrix(batch["features"]).astype(np.float32),
                batch["label"].to_numpy(),
            )
            correct = [
                (_forward_pass(matrices, features)[-1].argmax(axis=1) == labels).sum()
                for matrices in networks
            ]
            yield pa.record_batch(
                {"number": np.arange(len(networks)), "correct": correct}
            )

    counts = test_df.select("features", "label").mapInArrow(
        score_partition, "number bigint, correct bigint"
    )
    totals = dict(counts.groupBy("number").agg(F.sum("correct")).collect())
    return {
        config: totals.get(network_id, 0) for network_id, config in enumerate(states)
    }


def evaluate_networks(
    train_df: DataFrame,
    test_df: DataFrame,
    id_cols: Sequence[str],
    configs: Iterable[NetworkConfig],
    rounds_per_epoch: int = 3,
    min_rows_per_task: int = 4_000,
    seed: int = DEFAULT_SEED,
) -> dict[NetworkConfig, int]:
    """Train each network and return the number of test rows it classifies correctly.

    Parameters are averaged across tasks `rounds_per_epoch` times per epoch. Training is deterministic, so the
    state after epoch N matches a fresh run of N epochs. Each architecture is therefore trained only once, with
    a snapshot taken at every requested epoch count.
    """
    configs, snapshots = set(configs), {}
    states = {
        config.layers: _initialize_state(config.layers, seed)
        for config in sorted(configs)
    }
    shuffle_key = random_key(*id_cols, purpose="training", seed=seed)
    assigned_round = random_int(
        rounds_per_epoch, *id_cols, purpose="averaging", seed=seed
    )
    keyed_df = train_df.select(
        assigned_round.alias("part"), shuffle_key.alias("key"), "features", "label"
    )
    with cached_training_set(
        keyed_df, ["part", "key"], train_df.count(), min_rows_per_task
    ) as cached_df:
        for epoch in range(1, max(config.epochs for config in configs) + 1):
            active_architectures = {
                config.layers for config in configs if config.epochs >= epoch
            }
            for round_index in range(rounds_per_epoch):
                round_df = cached_df.where(col("part") == round_index)
                states |= _train_and_average(
                    round_df,
                    {layers: states[layers] for layers in active_architectures},
                )
            snapshots |= {
                config: states[config.layers]
                for config in configs
                if config.epochs == epoch
            }
    return _count_correct(test_df, snapshots)
