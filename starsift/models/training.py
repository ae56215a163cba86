"""Data-parallel training by model averaging (McDonald et al., 2010).

The examples are split into equal shards and materialized once. In each epoch, every shard trains a
replica of the current weights and Adam moments, processing its rows in sequential *rounds* (the
``leg`` column). Spark then averages the replicas block by block, so the driver collects one model
per epoch regardless of row count. Each epoch is a regular job over materialized data with fixed
seeds, so failed tasks can be retried and results do not depend on the number of cores.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.scores import PROBABILITY_EPSILON
from starsift.models.arrays import matrix_to_lists
from starsift.models.mini_batches import mini_batches
from starsift.models.network import (
    EMBEDDING_SIZE,
    Weights,
    adam_step,
    compute_batch_gradients,
    fuse_gradients,
    fuse_dense_layers,
    probabilities,
)
from starsift.models.sharing import ScopedBroadcast, choose_replica_count
from starsift.operators.sampling import DEFAULT_SEED
from starsift.operators.sequences import MAX_WORDS
from starsift.sources.scratch import materialize

log = logging.getLogger(__name__)

# Number of weights per averaging block, so each group holds 8 KB per shard.
_BLOCK_SIZE = 2048

# Number of mini-batches prepared at a time.
_BATCHES_PER_CHUNK = 64


class EpochMetrics(NamedTuple):
    """Loss and accuracy for one epoch, over the full training and validation sets."""

    epoch: int
    learning_rate: float
    train_rows: int
    val_rows: int
    train_loss: float
    train_accuracy: float
    val_loss: float | None
    val_accuracy: float | None

    @property
    def watched_loss(self) -> float:
        """The monitored loss: validation loss, or training loss if there is no validation data."""
        return self.val_loss if self.val_rows else self.train_loss


EPOCH_SCHEMA = (
    "epoch int, learning_rate double, train_rows bigint, val_rows bigint, train_loss double, "
    "train_accuracy double, val_loss double, val_accuracy double"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Network architecture, optimization and parallelism settings."""

    # Architecture of a new network. Fine-tuning keeps the existing architecture.
    max_words: int = MAX_WORDS
    embedding_size: int = EMBEDDING_SIZE
    epochs: int = 5
    batch_size: int = 32
    learning_rate: float = 0.001
    min_learning_rate: float = 0.0001
    # Patience (epochs since the best monitored loss) for halving the rate and for early stopping.
    slow_down_after: int = 2
    stop_after: int = 3
    # Evaluate the training set after each epoch instead of using running metrics.
    remeasure_train: bool = False
    # Called after every epoch; returning True stops training.
    on_epoch: Callable[[EpochMetrics], bool | None] | None = None
    # Minimum number of parallel replicas. More use more cores, but each takes fewer steps per
    # epoch. Beyond one round per replica, the count grows with the square root of the row count.
    shards: int = 4
    # Approximate number of rows a replica holds in memory and shuffles per round.
    rows_per_leg: int = 50_000
    seed: int = DEFAULT_SEED


def best_epoch(history: list[EpochMetrics]) -> EpochMetrics:
    """Return the earliest epoch with the lowest monitored loss."""
    return min(history, key=lambda epoch: epoch.watched_loss)


def train(
    weights: Weights,
    classes: int,
    examples: DataFrame,
    train_rows: int,
    settings: TrainingSettings,
) -> tuple[Weights, list[EpochMetrics]]:
    """Train from ``weights`` and return the best epoch's weights and the training history.

    ``examples`` has ``word_ids``, ``label_id``, a random ``draw`` and ``is_train``. ``train_rows``
    is the number of rows where ``is_train`` is true. The remaining rows are used for validation.
    """
    if not train_rows:
        log.warning("There are no rows to train on; the weights stay as they are.")
        return weights, []
    num_replicas = choose_replica_count(
        train_rows, settings.shards, settings.rows_per_leg
    )
    num_rounds = math.ceil(train_rows / (num_replicas * settings.rows_per_leg))
    sharded_df = _shard_examples(examples, num_rounds, num_replicas)
    train_df = sharded_df.filter("is_train")
    val_df = sharded_df.filter("NOT is_train")
    evaluate_train = settings.remeasure_train or val_df.isEmpty()
    steps_per_epoch = math.ceil(train_rows / (num_replicas * settings.batch_size))

    states = {
        name: np.stack([values, 0 * values, 0 * values])
        for name, values in weights.items()
    }
    best_weights = weights
    history = []
    lr = settings.learning_rate
    for epoch in range(1, settings.epochs + 1):
        start_step = (epoch - 1) * steps_per_epoch
        states, train_metrics = _train_epoch(
            states, classes, train_df, num_replicas, lr, start_step, settings
        )
        weights = {name: state[0] for name, state in states.items()}
        metrics = _measure(weights, classes, sharded_df if evaluate_train else val_df)
        val_rows, *val_metrics = metrics.val
        if evaluate_train:
            _, *train_metrics = metrics.train
        history.append(
            EpochMetrics(
                epoch,
                lr,
                train_rows,
                val_rows,
                *map(float, train_metrics),
                *val_metrics,
            )
        )
        log.info("%s", history[-1])

        epochs_since_best = epoch - best_epoch(history).epoch
        if epochs_since_best == 0:
            best_weights = weights
        elif epochs_since_best % settings.slow_down_after == 0:
            lr = min(lr, max(lr / 2, settings.min_learning_rate))
        if (
            settings.on_epoch and settings.on_epoch(history[-1])
        ) or epochs_since_best >= settings.stop_after:
            break
    return best_weights, history


def class_probabilities(
    weights: ScopedBroadcast,
    classes: int,
    word_ids: Column,
    precision: type = np.float64,
) -> Column:
    """Predict an array of class probabilities for each non-empty array of word ids."""

    @F.arrow_udf("array<double>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cast_weights = {
            name: values.astype(precision) for name, values in weights.value.items()
        }
        for batch in batches:
            yield matrix_to_lists(probabilities(cast_weights, batch, classes))

    return score_batches(word_ids)


def _shard_examples(examples: DataFrame, num_rounds: int, shards: int) -> DataFrame:
    """Materialize the examples with a ``shard`` and a round id (``leg``) unique across shards."""
    round_id = F.pmod("draw", F.lit(num_rounds * shards))
    return materialize(
        examples.withColumns(
            {"leg": round_id, "shard": (round_id % shards).cast("int")}
        )
    )


def _train_epoch(
    states: Weights,
    classes: int,
    rows: DataFrame,
    shards: int,
    lr: float,
    start_step: int,
    settings: TrainingSettings,
) -> tuple[Weights, np.ndarray]:
    """Train a replica of ``states`` on each shard and average the replicas, weighted by row count.

    Also returns the running loss and accuracy accumulated during training.
    """
    batch_size = settings.batch_size
    seed = abs(settings.seed)

    def train_shard(shard: int, rounds: Iterator[pa.Table]) -> pa.Table:
        (fused_states, local_states), totals = fuse_dense_layers(
            broadcast_states.value
        ), np.zeros(2)
        weights = {name: state[0] for name, state in local_states.items()}
        rng = np.random.default_rng([seed, start_step, shard])
        step = start_step
        row_count = 0
        for table in rounds:
            shuffled = (
                table.sort_by("draw").take(rng.permutation(len(table))).combine_chunks()
            )
            for chunk in shuffled.to_batches(batch_size * _BATCHES_PER_CHUNK):
                labels = chunk["label_id"].to_numpy()
                scores = []
                row_count = row_count + len(chunk)
                for batch in mini_batches(
                    chunk["word_ids"], labels, batch_size, np.float32
                ):
                    batch_scores, gradients = compute_batch_gradients(
                        weights, batch, classes, rng
                    )
                    step += 1
                    adam_step(fused_states, fuse_gradients(gradients), lr, step)
                    scores.append(batch_scores)
                totals += _loss_and_correct_count(np.concatenate(scores), labels)
        return _as_blocks([*local_states.values(), totals / row_count], row_count)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rounds in groupby(
            _iter_rounds(batches), lambda table: table["shard"][0].as_py()
        ):
            yield from train_shard(shard, rounds).to_batches()

    with ScopedBroadcast(rows.sparkSession, states) as broadcast_states:
        partitioned = rows.repartitionById(shards, "shard").sortWithinPartitions("leg")
        replicas = partitioned.mapInArrow(
            train_shards, "block bigint, rows bigint, values binary"
        )
        mean = F.arrow_udf(_weighted_means, "binary")(
            F.collect_list(F.struct("values", "rows"))
        )
        blocks = (
            replicas.groupBy("block")
            .agg(mean.alias("values"))
            .toArrow()
            .sort_by("block")
        )
    flat = np.frombuffer(b"".join(blocks["values"].to_pylist()), np.float32)
    *flat_states, metrics = np.split(
        flat, np.cumsum([state.size for state in states.values()])
    )
    averaged = {
        name: values.reshape(states[name].shape)
        for name, values in zip(states, flat_states)
    }
    return averaged, metrics


def _iter_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per round. The input must be sorted by ``leg``."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch["leg"].to_numpy(), return_index=True)
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for _, round_batches in groupby(
        split_batches(), lambda batch: batch["leg"][0].as_py()
    ):
        yield pa.Table.from_batches(round_batches)


def _loss_and_correct_count(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, int]:
    true_class_probs = np.maximum(
        scores[np.arange(len(labels)), labels], PROBABILITY_EPSILON
    )
    return (
        -np.log(true_class_probs).sum(dtype=np.float64),
        (scores.argmax(axis=1) == labels).sum(),
    )


def _as_blocks(arrays: list[np.ndarray], rows: int) -> pa.Table:
    flat = np.concatenate([values.ravel() for values in arrays], dtype=np.float32)
    blocks = [
        flat[i : i + _BLOCK_SIZE].tobytes() for i in range(0, flat.size, _BLOCK_SIZE)
    ]
    block_ids = np.arange(len(blocks))
    return pa.table(
        {"block": block_ids, "rows": [rows] * len(blocks), "values": blocks}
    )


def _weighted_means(blocks: pa.Array) -> pa.Array:
    def average_replicas(replicas: pa.StructArray) -> bytes:
        # Sort so that floating-point rounding does not depend on the order replicas arrive in.
        values, row_counts = replicas.sort(by="values").flatten()
        stacked = np.stack(
            [np.frombuffer(replica.as_buffer(), np.float32) for replica in values]
        )
        return (
            np.average(stacked, axis=0, weights=row_counts.to_numpy())
            .astype(np.float32)
            .tobytes()
        )

    return pa.array([average_replicas(block.values) for block in blocks], pa.binary())


def _measure(weights: Weights, classes: int, rows: DataFrame) -> Row:
    """Compute row count, mean loss and accuracy for the ``train`` and ``val`` sets in one pass."""
    scores = F.col("scores")
    label = F.col("label_id")
    is_train = F.col("is_train")
    loss = -F.log(F.greatest(scores[label], F.lit(PROBABILITY_EPSILON)))
    is_correct = (F.array_position(scores, F.array_max(scores)) == label + 1).cast(
        "int"
    )

    def aggregate_metrics(condition: Column) -> Column:
        means = [F.avg(F.when(condition, value)) for value in (loss, is_correct)]
        return F.struct(F.count_if(condition), *means)

    with ScopedBroadcast(rows.sparkSession, weights) as broadcast_weights:
        class_probs = class_probabilities(
            broadcast_weights, classes, F.col("word_ids"), np.float32
        )
        agg_exprs = aggregate_metrics(is_train).alias("train"), aggregate_metrics(
            ~is_train
        ).alias("val")
        return rows.withColumn("scores", class_probs).agg(*agg_exprs).first()
