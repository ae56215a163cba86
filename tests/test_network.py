"""Test the neural classifier's numerical correctness, training schedule and ability to learn."""

import random
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from starsift.models import network, training
from starsift.models.examples import TrainingData
from starsift.models.mini_batches import mini_batches
from starsift.models.neural import NeuralClassifier
from starsift.models.saved import load_model
from starsift.models.training import TrainingSettings
from starsift.operators.scoring import predict
from starsift.sources.small_tables import create_small_df
from tests import support
from tests.support import collect_sorted_rows

SCHEMA = "review_id int, processed_text string, sentiment string"


def random_weights(vocab_size, num_classes):
    rng = np.random.default_rng(0)
    initial_weights = network.initialize_weights(vocab_size, num_classes, 5, seed=0)
    return {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in initial_weights.items()
    }


def accuracy(model, df):
    is_correct = F.col("sentiment") == F.col("predicted_sentiment")
    return predict(df, model).agg(F.avg(is_correct.cast("int"))).first()[0]


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return synthetic texts containing both "good" and "bad", labelled by whichever comes last."""
    rng, rows = random.Random(0), []
    for i in range(2400):
        words = [
            "good",
            "bad",
            *rng.choices(["lid", "box", "then", "but"], k=rng.randrange(4)),
        ]
        rng.shuffle(words)
        label = "positive" if words.index("good") > words.index("bad") else "negative"
        rows.append((i, " ".join(words), label))
    return TrainingData(
        create_small_df(spark, rows[:2000], SCHEMA),
        create_small_df(spark, rows[2000:], SCHEMA),
    )


@pytest.mark.parametrize("dropout", [False, True])
@pytest.mark.parametrize("classes", [2, 3])
def test_gradients_match_finite_differences(dropout, classes):
    weights = random_weights(6, classes)
    labels = np.array([0, 1, classes - 1, 0])
    texts = pa.array(
        [[1, 2, 3, 1], [4], np.random.default_rng(1).integers(6, size=130), [5, 0]]
    )

    def run_forward_backward(weights):
        rng = np.random.default_rng(2) if dropout else None
        return network.compute_gradients(weights, texts, labels, classes, rng)

    def compute_loss(name, perturbation):
        scores, _ = run_forward_backward(
            {**weights, name: weights[name] + perturbation}
        )
        return -np.log(scores[np.arange(len(labels)), labels]).mean()

    _, gradients = run_forward_backward(weights)
    assert gradients.keys() == weights.keys()
    for name, (rows, gradient) in gradients.items():
        step = np.zeros_like(weights[name])
        step[rows] = 1e-3 * gradient / np.linalg.norm(gradient)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(
            (step[rows] * gradient).sum(), rel=0.02
        ), name


def test_scores_use_full_text_and_are_independent_of_batching():
    weights, filler = random_weights(4, 3), [1] * 1000
    variants = [filler, [2, *filler], [*filler, 3], [*filler[:500], 0, *filler[500:]]]
    batch_scores = network.probabilities(weights, pa.array(variants), 3)
    assert len(np.unique(batch_scores, axis=0)) == len(variants)
    individual_scores = [
        network.probabilities(weights, pa.array([ids]), 3)[0] for ids in variants
    ]
    np.testing.assert_array_equal(batch_scores, individual_scores)


def test_adam_moments_never_become_subnormal_with_zero_gradients():
    state = np.ones((3, 4), np.float32)
    zero_gradient = (..., np.zeros(4, np.float32))
    for step in range(1, 1200):
        network.adam_step({"bias0": state}, {"bias0": zero_gradient}, 0.001, step)
        assert np.all(
            (state == 0) | (np.abs(state) >= np.finfo(np.float32).smallest_normal)
        )


@pytest.mark.parametrize("classes", [2, 3])
def test_fused_update_matches_per_layer_updates(classes):
    initial_weights = network.initialize_weights(9, classes, 5, seed=0)
    rng = np.random.default_rng(0)
    layer_states = {
        name: np.stack([values, 0 * values, 0 * values])
        for name, values in initial_weights.items()
    }
    fused_states, views = network.fuse_dense_layers(layer_states)
    weights = {name: state[0] for name, state in views.items()}
    for step in range(1, 120):
        texts = pa.array([rng.integers(9, size=length) for length in (1, 4, 30)])
        _, gradients = network.compute_gradients(
            weights, texts, rng.integers(classes, size=3), classes, rng
        )
        network.adam_step(layer_states, gradients, 0.001, step)
        network.adam_step(fused_states, network.fuse_gradients(gradients), 0.001, step)
    assert len(fused_states) == 2 and list(views) == list(layer_states)
    np.testing.assert_equal(views, layer_states)


def test_mini_batches_preserve_all_tokens_with_bounded_padding():
    rng = np.random.default_rng(0)
    texts = [
        rng.integers(50, size=length)
        for length in (5000, *rng.integers(1, 90, size=69))
    ]
    embedding = rng.normal(size=(50, 6)).astype(np.float32)
    batches = list(mini_batches(pa.array(texts), np.arange(70), 32, np.float32))
    assert [len(batch.labels) for batch in batches] == [32, 32, 6]
    for batch in batches:
        batch_texts = [texts[row] for row in batch.labels]
        np.testing.assert_array_equal(
            batch.sums(embedding), [sum(embedding[ids]) for ids in batch_texts]
        )
        np.testing.assert_array_equal(
            batch.words, np.unique(np.concatenate(batch_texts))
        )
        normalized_counts = [
            np.bincount(ids, minlength=50)[batch.words] / len(ids) ** 0.5
            for ids in batch_texts
        ]
        np.testing.assert_allclose(batch.shares.T, normalized_counts, rtol=1e-5)
        assert len(batch.blocks) < 2 * batch.lengths.sum()


def test_builds_mini_batches_once_per_shard(spark, verdicts, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def mini_batches_spy(*args, build_batches=mini_batches):
        call_count.add(1)
        return build_batches(*args)

    monkeypatch.setattr(training, "mini_batches", mini_batches_spy)
    NeuralClassifier.fit(verdicts, TrainingSettings(epochs=1))
    assert call_count.value == TrainingSettings().shards


def test_training_does_not_depend_on_cores_or_partitions(spark, verdicts, monkeypatch):
    def fit(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        data = replace(verdicts, train=verdicts.train.repartition(parallelism))
        with support.settings(
            spark, {"spark.sql.shuffle.partitions": str(parallelism)}
        ):
            return NeuralClassifier.fit(
                data, TrainingSettings(epochs=2, rows_per_leg=300)
            )

    serial_model, parallel_model = fit(1), fit(13)
    np.testing.assert_equal(serial_model.weights, parallel_model.weights)
    np.testing.assert_allclose(serial_model.history, parallel_model.history)
    assert [epoch.learning_rate for epoch in parallel_model.history] == [0.001, 0.001]


def test_large_input_uses_more_replicas_and_trains_on_all_rows(
    spark, verdicts, monkeypatch
):
    replica_count, row_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def as_blocks_spy(arrays, rows_seen, as_blocks=training._as_blocks):
        replica_count.add(1)
        row_count.add(rows_seen)
        return as_blocks(arrays, rows_seen)

    monkeypatch.setattr(training, "_as_blocks", as_blocks_spy)
    NeuralClassifier.fit(verdicts, TrainingSettings(epochs=1, rows_per_leg=60))
    assert (replica_count.value, row_count.value) == (12, 2000)


def test_collects_one_model_per_epoch_regardless_of_row_count(verdicts, monkeypatch):
    df_class, arrow_tables = type(verdicts.train), []

    def to_arrow_spy(df, to_arrow=df_class.toArrow):
        arrow_tables.append(to_arrow(df))
        return arrow_tables[-1]

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    model = NeuralClassifier.fit(verdicts, TrainingSettings(epochs=2, rows_per_leg=60))
    weights_and_moments_bytes = 3 * sum(
        values.nbytes for values in model.weights.values()
    )
    assert (
        round(sum(table.nbytes for table in arrow_tables) / weights_and_moments_bytes)
        == 2
    )


def test_save_and_load_preserves_scores_and_history(verdicts, store):
    model = NeuralClassifier.fit(verdicts, TrainingSettings(epochs=1)).save(
        store, "model"
    )
    loaded = load_model(store)
    assert loaded.history == model.history
    assert collect_sorted_rows(predict(verdicts.val, loaded)) == collect_sorted_rows(
        predict(verdicts.val, model)
    )


def test_reduces_learning_rate_stops_early_and_restores_best_weights(spark):
    """Validation labels are inverted, so validation loss increases with every epoch."""
    labels = ["negative", "positive"]
    train_df, val_df = (
        create_small_df(
            spark,
            [(i, ["bad", "good"][i % 2], split_labels[i % 2]) for i in range(200)],
            SCHEMA,
        )
        for split_labels in (labels, labels[::-1])
    )
    model = NeuralClassifier.fit(
        TrainingData(train_df, val_df), TrainingSettings(epochs=10)
    )
    assert [epoch.learning_rate for epoch in model.history] == [
        0.001,
        0.001,
        0.001,
        0.0005,
    ]
    assert training.best_epoch(model.history).epoch == 1
    true_class_score = F.when(F.col("sentiment") == "positive", F.col("positive_score"))
    loss = F.avg(-F.log(true_class_score.otherwise(F.col("negative_score"))))
    assert predict(val_df, model).agg(loss).first()[0] == pytest.approx(
        model.history[0].val_loss
    )


def test_running_train_metrics_approximate_exact_metrics(verdicts):
    settings = TrainingSettings(epochs=1, rows_per_leg=500)
    running_metrics = NeuralClassifier.fit(verdicts, settings).history[0]
    model = NeuralClassifier.fit(verdicts, replace(settings, remeasure_train=True))
    assert model.history[0].train_accuracy == pytest.approx(
        accuracy(model, verdicts.train)
    )
    assert running_metrics == pytest.approx(model.history[0], abs=0.05)


@pytest.mark.parametrize("val_rows", [400, 0])
def test_evaluates_train_and_validation_sets_in_one_pass_per_epoch(verdicts, val_rows):
    data = verdicts if val_rows else replace(verdicts, val=None)
    with patch.object(training, "_measure", wraps=training._measure) as measure_spy:
        model = NeuralClassifier.fit(
            data, TrainingSettings(epochs=1, remeasure_train=True)
        )
    (epoch,) = model.history
    assert (measure_spy.call_count, epoch.val_rows) == (1, val_rows)
    assert epoch.train_accuracy == pytest.approx(accuracy(model, data.train))
    assert epoch.val_accuracy == (
        pytest.approx(accuracy(model, data.val)) if val_rows else None
    )


def test_callback_receives_each_epoch_and_can_stop_training(verdicts):
    epochs = []

    def stop_after_second_epoch(epoch):
        epochs.append(epoch)
        return epoch.epoch == 2

    model = NeuralClassifier.fit(
        replace(verdicts, val=None), TrainingSettings(on_epoch=stop_after_second_epoch)
    )
    assert epochs == model.history and len(epochs) == 2
    assert (epochs[0].train_rows, epochs[0].val_rows, epochs[0].val_loss) == (
        2000,
        0,
        None,
    )


def test_initializes_embeddings_from_pretrained_vectors(spark, verdicts):
    vector_rows = [("good", [1.0, 2.0]), ("absent", [3.0, 4.0]), ("bad", None)] * 2
    vectors = create_small_df(spark, vector_rows, "word string, vector array<float>")
    settings = TrainingSettings(embedding_size=2, epochs=0)
    model = NeuralClassifier.fit(verdicts, settings, word_vectors=vectors)
    word_id = model.word_index.words.filter("word = 'good'").first().word_id
    assert model.weights["embedding"][word_id].tolist() == [1.0, 2.0]
