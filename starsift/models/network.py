"""Per-mini-batch forward pass, backpropagation and Adam updates for the pooled-embedding network.

Texts are not padded to a common length, so the cost of a review is proportional to its own length.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from starsift.models.arrays import flatten_with_offsets
from starsift.models.mini_batches import MiniBatch, mini_batches

Weights = dict[str, np.ndarray]

EMBEDDING_SIZE = 100
# Sizes and dropout rates of the two hidden layers.
HIDDEN_UNITS = (64, 32)
DROPOUT = (0.3, 0.2)

# Adam's decay rates (beta1, beta2) and epsilon to avoid division by zero (Kingma and Ba, 2015).
_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.999, 1e-7

# The moments of inactive units decay to subnormal floats and stay there, which is very slow on
# CPUs. Flush them to zero before then, once they are too small to affect the weights.
_NEGLIGIBLE, _STEPS_PER_FLUSH = 1e-30, 100

# Score about this many words at a time so the working set fits in the CPU cache.
_WORDS_PER_PASS = 2048


def initialize_weights(
    vocab_size: int, num_classes: int, embedding_size: int, seed: int
) -> Weights:
    """Initialize random weights. Binary models have one output: the second class's log-odds."""
    rng = np.random.default_rng(seed)
    weights = {"embedding": rng.uniform(-0.05, 0.05, (vocab_size, embedding_size))}
    layer_sizes = (
        embedding_size,
        *HIDDEN_UNITS,
        1 if num_classes == 2 else num_classes,
    )
    for layer, shape in enumerate(pairwise(layer_sizes)):
        weights[f"kernel{layer}"] = rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
        weights[f"bias{layer}"] = np.zeros(shape[1])
    return {name: values.astype(np.float32) for name, values in weights.items()}


def probabilities(
    weights: Weights, texts: pa.ListArray, num_classes: int
) -> np.ndarray:
    """Return one row of class probabilities per list of word IDs. Lists must be non-empty."""
    (ids, offsets), embedding = flatten_with_offsets(texts), weights["embedding"]
    lengths = np.diff(offsets)
    sums = np.empty((len(texts), embedding.shape[1]), embedding.dtype)
    for length in np.unique(lengths):
        bucket = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            bucket, len(bucket) * int(length) // _WORDS_PER_PASS + 1
        ):
            word_ids = ids[offsets[rows] + np.arange(length)[:, None]]
            sums[rows] = embedding.take(word_ids, axis=0).sum(axis=0)
    logits = _forward(weights, sums, lengths)[-1]
    # The low-order bits of a matrix product depend on the other rows in the batch. Compute in
    # float64 and round to float32 so that identical texts get identical scores.
    return _softmax(logits.astype(np.float32).astype(np.float64), num_classes)


def compute_gradients(
    weights: Weights,
    texts: pa.ListArray,
    labels: np.ndarray,
    num_classes: int,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, dict]:
    """Run :func:`compute_batch_gradients` on ``texts`` as a single mini-batch."""
    (batch,) = mini_batches(texts, labels, len(texts), weights["embedding"].dtype)
    return compute_batch_gradients(weights, batch, num_classes, rng)


def compute_batch_gradients(
    weights: Weights,
    batch: MiniBatch,
    num_classes: int,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, dict]:
    """Return the batch's class probabilities and the gradients of its mean cross-entropy loss.

    Gradients map each weight name to ``(rows, gradient)``. Dropout is enabled if ``rng`` is given.
    """
    labels = batch.labels
    *inputs, logits = _forward(
        weights, batch.sums(weights["embedding"]), batch.lengths, rng
    )
    probs, grads = _softmax(logits, num_classes), {}
    delta = (probs - (labels[:, None] == np.arange(num_classes)))[
        :, -logits.shape[1] :
    ] / len(labels)
    for layer, activations in reversed(list(enumerate(inputs))):
        grads[f"kernel{layer}"] = ..., activations.T @ delta
        grads[f"bias{layer}"] = ..., np.add.reduce(delta)
        delta = delta @ weights[f"kernel{layer}"].T
        if layer:
            delta *= activations > 0
            delta /= 1 - DROPOUT[layer - 1] if rng else 1
    return probs, grads | {"embedding": (batch.words, batch.shares @ delta)}


def fuse_dense_layers(states: Weights) -> tuple[Weights, Weights]:
    """Return a copy of ``states`` with all dense layers in one array, plus named views into it.

    The layers are small, so one fused :func:`adam_step` costs little more than a single layer's.
    """
    layers = {
        name: states[name].reshape(3, -1)
        for name in sorted(states)
        if name != "embedding"
    }
    fused = {
        "embedding": states["embedding"].copy(),
        "layers": np.hstack(list(layers.values())),
    }
    split_indices = np.cumsum([layer.shape[1] for layer in layers.values()])
    views = fused | dict(zip(layers, np.hsplit(fused["layers"], split_indices)))
    return fused, {
        name: views[name].reshape(state.shape) for name, state in states.items()
    }


def fuse_gradients(grads: dict) -> dict:
    """Convert gradients from :func:`compute_gradients` to the :func:`fuse_dense_layers` layout."""
    layers = [grads[name][1] for name in sorted(grads) if name != "embedding"]
    return {
        "embedding": grads["embedding"],
        "layers": (..., np.concatenate(layers, axis=None)),
    }


def adam_step(states: Weights, grads: dict, learning_rate: float, step: int) -> None:
    """Update each stacked weight and its two Adam moments in place, only in rows with gradients."""
    learning_rate *= (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _DECAY**step)
    for name, (rows, grad) in grads.items():
        params, first_moment, second_moment = states[name]
        buffer = (1 - _DECAY) * grad
        update = learning_rate * _update_moment(
            first_moment, rows, _DECAY, buffer, step
        )
        np.multiply(np.square(grad, out=buffer), 1 - _SQUARE_DECAY, out=buffer)
        np.sqrt(
            _update_moment(second_moment, rows, _SQUARE_DECAY, buffer, step), out=buffer
        )
        buffer += _EPSILON
        update /= buffer
        params[rows] = np.subtract(_take_rows(params, rows), update, out=update)


def _update_moment(
    moment: np.ndarray, rows, decay: float, increment: np.ndarray, step: int
):
    """Decay and increment ``rows`` of a moment, writing them back while still in the CPU cache."""
    updated = _take_rows(moment, rows)
    updated *= decay
    updated += increment
    if step % _STEPS_PER_FLUSH == 0:
        updated = updated.copy()
        moment[rows] = np.where(np.abs(updated) < _NEGLIGIBLE, 0, updated)
    elif updated is not moment:
        moment[rows] = updated
    return updated


def _take_rows(values: np.ndarray, rows) -> np.ndarray:
    return values if rows is ... else values.take(rows, axis=0)


def _forward(
    weights: Weights, sums: np.ndarray, lengths: np.ndarray, rng=None
) -> list[np.ndarray]:
    """Return the pooled embeddings, ``sums / sqrt(lengths)``, followed by each layer's output."""
    outputs = [sums / np.sqrt(lengths[:, None], dtype=sums.dtype)]
    for layer in range(len(HIDDEN_UNITS) + 1):
        activations = outputs[-1] @ weights[f"kernel{layer}"]
        activations += weights[f"bias{layer}"]
        if layer < len(HIDDEN_UNITS):
            np.maximum(activations, 0, out=activations)
            if rng:
                activations *= rng.random(activations.shape) >= DROPOUT[layer]
                activations /= 1 - DROPOUT[layer]
        outputs.append(activations)
    return outputs


def _softmax(logits: np.ndarray, num_classes: int) -> np.ndarray:
    if num_classes == 2:
        logits = np.hstack([np.zeros_like(logits), logits])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
