"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks. A chunk's bytes are embedded and convolved with learned filters, and the
activations are max-pooled, first over short segments and then over the whole chunk. A hidden layer maps the pooled
features to the chunk's positive-class probability, and Platt scaling maps the mean over all chunks to the
probability for the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from watchdesk.llm.calibration import Calibration, sigmoid

CHUNK_BYTES, CHUNK_STRIDE = 256, 240
EMBEDDING_SIZE = 8
FILTER_WIDTH = 5
FILTERS = 32
HIDDEN_UNITS = 24
SEGMENTS = 9
# This byte never occurs in valid UTF-8.
PADDING = 0xFF

TRAINING_STEPS, CHUNKS_PER_STEP = 600, 48
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1
DROPOUT = 0.3
# Small enough for a block's activations to fit in the CPU cache.
_CHUNKS_PER_BLOCK = 16

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ByteNetwork:
    weights: Weights
    calibration: Calibration

    @classmethod
    def fit(
        cls, examples: Sequence[np.ndarray], labels: Sequence[int], seed: int = 0
    ) -> ByteNetwork:
        """Train on chunked examples. If either class is missing, the model always predicts the smoothed label mean."""
        random = np.random.default_rng(seed)
        targets = np.asarray(labels, np.float32)
        weights = _init_weights(random)
        if len(set(labels)) < 2:
            return cls(
                weights, Calibration.constant((targets.sum() + 1) / (len(targets) + 2))
            )
        chunks = np.concatenate(examples)
        chunk_counts = np.array([len(example) for example in examples])
        _train(weights, chunks, chunk_counts, targets, random)
        return cls(
            weights,
            Calibration.fit(
                _mean_chunk_probabilities(weights, chunks, chunk_counts), targets
            ),
        )

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        chunked = [split_into_chunks(text) for text in texts]
        chunk_counts = np.array([len(chunks) for chunks in chunked])
        return self.calibration.probability(
            _mean_chunk_probabilities(
                self.weights, np.concatenate(chunked), chunk_counts
            )
        )


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks, one per row. The last is aligned to the text's end; short text is padded."""
    padded = text.ljust(CHUNK_BYTES, bytes([PADDING]))
    last_start = len(padded) - CHUNK_BYTES
    joined = b"".join(
        padded[start : start + CHUNK_BYTES]
        for start in (*range(0, last_start, CHUNK_STRIDE), last_start)
    )
    return np.frombuffer(joined, np.uint8).reshape(-1, CHUNK_BYTES)


def compute_loss_and_gradients(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray, dropout_mask: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean log loss and its gradients. ``dropout_mask`` scales each chunk's pooled activations."""
    windows, activations = _convolve(weights, chunks)
    chunk_indices = np.arange(len(chunks))[:, None]
    max_positions = activations.argmax(axis=0)
    inputs = _pool(activations, chunks)
    inputs[:, :FILTERS] *= dropout_mask
    hidden, logits = _head(weights, inputs)

    grad_logits = (sigmoid(logits) - labels) / len(chunks)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_pooled = (grad_hidden @ weights["hidden"].T)[:, :FILTERS] * dropout_mask
    # Max pooling propagates the gradient only to the window with each filter's highest activation.
    grad_windows = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, EMBEDDING_SIZE
    )
    selected_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
        chunk_indices, max_positions
    ].ravel()
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), {
        "embedding": np.stack(
            [np.bincount(selected_bytes, grad, 256) for grad in grad_windows.T], axis=1
        ),
        "filters": np.einsum(
            "cfw,cf->wf", windows[chunk_indices, max_positions], grad_pooled
        ),
        "hidden": inputs.T @ grad_hidden,
        "output": hidden.T @ grad_logits,
        "bias": grad_logits.sum(keepdims=True),
    }


def _init_weights(random: np.random.Generator) -> Weights:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return random.normal(0, std, shape).astype(np.float32)

    return {
        "embedding": sample_normal(0.3, 256, EMBEDDING_SIZE),
        "filters": sample_normal(0.2, FILTER_WIDTH * EMBEDDING_SIZE, FILTERS),
        "hidden": sample_normal(0.2, FILTERS + 3, HIDDEN_UNITS),
        "output": sample_normal(0.2, HIDDEN_UNITS),
        "bias": sample_normal(0, 1),
    }


def _convolve(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded windows, indexed by chunk and position, and the activations, position-major for fast pooling."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING_SIZE, axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    activations = (
        np.ascontiguousarray(windows.swapaxes(0, 1)).reshape(-1, windows.shape[2])
        @ weights["filters"]
    )
    return windows, activations.reshape(-1, len(chunks), FILTERS)


def _pool(activations: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return per-chunk features: each filter's maximum, a repetition score, the non-padding ratio and a bias term.

    The repetition score is the mean number of filters with equal maxima in adjacent segments. It detects repeated
    text regardless of its content, which no single filter could learn.
    """
    segment_maxima = activations.reshape(SEGMENTS, -1, len(chunks), FILTERS).max(axis=1)
    repetition_score = (
        (np.abs(np.diff(segment_maxima, axis=0)) < 1e-5).mean(axis=0).sum(axis=1)
    )
    return np.column_stack(
        [
            segment_maxima.max(axis=0),
            repetition_score,
            (chunks != PADDING).mean(axis=1),
            np.ones(len(chunks)),
        ]
    )


def _head(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["hidden"], 0)
    return hidden, hidden @ weights["output"] + weights["bias"]


def _mean_chunk_probabilities(
    weights: Weights, chunks: np.ndarray, chunk_counts: np.ndarray
) -> np.ndarray:
    blocks = (
        chunks[start : start + _CHUNKS_PER_BLOCK]
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK)
    )
    _, logits = _head(
        weights,
        np.concatenate(
            [_pool(_convolve(weights, block)[1], block) for block in blocks]
        ),
    )
    return (
        np.add.reduceat(sigmoid(logits), np.cumsum(chunk_counts) - chunk_counts)
        / chunk_counts
    )


def _train(
    weights: Weights,
    chunks: np.ndarray,
    chunk_counts: np.ndarray,
    labels: np.ndarray,
    random: np.random.Generator,
) -> None:
    """Train ``weights`` in place with AdamW on mini-batches of chunks, using class-balanced sampling."""
    offsets = np.cumsum(chunk_counts) - chunk_counts
    sampling_probs = np.where(
        labels == 1, 0.5 / np.sum(labels == 1), 0.5 / np.sum(labels == 0)
    )
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    for step, batch in enumerate(
        random.choice(len(labels), (TRAINING_STEPS, CHUNKS_PER_STEP), p=sampling_probs),
        1,
    ):
        dropout_mask = (
            random.random((CHUNKS_PER_STEP, FILTERS)) > DROPOUT
        ) / np.float32(1 - DROPOUT)
        _, grads = compute_loss_and_gradients(
            weights,
            chunks[offsets[batch] + random.integers(chunk_counts[batch])],
            labels[batch],
            dropout_mask,
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / TRAINING_STEPS))
        for name, grad in grads.items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            update = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= learning_rate * (update + WEIGHT_DECAY * weights[name])
