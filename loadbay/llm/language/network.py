"""A small NumPy convolutional classifier for byte windows, based on Kim (2014).

The network consists of a byte embedding, convolution filters of several widths, global max
pooling and a softmax output layer.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8
BATCH_WINDOWS = 64
LEARNING_RATE = 0.02
# Truncate some training windows so the network also learns to classify very short texts.
TRUNCATION_RATE = 0.3
MIN_TRUNCATED_BYTES = 4

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)


@dataclass(frozen=True)
class ByteNetwork:
    """Network parameters. Each filter is a column of ``filters``, zero-padded to the max width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each zero-padded window of ``WINDOW_BYTES`` bytes."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            pooled[batch] = self._responses(self._patches(windows[batch])).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches = self._patches(windows)
        feature_maps = self._responses(patches)
        features, logit_grad = self._classify(feature_maps.max(axis=0))
        logit_grad[np.arange(len(windows)), labels] -= 1
        logit_grad /= len(windows)
        feature_grad = (logit_grad @ self.output.T) * (features > 0)

        # Max pooling propagates the gradient only to each filter's argmax position.
        positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        byte_ids = sliding_window_view(
            _pad_windows(windows), _MAX_FILTER_WIDTH, axis=1
        )[rows, positions].ravel()
        byte_grad = (feature_grad[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return {
            "embedding": np.column_stack(
                [np.bincount(byte_ids, grad, 256) for grad in byte_grad.T]
            ),
            "filters": np.einsum("wfp,wf->pf", patches[positions, rows], feature_grad),
            "filter_bias": feature_grad.sum(axis=0),
            "output": features.T @ logit_grad,
            "output_bias": logit_grad.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedded patches of the maximum filter width, indexed by (position, window)."""
        embedded = self.embedding.take(_pad_windows(windows), axis=0).reshape(
            len(windows), -1
        )
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * EMBEDDING_SIZE, axis=1
        )
        return np.ascontiguousarray(patches[:, ::EMBEDDING_SIZE].transpose(1, 0, 2))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        flat = patches.reshape(-1, len(self.filters)) @ self.filters
        return flat.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    samples: list[bytes], labels: np.ndarray, filters_per_width: int, steps: int
) -> ByteNetwork:
    """Train a network with Adam on randomly sampled windows, seeded for reproducibility."""
    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    width_mask = (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
    initial_params = {
        "embedding": rng.normal(0, 1, (256, EMBEDDING_SIZE)),
        "filters": rng.normal(0, (widths * EMBEDDING_SIZE) ** -0.5, width_mask.shape)
        * width_mask,
        "filter_bias": np.zeros(len(widths)),
        "output": rng.normal(0, 0.01, (len(widths), labels.max() + 1)),
        "output_bias": np.zeros(labels.max() + 1),
    }
    params = {
        name: values.astype(np.float32) for name, values in initial_params.items()
    }
    network = ByteNetwork(**params)
    first_moments = dict.fromkeys(params, 0.0)
    second_moments = dict.fromkeys(params, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(samples), size=BATCH_WINDOWS)
        windows = _sample_windows([samples[index] for index in batch_indices], rng)
        gradients = network.gradients(windows, labels[batch_indices])
        gradients["filters"] *= width_mask
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            params[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network


def split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded windows (at least one per text) and each text's first window index."""
    counts = [max(-(-len(text) // WINDOW_BYTES), 1) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0") for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.cumsum(
        [0, *counts[:-1]]
    )


def _sample_windows(samples: list[bytes], rng: np.random.Generator) -> np.ndarray:
    truncated_lengths = rng.integers(MIN_TRUNCATED_BYTES, WINDOW_BYTES, len(samples))
    lengths = np.where(
        rng.random(len(samples)) < TRUNCATION_RATE, truncated_lengths, WINDOW_BYTES
    )
    starts = rng.integers(
        np.maximum([len(sample) for sample in samples] - lengths, 0) + 1
    )
    crops = [
        sample[start:end]
        for sample, start, end in zip(samples, starts, starts + lengths)
    ]
    return split_into_windows(crops)[0]


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    return np.hstack(
        [windows, np.zeros((len(windows), _MAX_FILTER_WIDTH - 1), np.uint8)]
    )
