"""A small convolutional network that classifies fixed-length windows of bytes."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Windows per matrix multiplication, kept small so the activations fit in the CPU cache.
WINDOWS_PER_BATCH = 48

# Adam decay rates for the first and second moments (beta1 and beta2).
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters. More classes need a larger network and more steps."""

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 12
    embedding_size: int = 8
    steps: int = 500
    batch_size: int = 64
    rate: float = 0.03


class ByteNetwork:
    """Byte embeddings, filters of several widths, max pooling over positions, ReLU and softmax."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.reach = len(weights["filters"]) // weights["embedding"].shape[1]
        # All filters share one matrix, with the narrower ones zero-padded at the end.
        self._mask = weights["filters"] != 0

    @classmethod
    def initial(
        cls, num_classes: int, settings: NetworkSettings, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Create an untrained network with randomly initialised weights."""
        widths = np.repeat(settings.widths, settings.filters_per_width)
        positions = np.repeat(np.arange(max(settings.widths)), settings.embedding_size)
        scale = (positions[:, None] < widths) / np.sqrt(
            widths * settings.embedding_size
        )
        weights = {
            "embedding": rng.normal(0, 0.5, (256, settings.embedding_size)),
            "filters": rng.normal(0, 1, scale.shape) * scale,
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, 0.05, (len(widths), num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution input patches, indexed by position and window."""
        return sliding_window_view(windows, self.reach, axis=1).transpose(1, 0, 2)

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        filters = self.weights["filters"]
        embedded = (
            self.weights["embedding"].take(patches, axis=0).reshape(-1, len(filters))
        )
        return (embedded @ filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = (
            hidden @ self.weights["output"].astype(float) + self.weights["output_bias"]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of a byte matrix."""
        pooled = np.empty(
            (len(windows), self._mask.shape[1]), self.weights["filters"].dtype
        )
        patches = self._patches(windows)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            rows = slice(start, start + WINDOWS_PER_BATCH)
            pooled[rows] = self._convolve(patches[:, rows]).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        embedding = self.weights["embedding"]
        filters = self.weights["filters"]
        patches = self._patches(windows)
        feature_maps = self._convolve(patches)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T * (hidden > 0)
        max_patches = patches[
            feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        embedded = embedding.take(max_patches, axis=0).reshape(*grad_pooled.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * filters.T).reshape(
            -1, embedding.shape[1]
        )
        grad_embed = [
            np.bincount(max_patches.ravel(), col, len(embedding))
            for col in grad_inputs.T
        ]
        return {
            "embedding": np.column_stack(grad_embed),
            "filters": np.einsum("wfi,wf->if", embedded, grad_pooled) * self._mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        settings: NetworkSettings,
    ) -> None:
        """Train with Adam on (windows, labels) batches, with linear learning rate decay to zero."""
        m = {name: np.zeros(values.shape) for name, values in self.weights.items()}
        v = {name: np.zeros(values.shape) for name, values in self.weights.items()}
        for step in range(1, settings.steps + 1):
            bias_correction = np.sqrt(1 - SQUARE_MOMENTUM**step) / (1 - MOMENTUM**step)
            step_size = (
                settings.rate * (1 - (step - 1) / settings.steps) * bias_correction
            )
            for name, gradient in self.gradients(*next_batch()).items():
                m[name] += (1 - MOMENTUM) * (gradient - m[name])
                v[name] += (1 - SQUARE_MOMENTUM) * (gradient**2 - v[name])
                self.weights[name] -= step_size * m[name] / (np.sqrt(v[name]) + 1e-8)
