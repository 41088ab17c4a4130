"""A small causal self-attention network in NumPy, with its gradient and optimizer.

Each text is split into blocks of `stride` positions. A window consists of a block and the previous
one, so consecutive windows overlap by half. Only the second half is predicted, so every token is
scored exactly once, with more than `stride` tokens of context where available.

    x = embedding[inputs]
    attention = softmax(x query x' + distance_bias), over the current and earlier positions
    hidden = x + attention x value, clipped to [-1, 1]
    p(class of the next token) = softmax(hidden output + output_bias)
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from spokehouse.llm.batches import Ragged, lengths_to_offsets, concat_ranges

# Attention scores are clipped to this bound, so `exp` is stable without subtracting the maximum.
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class ModelConfig:
    """Network dimensions. The cost per token scales with `width` x (`stride` + `classes`)."""

    inputs: int = 1024
    width: int = 8
    stride: int = 16
    classes: int = 32

    @property
    def arrays(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.inputs, self.width),
            "query": (self.width, self.width),
            "value": (self.width, self.width),
            "distance_bias": (2 * self.stride,),
            "output": (self.width, self.classes),
            "output_bias": (self.classes,),
        }

    @cached_property
    def offsets(self) -> list[int]:
        return lengths_to_offsets(
            [np.prod(shape) for shape in self.arrays.values()]
        ).tolist()

    @cached_property
    def distances(self) -> np.ndarray:
        """Relative positions: each query position minus each key position in its window."""
        return np.arange(self.stride, 2 * self.stride)[:, None] - np.arange(
            2 * self.stride
        )

    @cached_property
    def embedding_cells(self) -> np.ndarray:
        return np.arange(self.inputs * self.width).reshape(self.inputs, self.width)

    def unpack(self, parameters: np.ndarray) -> dict[str, np.ndarray]:
        """Return named views into the flat parameter vector that tasks exchange and optimize."""
        layout = zip(self.arrays.items(), self.offsets, self.offsets[1:], strict=False)
        return {
            name: parameters[start:end].reshape(shape)
            for (name, shape), start, end in layout
        }

    def initial_parameters(self, class_priors: np.ndarray) -> np.ndarray:
        """Return small random weights, so initial predictions are close to the class priors."""
        parameters = (
            np.random.default_rng(0).normal(0, 0.1, self.offsets[-1]).astype(np.float32)
        )
        weights = self.unpack(parameters)
        weights["distance_bias"][:] = -np.log1p(np.arange(2 * self.stride))
        weights["output_bias"][:] = np.log(np.maximum(class_priors, 1e-12))
        return parameters


@dataclass(frozen=True)
class Windows:
    """A batch of windows, with `inputs` for both halves and `targets` for the second half.

    `is_real` masks out padding. `is_first` marks a text's first window, whose first half is unused.
    """

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray
    is_first: np.ndarray

    @classmethod
    def cut(cls, inputs: Ragged, targets: np.ndarray, stride: int) -> "Windows":
        """Split non-empty texts into windows, given the next-token target for each input."""
        block_offsets = lengths_to_offsets(-(-inputs.lengths // stride))
        token_indices = concat_ranges(block_offsets[:-1] * stride, inputs.lengths)

        def pad_to_blocks(values: np.ndarray) -> np.ndarray:
            padded = np.zeros(block_offsets[-1] * stride, values.dtype)
            padded[token_indices] = values
            return padded.reshape(-1, stride)

        blocks = pad_to_blocks(inputs.values)
        is_first = np.zeros(len(blocks), bool)
        is_first[block_offsets[:-1]] = True
        window_inputs = np.hstack([np.roll(blocks, 1, axis=0), blocks])
        return cls(
            window_inputs,
            pad_to_blocks(targets),
            pad_to_blocks(np.ones(len(token_indices), bool)),
            is_first,
        )

    def __len__(self) -> int:
        return len(self.inputs)

    def __getitem__(self, rows: slice | np.ndarray) -> "Windows":
        arrays = (self.inputs, self.targets, self.is_real, self.is_first)
        return Windows(*(array[rows] for array in arrays))


class ForwardPass:
    """The network's activations for a batch of windows.

    Sums along a short last axis are written as matrix products, which are much faster in NumPy.
    """

    def __init__(self, config: ModelConfig, parameters: np.ndarray, windows: Windows):
        self._shape = config
        self._parameters = parameters
        self._windows = windows
        self._weights = weights = config.unpack(parameters)
        stride, width = config.stride, config.width

        self._seen = weights["embedding"].take(windows.inputs, axis=0)
        self._own = self._seen[:, stride:].reshape(-1, width)
        self._queries = (self._own @ weights["query"]).reshape(-1, stride, width)
        attention = self._queries @ self._seen.transpose(0, 2, 1)
        np.exp(attention.clip(-_MAX_SCORE, _MAX_SCORE, out=attention), out=attention)
        attention *= np.exp(weights["distance_bias"])[config.distances] * (
            config.distances >= 0
        )
        attention[windows.is_first, :, :stride] = 0
        attention *= 1 / _row_sums(attention)
        self._attention = attention

        self._mixed = (attention @ self._seen).reshape(-1, width)
        self._hidden = (self._own + self._mixed @ weights["value"]).clip(-1, 1)
        logits = self._hidden @ weights["output"]
        self._odds = np.exp(logits, out=logits)
        self._prior = np.exp(weights["output_bias"])
        self._totals = self._odds @ self._prior
        self._chosen = (
            np.arange(0, logits.size, config.classes) + windows.targets.ravel()
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each non-padding target, in order."""
        unnormalized_probs = self._odds.take(self._chosen) * self._prior.take(
            self._windows.targets.ravel()
        )
        return np.log(unnormalized_probs / self._totals)[self._windows.is_real.ravel()]

    def gradient(self) -> np.ndarray:
        """Return the flat gradient of the mean cross-entropy. Overwrites activations in place."""
        config = self._shape
        weights = self._weights
        is_real = self._windows.is_real.ravel()
        gradient = np.zeros_like(self._parameters)
        grads = config.unpack(gradient)
        block_shape = (-1, config.stride, config.width)

        loss_weights = (is_real / is_real.sum()).astype(gradient.dtype)
        # The logits' gradient is `errors` times the prior; the prior is applied to smaller arrays.
        errors = self._odds
        errors *= (loss_weights / self._totals)[:, None]
        errors.ravel()[self._chosen] -= loss_weights / self._prior.take(
            self._windows.targets.ravel()
        )
        grads["output"][:] = self._hidden.T @ errors * self._prior
        grads["output_bias"][:] = np.ones_like(loss_weights) @ errors * self._prior

        d_residual = (
            errors @ (weights["output"] * self._prior).T * (np.abs(self._hidden) < 1)
        )
        grads["value"][:] = self._mixed.T @ d_residual
        d_context = (d_residual @ weights["value"].T).reshape(block_shape)
        d_scores = d_context @ self._seen.transpose(0, 2, 1)
        d_scores -= _row_sums(d_context * self._mixed.reshape(block_shape))
        d_scores *= self._attention
        distances = np.maximum(config.distances, 0).ravel()
        grads["distance_bias"][:] = np.bincount(distances, d_scores.sum(axis=0).ravel())

        d_queries = (d_scores @ self._seen).reshape(-1, config.width)
        grads["query"][:] = self._own.T @ d_queries
        d_embeddings = self._attention.transpose(0, 2, 1) @ d_context
        d_embeddings += d_scores.transpose(0, 2, 1) @ self._queries
        d_embeddings[:, config.stride :] += (
            d_residual + d_queries @ weights["query"].T
        ).reshape(block_shape)
        flat_indices = config.embedding_cells.take(self._windows.inputs, axis=0)
        np.add.at(
            grads["embedding"].ravel(), flat_indices.ravel(), d_embeddings.ravel()
        )
        return gradient


def _row_sums(values: np.ndarray) -> np.ndarray:
    sums = values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )
    return sums.reshape(*values.shape[:-1], 1)
