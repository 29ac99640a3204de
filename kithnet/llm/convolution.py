"""A small convolutional network over word embeddings (Kim, 2014) and its training loop, implemented in NumPy.

A batch of texts is a flattened array of words plus the word count of each text. Each word is a few embedding indices
whose vectors are summed. Index 0 is the zero vector, used for padding and out-of-vocabulary features.
"""

from dataclasses import dataclass

import numpy as np

_ADAM_DECAYS = 0.9, 0.999


@dataclass
class ConvolutionalNet:
    """A text CNN with embeddings, filters of several widths, global max pooling, and a logistic output.

    `filters[k]` multiplies the k-th word of a window. `mask` is zero at positions beyond a filter's width.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    mask: np.ndarray

    @classmethod
    def start(
        cls,
        evidence: np.ndarray,
        embedding_dim: int,
        widths: tuple[int, ...],
        filters_per_width: int,
        rng: np.random.Generator,
    ) -> "ConvolutionalNet":
        """Initialize a network whose first embedding dimension holds each feature's `evidence` for label 1.

        Max pooling backpropagates to only one window per filter, so a randomly initialized network needs many examples
        to find the predictive words. Half of the filters are therefore initialized to respond to that dimension.
        """
        num_filters = len(widths) * filters_per_width
        mask = (np.arange(max(widths))[:, None] < np.repeat(widths, filters_per_width))[
            :, None, :
        ]
        embeddings = rng.normal(0, 0.01, (len(evidence) + 1, embedding_dim))
        embeddings[1:, 0], embeddings[0] = evidence, 0
        uses_evidence = np.arange(num_filters) % 2 == 0
        filters = rng.normal(0, 0.1, (max(widths), embedding_dim, num_filters))
        filters[:, 0] += uses_evidence
        output_weights = np.where(
            uses_evidence, 2 / num_filters, rng.normal(0, 0.05, num_filters)
        )
        arrays = (
            embeddings,
            filters * mask,
            np.zeros(num_filters),
            output_weights,
            np.full(1, -1),
            mask,
        )
        return cls(*(array.astype(np.float32) for array in arrays))

    def probabilities(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        padded, starts = self._padded(words, counts)
        return self._output(
            np.maximum.reduceat(self._responses(padded), starts, axis=1).T
        )[1]

    def gradients(
        self, words: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each of `parameters`."""
        padded, starts = self._padded(words, counts)
        feature_maps = self._responses(padded)
        max_idx = (
            np.array(
                [x.argmax(axis=1) for x in np.split(feature_maps, starts[1:], axis=1)]
            )
            + starts[:, None]
        )
        pooled, probabilities = self._output(
            feature_maps[np.arange(len(feature_maps)), max_idx]
        )
        d_logits = ((probabilities - labels) / len(labels)).astype(self.output.dtype)
        d_maxima = d_logits[:, None] * self.output * (pooled > 0)
        windows = padded[max_idx + np.arange(len(self.filters))[:, None, None]]
        d_filters = (
            np.einsum("ktfd,tf->kdf", self.embeddings[windows].sum(axis=3), d_maxima)
            * self.mask
        )
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(
            d_embeddings,
            windows,
            np.einsum("kdf,tf->ktfd", self.filters, d_maxima)[:, :, :, None],
        )
        d_embeddings[0] = 0
        return [
            d_embeddings,
            d_filters,
            d_maxima.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ]

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_biases,
            self.output,
            self.output_bias,
        ]

    def train(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        steps: int,
        batch_size: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train by gradient descent on class-balanced mini-batches.

        The dense layers use Adam. Embeddings use plain SGD, so each word's update is proportional to its gradient.
        """
        class_indices = [
            rows for label in (0, 1) if len(rows := np.flatnonzero(labels == label))
        ]
        moments = [
            np.zeros((2, *param.shape), param.dtype) for param in self.parameters()[1:]
        ]
        for step in range(1, steps + 1):
            rows = np.concatenate(
                [
                    rng.choice(indices, batch_size // len(class_indices))
                    for indices in class_indices
                ]
            )
            batch = [texts[row] for row in rows]
            d_embeddings, *d_dense = self.gradients(
                np.concatenate(batch), np.array([*map(len, batch)]), labels[rows]
            )
            self.embeddings -= 20 * learning_rate * d_embeddings
            for param, gradient, (first_moment, second_moment) in zip(
                self.parameters()[1:], d_dense, moments
            ):
                first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
                second_moment += (1 - _ADAM_DECAYS[1]) * (gradient**2 - second_moment)
                scale = np.sqrt(second_moment / (1 - _ADAM_DECAYS[1] ** step)) + 1e-6
                param -= (
                    learning_rate * first_moment / (1 - _ADAM_DECAYS[0] ** step) / scale
                )

    def _padded(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words with a full window of padding around each text, and each text's first window offset."""
        pad_width = len(self.filters)
        padded = np.zeros(
            (len(words) + pad_width * (len(counts) + 1) - 1, words.shape[1]), np.intp
        )
        padded[
            np.arange(len(words))
            + pad_width * np.repeat(np.arange(1, len(counts) + 1), counts)
        ] = words
        return padded, np.cumsum(counts + pad_width) - counts - pad_width

    def _responses(self, padded: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, with one row per filter and one column per window."""
        vectors = sum(self.embeddings.take(indices, axis=0) for indices in padded.T)
        num_windows = len(padded) - len(self.filters) + 1
        stacked = np.hstack(
            [
                vectors[offset : offset + num_windows]
                for offset in range(len(self.filters))
            ]
        )
        return self.filters.reshape(stacked.shape[1], -1).T @ stacked.T

    def _output(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(maxima + self.filter_biases, 0)
        return (
            pooled,
            (
                1
                + np.tanh(
                    (pooled @ self.output + self.output_bias).astype(np.float64) / 2
                )
            )
            / 2,
        )
