"""A small neural network that predicts a masked token's class from its left and right context."""

import math
from dataclasses import dataclass

import numpy as np

ROWS_PER_STEP = 1024


@dataclass(frozen=True)
class NetworkShape:
    """Layer sizes: ``radius`` embeddings per side feed one hidden layer and a softmax output."""

    inputs: int
    classes: int
    radius: int = 2
    embedding: int = 16
    hidden: int = 32

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into views: embeddings, then hidden and output weights and biases."""
        shapes = self._layer_shapes()
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]

    def initial_parameters(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialize parameters so that the network predicts ``class_priors`` for any input."""
        parameters = np.zeros(sum(map(math.prod, self._layer_shapes())), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self.layers(parameters)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        output_bias[:] = np.log(class_priors)
        return parameters

    def _layer_shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.inputs, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden,),
            (self.hidden, self.classes),
            (self.classes,),
        ]


class WindowNetwork:
    """A network backed by a flat ``parameters`` array, which training updates in place.

    A window is a row of input IDs: those before the masked token, then those after it.
    """

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape = shape
        self.parameters = parameters
        self._layers = shape.layers(parameters)
        self._squares = shape.layers(np.ones_like(parameters))

    def log_probabilities(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the natural log of the predicted probability of each window's label."""
        probabilities = np.empty(len(labels))
        for start in range(0, len(labels), ROWS_PER_STEP):
            batch = slice(start, start + ROWS_PER_STEP)
            _, _, exp_logits, exp_sums = self._forward(windows[batch])
            probabilities[batch] = (
                exp_logits[np.arange(len(exp_logits)), labels[batch]] / exp_sums
            )
        return np.log(np.maximum(probabilities, np.finfo(np.float32).tiny))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the summed cross-entropy: per input embedding, then per layer."""
        _, hidden_weights, _, output_weights, _ = self._layers
        inputs, hidden, d_logits, exp_sums = self._forward(windows)
        d_logits /= exp_sums[:, None]
        d_logits[np.arange(len(labels)), labels] -= 1
        d_hidden = d_logits @ output_weights.T * (1 - hidden * hidden)
        d_input = (d_hidden @ hidden_weights.T).reshape(-1, self.shape.embedding)
        return [
            d_input,
            inputs.T @ d_hidden,
            d_hidden.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(0),
        ]

    def train(
        self, windows: np.ndarray, labels: np.ndarray, learning_rate: float
    ) -> None:
        """Take one AdaGrad step, skipping embeddings that the windows do not use."""
        input_grads, *layer_grads = self.gradients(windows, labels)
        unique_ids, inverse_indices = np.unique(
            windows.reshape(-1), return_inverse=True
        )
        dim = self.shape.embedding
        flat_indices = (inverse_indices[:, None] * dim + np.arange(dim)).reshape(-1)
        embedding_grads = np.zeros((len(unique_ids), dim), self.parameters.dtype)
        np.add.at(embedding_grads.reshape(-1), flat_indices, input_grads.reshape(-1))
        updates = [
            (unique_ids, embedding_grads),
            *((slice(None), grad) for grad in layer_grads),
        ]
        for layer, accumulator, (rows, grad) in zip(
            self._layers, self._squares, updates
        ):
            accumulator[rows] = sum_squares = accumulator[rows] + grad * grad
            layer[rows] -= learning_rate * grad / np.sqrt(sum_squares)

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return concatenated embeddings, hidden activations, exp(logits) and their row sums."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.tanh(inputs @ hidden_weights + hidden_bias)
        scores = hidden @ output_weights
        scores += output_bias - scores.max()
        np.exp(scores, out=scores)
        return (
            inputs,
            hidden,
            scores,
            scores @ np.ones(self.shape.classes, scores.dtype),
        )
