"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 3000
_BATCH_SIZE = 64
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.003
_CALIBRATION_FRACTION = 0.2
_TEMPERATURE_GRID = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A ReLU hidden layer and a single output, whose logit is divided by ``temperature``."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations for each row."""
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32, seed: int = 0
) -> Network:
    """Train on 80% of the rows and calibrate the temperature on the rest.

    If either class is missing, return a constant model that predicts the smoothed positive rate
    (0.5 for empty input).
    """
    if len(np.unique(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return Network(
            np.zeros((features.shape[1], 1)), np.zeros(1), np.zeros(1), np.log([odds])
        )
    rng = np.random.default_rng(seed)
    calibration_indices, train_indices = np.split(
        rng.permutation(len(labels)), [int(_CALIBRATION_FRACTION * len(labels))]
    )
    network = _train(features[train_indices], labels[train_indices], n_hidden, rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[calibration_indices]), labels[calibration_indices]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Uses Platt's label smoothing to avoid overconfidence when every row is classified correctly.
    """
    if len(labels) == 0:
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses)])


def _train(
    features: np.ndarray, labels: np.ndarray, n_hidden: int, rng: np.random.Generator
) -> Network:
    """Minimise L2-regularised log loss with Adam, decaying the learning rate linearly to zero."""
    parameters = [
        rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, n_hidden),
        np.zeros(1),
    ]
    network = Network(*parameters)
    scale = float(features.std()) or 1.0
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(network, features[batch] / scale, labels[batch])
        for param, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return replace(network, hidden_weights=network.hidden_weights / scale)


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = network.hidden(features)
    error = (network.probabilities(features) - labels) / len(labels)
    hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
    return [
        features.T @ hidden_error + _WEIGHT_DECAY * network.hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + _WEIGHT_DECAY * network.output_weights,
        error.sum(keepdims=True),
    ]
