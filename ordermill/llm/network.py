"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from ordermill.llm.boosting import sigmoid

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.003
# Every nth row is held out from training to calibrate the temperature.
CALIBRATION_PERIOD = 5

_TEMPERATURES = np.geomspace(1 / 8, 8, 241)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return sigmoid(self.layers(features)[2] / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no labels.

    As in Platt scaling, labels are smoothed towards 0.5 with a pseudocount of one, so that a small,
    perfectly classified sample does not make the model overconfident.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train the weights in place with Adam, decaying the learning rate linearly to zero."""
    weights = (
        network.hidden_weights,
        network.hidden_biases,
        network.output_weights,
        network.output_bias,
    )
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(features), size=BATCH_SIZE)
        inputs, hidden, logits = network.layers(features[batch_indices])
        errors = (sigmoid(logits) - labels[batch_indices]) / BATCH_SIZE
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_errors + WEIGHT_DECAY * network.hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + WEIGHT_DECAY * network.output_weights,
            errors.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the weights, then the temperature. Expects rows in random order. With no rows, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    is_holdout = np.arange(1, len(features) + 1) % CALIBRATION_PERIOD == 0
    train_features = (
        features[~is_holdout] if len(features) else np.zeros((1, n_features))
    )
    network = Network(
        centre=train_features.mean(axis=0, dtype=float),
        scale=train_features.std(axis=0, dtype=float) + 1e-3,
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        hidden_biases=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    if len(features):
        _train_with_adam(network, train_features, labels[~is_holdout], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[is_holdout])[2], labels[is_holdout]
        ),
    )
