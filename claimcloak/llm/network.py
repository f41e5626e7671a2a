"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS, BATCH_ROWS = 600, 128
LEARNING_RATE, WEIGHT_DECAY = 0.01, 1e-3
# Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
FOLDS = 3
TEMPERATURES = np.geomspace(0.1, 10, 101)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1 for each row."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MLPClassifier:
    """Train on all rows and fit the temperature on out-of-fold logits.

    If either class is missing, return a constant classifier that predicts the smoothed class prior.
    """
    if len(np.unique(labels)) < 2:
        return _build_constant_classifier(
            features.shape[1], (labels.sum() + 1) / (len(labels) + 2)
        )
    fold_ids = np.empty(len(labels), int)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % FOLDS
    out_of_fold_logits = np.empty(len(labels))
    for fold in range(FOLDS):
        holdout_mask = fold_ids == fold
        fold_model = _train(features[~holdout_mask], labels[~holdout_mask], seed)
        out_of_fold_logits[holdout_mask] = fold_model.logits(features[holdout_mask])
    temperature = fit_temperature(out_of_fold_logits, labels)
    return replace(_train(features, labels, seed), temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled logits (Guo et al., 2017).

    Labels are smoothed as in Platt (1999); otherwise separable data would drive it to zero.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (np.logaddexp(0, scaled) - targets * scaled).mean()

    return float(min(TEMPERATURES, key=log_loss))


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> MLPClassifier:
    """Minimise log loss with mini-batch Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    # Floor the scale so that near-constant training features aren't amplified on unseen data.
    std = np.maximum(std, max(std.mean(), 1e-6))
    inputs = (features - mean) / std
    n_features = features.shape[1]
    parameters = [
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        gradients = _compute_gradients(
            parameters, inputs[batch_indices], labels[batch_indices]
        )
        bias_correction = (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
        step_size = LEARNING_RATE * (1 - step / STEPS) * bias_correction
        for param, grad, m, v in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - MEAN_DECAY) * (grad - m)
            v += (1 - SQUARE_DECAY) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return MLPClassifier(mean, std, *parameters)


def _compute_gradients(
    parameters: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    error = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + WEIGHT_DECAY * output_weights,
        error.sum(),
    ]


def _build_constant_classifier(n_features: int, probability: float) -> MLPClassifier:
    log_odds = np.log([probability / (1 - probability)])
    zeros = np.zeros(1)
    return MLPClassifier(
        np.zeros(n_features),
        np.ones(n_features),
        np.zeros((n_features, 1)),
        zeros,
        zeros,
        log_odds,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
