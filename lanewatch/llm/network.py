"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS, _BATCH_ROWS, _STEPS = 32, 128, 2500
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.1
_INPUT_NOISE = 0.3
# Hold out every fifth row of each class from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives bitwise-identical results for a row regardless of the rest of the batch.
        hidden = (
            np.einsum(
                "ri,ih->rh", (features - self.centre) / self.spread, self.hidden_weights
            )
            + self.hidden_bias
        )
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    target_std: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train a network on pre-shuffled rows with labels in [0, 1], scaling features to standard deviation `target_std`.

    With fewer than two distinct labels, return a constant model that predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    prior_logit = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    initial_params = (
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
    )
    if len(np.unique(labels)) < 2:
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            *initial_params,
            np.array([prior_logit])
        )

    holdout_mask = np.zeros(len(labels), bool)
    for class_mask in (labels < 0.5, labels >= 0.5):
        holdout_mask[
            np.flatnonzero(class_mask)[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        ] = True
    mean = features.mean(axis=0, dtype=float)
    scale = np.maximum(features.std(axis=0, dtype=float), 0.01) / target_std
    network = Network(mean, scale, *initial_params, np.array([prior_logit]))
    _train_adamw(
        network, (features[~holdout_mask] - mean) / scale, labels[~holdout_mask], rng
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[holdout_mask]), labels[holdout_mask]
        ),
    )


def _train_adamw(
    network: Network, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise cross-entropy with AdamW (decoupled weight decay), updating the network's parameters in place."""
    params = (
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    )
    decays = _WEIGHT_DECAY, 0, _WEIGHT_DECAY, 0
    first_moments = [np.zeros_like(p) for p in params]
    second_moments = [np.zeros_like(p) for p in params]
    for step in range(1, _STEPS + 1):
        indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = inputs[indices] + _INPUT_NOISE * rng.standard_normal(
            (_BATCH_ROWS, inputs.shape[1])
        )
        hidden = np.maximum(batch @ network.hidden_weights + network.hidden_bias, 0)
        error = (
            _sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[indices]
        ) / _BATCH_ROWS
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        gradients = (
            batch.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(),
        )
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
        for param, gradient, m, v, decay in zip(
            params, gradients, first_moments, second_moments, decays, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= learning_rate * (
                m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                + decay * param
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature for `logits` that maximises the likelihood of `labels`, or 1 for empty input.

    Labels are smoothed as in Platt scaling to avoid overconfidence when every row is classified correctly.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
            )
        ]
    )
