"""L1-regularised logistic regression on data that Spark has aggregated into a small matrix.

Each Newton step solves its penalised quadratic by coordinate descent (Friedman, Hastie and
Tibshirani, 2010), which sets the weights of uninformative features to exactly zero.
"""

import numpy as np

MAX_NEWTON_STEPS = 50
MAX_SWEEPS = 50
TOLERANCE = 1e-4


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, list[float]]:
    """Return the intercept and weights that minimise the mean log-loss plus the L1 penalty.

    Each row of ``features`` represents ``counts`` examples with the same label, 0 or 1. Duplicate
    feature columns split their weight evenly, so they contribute equally when scoring new rows.
    """
    features, inverse, n_copies = np.unique(
        features, axis=1, return_inverse=True, return_counts=True
    )
    design = np.column_stack([np.ones(len(labels)), features])
    row_weights = counts / counts.sum()
    penalties = np.append(0.0, np.full(features.shape[1], penalty))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return row_weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (row_weights * (probs - labels))
        hessian = (design.T * (row_weights * probs * (1 - probs))) @ design
        step = _run_coordinate_descent(weights, gradient, hessian, penalties) - weights
        prev_loss = loss(weights)
        while loss(weights + step) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - loss(weights) <= TOLERANCE * prev_loss:
            break
    weights[np.abs(weights) < TOLERANCE] = 0
    return float(weights[0]), (weights[1:] / n_copies)[inverse].tolist()


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights
