"""Finite-difference helper for checking analytic gradients."""

import numpy as np


def numeric_gradient(loss_fn, weights, epsilon=1e-6):
    """Estimate the gradient of ``loss_fn`` with respect to ``weights`` using central differences.

    Each weight is perturbed in place and then restored.
    """
    gradient = np.empty_like(weights)
    for i, weight in enumerate(weights.tolist()):
        weights[i] = weight + epsilon
        loss_plus = loss_fn()
        weights[i] = weight - epsilon
        gradient[i] = (loss_plus - loss_fn()) / (2 * epsilon)
        weights[i] = weight
    return gradient
