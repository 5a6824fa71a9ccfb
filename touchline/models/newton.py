"""Newton's method for the objective of ``logistic.fit_logreg``.

With about a dozen features the Hessian is small, so each step only needs a short vector of sums
over the data. Tasks can compute it for many models at once, and a few steps reach the exact
minimiser. The coefficient matrix has one column per class, with an intercept row followed by one
row per feature.
"""

from collections.abc import Sequence

import numpy as np

_MAX_STEPS = 200
_TOLERANCE = 1e-10


def compute_loss_sums(
    scaled_features: np.ndarray, weighted_labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the log loss, gradient and Hessian, summed over rows, as one flat vector.

    ``weighted_labels`` holds the one-hot encoded labels multiplied by each row's weight.
    """
    design = np.column_stack([np.ones(len(scaled_features)), scaled_features])
    scores = coefficients.T @ design.T
    scores -= scores.max(axis=0)
    log_p = scores - np.log(np.exp(scores).sum(axis=0))
    p = np.exp(log_p)
    weighted_p = p * weighted_labels.sum(axis=1)
    hessian = np.zeros(coefficients.shape * 2)
    for a in range(len(p)):
        for b in range(a):
            block = (design.T * (weighted_p[a] * p[b])) @ design
            hessian[:, [a, b], :, [a, b]] += block
            hessian[:, [a, b], :, [b, a]] -= block
    gradient = design.T @ (weighted_p.T - weighted_labels)
    return np.concatenate(
        [[-(weighted_labels * log_p.T).sum()], gradient.ravel(), hessian.ravel()]
    )


class NewtonSolver:
    """Newton solver for a single model.

    Call ``advance`` with ``compute_loss_sums`` at the current ``coefficients`` until ``is_done``.
    """

    def __init__(self, n_features: int, class_sizes: Sequence[int], c: float):
        self.coefficients = np.zeros((1 + n_features, len(class_sizes)))
        self.coefficients[0] = np.log(class_sizes) - np.log(class_sizes).mean()
        self.is_done = False
        self._is_weight = np.arange(self.coefficients.size) >= len(class_sizes)
        self._penalty = self._is_weight / c
        self._best = self.coefficients
        self._best_loss = np.inf
        self._steps = 0

    def advance(self, loss_sums: np.ndarray) -> None:
        """Take a Newton step, or halve the previous step if it increased the loss."""
        self._steps += 1
        if self._steps > _MAX_STEPS:
            raise ArithmeticError(f"the fit did not converge in {_MAX_STEPS} steps")
        params = self.coefficients.ravel()
        loss = loss_sums[0] + self._penalty @ params**2 / 2
        if loss > self._best_loss:
            self.coefficients = (self.coefficients + self._best) / 2
            return
        gradient = loss_sums[1 : 1 + params.size] + self._penalty * params
        hessian = loss_sums[1 + params.size :].reshape(params.size, -1) + np.diag(
            self._penalty
        )
        # The loss is invariant to shifting all intercepts equally; this term keeps their sum at 0.
        hessian += np.outer(~self._is_weight, ~self._is_weight) * max(loss, 1)
        step = np.linalg.solve(hessian, gradient)
        self._best, self._best_loss = self.coefficients, loss
        self.coefficients = (params - step).reshape(self.coefficients.shape)
        self.is_done = step @ gradient <= _TOLERANCE * loss
