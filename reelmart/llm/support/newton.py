"""Damped Newton's method for fitting a small linear model in few passes over the data.

An expansion is a flat array of a function's value, gradient and Hessian at a point (its second-order
Taylor terms). Expansions are linear in the function, so each task can compute a partial sum over its rows.
"""

from collections.abc import Callable

import numpy as np

# Maps logits to their losses and the first and second derivatives of the loss.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_DAMPINGS = 4.0 ** np.arange(-4, 4)
_MIN_CURVATURE = 1e-12


def loss_expansions(loss: Loss, features: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the expansion of the loss at each point, summed over the rows of `features`."""
    terms = (loss(features @ point) for point in points)
    return np.array(
        [
            np.r_[value.sum(), grad @ features, (features.T * hess @ features).ravel()]
            for value, grad, hess in terms
        ]
    )


def decay_expansions(decay: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the expansion of the L2 penalty `decay @ point**2 / 2` at each point."""
    return np.array(
        [
            np.r_[decay @ point**2 / 2, decay * point, np.diag(decay).ravel()]
            for point in points
        ]
    )


def minimise(
    expand: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Find a local minimum of f + max(0, g), where `expand` returns the expansions of f and g at given points.

    Each call to `expand` evaluates several step sizes at once. The search stops when both the best actual
    reduction and the predicted reduction of the shortest step are below `tolerance`.
    """
    point, damping, multiplier = initial_point, 0.01, 1.0
    smooth, hinge = (part[0] for part in expand(initial_point[None]))
    while True:
        dampings = damping * _DAMPINGS
        steps, multipliers, predicted_reductions = zip(
            *(
                _newton_step(smooth, hinge, multiplier, trial_damping)
                for trial_damping in dampings
            ),
            strict=True
        )
        points = point + np.array(steps)
        trial_smooth, trial_hinge = expand(points)
        reductions = (
            smooth[0]
            + max(0, hinge[0])
            - trial_smooth[:, 0]
            - np.maximum(0, trial_hinge[:, 0])
        )
        if not np.isfinite(reductions).all():
            raise ValueError("the loss is not finite")
        best = reductions.argmax()
        if reductions[best] > 0:
            point, smooth, hinge, multiplier = (
                points[best],
                trial_smooth[best],
                trial_hinge[best],
                multipliers[best],
            )
        if max(reductions[best], predicted_reductions[-1]) < tolerance:
            return point
        damping = (
            dampings[best]
            if reductions[best] >= tolerance
            else dampings[-1] / _DAMPINGS[0]
        )


def _newton_step(
    smooth: np.ndarray, hinge: np.ndarray, multiplier: float, damping: float
) -> tuple[np.ndarray, float, float]:
    """Return a damped Newton step, the Lagrange multiplier of g, and the first-order predicted reduction.

    The multiplier is 1 if g stays positive, 0 if it stays negative, and in between for a step along g = 0.
    """
    n_params = int(np.sqrt(len(smooth)))
    grad_f = smooth[1 : n_params + 1]
    grad_g = hinge[1 : n_params + 1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        (smooth + multiplier * hinge)[n_params + 1 :].reshape(n_params, n_params)
    )
    inv_hessian = (
        eigenvectors / (np.abs(eigenvalues) + damping + _MIN_CURVATURE) @ eigenvectors.T
    )
    dual_curvature = grad_g @ inv_hessian @ grad_g
    multiplier = (
        float(
            np.clip((hinge[0] - grad_g @ inv_hessian @ grad_f) / dual_curvature, 0, 1)
        )
        if dual_curvature > 0
        else 0.0
    )
    step = -inv_hessian @ (grad_f + multiplier * grad_g)
    return (
        step,
        multiplier,
        max(0, hinge[0]) - max(0, hinge[0] + grad_g @ step) - grad_f @ step,
    )
