"""Newton's method for a convex loss summed over rows, using few iterations of one Spark pass each."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

MAX_STEPS = 200
_STEP_TOLERANCE = 1e-8
_SLOPE_TOLERANCE = 1e-10
_GRADIENT_TOLERANCE = 1e-11
_LBFGS_HISTORY_SIZE = 20
_LOSS_TOLERANCE = 1e-11
_INITIAL_DAMPING = 1e-3
_MIN_DAMPING = 1e-9

LossTermsFn = Callable[[np.ndarray], np.ndarray]


def pack_loss_terms(
    loss: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a loss, gradient and Hessian into one matrix that can be summed across batches."""
    terms = np.zeros((len(gradient) + 1, len(gradient) + 1))
    terms[:-1, :-1], terms[-1, :-1], terms[-1, -1] = hessian, gradient, loss
    return terms


@dataclass(frozen=True)
class NewtonSearch:
    """Newton solver state: the ``trial`` point to evaluate next and the ``best`` point so far.

    When ``done`` is true, ``trial`` is the minimizer.
    """

    trial: np.ndarray
    best: np.ndarray
    best_loss: float = math.inf
    done: bool = False

    def advance(self, terms: np.ndarray, l2_penalty: np.ndarray) -> NewtonSearch:
        """Take a step given the packed loss terms at ``trial``, or halve a rejected step."""
        loss = terms[-1, -1] + l2_penalty @ self.trial**2 / 2
        if not _is_loss_acceptable(loss, self.best_loss):
            return replace(self, trial=(self.trial + self.best) / 2)
        gradient = terms[-1, :-1] + l2_penalty * self.trial
        step = np.linalg.solve(terms[:-1, :-1] + np.diag(l2_penalty), gradient)
        converged = np.linalg.norm(step) <= _STEP_TOLERANCE * (
            1 + np.linalg.norm(self.trial)
        )
        return NewtonSearch(self.trial - step, self.trial, float(loss), bool(converged))


@dataclass(frozen=True)
class LbfgsSearch:
    """L-BFGS solver state, for problems with too many parameters to form a Hessian.

    The Hessian is approximated from recent steps (``moves``) and their gradient differences
    (``changes``). When ``done`` is true, ``trial`` is the minimizer.
    """

    trial: np.ndarray
    best: np.ndarray
    best_gradient: np.ndarray
    moves: np.ndarray
    changes: np.ndarray
    best_loss: float = math.inf
    done: bool = False

    @classmethod
    def from_origin(cls, num_params: int) -> LbfgsSearch:
        """Create the initial state at the origin, with an empty history."""
        return cls(*np.zeros((3, num_params)), *np.zeros((2, 0)))

    def advance(self, loss: float, gradient: np.ndarray) -> LbfgsSearch:
        """Return the next state, given a strictly convex loss and its gradient at ``trial``."""
        if not _is_loss_acceptable(loss, self.best_loss):
            return replace(self, trial=self.best + (self.trial - self.best) / 4)
        if np.linalg.norm(gradient) <= _GRADIENT_TOLERANCE * (
            1 + np.linalg.norm(self.trial)
        ):
            return replace(self, done=True)
        param_diffs, grad_diffs = (
            history.reshape(-1, len(gradient)) for history in (self.moves, self.changes)
        )
        param_diff = self.trial - self.best
        grad_diff = gradient - self.best_gradient
        if param_diff @ grad_diff > 0:
            param_diffs = np.vstack([param_diffs, param_diff])[-_LBFGS_HISTORY_SIZE:]
            grad_diffs = np.vstack([grad_diffs, grad_diff])[-_LBFGS_HISTORY_SIZE:]
        trial = self.trial - _compute_lbfgs_step(gradient, param_diffs, grad_diffs)
        return LbfgsSearch(
            trial,
            self.trial,
            gradient,
            param_diffs.ravel(),
            grad_diffs.ravel(),
            float(loss),
        )


def minimize(loss_terms_fn: LossTermsFn, l2_penalty: np.ndarray) -> np.ndarray:
    """Return the point ``p`` that minimizes the loss plus ``sum(l2_penalty * p**2) / 2``."""
    search = NewtonSearch(np.zeros(len(l2_penalty)), np.zeros(len(l2_penalty)))
    for _ in range(MAX_STEPS):
        search = search.advance(loss_terms_fn(search.trial), l2_penalty)
        if search.done:
            return search.trial
    raise ArithmeticError(f"no minimum was found in {MAX_STEPS} steps")


def minimize_bounded(
    loss_terms_fn: LossTermsFn,
    initial_point: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Minimize a loss subject to box constraints. The Hessian may be singular.

    Uses Levenberg-Marquardt damping, which increases after a rejected step and decreases after an
    accepted one.
    """
    point = initial_point
    terms = loss_terms_fn(initial_point)
    damping = _INITIAL_DAMPING
    for _ in range(MAX_STEPS * len(initial_point)):
        gradient = terms[-1, :-1]
        if (
            np.abs(np.clip(-gradient, lower - point, upper - point)).max()
            <= _SLOPE_TOLERANCE
        ):
            return point
        hessian = terms[:-1, :-1] + damping * np.eye(len(point))
        trial = _minimize_bounded_quadratic(point, gradient, hessian, lower, upper)
        trial_terms = loss_terms_fn(trial)
        if _is_loss_acceptable(trial_terms[-1, -1], terms[-1, -1]):
            point = trial
            terms = trial_terms
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping *= 4
    raise ArithmeticError("no minimum was found within the bounds")


def _minimize_bounded_quadratic(
    initial_point: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Minimize a box-constrained convex quadratic with an active-set method."""
    point = initial_point.copy()
    is_active = (initial_point <= lower) | (initial_point >= upper)
    for _ in range(MAX_STEPS):
        is_free, step = ~is_active, np.zeros(len(point))
        current_gradient = gradient + hessian @ (point - initial_point)
        step[is_free] = -np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], current_gradient[is_free]
        )
        bound = np.where(step < 0, lower, upper)
        max_step_sizes = np.divide(
            bound - point, step, out=np.full(len(point), np.inf), where=step != 0
        )
        blocking_idx = max_step_sizes.argmin()
        point += min(1.0, max_step_sizes[blocking_idx]) * step
        if max_step_sizes[blocking_idx] < 1:
            point[blocking_idx], is_active[blocking_idx] = bound[blocking_idx], True
            continue
        kkt_violations = (
            is_active
            * np.where(point <= lower, -1, 1)
            * (current_gradient + hessian @ step)
        )
        if kkt_violations.max() <= _SLOPE_TOLERANCE / 10:
            break
        is_active[kkt_violations.argmax()] = False
    return point


def _compute_lbfgs_step(
    gradient: np.ndarray, param_diffs: np.ndarray, grad_diffs: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not len(param_diffs):
        return gradient / np.linalg.norm(gradient)
    step, alphas = gradient, []
    for param_diff, grad_diff in zip(param_diffs[::-1], grad_diffs[::-1]):
        alphas.append(param_diff @ step / (param_diff @ grad_diff))
        step = step - alphas[-1] * grad_diff
    step = step * (param_diffs[-1] @ grad_diffs[-1]) / (grad_diffs[-1] @ grad_diffs[-1])
    for param_diff, grad_diff, alpha in zip(param_diffs, grad_diffs, alphas[::-1]):
        step = step + (alpha - grad_diff @ step / (param_diff @ grad_diff)) * param_diff
    return step


def _is_loss_acceptable(loss: float, best_loss: float) -> bool:
    return loss <= best_loss + _LOSS_TOLERANCE * (1 + abs(best_loss))
