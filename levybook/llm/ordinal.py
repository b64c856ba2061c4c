"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980)."""

import warnings
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from levybook.llm.arrays import Ragged

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Stop when the relative loss decrease over the last few iterations falls below this tolerance.
TOLERANCE = 1e-3
LBFGS_HISTORY_SIZE = 10
MAX_ITERATIONS = 2000

# Smoothing pseudo-count: each feature is assumed to occur in this many extra rows of mean rank.
PRIOR_ROWS = 5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix of per-row feature indices (``numbers``) and values up to 1 (``amounts``)."""

    numbers: Ragged
    amounts: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return self.numbers.sums(weights[self.numbers.values] * self.amounts)

    def totals(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of each feature's values, weighted by ``row_weights``."""
        weighted_values = np.repeat(row_weights, self.numbers.lengths()) * self.amounts
        return np.bincount(self.numbers.values, weighted_values, n_features)

    def only(self, feature_mask: np.ndarray) -> "SparseRows":
        """Select the features in ``feature_mask`` and reindex them from zero."""
        entry_mask = feature_mask[self.numbers.values]
        selected = self.numbers.where(entry_mask)
        reindexed = Ragged(
            (np.cumsum(feature_mask) - 1)[selected.values], selected.offsets
        )
        return SparseRows(reindexed, self.amounts[entry_mask])


@dataclass(frozen=True)
class OrdinalModel:
    """``P(rating >= grades[k + 1]) = sigmoid(score - thresholds[k])``, thresholds ascending.

    The score is the dot product of a row's features and ``weights``, and is shared by all grades.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        scores = features.times(self.weights)
        tail_probabilities = _sigmoid(
            scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
        )
        return tail_probabilities[:, :-1] - tail_probabilities[:, 1:]


def fit_ordinal(
    features: SparseRows,
    ratings: np.ndarray,
    n_features: int,
    lasso: float,
    ridge: float,
) -> OrdinalModel:
    """Fit a model by penalised maximum likelihood, using the distinct ratings as its grades.

    Uses the adaptive lasso (Zou, 2006): each feature's L1 penalty is divided by the cube of its
    `_score_feature_relevance` score. A rare word that always occurs with the same grade therefore
    keeps a large weight, while common words get zero weight.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    weights = np.zeros(n_features)
    if len(grades) == 1:
        return OrdinalModel(grades, np.zeros(0), weights)
    counts = features.totals(np.ones(len(ranks)), n_features)
    feature_penalties = (
        lasso / np.maximum(_score_feature_relevance(features, ranks, counts), 1e-6) ** 3
    )
    # Each row contributes at most 1 to a weight's gradient, so rarer features would stay at zero.
    feature_mask = counts > np.maximum(feature_penalties, 1)
    grade_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    initial_thresholds = np.log(grade_cdf / (1 - grade_cdf))
    n_thresholds = len(initial_thresholds)
    # Precondition by the number of rows each parameter affects, to even out the curvature.
    scale = 1 / np.sqrt(np.r_[np.full(n_thresholds, len(ranks)), counts[feature_mask]])
    objective = negative_log_likelihood(features.only(feature_mask), ranks, ridge)

    def evaluate_scaled(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(params * scale)
        return loss, gradient * scale

    initial_params = np.r_[
        initial_thresholds[0],
        np.log(np.diff(initial_thresholds)),
        np.zeros(feature_mask.sum()),
    ]
    penalties = np.r_[np.zeros(n_thresholds), feature_penalties[feature_mask]]
    fitted_params = (
        minimize_with_lasso(evaluate_scaled, initial_params / scale, penalties * scale)
        * scale
    )
    weights[feature_mask] = fitted_params[n_thresholds:]
    return OrdinalModel(
        grades, _decode_thresholds(fitted_params[:n_thresholds]), weights
    )


def _score_feature_relevance(
    features: SparseRows, ranks: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Score each feature by the absolute smoothed mean z-score of its rows' ranks."""
    z_score_sums = features.totals((ranks - ranks.mean()) / ranks.std(), len(counts))
    return np.abs(z_score_sums) / (counts + PRIOR_ROWS)


def _decode_thresholds(unconstrained: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the log gaps to thresholds, which are always ascending."""
    return np.cumsum(np.r_[unconstrained[0], np.exp(unconstrained[1:])])


def negative_log_likelihood(
    features: SparseRows, ranks: np.ndarray, ridge: float
) -> Objective:
    """Build an objective that returns the ridge-penalised loss and its gradient.

    Its parameter vector holds the unconstrained thresholds followed by the weights.
    """
    n_thresholds = int(ranks.max())

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        thresholds = np.r_[-np.inf, _decode_thresholds(params[:n_thresholds]), np.inf]
        scores = features.times(weights)
        lower = thresholds[ranks] - scores
        upper = thresholds[ranks + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product to avoid catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_lower = _sigmoid(lower) + (1 - gap_factor) / gap_factor
        grad_upper = -_sigmoid(-upper) - (1 - gap_factor) / gap_factor
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_unconstrained = (
            np.cumsum(grad_thresholds[::-1])[::-1]
            * np.r_[1, np.exp(params[1:n_thresholds])]
        )
        grad_weights = ridge * weights - features.totals(
            grad_lower + grad_upper, len(weights)
        )
        return (
            losses.sum() + ridge / 2 * weights @ weights,
            np.r_[grad_unconstrained, grad_weights],
        )

    return evaluate


def minimize_with_lasso(
    objective: Objective, params: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise ``objective(x) + penalties @ abs(x)`` for a smooth objective.

    Uses orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007), starting from ``params``.
    """
    smooth_loss, gradient = objective(params)
    losses = [smooth_loss + penalties @ np.abs(params)]
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    has_penalty = penalties > 0
    for _ in range(MAX_ITERATIONS):
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            params == 0, subgradient_at_zero, gradient + penalties * np.sign(params)
        )
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        direction = -_apply_inverse_hessian(
            pseudo_gradient, history, (orthant != 0) | ~has_penalty
        )
        for step_size in 0.5 ** np.arange(40):
            new_params = params + step_size * direction
            new_params[has_penalty & (np.sign(new_params) != orthant)] = 0
            with np.errstate(all="ignore"):
                smooth_loss, new_gradient = objective(new_params)
            loss = smooth_loss + penalties @ np.abs(new_params)
            if loss < losses[-1] + 1e-4 * min(
                pseudo_gradient @ (new_params - params), 0
            ):
                break
        else:
            return params
        history.append((new_params - params, new_gradient - gradient))
        params, gradient = new_params, new_gradient
        losses.append(loss)
        if (
            len(losses) > LBFGS_HISTORY_SIZE
            and losses[-LBFGS_HISTORY_SIZE] - loss < TOLERANCE * loss
        ):
            return params
    warnings.warn(
        f"The fit has not converged in {MAX_ITERATIONS} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray,
    history: deque[tuple[np.ndarray, np.ndarray]],
    free_mask: np.ndarray,
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian of the free parameters.

    Uses the L-BFGS two-loop recursion over recent parameter (``s``) and gradient (``y``) deltas.
    """
    corrections = [(s[free_mask], y[free_mask]) for s, y in history]
    corrections = [
        (s, y, curvature) for s, y in corrections if (curvature := s @ y) > 1e-12
    ]
    direction, alphas = gradient[free_mask], []
    for s, y, curvature in reversed(corrections):
        alphas.append(s @ direction / curvature)
        direction -= alphas[-1] * y
    if corrections:
        _, y, curvature = corrections[-1]
        direction *= curvature / (y @ y)
    for (s, y, curvature), alpha in zip(corrections, reversed(alphas), strict=True):
        direction += (alpha - y @ direction / curvature) * s
    full_direction = np.zeros_like(gradient)
    full_direction[free_mask] = direction
    return full_direction
