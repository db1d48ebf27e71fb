"""Solvers for linear models over sparse indicator features with one scale per feature."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from alertsift.llm.ragged import RaggedArray

# Matrix-vector products run in batches of this many examples to avoid temporaries as large as the design matrix.
_EXAMPLE_BATCH_SIZE = 256


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


def _blocks(examples: RaggedArray) -> Iterator[tuple[slice, RaggedArray]]:
    for start in range(0, len(examples), _EXAMPLE_BATCH_SIZE):
        offsets = examples.offsets[start : start + _EXAMPLE_BATCH_SIZE + 1]
        block = RaggedArray(
            examples.values[offsets[0] : offsets[-1]], offsets - offsets[0]
        )
        yield slice(start, start + len(block)), block


def example_sums(examples: RaggedArray, feature_values: np.ndarray) -> np.ndarray:
    """Sum ``feature_values`` over the features of each example."""
    sums = np.zeros(len(examples))
    for rows, block in _blocks(examples):
        sums[rows] = block.holding(feature_values.take(block.values)).sums()
    return sums


def _feature_sums(
    examples: RaggedArray, example_values: np.ndarray, n_features: int
) -> np.ndarray:
    sums = np.zeros(n_features)
    for rows, block in _blocks(examples):
        sums += np.bincount(
            block.values, np.repeat(example_values[rows], block.lengths), n_features
        )
    return sums


def fit_hinge(
    examples: RaggedArray,
    scales: np.ndarray,
    labels: np.ndarray,
    cost: float,
    epochs: int = 30,
    tolerance: float = 0.05,
    left_out: Sequence[int] = (),
) -> np.ndarray:
    """Fit the weights of an L2-regularised hinge-loss model by dual coordinate descent (Hsieh et al., 2008).

    Each epoch checks the optimality conditions of all examples in one vectorised pass, then updates only the violators.
    """
    signs = 2.0 * labels - 1.0
    squared_norms = example_sums(examples, scales**2)
    duals = np.zeros(len(examples))
    weights = np.zeros(len(scales))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        gradient = signs * example_sums(examples, weights * scales) - 1.0
        gradient[list(left_out)] = 0
        violators = np.flatnonzero(
            (gradient < -tolerance) & (duals < cost)
            | (gradient > tolerance) & (duals > 0)
        )
        if len(violators) == 0:
            break
        for row in rng.permutation(violators).tolist():
            features = examples[row].astype(np.intp)
            signed_scales = signs[row] * scales[features]
            dual = min(
                max(
                    duals[row]
                    - (weights[features] @ signed_scales - 1.0) / squared_norms[row],
                    0.0,
                ),
                cost,
            )
            weights[features] += (dual - duals[row]) * signed_scales
            duals[row] = dual
    return weights


def fit_logistic(
    examples: RaggedArray, scales: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights."""
    return _minimise_newton(
        lambda weights: example_sums(examples, weights * scales),
        lambda residuals: scales * _feature_sums(examples, residuals, len(scales)),
        labels,
        1.0 / cost,
    )


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of the sigmoid that calibrates margins to probabilities (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    slope, intercept = _minimise_newton(design.dot, design.T.dot, targets, 1e-3)
    return slope, intercept


def _minimise_newton(
    matvec: Callable,
    rmatvec: Callable,
    targets: np.ndarray,
    l2: float,
    max_iter: int = 40,
) -> np.ndarray:
    """Minimise the logistic loss. ``matvec`` multiplies by the design matrix and ``rmatvec`` by its transpose."""

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return l2 / 2 * weights @ weights + np.sum(
            np.logaddexp(0.0, margins) - targets * margins
        )

    gradient = rmatvec(0.5 - targets)
    weights, margins, tolerance = (
        np.zeros(len(gradient)),
        np.zeros(len(targets)),
        1e-5 * np.linalg.norm(gradient),
    )
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= tolerance:
            break
        variances = sigmoid(margins) * sigmoid(-margins)
        step = _conjugate_gradient(
            lambda vector: l2 * vector + rmatvec(variances * matvec(vector)), -gradient
        )
        margin_step = matvec(step)
        current_loss = loss(weights, margins)
        step_size = 1.0
        while (
            step_size > 1e-6
            and loss(weights + step_size * step, margins + step_size * margin_step)
            > current_loss
        ):
            step_size /= 2
        weights, margins = weights + step_size * step, margins + step_size * margin_step
        gradient = l2 * weights + rmatvec(sigmoid(margins) - targets)
    return weights


def _conjugate_gradient(
    matvec: Callable, target: np.ndarray, max_iter: int = 25
) -> np.ndarray:
    solution = np.zeros(len(target))
    residual = target.copy()
    direction = target.copy()
    for _ in range(max_iter):
        prev_squared_norm = residual @ residual
        product = matvec(direction)
        step_size = prev_squared_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        if residual @ residual <= 0.01 * (target @ target):
            break
        direction = residual + (residual @ residual) / prev_squared_norm * direction
    return solution
