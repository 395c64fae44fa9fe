"""A linear-chain conditional random field (CRF) that labels each line of a text good or bad.

Labels are only available per document, and a bad document may still contain good lines. The CRF is
therefore trained on its downstream objective: the length-weighted mean of its marginals must
predict the document label. The gradient is a finite difference of the expected features, with the
potentials perturbed along the loss gradient (Domke, "Implicit differentiation by perturbation",
2010).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from marketlens.llm.arrays import concat_ranges, counts_to_run_ids
from marketlens.llm.quality.line_features import add_neighbour_features

_EPSILON = 1e-6
_MIN_PROBABILITY = 1e-3
# L2 penalties, on the scale of a single document's loss. The coupling is regularised more strongly
# so that a run of good lines cannot override the evidence for a bad one.
_WEIGHT_PENALTY = 0.05
_COUPLING_PENALTY = 5.0
_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 30
_LINES_PER_STEP = 1 << 13


class LineSequences:
    """A batch of line sequences, one per text, built from line features, lengths and counts."""

    def __init__(
        self, features: np.ndarray, lengths: np.ndarray, line_counts: np.ndarray
    ) -> None:
        self.text_no = counts_to_run_ids(line_counts)
        self.shares = lengths / np.bincount(self.text_no, lengths)[self.text_no]
        self._own_features = features
        self._texts = len(line_counts)
        positions = concat_ranges(0, line_counts)
        self._followers = np.flatnonzero(positions)
        # Group lines by position, from the second on, to vectorise message passing across texts.
        self._by_place = np.split(
            np.argsort(positions), np.cumsum(np.bincount(positions))
        )[1:-1]

    def features(self, start: int, stop: int) -> np.ndarray:
        """Return the features of the lines in `[start, stop)`, including neighbour features."""
        context = slice(max(start - 1, 0), stop + 1)
        features = add_neighbour_features(
            self._own_features[context], self.text_no[context]
        )
        return features[start - context.start : stop - context.start]

    def forward_backward(
        self, logits: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, float]:
        """Return P(good) per line and the expected number of adjacent pairs with equal labels.

        Labels are binary, so each unary potential in `logits` and each message is a single number:
        the log odds of the good label.
        """

        def message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(
                log_odds, coupling
            )

        forward, backward = logits.copy(), logits.copy()
        for lines in self._by_place:
            forward[lines] += message(forward[lines - 1])
        for lines in reversed(self._by_place):
            backward[lines - 1] += message(backward[lines])
        left = forward[self._followers - 1]
        right = backward[self._followers]
        p_equal = _sigmoid(
            coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        return _sigmoid(forward + backward - logits), p_equal.sum()

    def weighted_means(self, marginals: np.ndarray) -> np.ndarray:
        """Return each text's length-weighted mean of line marginals, or 0 if it has no lines."""
        return np.bincount(self.text_no, self.shares * marginals, self._texts).clip(
            0.0, 1.0
        )


@dataclass(frozen=True)
class LineField:
    """A line-level CRF with feature `weights` and a `coupling` favouring equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(cls, sequences: LineSequences, good: np.ndarray) -> "LineField":
        """Fit the CRF to one label per text. With no training data, it predicts 0.5 per line."""
        features = sequences.features(0, len(sequences.text_no))
        penalties = np.append(
            np.full(features.shape[1], _WEIGHT_PENALTY), _COUPLING_PENALTY
        )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ parameters[:-1]
            coupling = parameters[-1]
            marginals, agreement = sequences.forward_backward(logits, coupling)
            scores = sequences.weighted_means(marginals)
            likelihoods = np.where(good, scores, 1 - scores) + _MIN_PROBABILITY
            loss_grad = (np.where(good, -1, 1) / likelihoods)[
                sequences.text_no
            ] * sequences.shares
            perturbed, perturbed_agreement = sequences.forward_backward(
                logits + _EPSILON * loss_grad, coupling
            )
            delta = np.append(
                (perturbed - marginals) @ features, perturbed_agreement - agreement
            )
            loss = penalties @ parameters**2 / 2 - np.log(likelihoods).sum()
            return loss, delta / _EPSILON + penalties * parameters

        parameters = _minimise(loss_and_gradient, np.zeros(len(penalties)))
        return cls(parameters[:-1], float(parameters[-1]))

    def marginals(self, sequences: LineSequences) -> np.ndarray:
        """Return the marginal probability that each line is good, given its whole text."""
        logits = np.empty(len(sequences.text_no))
        for start in range(0, len(logits), _LINES_PER_STEP):
            stop = start + _LINES_PER_STEP
            # Avoid a matrix product, whose rounding depends on the line's position in the batch.
            logits[start:stop] = (sequences.features(start, stop) * self.weights).sum(
                axis=1
            )
        return sequences.forward_backward(logits, self.coupling)[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the improvement is within tolerance."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    while True:
        step = -_lbfgs_direction(gradient, history)
        new_value, new_gradient = objective(point + step)
        while new_value > value:
            step /= 4
            new_value, new_gradient = objective(point + step)
        if value - new_value <= _TOLERANCE * max(abs(value), 1):
            return point + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
