"""Linear-chain conditional random fields with two states over hashed token features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Size of the weight table, and scores are kept in this range.
WEIGHT_BITS = 18
LIMIT = 30.0


def _log_add(a: np.ndarray, b: np.ndarray | float) -> np.ndarray:
    high = np.maximum(a, b)
    return high + np.log1p(np.exp(np.minimum(a, b) - high))


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function."""
    return 1 / (1 + np.exp(-np.clip(x, -LIMIT, LIMIT)))


@dataclass
class Chain:
    """Weights of a field whose state 0 is plain text and state 1 the tagged kind.

    ``moves[i, j]`` scores a step from state i to state j; staying plain scores 0.
    """

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << WEIGHT_BITS, dtype=np.float32))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    bias: float = -3.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        """How much each token speaks for state 1; ``features`` has a row per token."""
        scores = np.full(len(features), self.bias)
        for column in features.T:
            scores += self.weights[column]
        return scores

    def odds(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of state 1 for every token.

        ``starts`` holds where each chain starts, with the end as last entry. All chains
        advance together, one token a step, the longest first.
        """
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        lengths, begin, end = lengths[order], starts[:-1][order], starts[1:][order] - 1
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        forward, backward = scores.copy(), np.zeros(len(scores))
        (stay, enter), (leave, keep) = self.moves
        for step, count in enumerate(active[1:], 1):
            at = begin[:count] + step
            last = forward[at - 1]
            forward[at] += _log_add(last + keep, enter) - _log_add(last + leave, stay)
            at = end[:count] - step
            after = scores[at + 1] + backward[at + 1]
            backward[at] = _log_add(after + keep, leave) - _log_add(after + enter, stay)
        return forward, backward

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of state 1 for every token."""
        forward, backward = self.odds(self.scores(features), starts)
        return sigmoid(forward + backward)

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, rounds: int = 60) -> Chain:
        """Fit to token labels by full-batch adaptive gradient steps, with a small L2 penalty."""
        squares, move_squares, bias_square = np.full(len(self.weights), 1.0), np.full((2, 2), 1.0), 1.0
        inner = np.ones(len(labels), dtype=bool)
        inner[starts[:-1][np.diff(starts) > 0]] = False
        later = np.flatnonzero(inner)
        for _ in range(rounds):
            scores = self.scores(features)
            forward, backward = self.odds(scores, starts)
            slope = sigmoid(forward + backward) - labels
            gradient = 1e-2 * self.weights.astype(np.float64)
            for column in features.T:
                gradient += np.bincount(column, slope, minlength=len(self.weights))
            squares += gradient**2
            self.weights -= (0.7 * gradient / np.sqrt(squares)).astype(np.float32)
            bias_slope = slope.sum()
            bias_square += bias_slope**2
            self.bias -= 0.5 * bias_slope / np.sqrt(bias_square)
            after = scores[later] + backward[later]
            pairs = np.stack(
                [
                    forward[later - 1] * i + self.moves[i, j] + after * j
                    for i in (0, 1)
                    for j in (0, 1)
                ]
            )
            pairs = np.exp(pairs - pairs.max(axis=0))
            expected = pairs / pairs.sum(axis=0)
            seen = np.stack([(labels[later - 1] == i) & (labels[later] == j) for i in (0, 1) for j in (0, 1)])
            move_slope = (expected - seen).sum(axis=1).reshape(2, 2)
            move_slope[0, 0] = 0
            move_squares += move_slope**2
            self.moves -= 0.3 * move_slope / np.sqrt(move_squares)
        return self
