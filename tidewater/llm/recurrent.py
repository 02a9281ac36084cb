"""A gated recurrent language model whose output softmax is factored into classes of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Units of the hidden state, classes of frequent words and words in each of them.
UNITS, CLASSES, MEMBERS = 32, 45, 45
FREQUENT = CLASSES * MEMBERS
#: Classes of all other words, told apart by their last byte.
ENDINGS = 32
#: Tokens that stand before a text's first one.
START = FREQUENT + ENDINGS
#: Steps that errors are carried back, and texts read side by side while learning.
WINDOW, STREAMS = 16, 128

_SHAPES = {
    "inputs": (START + 1, 3 * UNITS),
    "recurrent": (UNITS, 3 * UNITS),
    "classes": (CLASSES + ENDINGS, UNITS),
    "class_bias": (CLASSES + ENDINGS,),
    "words": (CLASSES, MEMBERS, UNITS),
    "word_bias": (CLASSES, MEMBERS),
}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * values) + np.float32(0.5)


class GatedModel:
    """Predicts symbols: numbers of frequent words, or ``FREQUENT`` plus the ending's number.

    All weights lie in one array, ``flat``.
    """

    def __init__(self, flat: np.ndarray):
        self.flat = flat
        self.weights = self._views(flat)

    @staticmethod
    def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
        views, at = {}, 0
        for name, shape in _SHAPES.items():
            size = int(np.prod(shape))
            views[name] = flat[at : at + size].reshape(shape)
            at += size
        return views

    @classmethod
    def untrained(cls, counts: np.ndarray) -> GatedModel:
        """Start from how often each symbol occurs."""
        size = sum(int(np.prod(shape)) for shape in _SHAPES.values())
        model = cls(np.random.default_rng(1).normal(0, 0.08, size).astype(np.float32))
        frequent = counts[:FREQUENT].reshape(CLASSES, MEMBERS) + 1e-2
        model.weights["word_bias"][:] = np.log(frequent / frequent.sum(axis=1, keepdims=True))
        masses = np.concatenate([frequent.sum(axis=1), counts[FREQUENT:START] + 1])
        model.weights["class_bias"][:] = np.log(masses / masses.sum())
        return model

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after one more symbol of each text, and what its gates held."""
        given, carried = self.weights["inputs"][symbols], state @ self.weights["recurrent"]
        gates = _sigmoid(given[:, : 2 * UNITS] + carried[:, : 2 * UNITS])
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        own = carried[:, 2 * UNITS :]
        fresh = np.tanh(given[:, 2 * UNITS :] + reset * own)
        return fresh + keep * (state - fresh), (state, keep, reset, own, fresh)

    def outputs(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None):
        """Each target's log-probability in its state; with ``slopes``, add gradients there and return the states'."""
        weights, rows = self.weights, np.arange(len(targets))
        classes = np.where(targets < FREQUENT, targets // MEMBERS, targets - FREQUENT + CLASSES)
        scores = states @ weights["classes"].T + weights["class_bias"]
        found, chances = self._choose(scores, rows, classes, slopes is not None)
        back = None
        if slopes is not None:
            slopes["classes"] += chances.T @ states
            slopes["class_bias"] += chances.sum(axis=0)
            back = chances @ weights["classes"]
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for group in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[group] : bounds[group + 1]]
            members, near = targets[own] % MEMBERS, states[own]
            scores = near @ weights["words"][group].T + weights["word_bias"][group]
            inside, chances = self._choose(scores, np.arange(len(own)), members, slopes is not None)
            found[own] += inside
            if slopes is not None:
                slopes["words"][group] += chances.T @ near
                slopes["word_bias"][group] += chances.sum(axis=0)
                back[own] += chances @ weights["words"][group]
        return found if slopes is None else back

    @staticmethod
    def _choose(scores, rows, chosen, learning: bool) -> tuple[np.ndarray, np.ndarray]:
        """The chosen columns' log-probabilities and, if ``learning``, the slopes of all scores."""
        scores -= scores.max(axis=1, keepdims=True)
        picked = scores[rows, chosen]
        np.exp(scores, out=scores)
        totals = scores.sum(axis=1)
        if learning:
            scores /= totals[:, None]
            scores[rows, chosen] -= 1
        return picked - np.log(totals), scores

    def learn(self, symbols: np.ndarray, starts: np.ndarray, pace: float, tokens: int) -> None:
        """Read about ``tokens`` symbols, over and over if there are fewer; ``starts`` marks where texts begin.

        Errors go back through ``WINDOW`` steps, while states go on from window to window.
        """
        if not len(symbols):
            return
        length = -(-len(symbols) // STREAMS)
        before = np.where(starts, START, np.concatenate([[START], symbols[:-1]]))
        # The first symbols fill up the last stream.
        before, goals, fresh = (np.resize(part, (STREAMS, length)).T for part in (before, symbols, starts))
        slope, mean, spread = (np.zeros_like(self.flat) for _ in range(3))
        state, at = np.zeros((STREAMS, UNITS), dtype=np.float32), 0
        per_round = -(-length // WINDOW)
        turns = per_round if tokens == len(symbols) else max(per_round, tokens // (WINDOW * STREAMS))
        for turn in range(1, turns + 1):
            window = slice(at, min(at + WINDOW, length))
            slope[:] = 0
            state = self._slopes(before[window], goals[window], fresh[window], state, self._views(slope))
            slope /= goals[window].size
            slope *= min(1.0, 1.0 / (float(np.sqrt(slope @ slope)) + 1e-9))
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            rate = pace * np.sqrt(1 - 0.99**turn) / (1 - 0.9**turn)
            self.flat -= np.float32(rate) * mean / (np.sqrt(spread) + 1e-6)
            at = window.stop if window.stop < length else 0

    def _slopes(self, before, goals, fresh, state, slopes) -> np.ndarray:
        """Add one window's gradients to ``slopes``; returns the state after it."""
        held, states = [], []
        for symbols, new in zip(before, fresh, strict=True):
            state, gates = self.step(symbols, np.where(new[:, None], np.float32(0), state))
            held.append(gates)
            states.append(state)
        back = self.outputs(np.concatenate(states), goals.ravel(), slopes).reshape(len(goals), -1, UNITS)
        later, given = np.zeros_like(state), np.zeros((*goals.shape, 3 * UNITS), dtype=np.float32)
        for at in range(len(goals) - 1, -1, -1):
            earlier, keep, reset, own, new = held[at]
            error = back[at] + later
            inner = error * (1 - keep) * (1 - new * new)
            given[at] = np.hstack(
                [error * (earlier - new) * keep * (1 - keep), inner * own * reset * (1 - reset), inner]
            )
            carried = given[at].copy()
            carried[:, 2 * UNITS :] *= reset
            slopes["recurrent"] += earlier.T @ carried
            later = error * keep + carried @ self.weights["recurrent"].T
            later[fresh[at]] = 0
        order = np.argsort(before, axis=None, kind="stable")
        symbols, first = np.unique(before.ravel()[order], return_index=True)
        slopes["inputs"][symbols] += np.add.reduceat(given.reshape(-1, 3 * UNITS)[order], first)
        return state

    def score(self, symbols: np.ndarray, offsets: np.ndarray, rows: int = 20_000) -> np.ndarray:
        """Log-probability of each text's symbols, all of them; ``offsets`` tells where texts start.

        Texts are read side by side, the longest first, and states go on to each text's end.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = offsets[:-1][order], lengths[order]
        totals = np.zeros(len(order))
        for parts, states, targets in self._windows(symbols, begins, lengths, rows):
            found, at = self.outputs(np.concatenate(states), np.concatenate(targets)), 0
            for active in parts:
                totals[:active] += found[at : at + active]
                at += active
        scores = np.zeros(len(order))
        scores[order] = totals
        return scores

    def _windows(self, symbols, begins, lengths, rows) -> Iterator[tuple[list, list, list]]:
        state = np.zeros((len(begins), UNITS), dtype=np.float32)
        last = np.full(len(begins), START)
        parts, states, targets = [], [], []
        # For each step, how many texts are still being read.
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), side="right")
        for at, active in enumerate(running):
            state, _ = self.step(last[:active], state[:active])
            last = symbols[begins[:active] + at]
            parts.append(active)
            states.append(state)
            targets.append(last)
            if len(parts) * parts[0] >= rows:
                yield parts, states, targets
                parts, states, targets = [], [], []
        if parts:
            yield parts, states, targets
