"""A bidirectional LSTM in numpy that labels every item of a sequence.

A dense layer reads the item's features, one LSTM reads the items forwards and one backwards, and a
logistic unit weighs all three. Sequences lie one after the other, marked by bounds. They are never
padded: step ``t`` works on those that are longer than ``t``.
"""

from collections.abc import Iterable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")

# Decay rates of Adam's two moving averages, and the longest gradient that it is given.
_MOMENTUM = 0.9
_VARIANCE = 0.99
_LONGEST_GRADIENT = 1.0


def init_weights(features: int, dense: int, hidden: int, seed: int = 0) -> Weights:
    """Small random weights. Gates are in the order input, forget, output, candidate."""
    random = np.random.default_rng(seed)
    weights = {
        "dense": random.normal(0, 0.02, (features, dense)),
        "dense_bias": np.zeros(dense),
        "output": random.normal(0, 0.2, dense + 2 * hidden),
        "output_bias": np.zeros(1),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = random.normal(
            0, dense**-0.5, (dense, 4 * hidden)
        )
        weights[f"{direction}_state"] = random.normal(
            0, hidden**-0.5, (hidden, 4 * hidden)
        )
        weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict(weights: Weights, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The probability of label 1 for every item."""
    return _ForwardPass(weights, features, bounds).probabilities


def compute_gradients(
    weights: Weights, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Weights:
    """The gradient of the mean cross-entropy, by backpropagation through time."""
    run = _ForwardPass(weights, features, bounds)
    error = ((run.probabilities - labels) / len(labels)).astype(features.dtype)
    found = {"output": run.joined.T @ error, "output_bias": error.sum(keepdims=True)}
    dense = run.dense.shape[1]
    hidden = run.readers[0].outputs.shape[1]
    to_dense, *to_outputs = np.split(
        np.outer(error, weights["output"]), [dense, dense + hidden], 1
    )
    for direction, reader, to_output in zip(_DIRECTIONS, run.readers, to_outputs):
        to_gates, found[f"{direction}_state"] = reader.backpropagate(to_output)
        found[f"{direction}_input"] = run.dense.T @ to_gates
        found[f"{direction}_bias"] = to_gates.sum(axis=0)
        to_dense = to_dense + to_gates @ weights[f"{direction}_input"].T
    to_dense *= 1 - run.dense**2
    return found | {"dense": features.T @ to_dense, "dense_bias": to_dense.sum(axis=0)}


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, ...]],
    steps: int,
    learning_rate: float,
) -> Weights:
    """Adam on ``steps`` batches of features, bounds and labels, at a rate that falls to 0."""
    weights = {name: values.copy() for name, values in weights.items()}
    means = {name: np.zeros_like(values) for name, values in weights.items()}
    squares = {name: np.zeros_like(values) for name, values in weights.items()}
    for step, batch in zip(range(1, steps + 1), batches):
        found = compute_gradients(weights, *batch)
        length = float(np.sqrt(sum(np.sum(values**2) for values in found.values())))
        rate = learning_rate * min(1.0, 2 * (1 - (step - 1) / steps))
        rate *= (1 - _VARIANCE**step) ** 0.5 / (1 - _MOMENTUM**step)
        for name, values in found.items():
            values = values / max(length / _LONGEST_GRADIENT, 1.0)
            means[name] += (1 - _MOMENTUM) * (values - means[name])
            squares[name] += (1 - _VARIANCE) * (values**2 - squares[name])
            weights[name] -= rate * means[name] / (np.sqrt(squares[name]) + 1e-5)
    return weights


class _ForwardPass:
    """One forward pass, with what the backward pass needs."""

    def __init__(self, weights: Weights, features: np.ndarray, bounds: np.ndarray):
        self.dense = np.tanh(features @ weights["dense"] + weights["dense_bias"])
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        forwards = [
            bounds[:-1][order[:count]] + step for step, count in enumerate(running)
        ]
        backwards = [
            bounds[1:][order[:count]] - 1 - step for step, count in enumerate(running)
        ]
        self.readers = [
            _DirectionalLayer(
                self.dense @ weights[f"{direction}_input"]
                + weights[f"{direction}_bias"],
                weights[f"{direction}_state"],
                steps,
            )
            for direction, steps in zip(_DIRECTIONS, (forwards, backwards))
        ]
        self.joined = np.hstack(
            [self.dense, *[reader.outputs for reader in self.readers]]
        )
        self.probabilities = _sigmoid(
            self.joined @ weights["output"] + weights["output_bias"]
        )


class _DirectionalLayer:
    """One direction. ``steps`` lists the items of each step, longest sequence first."""

    def __init__(
        self, gates: np.ndarray, recurrent: np.ndarray, steps: list[np.ndarray]
    ):
        self._gates = gates
        self._recurrent = recurrent
        self._steps = steps
        size = len(recurrent)
        self.outputs, self._cells = np.zeros((2, len(gates), size), gates.dtype)
        output = cell = np.zeros((len(steps[0]) if steps else 0, size), gates.dtype)
        for items in steps:
            active = gates[items] + output[: len(items)] @ recurrent
            active[:, : 3 * size] = _sigmoid(active[:, : 3 * size])
            active[:, 3 * size :] = np.tanh(active[:, 3 * size :])
            admit, keep, show, candidate = active.reshape(-1, 4, size).transpose(
                1, 0, 2
            )
            cell = keep * cell[: len(items)] + admit * candidate
            output = show * np.tanh(cell)
            gates[items], self._cells[items], self.outputs[items] = active, cell, output

    def backpropagate(self, to_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gradients of the gates' inputs and of the recurrent weights."""
        size, steps = len(self._recurrent), self._steps
        earlier_outputs, earlier_cells = np.zeros(
            (2, *self.outputs.shape), self.outputs.dtype
        )
        for before, items in zip(steps, steps[1:]):
            earlier_outputs[items] = self.outputs[before[: len(items)]]
            earlier_cells[items] = self._cells[before[: len(items)]]
        admit, keep, show, candidate = self._gates.reshape(-1, 4, size).transpose(
            1, 0, 2
        )
        squashed = np.tanh(self._cells)
        through_output = show * (1 - squashed**2)
        to_gates = np.hstack(
            [
                candidate * admit * (1 - admit),
                earlier_cells * keep * (1 - keep),
                squashed * show * (1 - show),
                admit * (1 - candidate**2),
            ]
        )
        from_output, from_cell = np.zeros((2, len(steps[0]), size), self.outputs.dtype)
        for items in reversed(steps):
            to_output = to_outputs[items] + from_output[: len(items)]
            to_cell = to_output * through_output[items] + from_cell[: len(items)]
            to_gates[items] *= np.hstack([to_cell, to_cell, to_output, to_cell])
            from_output[: len(items)] = to_gates[items] @ self._recurrent.T
            from_cell[: len(items)] = to_cell * keep[items]
        return to_gates, earlier_outputs.T @ to_gates


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
