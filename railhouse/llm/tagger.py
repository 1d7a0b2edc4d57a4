"""A bidirectional LSTM with a linear-chain CRF on top (Lample et al., 2016), in numpy.

The network runs on every character of a corpus, so it is small and processes windows in batches.
The window (batch) axis comes last in arrays, and both directions are computed in the same calls.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from railhouse.llm.optimiser import Adam

OUTSIDE = 0

_MAX_GRADIENT_NORM = 5.0


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF sequence tagger. The emission score of ``OUTSIDE`` is fixed at zero."""

    embedding: np.ndarray
    """(features, symbols)"""
    gates: np.ndarray
    """(direction, 4 * hidden, hidden + features + 1): input, forget and output gate, candidate"""
    emission: np.ndarray
    """(direction, tags - 1, hidden)"""
    bias: np.ndarray
    """(tags - 1, 1)"""
    transitions: np.ndarray
    """(previous tag, next tag)"""

    @classmethod
    def untrained(
        cls,
        symbols: int,
        tags: int,
        hidden: int,
        features: int,
        seed: int,
        dtype=np.float32,
    ) -> "Tagger":
        normal = np.random.default_rng(seed).normal
        gates = normal(
            0, (hidden + features) ** -0.5, (2, 4 * hidden, hidden + features + 1)
        )
        gates[:, hidden : 2 * hidden, -1] = np.linspace(0, 1.5, hidden)
        params = (
            normal(0, 0.2, (features, symbols)),
            gates,
            normal(0, hidden**-0.5, (2, tags - 1, hidden)),
            np.full((tags - 1, 1), -3.0),
            np.zeros((tags, tags)),
        )
        return cls(*(param.astype(dtype) for param in params))

    def train(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        batch: int,
        rate: float,
        seed: int,
    ) -> None:
        """Fit in place to windows of symbols and tags, both of shape (position, window)."""
        optimiser = Adam(vars(self), rate, steps)
        rng = np.random.default_rng(seed)
        for _ in range(steps):
            batch_indices = rng.integers(symbols.shape[1], size=batch)
            grads = self.gradients(symbols[:, batch_indices], tags[:, batch_indices])
            norm = np.sqrt(sum(np.sum(grad**2) for grad in grads.values()))
            clip_factor = max(1.0, norm / _MAX_GRADIENT_NORM)
            optimiser.step({name: grad / clip_factor for name, grad in grads.items()})

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate window indices, their Viterbi paths, and the scores along each path.

        A window is skipped only if its scores guarantee that the best path is all ``OUTSIDE``.
        """
        scores = self.scores(symbols)
        gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_step_gain = max(
            gains[1:, 1:].max(), gains[OUTSIDE].max() + gains[:, OUTSIDE].max()
        )
        windows = np.flatnonzero(scores.max(axis=(0, 1)) + max_step_gain > 0)
        scores = _prepend_outside_scores(scores.take(windows, axis=2))
        paths = viterbi(scores, self.transitions)
        return windows, paths, np.take_along_axis(scores, paths[:, None], axis=1)[:, 0]

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the emission scores, of shape (position, tags - 1, window)."""
        scores = np.empty(
            (len(symbols), len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        scores[...] = self.bias
        for position, (_, _, _, state) in enumerate(self._steps(symbols)):
            forward, backward = self.emission @ state.swapaxes(0, 1)
            scores[position] += forward
            scores[-1 - position] += backward
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean loss per window.

        The loss is the CRF's negative log-likelihood plus a per-position cross-entropy. The second
        term makes the emission scores discriminative alone, so ``decode`` can skip most windows.
        """
        hidden = self.emission.shape[2]
        batch_size = symbols.shape[1]
        activations = [
            [array.copy() for array in step] for step in self._steps(symbols)
        ]
        inputs, gates, cells, states = map(np.stack, zip(*activations))
        aligned_states = _reverse_backward_direction(states).transpose(2, 0, 1, 3)
        scores = _prepend_outside_scores(
            (self.emission[:, None] @ aligned_states).sum(axis=0) + self.bias
        )

        one_hot = (tags[:, None] == np.arange(scores.shape[1])[:, None]).astype(
            scores.dtype
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        tag_probs, pair_counts = marginals(scores, self.transitions)
        d_scores = (
            tag_probs + exp_scores / exp_scores.sum(axis=1, keepdims=True) - 2 * one_hot
        )[:, 1:]
        d_aligned_states = self.emission.swapaxes(1, 2)[:, None] @ d_scores
        d_states = _reverse_backward_direction(d_aligned_states.transpose(1, 2, 0, 3))
        d_gates, d_inputs = self._backwards(gates, cells, d_states)

        d_features = (
            _reverse_backward_direction(d_inputs[:, hidden:-1])
            .sum(axis=2)
            .swapaxes(0, 1)
        )
        vocab_size = self.embedding.shape[1]
        grads = {
            "embedding": [
                np.bincount(symbols.ravel(), f.ravel(), vocab_size) for f in d_features
            ],
            "gates": (d_gates.transpose(0, 2, 1, 3) @ inputs.transpose(0, 2, 3, 1)).sum(
                axis=0
            ),
            "emission": (d_scores @ aligned_states.swapaxes(2, 3)).sum(axis=1),
            "bias": d_scores.sum(axis=(0, 2))[:, None],
            "transitions": pair_counts
            - (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0),
        }
        return {
            name: np.asarray(grad, scores.dtype) / batch_size
            for name, grad in grads.items()
        }

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's inputs, gates, cell and hidden state as (unit, direction, window).

        The arrays are reused between steps. A gate is ``(1 + tanh(x)) / 2``, the sigmoid of ``2x``,
        so one ``tanh`` call covers all three gates and the candidate.
        """
        hidden = self.emission.shape[2]
        shape = (2, symbols.shape[1])
        inputs = np.ones((self.gates.shape[2], *shape), self.gates.dtype)
        gates = np.empty((4 * hidden, *shape), self.gates.dtype)
        cell, state = np.zeros((2, hidden, *shape), self.gates.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        for pair in np.stack([symbols, symbols[::-1]], axis=1):
            inputs[:hidden] = state
            np.take(self.embedding, pair, axis=1, out=inputs[hidden:-1], mode="clip")
            np.matmul(self.gates, inputs.swapaxes(0, 1), out=gates.swapaxes(0, 1))
            np.tanh(gates, out=gates)
            gates[: 3 * hidden] *= 0.5
            gates[: 3 * hidden] += 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=state)
            np.multiply(np.tanh(cell, out=state), output_gate, out=state)
            yield inputs, gates, cell, state

    def _backwards(
        self, gates: np.ndarray, cells: np.ndarray, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning gradients for gate pre-activations and inputs."""
        length, hidden, *shape = cells.shape
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        tanh_cells = np.tanh(cells)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        local_grads = [
            2 * candidate * input_gate * (1 - input_gate),
            2 * prev_cells * forget_gate * (1 - forget_gate),
            2 * tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_grads, axis=1)
        d_inputs = np.zeros((length + 1, self.gates.shape[2], *shape), gates.dtype)
        d_cell = np.zeros_like(cells[0])
        for step in reversed(range(length)):
            d_hidden = d_states[step] + d_inputs[step + 1, :hidden]
            d_cell += d_hidden * d_state_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell])
            d_cell *= forget_gate[step]
            d_step_inputs = self.gates.swapaxes(1, 2) @ d_gates[step].swapaxes(0, 1)
            d_inputs[step] = d_step_inputs.swapaxes(0, 1)
        return d_gates, d_inputs[:-1]


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag paths (position, window) for scores of shape (position, tag, window)."""
    best = scores.copy()
    for position in range(1, len(scores)):
        best[position] += (best[position - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    paths = np.empty((len(scores), scores.shape[2]), np.int64)
    paths[-1] = best[-1].argmax(axis=0)
    for position in reversed(range(len(scores) - 1)):
        paths[position] = (best[position] + transitions[:, paths[position + 1]]).argmax(
            axis=0
        )
    return paths


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position tag marginals and expected transition counts with forward-backward."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for position in range(len(exp_scores)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scale = forward[position].sum(axis=0)
        forward[position] /= scale
        exp_scores[position] /= scale
    for position in reversed(range(len(exp_scores) - 1)):
        backward[position] = exp_transitions @ (
            exp_scores[position + 1] * backward[position + 1]
        )
    pair_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    return (forward * backward).astype(scores.dtype), pair_counts


def _prepend_outside_scores(scores: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(scores[:, :1]), scores], axis=1)


def _reverse_backward_direction(values: np.ndarray) -> np.ndarray:
    """Reverse the steps of the backward direction in (step, unit, direction, window)."""
    return np.stack([values[:, :, 0], values[::-1, :, 1]], axis=2)
