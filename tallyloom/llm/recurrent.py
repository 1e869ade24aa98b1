"""A bidirectional GRU that classifies each byte in a window.

Computation is vectorized over both directions and all windows in a batch. Array shapes use the
axis names gate (reset, update, candidate), direction, time, window and unit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding token. It saturates the update gate, so the hidden state carries over unchanged.
PADDING = 256

_VOCAB_SIZE = PADDING + 1
_GATE_MASK_BIAS = 1e3


class Network(NamedTuple):
    """GRU weights, or per-weight values of the same shapes, such as gradients."""

    inputs: np.ndarray  # (gate, direction * vocab size, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class,)

    @classmethod
    def untrained(
        cls, num_classes: int, units: int, rng: np.random.Generator
    ) -> Network:
        """Initialize small random weights, biasing the update gate towards retaining the hidden state."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, num_classes, units),
            (num_classes,),
        )
        network = cls(
            *[
                rng.normal(0, 0.5 / units**0.5, shape).astype(np.float32)
                for shape in shapes
            ]
        )
        network.inputs[1] += 1
        network.inputs[1, PADDING::_VOCAB_SIZE] = _GATE_MASK_BIAS
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return (class, time, window) probabilities for (time, window) tokens, with zeros at padded positions."""
        return self._classify(self._states(_stack_bidirectional(windows))) * (
            windows != PADDING
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time.

        ``labels`` holds one class per window.
        """
        token_ids = _stack_bidirectional(windows)
        cache = []
        states = self._states(token_ids, cache)
        units = states.shape[-1]
        valid_mask = windows != PADDING

        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= valid_mask / valid_mask.sum()
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(self.bias), -1
        )
        d_outputs = d_logits @ states.reshape(2, -1, units)
        d_states = (d_logits.mT @ self.outputs).reshape(states.shape)

        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        d_input_proj = np.empty((3, *token_ids.shape, units), states.dtype)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.mT)
        for t, (prev_state, reset, update, candidate, hidden_proj) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_states[:, t]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_hidden_proj = d_candidate * reset
            d_reset = d_hidden_proj * hidden_proj * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_gates = np.stack([d_reset, d_update, d_hidden_proj])
            d_input_proj[:2, t], d_input_proj[2, t] = d_gates[:2], d_candidate
            d_recurrent += prev_state.mT @ d_gates
            d_state = d_state * update + (d_gates @ recurrent_transposed).sum(axis=0)

        flat_indices = (token_ids[..., None] * units + np.arange(units)).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
                for d_gate in d_input_proj
            ]
        )
        return Network(
            d_inputs.reshape(self.inputs.shape),
            d_recurrent,
            d_outputs,
            d_logits[0].sum(axis=1),
        )

    def _states(self, token_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return (direction, time, window, unit) hidden states, saving activations for backpropagation in ``cache``."""
        seq_len, _, batch_size = token_ids.shape
        states = np.empty(
            (2, seq_len, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        with np.errstate(over="ignore"):
            for t in range(seq_len):
                input_proj, hidden_proj = (
                    self.inputs.take(token_ids[t], axis=1),
                    state @ self.recurrent,
                )
                reset, update = _sigmoid_inplace(input_proj[:2] + hidden_proj[:2])
                # Compute tanh(x) as 2 * sigmoid(2x) - 1, because NumPy's exp is faster than its tanh.
                candidate = (
                    2 * _sigmoid_inplace(2 * (input_proj[2] + reset * hidden_proj[2]))
                    - 1
                )
                if cache is not None:
                    cache.append((state, reset, update, candidate, hidden_proj[2]))
                state = np.add(
                    candidate, update * (state - candidate), out=states[:, t]
                )
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, seq_len, batch_size, units = states.shape
        fwd_logits, bwd_logits = (
            self.outputs @ states.reshape(2, -1, units).mT
        ).reshape(2, -1, seq_len, batch_size)
        logits = fwd_logits + bwd_logits[:, ::-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    num_steps: int,
    batch_size: int = 96,
) -> Network:
    """Fit a network to labelled windows with Adam. Training is deterministic."""
    rng = np.random.default_rng(0)
    network = Network.untrained(int(labels.max()) + 1, units, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        learning_rate = (
            0.04 * (1.05 - step / num_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        grads = network.gradient(windows[:, batch_indices], labels[batch_indices])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    """Stack forward and reversed windows as (time, direction, window), giving each direction its own token ids."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _sigmoid_inplace(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, overwriting ``values``."""
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.divide(1, values, out=values)
