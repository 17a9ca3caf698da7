"""NumPy implementation of a bidirectional GRU with attention pooling, including training.

Inputs have shape (steps, features, batch). Keeping the batch dimension last makes each gate a
contiguous array, and both directions are computed in the same matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class AttentiveGru:
    """Bidirectional GRU with attention that maps each sequence of feature vectors to one logit."""

    def __init__(
        self, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        self.hidden = hidden_size
        self.weights = {
            "input": init_weights(2, 3 * hidden_size, input_size),
            "state": init_weights(2, 3 * hidden_size, hidden_size) / 2,
            "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
            "attention": init_weights(hidden_size, 2 * hidden_size),
            "focus": init_weights(hidden_size),
            "output": init_weights(2 * hidden_size),
            "bias": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per sequence. Attention ignores steps where ``mask`` is false."""
        return self._pool(self._read(inputs, None), mask)[0]

    def traced(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """Return logits and a function mapping logit gradients to weight and input gradients."""
        w = self.weights
        hidden_size = self.hidden
        tape = []
        states = self._read(inputs, tape)
        logits, pooled, attn_weights, keys = self._pool(states, mask)

        def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
            d_pooled = w["output"][:, None] * d_logits
            d_attn_weights = (states * d_pooled).sum(axis=1)
            d_attn_scores = attn_weights * (
                d_attn_weights - (attn_weights * d_attn_weights).sum(axis=0)
            )
            d_keys = d_attn_scores[:, None] * w["focus"][:, None] * (1 - keys * keys)
            d_states = attn_weights[:, None] * d_pooled + w["attention"].T @ d_keys
            d_states = np.stack(
                [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
            )

            prev_states, update, reset, candidate, hidden_proj = map(
                np.stack, zip(*tape)
            )
            candidate_deriv = (1 - update) * (1 - candidate * candidate)
            update_deriv = (prev_states - candidate) * update * (1 - update)
            reset_deriv = candidate_deriv * hidden_proj * reset * (1 - reset)
            d_input_proj = np.stack(
                [update_deriv, reset_deriv, candidate_deriv], axis=2
            )
            d_hidden_proj = np.stack(
                [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
            )
            d_recurrent = 0
            for step in reversed(range(len(inputs))):
                d_state = d_states[step] + d_recurrent
                d_input_proj[step] *= d_state[:, None]
                d_hidden_proj[step] *= d_state[:, None]
                d_via_gates = w["state"].mT @ d_hidden_proj[step].reshape(
                    2, 3 * hidden_size, -1
                )
                d_recurrent = d_state * update[step] + d_via_gates
            d_input_proj = d_input_proj.reshape(len(inputs), 2, 3 * hidden_size, -1)
            d_inputs = w["input"].mT @ d_input_proj
            gradients = {
                "input": (
                    d_input_proj @ np.stack([inputs, inputs[::-1]], axis=1).mT
                ).sum(axis=0),
                "state": (
                    d_hidden_proj.reshape(d_input_proj.shape) @ prev_states.mT
                ).sum(axis=0),
                "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
                "attention": (d_keys @ states.mT).sum(axis=0),
                "focus": (keys * d_attn_scores[:, None]).sum(axis=(0, 2)),
                "output": pooled @ d_logits,
                "bias": d_logits.sum(keepdims=True),
            }
            return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

        return logits, backward

    def _read(self, inputs: np.ndarray, tape: list | None) -> np.ndarray:
        """Return the concatenated forward and backward hidden states for every step."""
        w, hidden_size = self.weights, self.hidden
        num_steps, _, batch_size = inputs.shape
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        states = np.empty((num_steps, 2 * hidden_size, batch_size), inputs.dtype)
        for step in range(num_steps):
            input_proj = w["input"] @ inputs[[step, -1 - step]] + w["gate_bias"]
            hidden_proj = w["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + reset * hidden_proj[:, 2 * hidden_size :]
            )
            if tape is not None:
                tape.append(
                    (state, update, reset, candidate, hidden_proj[:, 2 * hidden_size :])
                )
            state = candidate + update * (state - candidate)
            states[step, :hidden_size], states[-1 - step, hidden_size:] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        keys = np.tanh(w["attention"] @ states)
        attn_scores = np.where(mask, w["focus"] @ keys, -np.inf)
        attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", attn_weights, states)
        return w["output"] @ pooled + w["bias"], pooled, attn_weights, keys


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient * gradient - self._square[name])
            self._weights[name] -= (
                learning_rate * self._mean[name] / (np.sqrt(self._square[name]) + 1e-8)
            )
