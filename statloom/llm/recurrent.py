"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window), so each time step is a few matrix multiplications over
all windows. Recurrent weights have a leading axis of size two, one entry per direction.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (hidden_size, 2 * hidden_size),
        "query": (1, hidden_size),
        "output": (1, 2 * hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


class ForwardPass:
    """A forward pass over a batch of windows. ``logits`` holds one value per window."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, for_training: bool = False
    ) -> None:
        n_steps, _, n_windows = inputs.shape
        dim = weights["recurrent"].shape[-1]
        self._weights, self._steps = weights, []
        self._states = np.empty((n_steps, 2 * dim, n_windows), inputs.dtype)
        state = np.zeros((2, dim, n_windows), inputs.dtype)
        for step in range(n_steps):
            step_input = inputs[[step, -1 - step]]
            input_proj = weights["input"] @ step_input
            hidden_proj = weights["recurrent"] @ state
            input_proj += weights["gate_bias"]
            gates = sigmoid(input_proj[:, : 2 * dim] + hidden_proj[:, : 2 * dim])
            update = gates[:, :dim]
            reset = gates[:, dim:]
            hidden_term = hidden_proj[:, 2 * dim :]
            candidate = np.tanh(input_proj[:, 2 * dim :] + reset * hidden_term)
            if for_training:
                self._steps.append(
                    (step_input, state, update, reset, hidden_term, candidate)
                )
            state = candidate + update * (state - candidate)
            self._states[step, :dim], self._states[-1 - step, dim:] = state

        self._keys = np.tanh(weights["attention"] @ self._states)
        scores = weights["query"] @ self._keys
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("tsw,tw->sw", self._states, self._attention[:, 0])
        self.logits = (weights["output"] @ self._pooled)[0] + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient ``d_logits`` and return weight and input gradients."""
        weights = self._weights
        d_pooled = weights["output"].T * d_logits
        d_attention = (self._states * d_pooled).sum(axis=1, keepdims=True)
        weighted_mean = (self._attention * d_attention).sum(axis=0)
        d_scores = self._attention * (d_attention - weighted_mean)
        d_keys = weights["query"].T * d_scores * (1 - self._keys**2)
        d_states = self._attention * d_pooled + weights["attention"].T @ d_keys
        grads = {
            "output": (self._pooled @ d_logits)[None],
            "output_bias": d_logits.sum(keepdims=True),
            "query": (d_scores @ self._keys.mT).sum(axis=0),
            "attention": (d_keys @ self._states.mT).sum(axis=0),
        }
        recurrent_grads, d_inputs = self._through_time(d_states)
        return grads | recurrent_grads, d_inputs

    def _through_time(self, d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        weights = self._weights
        dim = d_states.shape[1] // 2
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        d_inputs = np.zeros(
            (len(self._steps), *self._steps[0][0].shape[1:]), d_states.dtype
        )
        d_state = 0
        for step in reversed(range(len(self._steps))):
            step_input, prev_state, update, reset, hidden_term, candidate = self._steps[
                step
            ]
            d_state = d_state + np.stack(
                [d_states[step, :dim], d_states[-1 - step, dim:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_term * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ step_input.mT
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward_input, d_backward_input = weights["input"].mT @ d_input_proj
            d_inputs[step] += d_forward_input
            d_inputs[-1 - step] += d_backward_input
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
        return grads, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
