"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, batch size), with one window per batch item. Both directions are
vectorized along an axis of length two.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. The output layer is zero, so an untrained network returns its bias."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass
class _StepCache:
    """Activations of one time step, cached for the backward pass."""

    inputs: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class ForwardPass:
    """Run a forward pass and store one logit per window in ``logits``."""

    def __init__(self, weights: Weights, inputs: np.ndarray, training: bool = False):
        self._weights, self._steps = weights, []
        num_steps, _, batch_size = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        self._states = np.empty((num_steps, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for t in range(num_steps):
            step_inputs = inputs[[t, -1 - t]]
            input_proj = weights["input"] @ step_inputs
            hidden_proj = weights["recurrent"] @ state
            input_proj += weights["gate_bias"]
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            hidden_proj = hidden_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * hidden_proj)
            if training:
                self._steps.append(
                    _StepCache(step_inputs, state, gates, hidden_proj, candidate)
                )
            state = candidate + update * (state - candidate)
            self._states[t, :hidden_size], self._states[-1 - t, hidden_size:] = state

        attn_scores = weights["attention"] @ self._states
        exp_scores = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        # The output layer is linear, so it can be applied to the hidden states before pooling.
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self._weights
        hidden_size = self._weights["recurrent"].shape[2]
        grad_step_logits = self._attention * grad_logits
        grad_attn_scores = grad_step_logits * (self._votes - self._pooled)
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["bias"] += grad_logits.sum()
        grads["output"] += np.einsum("thw,tw->h", self._states, grad_step_logits)
        grads["attention"] += np.einsum("thw,tw->h", self._states, grad_attn_scores)
        grad_states = weights["output"][:, None] * grad_step_logits[:, None]
        grad_states += weights["attention"][:, None] * grad_attn_scores[:, None]

        grad_inputs = np.zeros(
            (len(self._steps), *self._steps[0].inputs.shape[1:]), grad_states.dtype
        )
        grad_state = 0
        for t, step in reversed(list(enumerate(self._steps))):
            grad_state = grad_state + np.stack(
                [grad_states[t, :hidden_size], grad_states[-1 - t, hidden_size:]]
            )
            reset = step.gates[:, :hidden_size]
            update = step.gates[:, hidden_size:]
            grad_candidate = grad_state * (1 - update) * (1 - step.proposal**2)
            grad_gates = [
                grad_candidate * step.recalled,
                grad_state * (step.before - step.proposal),
            ]
            grad_gates = (
                np.concatenate(grad_gates, axis=1) * step.gates * (1 - step.gates)
            )
            grad_input_proj = np.concatenate([grad_gates, grad_candidate], axis=1)
            grad_hidden_proj = np.concatenate(
                [grad_gates, grad_candidate * reset], axis=1
            )
            grads["input"] += grad_input_proj @ step.inputs.mT
            grads["recurrent"] += grad_hidden_proj @ step.before.mT
            grads["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            grad_forward, grad_backward = weights["input"].mT @ grad_input_proj
            grad_inputs[t] += grad_forward
            grad_inputs[-1 - t] += grad_backward
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj
            )
        return grads, grad_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.99**self._steps)
            self._weights[name] -= (
                learning_rate * m_hat / (np.sqrt(v_hat) + self._epsilon)
            )
