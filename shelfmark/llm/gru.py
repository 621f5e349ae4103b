"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window), so that every operation is vectorized over a batch of windows.
Both directions are computed together, the second over the reversed sequence. See Cho et al. (2014) for the
cell and Yang et al., "Hierarchical Attention Networks for Document Classification" (2016).
"""

from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved from the forward pass for use in :func:`backward`."""

    inputs: np.ndarray
    cells: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize small random weights. Gate order is update, reset, candidate; a constant input provides their bias."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
        "bias": (1,),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def forward(
    parameters: Parameters, inputs: np.ndarray, keep_cells: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Run the forward pass and return the logit of each window, along with the cached activations."""
    seq_len, _, batch_size = inputs.shape
    hidden_size = parameters["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    cells = []
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    for step in range(seq_len):
        x_proj = parameters["input"] @ bidir_inputs[step]
        h_proj = parameters["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        h_term = h_proj[:, 2 * hidden_size :]
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * h_term)
        if keep_cells:
            cells.append((state, update, reset, h_term, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    scores = parameters["attention"] @ states
    step_logits = parameters["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (attention * step_logits).sum(axis=0) + parameters["bias"], ForwardCache(
        bidir_inputs, cells, states, attention, step_logits
    )


def backward(
    parameters: Parameters, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate through time and return the gradients of the parameters and the inputs."""
    hidden_size = parameters["recurrent"].shape[2]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        cache.votes - (cache.attention * cache.votes).sum(axis=0)
    )
    d_states = (
        d_step_logits[:, None] * parameters["output"][:, None]
        + d_scores[:, None] * parameters["attention"][:, None]
    )
    d_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )
    gradients = {
        "input": np.zeros_like(parameters["input"]),
        "recurrent": np.zeros_like(parameters["recurrent"]),
        "attention": np.einsum("tw,thw->h", d_scores, cache.states),
        "output": np.einsum("tw,thw->h", d_step_logits, cache.states),
        "bias": d_logits.sum(keepdims=True),
    }
    d_bidir_inputs = np.empty_like(cache.inputs)
    d_state = 0
    for step, (state, update, reset, h_term, candidate) in reversed(
        list(enumerate(cache.cells))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_gates = [
            d_state * (candidate - state) * update * (1 - update),
            d_candidate * h_term * reset * (1 - reset),
        ]
        d_x_proj = np.concatenate([*d_gates, d_candidate], axis=1)
        d_h_proj = np.concatenate([*d_gates, d_candidate * reset], axis=1)
        gradients["input"] += d_x_proj @ cache.inputs[step].mT
        gradients["recurrent"] += d_h_proj @ state.mT
        d_bidir_inputs[step] = parameters["input"].mT @ d_x_proj
        d_state = d_state * (1 - update) + parameters["recurrent"].mT @ d_h_proj
    return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Parameters):
        self._parameters, self._steps = parameters, 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, rate: float) -> None:
        """Perform one optimization step with learning rate ``rate``."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._parameters[name] -= (
                rate * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
