"""A byte-level bidirectional GRU for sequence labeling.

Batches of windows are arrays of shape (time, window), padded with ``PADDING``.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
_UPDATE, _RESET, _CANDIDATE = range(3)
# Time-axis slices for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights, or their gradients."""

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    biases: np.ndarray  # label


def init_network(n_units: int, n_labels: int, random: np.random.Generator) -> Network:
    """Initialize random weights. Padding saturates the update gate, leaving the state unchanged."""
    input_weights = random.normal(0, 0.3, (2, 3, PADDING + 1, n_units))
    input_weights[:, _UPDATE] += 1
    input_weights[:, _UPDATE, PADDING] = 100
    recurrent_weights = random.normal(0, n_units**-0.5, (2, 3, n_units, n_units))
    output_weights = random.normal(0, n_units**-0.5, (2, n_labels, n_units))
    weights = (input_weights, recurrent_weights, output_weights, np.zeros(n_labels))
    return Network(*(array.astype(np.float32) for array in weights))


def predict_position_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (label, time, window), with zeros at padded positions."""
    return _output_probabilities(
        network,
        symbols,
        [_forward_pass(network, direction, symbols) for direction in range(2)],
    )


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean cross-entropy loss through time, given one label per window."""
    caches: list[list] = [[], []]
    states = [
        _forward_pass(network, direction, symbols, caches[direction])
        for direction in range(2)
    ]
    valid_mask = symbols != PADDING
    logit_grads = _output_probabilities(network, symbols, states)
    logit_grads -= (np.arange(len(logit_grads))[:, None, None] == labels) & valid_mask
    logit_grads /= valid_mask.sum()

    grads = Network(*map(np.zeros_like, network))
    grads.biases[:] = logit_grads.sum((1, 2))
    for direction, order in enumerate(_DIRECTIONS):
        grads.outputs[direction] = np.tensordot(logit_grads, states[direction], 2)
        state_grads = np.tensordot(logit_grads, network.outputs[direction], (0, 0))[
            order
        ]
        input_grads, grads.recurrent[direction] = _backward_pass(
            network.recurrent[direction], caches[direction], state_grads
        )
        seen, inverse = np.unique(symbols[order].ravel(), return_inverse=True)
        one_hot = (np.arange(len(seen))[:, None] == inverse).astype(logit_grads.dtype)
        grads.inputs[direction][:, seen] = one_hot @ input_grads.reshape(
            3, symbols.size, -1
        )
    return grads


def train(
    network: Network, batches: list[tuple[np.ndarray, np.ndarray]], learning_rate: float
) -> Network:
    """Run one Adam step per (symbols, labels) batch, with linear learning rate decay."""
    network = Network(*map(np.copy, network))
    first_moments, second_moments = (
        Network(*map(np.zeros_like, network)) for _ in range(2)
    )
    for step, batch in enumerate(batches, start=1):
        grads = compute_gradients(network, *batch)
        clip_divisor = max(
            1.0, float(np.sqrt(sum(np.vdot(grad, grad) for grad in grads)))
        )
        step_size = (
            learning_rate * (1 - (step - 1) / len(batches)) * (1 - 0.99**step) ** 0.5
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad /= clip_divisor
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= step_size / (1 - 0.9**step) * m / (np.sqrt(v) + 1e-8)
    return network


def _forward_pass(
    network: Network, direction: int, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return one direction's hidden states (time, window, unit); ``cache`` collects activations."""
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    order = _DIRECTIONS[direction]
    states = np.empty((*symbols.shape, input_weights.shape[-1]), input_weights.dtype)
    prev_state = np.zeros_like(states[0])
    for step_symbols, state in zip(symbols[order], states[order], strict=True):
        gates = input_weights.take(step_symbols, axis=1)
        state_proj = prev_state @ recurrent_weights
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += state_proj[:_CANDIDATE]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * state_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.subtract(prev_state, candidate, out=state)
        state *= gates[_UPDATE]
        state += candidate
        if cache is not None:
            cache.append((prev_state, gates, state_proj[_CANDIDATE]))
        prev_state = state
    return states


def _output_probabilities(
    network: Network, symbols: np.ndarray, states: list[np.ndarray]
) -> np.ndarray:
    forward, backward = (
        weights @ direction_states.reshape(symbols.size, -1).T
        for weights, direction_states in zip(network.outputs, states, strict=True)
    )
    logits = forward + backward + network.biases[:, None]
    probs = np.exp(logits - logits.max(0))
    probs *= (symbols.ravel() != PADDING) / probs.sum(0)
    return probs.reshape(-1, *symbols.shape)


def _backward_pass(
    recurrent_weights: np.ndarray, cache: list, state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate one direction, returning gradients for its inputs and recurrent weights."""
    input_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
    recurrent_grads = np.zeros_like(recurrent_weights)
    carry_grad = 0
    transposed_weights = recurrent_weights.transpose(0, 2, 1).copy()
    for step in reversed(range(len(cache))):
        prev_state, (update, reset, candidate), state_proj = cache[step]
        state_grad = state_grads[step] + carry_grad
        gate_grads = input_grads[:, step]
        gate_grads[_UPDATE] = (
            state_grad * (prev_state - candidate) * 2 * update * (1 - update)
        )
        gate_grads[_CANDIDATE] = state_grad * (1 - update) * (1 - candidate * candidate)
        gate_grads[_RESET] = (
            gate_grads[_CANDIDATE] * state_proj * 2 * reset * (1 - reset)
        )
        proj_grads = gate_grads.copy()
        proj_grads[_CANDIDATE] *= reset
        recurrent_grads += prev_state.T @ proj_grads
        carry_grad = state_grad * update + (proj_grads @ transposed_weights).sum(0)
    return input_grads, recurrent_grads
