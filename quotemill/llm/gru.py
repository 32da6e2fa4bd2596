"""A NumPy bidirectional GRU (Cho et al., 2014) for per-byte classification.

Inputs are byte values of shape (time, batch), with short windows padded with ``PAD``. Each direction has an
embedding table of input projections for the reset, update and candidate gates, and one recurrent matrix per gate.

Gates use the softsign activation x / (1 + |x|), which is five times faster than tanh on some processors.
"""

from collections.abc import Iterator

import numpy as np

from quotemill.llm.adam import Parameters

PAD = 256
# Time-axis slices for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_parameters(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Parameters:
    shapes = {
        "table": (2, 3, PAD + 1, hidden_size),
        "recurrent": (2, 3, hidden_size, hidden_size),
        "output": (2, hidden_size, num_classes),
    }
    parameters = {
        name: rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    # Bias the update gate towards zero so that gradients propagate over long ranges from the start of training.
    parameters["table"][:, 1] -= 1.5
    return parameters | {"bias": np.zeros((num_classes, 1), parameters["table"].dtype)}


def _softsign(values: np.ndarray) -> None:
    denominator = np.abs(values)
    denominator += 1
    values /= denominator


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    """Return the derivative of (1 + softsign) / 2, given its output ``gate``."""
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _run_time_steps(
    embeddings: np.ndarray,
    recurrent_weights: np.ndarray,
    inputs: np.ndarray,
    states: np.ndarray,
) -> Iterator[tuple]:
    """Fill ``states[1:]`` in place, yielding each time step's activations for the backward pass."""
    for t, tokens in enumerate(inputs):
        prev_state = states[t]
        gates = embeddings.take(tokens, axis=1)
        recurrent_proj = prev_state @ recurrent_weights
        reset_update, candidate = gates[:2], gates[2]
        reset_update += recurrent_proj[:2]
        _softsign(reset_update)
        reset_update *= 0.5
        reset_update += 0.5
        candidate += reset_update[0] * recurrent_proj[2]
        _softsign(candidate)
        next_state = np.subtract(candidate, prev_state, out=states[t + 1])
        next_state *= reset_update[1]
        next_state += prev_state
        yield gates, recurrent_proj[2]


def _forward(
    parameters: Parameters, inputs: np.ndarray, activation_cache: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    embeddings = parameters["table"]
    recurrent_weights = parameters["recurrent"]
    output_weights = parameters["output"]
    seq_len, batch_size = inputs.shape
    states = np.zeros(
        (2, seq_len + 1, batch_size, embeddings.shape[-1]), embeddings.dtype
    )
    logits = parameters["bias"][None]
    for direction, time_order in enumerate(_DIRECTIONS):
        for activations in _run_time_steps(
            embeddings[direction],
            recurrent_weights[direction],
            inputs[time_order],
            states[direction],
        ):
            if activation_cache is not None:
                activation_cache[direction].append(activations)
        logits = (
            logits
            + (output_weights[direction].T @ states[direction, 1:].transpose(0, 2, 1))[
                time_order
            ]
        )
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits, states


def position_probabilities(parameters: Parameters, inputs: np.ndarray) -> np.ndarray:
    """Return the class probabilities at each position, with shape (time, class, batch)."""
    return _forward(parameters, inputs)[0]


def loss_and_gradients(
    parameters: Parameters, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, Parameters]:
    """Return the mean per-byte cross-entropy against the window labels, with gradients by backpropagation through time."""
    activation_cache: list[list] = [[], []]
    errors, states = _forward(parameters, inputs, activation_cache)
    loss_weights = ((inputs != PAD) / max(1, np.count_nonzero(inputs != PAD))).astype(
        errors.dtype
    )
    batch_indices = np.arange(len(labels))
    loss = -float(
        (np.log(errors[:, labels, batch_indices] + 1e-30) * loss_weights).sum()
    )
    errors[:, labels, batch_indices] -= 1
    errors *= loss_weights[:, None]
    gradients = {name: np.zeros_like(value) for name, value in parameters.items()}
    gradients["bias"][:, 0] = errors.sum(axis=(0, 2))
    hidden_size = states.shape[-1]
    for direction, time_order in enumerate(_DIRECTIONS):
        d_logits = errors[time_order].transpose(0, 2, 1).reshape(-1, errors.shape[1])
        gradients["output"][direction] = (
            states[direction, 1:].reshape(-1, hidden_size).T @ d_logits
        )
        d_outputs = (d_logits @ parameters["output"][direction].T).reshape(
            *inputs.shape, hidden_size
        )
        recurrent_transposed = np.ascontiguousarray(
            parameters["recurrent"][direction].transpose(0, 2, 1)
        )
        d_input_proj, d_recurrent_proj = np.empty(
            (2, 3, *inputs.shape, hidden_size), errors.dtype
        )
        d_carry = 0
        for t in reversed(range(len(inputs))):
            (reset, update, candidate), recurrent_proj = activation_cache[direction][t]
            d_state = d_outputs[t] + d_carry
            d_input_proj[2, t] = d_candidate_preact = (
                d_state * update * (1 - np.abs(candidate)) ** 2
            )
            d_input_proj[1, t] = (
                d_state * (candidate - states[direction, t]) * _gate_derivative(update)
            )
            d_input_proj[0, t] = (
                d_candidate_preact * recurrent_proj * _gate_derivative(reset)
            )
            d_recurrent_proj[:2, t], d_recurrent_proj[2, t] = (
                d_input_proj[:2, t],
                d_candidate_preact * reset,
            )
            d_carry = d_state * (1 - update) + (
                d_recurrent_proj[:, t] @ recurrent_transposed
            ).sum(axis=0)
        gradients["recurrent"][direction] = states[direction, :-1].reshape(
            -1, hidden_size
        ).T @ d_recurrent_proj.reshape(3, -1, hidden_size)
        flat_indices = (
            inputs[time_order].reshape(-1, 1).astype(np.intp) * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for gate in range(3):
            d_embeddings = np.bincount(
                flat_indices, d_input_proj[gate].ravel(), (PAD + 1) * hidden_size
            )
            gradients["table"][direction, gate] = d_embeddings.reshape(-1, hidden_size)
    return loss, gradients
