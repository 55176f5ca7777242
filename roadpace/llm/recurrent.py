"""A small bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Each text is split into overlapping windows of words, and the network processes each window in both directions.
Attention pools the hidden states over each span of consecutive windows. A text's logit is the maximum over its
spans, so a toxic passage is not diluted by a long surrounding text.

Arrays are laid out as (direction, feature, window), so each time step is a few vectorised operations on long rows.
"""

from dataclasses import dataclass

import numpy as np

from roadpace.llm.arrays import counts_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]

# A low attention gain and a high value gain make the logit track the density of toxic words, so a single word
# cannot dominate a long span.
_ATTENTION_GAIN = 0.3
_VALUE_GAIN = 4.0

_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NetworkConfig:
    """Window size and stride in words, windows per pooling span (`stretch`), and hidden size per direction."""

    window: int = 32
    stride: int = 24
    stretch: int = 12
    hidden: int = 8


def init_weights(
    n_inputs: int, config: NetworkConfig, rng: np.random.Generator
) -> Weights:
    gate_size = 3 * config.hidden
    weights = {
        "input": rng.normal(0, 0.5, (2, gate_size, n_inputs)),
        "state": rng.normal(0, 0.1, (2, gate_size, config.hidden)),
        "gate_bias": np.zeros((2, gate_size, 1)),
        "readout": rng.normal(0, 0.1, (2, 2, config.hidden)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def build_windows(
    offsets: np.ndarray, word_ids: np.ndarray, config: NetworkConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window count per text, the zero-padded word ids as (step, window), and a mask of non-padding words."""
    n_words = np.diff(offsets)
    window_counts = np.where(
        n_words > 0, 1 - (-np.maximum(n_words - config.window, 0) // config.stride), 0
    )
    starts = np.repeat(offsets[:-1], window_counts) + config.stride * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    positions = starts + np.arange(config.window)[:, None]
    mask = positions < np.repeat(offsets[1:], window_counts)
    return (
        window_counts,
        (
            np.where(mask, word_ids.take(positions, mode="clip"), 0)
            if len(word_ids)
            else positions
        ),
        mask,
    )


def compute_logits(
    weights: Weights,
    inputs: np.ndarray,
    offsets: np.ndarray,
    word_ids: np.ndarray,
    config: NetworkConfig,
) -> np.ndarray:
    """Return each text's logit, or -inf if it has no words. `word_ids` are column indices into `inputs`."""
    return _find_max_logit_spans(
        weights, inputs, *build_windows(offsets, word_ids, config), config
    )[0]


def compute_loss_gradients(
    weights: Weights,
    inputs: np.ndarray,
    offsets: np.ndarray,
    word_ids: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    config: NetworkConfig,
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the sample-weighted cross-entropy loss with respect to `weights` and `inputs`."""
    window_counts, windows, mask = build_windows(offsets, word_ids, config)
    logits, span_starts, span_lengths = _find_max_logit_spans(
        weights, inputs, window_counts, windows, mask, config
    )
    window_indices = concat_ranges(span_starts, span_lengths)
    text_indices = np.repeat(np.arange(len(span_lengths)), span_lengths)
    windows = windows[:, window_indices]
    mask = mask[:, window_indices]
    activations: list[tuple] = []
    attention, value = _read(
        weights, _project_inputs(weights, inputs), windows, mask, activations
    )

    grad_logits = sample_weights * (sigmoid(logits) - labels) * (window_counts > 0)
    grad_value = (
        attention
        / np.bincount(text_indices, attention.sum(0))[text_indices]
        * grad_logits[text_indices]
    )
    grad_score = (
        _ATTENTION_GAIN
        * grad_value
        * (value - (logits - weights["bias"])[text_indices])
    )
    grad_readout = np.stack([grad_score, _VALUE_GAIN * grad_value], axis=1).astype(
        np.float32
    )

    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["bias"][0] = grad_logits.sum()
    grad_inputs = np.zeros_like(inputs)
    grad_state = np.float32(0)
    for step in reversed(range(config.window)):
        prev_state, reset, update, recurrent_candidate, candidate, state = activations[
            step
        ]
        positions = [step, config.window - 1 - step]
        gradients["readout"] += grad_readout[positions] @ state.mT
        grad_state = grad_state + weights["readout"].mT @ grad_readout[positions]
        grad_candidate = grad_state * update * (1 - candidate * candidate)
        grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
        grad_reset = grad_candidate * recurrent_candidate * reset * (1 - reset)
        grad_gates = np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
        grad_recurrent = np.concatenate(
            [grad_reset, grad_update, grad_candidate * reset], axis=1
        )
        gradients["state"] += grad_recurrent @ prev_state.mT
        gradients["gate_bias"] += grad_gates.sum(2, keepdims=True)
        for direction, step_word_ids in enumerate(windows[positions]):
            gradients["input"][direction] += (
                grad_gates[direction] @ inputs[:, step_word_ids].T
            )
            nonzero_indices = np.flatnonzero(step_word_ids)
            np.add.at(
                grad_inputs.T,
                step_word_ids[nonzero_indices],
                grad_gates[direction][:, nonzero_indices].T
                @ weights["input"][direction],
            )
        grad_state = grad_state * (1 - update) + weights["state"].mT @ grad_recurrent
    return gradients, grad_inputs


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _project_inputs(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    return weights["input"] @ inputs + weights["gate_bias"]


def _read(
    weights: Weights,
    projected_inputs: np.ndarray,
    windows: np.ndarray,
    mask: np.ndarray,
    activations: list | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass and return the unnormalised attention weight and the logit of each word in the windows."""
    n_steps, n_windows = windows.shape
    hidden_size = weights["state"].shape[2]
    state = np.zeros((2, hidden_size, n_windows), projected_inputs.dtype)
    step_inputs = np.empty((2, 3 * hidden_size, n_windows), projected_inputs.dtype)
    readouts = np.zeros((n_steps, 2, n_windows), projected_inputs.dtype)
    for step in range(n_steps):
        positions = (step, n_steps - 1 - step)
        for direction in (0, 1):
            projected_inputs[direction].take(
                windows[positions[direction]],
                axis=1,
                out=step_inputs[direction],
                mode="clip",
            )
        recurrent = weights["state"] @ state
        gates = sigmoid(
            step_inputs[:, : 2 * hidden_size] + recurrent[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent_candidate = recurrent[:, 2 * hidden_size :]
        candidate = np.tanh(
            step_inputs[:, 2 * hidden_size :] + reset * recurrent_candidate
        )
        prev_state = state
        state = state + update * (candidate - state)
        for direction, readout in enumerate(weights["readout"] @ state):
            readouts[positions[direction]] += readout
        if activations is not None:
            activations.append(
                (prev_state, reset, update, recurrent_candidate, candidate, state)
            )
    return (
        np.exp(_ATTENTION_GAIN * readouts[:, 0], dtype=np.float64) * mask,
        _VALUE_GAIN * readouts[:, 1],
    )


def _find_max_logit_spans(
    weights: Weights,
    inputs: np.ndarray,
    window_counts: np.ndarray,
    windows: np.ndarray,
    mask: np.ndarray,
    config: NetworkConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logit, with the first window index and the window count of its highest-scoring span."""
    projected_inputs = _project_inputs(weights, inputs)
    window_sums = np.zeros((2, windows.shape[1]))
    for batch_start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        attention, value = _read(
            weights, projected_inputs, windows[:, batch], mask[:, batch]
        )
        window_sums[:, batch] = (attention * value).sum(0), attention.sum(0)

    span_lengths = np.minimum(window_counts, config.stretch)
    n_spans = np.where(window_counts > 0, window_counts - span_lengths + 1, 0)
    starts = concat_ranges(counts_to_offsets(window_counts)[:-1], n_spans)
    lengths = np.repeat(span_lengths, n_spans)
    weighted_sum, attention_sum = sum(
        window_sums.take(starts + i, axis=1, mode="clip") * (i < lengths)
        for i in range(config.stretch)
    )
    pooled = weighted_sum / attention_sum
    best_spans = np.lexsort(
        (-pooled, np.repeat(np.arange(len(window_counts)), n_spans))
    )[counts_to_offsets(n_spans)[:-1][window_counts > 0]]
    logits = np.full(len(window_counts), -np.inf)
    span_starts = np.zeros_like(window_counts)
    logits[window_counts > 0], span_starts[window_counts > 0] = (
        pooled[best_spans] + weights["bias"],
        starts[best_spans],
    )
    return logits, span_starts, span_lengths
