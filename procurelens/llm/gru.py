"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities for every byte of a window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder", 2014. Inputs have shape
(position, window) and hidden states have shape (direction, unit, window), so one matrix product advances both
directions of all windows by one byte. Training uses backpropagation through time with Adam.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads a window after the end of its text. It is fed to the network but masked out of the loss and pooling.
PADDING = 256


class GruSettings(NamedTuple):
    units: int = 12
    embedding: int = 8
    steps: int = 300
    batch: int = 96
    learning_rate: float = 0.02


class Weights(NamedTuple):
    """The symbol `embedding` table and, per direction, the `cell` weights and the `readout` from state to logits.

    The cell projects a hidden state and an embedding to four blocks: the update gate, the reset gate, and the input
    and recurrent terms of the candidate state.
    """

    embedding: np.ndarray
    cell: np.ndarray
    readout: np.ndarray


class _StepCache(NamedTuple):
    inputs: np.ndarray
    parts: np.ndarray
    state: np.ndarray


def _build_weight_mask(units: int, embedding_dim: int) -> np.ndarray:
    """Build a mask that disconnects the candidate's input term from the state and its recurrent term from the input."""
    mask = np.ones((4, units, units + embedding_dim), bool)
    mask[2, :, :units] = mask[3, :, units:] = False
    return mask.reshape(4 * units, -1)


def init_weights(
    num_classes: int, settings: GruSettings, rng: np.random.Generator
) -> Weights:
    units = settings.units
    input_dim = settings.units + settings.embedding
    weights = Weights(
        embedding=rng.normal(size=(PADDING + 1, settings.embedding)),
        cell=rng.normal(scale=input_dim**-0.5, size=(2, 4 * units, input_dim))
        * _build_weight_mask(units, settings.embedding),
        readout=rng.normal(scale=0.1, size=(2, num_classes, units)),
    )
    # One dimension that is equal for all symbols serves as the bias.
    weights.embedding[:, 0] = 1
    return Weights(*(param.astype(np.float32) for param in weights))


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _run(weights: Weights, windows: np.ndarray) -> Iterator[_StepCache]:
    units = weights.readout.shape[2]
    state = np.zeros((2, units, windows.shape[1]), weights.cell.dtype)
    for symbols in _stack_bidirectional(windows):
        inputs = np.concatenate(
            [state, weights.embedding.take(symbols, axis=0).swapaxes(1, 2)], axis=1
        )
        activations = (weights.cell @ inputs).reshape(2, 4, units, -1)
        gates = activations[:, :2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset, candidate, recurrent_term = activations.swapaxes(0, 1)
        candidate += reset * recurrent_term
        np.tanh(candidate, out=candidate)
        delta = candidate - state
        delta *= update
        state = np.add(state, delta, out=delta)
        yield _StepCache(inputs, activations, state)


def _class_probabilities(weights: Weights, steps: Iterable[_StepCache]) -> np.ndarray:
    logits_by_direction = np.array([weights.readout @ step.state for step in steps])
    logits = logits_by_direction[:, 0] + logits_by_direction[::-1, 1]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return np.divide(logits, logits.sum(axis=1, keepdims=True), out=logits)


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (position, class, window), zeroed at padded positions."""
    return (
        _class_probabilities(weights, _run(weights, windows))
        * (windows != PADDING)[:, None]
    )


def loss_and_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy of all unpadded positions against their window's label, and its gradient."""
    units = weights.readout.shape[2]
    steps = list(_run(weights, windows))
    probabilities = _class_probabilities(weights, steps)
    loss_weights = ((windows != PADDING) / (windows != PADDING).sum()).astype(
        probabilities.dtype
    )
    one_hot = np.arange(weights.readout.shape[1])[:, None] == labels
    loss = -(loss_weights * np.log((probabilities * one_hot).sum(axis=1) + 1e-30)).sum()

    d_logits = _stack_bidirectional((probabilities - one_hot) * loss_weights[:, None])
    d_readout = (
        d_logits @ np.array([step.state for step in steps]).swapaxes(2, 3)
    ).sum(axis=0)
    d_cell = np.zeros_like(weights.cell)
    d_state = 0
    d_embedded = []
    for step, d_output in zip(
        reversed(steps), (weights.readout.swapaxes(1, 2) @ d_logits)[::-1]
    ):
        update, reset, candidate, recurrent_term = step.parts.swapaxes(0, 1)
        d_state = d_state + d_output
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = (
            d_state * (candidate - step.inputs[:, :units]) * 2 * update * (1 - update)
        )
        d_reset = d_candidate * recurrent_term * 2 * reset * (1 - reset)
        d_preactivations = np.concatenate(
            [d_update, d_reset, d_candidate, d_candidate * reset], axis=1
        )
        d_cell += d_preactivations @ step.inputs.swapaxes(1, 2)
        d_inputs = weights.cell.swapaxes(1, 2) @ d_preactivations
        d_state = d_state * (1 - update) + d_inputs[:, :units]
        d_embedded.append(d_inputs[:, units:])
    symbols = _stack_bidirectional(windows).ravel()
    grads_by_dim = np.moveaxis(np.array(d_embedded[::-1]), 2, 0)
    d_embedding = np.column_stack(
        [np.bincount(symbols, grad.ravel(), PADDING + 1) for grad in grads_by_dim]
    )
    return float(loss), Weights(
        d_embedding, d_cell * _build_weight_mask(units, len(grads_by_dim)), d_readout
    )


def fit(
    windows: np.ndarray, labels: np.ndarray, settings: GruSettings, seed: int
) -> Weights:
    """Train on windows and their zero-based class labels. Batches sample every class with equal probability."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    weights = init_weights(len(class_counts), settings, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    sampling_probabilities = 1 / class_counts[labels] / len(class_counts)
    batches = rng.choice(
        len(labels), (settings.steps, settings.batch), p=sampling_probabilities
    )
    for step, batch in enumerate(batches, start=1):
        _, grads = loss_and_gradient(weights, windows[:, batch], labels[batch])
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads))
        learning_rate = settings.learning_rate * min(
            1, 2 * (1 - (step - 1) / settings.steps)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            clipped_grad = grad / max(grad_norm, 1)
            first_moment += 0.1 * (clipped_grad - first_moment)
            second_moment += 0.01 * (clipped_grad**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return weights
