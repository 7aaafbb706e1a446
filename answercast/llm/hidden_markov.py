"""Forward-backward recursions for a hidden Markov model, vectorized over many sequences.

Sequences are stored in time-major order, longest first, so one matrix product advances all active
sequences. Each step's forward vector is scaled to sum to 1, and the scaling factors give the likelihood.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from answercast.llm.batches import lengths_to_offsets, slice_by_size, concat_ranges

# Approximate limit on the forward values (steps times states) held in memory per batch.
_MAX_BATCH_VALUES = 1 << 22
# Pseudocounts per state, which keep every probability positive.
_PRIOR_TRANSITIONS = 1.0
_PRIOR_EMISSIONS_PER_SYMBOL = 0.5
_INITIAL_SELF_TRANSITION_PROB = 0.95


class Parameters(NamedTuple):
    """Probabilities or expected counts for initial states, transitions (from, to) and emissions (symbol, state)."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def flattened(self) -> np.ndarray:
        """Concatenate all values into a single vector."""
        return np.concatenate([part.ravel() for part in self])

    def refilled(self, values: np.ndarray) -> "Parameters":
        """Reshape a flat vector into parameters with this instance's shapes. The inverse of `flattened`."""
        parts = np.split(values, lengths_to_offsets([part.size for part in self])[1:-1])
        return Parameters(
            *(new.reshape(old.shape) for new, old in zip(parts, self, strict=True))
        )


def initial_parameters(unigram: np.ndarray, num_states: int, seed: int) -> Parameters:
    """Initialize sticky states with randomly perturbed unigram emissions, which soon specialise on co-occurring symbols."""
    emission = unigram[:, None] * np.random.default_rng(seed).gamma(
        2.0, size=(len(unigram), num_states)
    )
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    return Parameters(
        np.full(num_states, 1 / num_states), transition, emission / emission.sum(axis=0)
    )


def m_step(counts: Parameters, unigram: np.ndarray) -> Parameters:
    """Normalize expected counts into probabilities, smoothing sparse emissions toward the unigram distribution."""
    start, transition = (
        part + _PRIOR_TRANSITIONS / len(counts.start) for part in counts[:2]
    )
    emission = (
        counts.emission + _PRIOR_EMISSIONS_PER_SYMBOL * len(unigram) * unigram[:, None]
    )
    totals = start.sum(), transition.sum(axis=1, keepdims=True), emission.sum(axis=0)
    return Parameters(*map(np.divide, (start, transition, emission), totals))


def log10_likelihoods(
    model: Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 probability of each sequence, summed over all state paths. Sequences must be non-empty."""
    indices, steps = _time_major_layout(offsets[:-1], np.diff(offsets))
    scales = np.empty(len(symbols))
    for step, _, scale in _forward(model, symbols[indices], steps):
        scales[indices[step]] = scale
    return np.add.reduceat(np.log10(scales, out=scales), offsets[:-1])


def expected_counts(
    model: Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> Parameters:
    """Run the E step of Baum-Welch. Single precision is sufficient for counts and halves the memory traffic."""
    counts = Parameters(*map(np.zeros_like, model))
    model = Parameters(*(part.astype(np.float32) for part in model))
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths)
    for batch in slice_by_size(
        lengths[by_length], _MAX_BATCH_VALUES // len(model.start)
    ):
        indices, steps = _time_major_layout(
            offsets[by_length[batch]], lengths[by_length[batch]]
        )
        _accumulate_counts(counts, model, symbols[indices].astype(np.intp), steps)
    return counts


def _time_major_layout(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[slice]]:
    """Return the symbol indices in time-major order, and the slice of those indices for each time step."""
    active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    indices = starts[np.argsort(-lengths, kind="stable")][
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ]
    indices += np.repeat(np.arange(len(active_counts)), active_counts)
    return indices, [
        slice(*bounds)
        for bounds in pairwise(lengths_to_offsets(active_counts).tolist())
    ]


def _forward(
    model: Parameters, symbols: np.ndarray, steps: list[slice]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Run the forward pass, yielding each step's slice, scaled forward vectors and scaling factors."""
    predicted = model.start[None]
    ones = np.ones_like(model.start)
    for step in steps:
        forward = model.emission.take(symbols[step], axis=0)
        forward *= predicted[: len(forward)]
        scale = forward.dot(ones)
        forward /= scale[:, None]
        yield step, forward, scale
        predicted = forward.dot(model.transition)


def _accumulate_counts(
    counts: Parameters, model: Parameters, symbols: np.ndarray, steps: list[slice]
) -> None:
    posterior = np.empty((len(symbols), len(model.start)), np.float32)
    scales = np.empty((len(symbols), 1), np.float32)
    for step, forward, scale in _forward(model, symbols, steps):
        posterior[step], scales[step, 0] = forward, scale

    # The backward pass converts forward vectors to posteriors and scaled emissions to messages, both in place.
    messages = model.emission.take(symbols, axis=0)
    messages /= scales
    transition_weights = np.zeros_like(counts.transition)
    transition_t = model.transition.T.copy()
    for step, prev_step in pairwise(reversed(steps)):
        message = messages[step]
        prev_active = slice(prev_step.start, prev_step.start + step.stop - step.start)
        transition_weights += posterior[prev_active].T.dot(message)
        backward = message.dot(transition_t)
        posterior[prev_active] *= backward
        messages[prev_active] *= backward

    counts.start[:] += posterior[steps[0]].sum(axis=0, dtype=float)
    counts.transition[:] += transition_weights * model.transition
    for state in range(len(model.start)):
        counts.emission[:, state] += np.bincount(
            symbols, posterior[:, state], len(counts.emission)
        )
