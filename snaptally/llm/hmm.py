"""Batched, scaled forward-backward algorithm for hidden Markov models."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from snaptally.llm.batches import lengths_to_offsets


class Hmm(NamedTuple):
    """Probabilities or counts: ``start[s]``, ``transition[s, next]`` and ``emission[s, symbol]``.

    Methods take sequences as their concatenated ``symbols`` and their ``lengths``, all positive.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        totals = np.zeros(len(lengths))
        for sequence_indices, _, _, scales in self._forward(symbols, lengths):
            totals[sequence_indices] += np.log10(scales)
        return totals

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> Hmm:
        """Return the expected start, transition and emission counts given the sequences."""
        _, observations, state_probs, _ = zip(*self._forward(symbols, lengths))
        transition_sums = np.zeros_like(self.transition)
        # The backward pass converts filtered probabilities to smoothed posteriors in place.
        for current_probs, next_probs in zip(state_probs[-2::-1], state_probs[:0:-1]):
            active_probs = current_probs[:, : next_probs.shape[1]]
            posterior_ratio = next_probs / (self.transition.T @ active_probs)
            transition_sums += active_probs @ posterior_ratio.T
            active_probs *= self.transition @ posterior_ratio
        observations, symbol_count = (
            np.concatenate(observations),
            self.emission.shape[1],
        )
        emission_counts = [
            np.bincount(observations, probs, symbol_count)
            for probs in np.hstack(state_probs)
        ]
        return Hmm(
            state_probs[0].sum(axis=1),
            transition_sums * self.transition,
            np.stack(emission_counts),
        )

    def _forward(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield active sequence indices, symbols, filtered probabilities and scales per position.

        Each scale is the probability of a symbol given the preceding ones. Normalizing by it
        prevents the state probabilities from underflowing, regardless of sequence length.
        """
        longest_first = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        emission_by_symbol = np.ascontiguousarray(self.emission.T)
        predicted = np.repeat(self.start[:, None], len(lengths), axis=1)
        for position, count in enumerate(active_counts):
            observations = symbols[starts[:count] + position].astype(np.intp)
            filtered = np.multiply(
                predicted[:, :count],
                emission_by_symbol.take(observations, axis=0).T,
                order="C",
            )
            scales = filtered.sum(axis=0)
            filtered *= 1 / scales
            predicted = self.transition.T @ filtered
            yield longest_first[:count], observations, filtered, scales
