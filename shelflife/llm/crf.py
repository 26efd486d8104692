"""A linear-chain conditional random field (CRF), vectorised across sequences."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from shelflife.llm.batches import lengths_to_offsets, positions_within_runs

# Approximate segment length, in tokens, when a very long sequence is split for decoding.
_STRETCH = 256
# Tokens of context on each side, within the same sequence, used to verify a split point.
JOINT_CONTEXT_SIZE = 8


class Lattice:
    """Token sequences packed in time-major order: all first tokens, all second tokens, and so on.

    Within a position, sequences are sorted by descending length, so each step is a pair of slices
    and needs no padding. ``features`` has one row per template and one column per token.
    """

    def __init__(self, features: np.ndarray, lengths: np.ndarray) -> None:
        positions = positions_within_runs(lengths)
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        starts = lengths_to_offsets(np.bincount(positions))
        self.slots = starts[positions] + np.repeat(length_rank, lengths)
        self.tokens = np.empty_like(self.slots)
        self.tokens[self.slots] = np.arange(len(positions))
        self.features = features.take(self.tokens, axis=1)
        self._starts = starts.tolist()

    def steps(self, backward: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned slices of the previous and current tokens for each time step."""
        positions = range(1, len(self._starts) - 1)
        for position in reversed(positions) if backward else positions:
            prev_start, start, end = self._starts[position - 1 : position + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


class LinearChainCRF:
    """A CRF with per-label feature weights and label-to-label transition weights."""

    def __init__(self, features: int, labels: int) -> None:
        self.weights = np.zeros((features, labels), np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)

    def _emissions(self, lattice: Lattice) -> np.ndarray:
        scores = self.weights.take(lattice.features[0], axis=0)
        for features in lattice.features[1:]:
            scores += self.weights.take(features, axis=0)
        return np.ascontiguousarray(scores.T)

    def joints(self, features: np.ndarray, start: int, end: int) -> np.ndarray:
        """Find split points: sampled tokens in a range that have label 0 on every optimal path.

        An upper bound on each label's score margin over label 0 is propagated to the token from
        both sides, starting from the worst case. If all margins are negative, the token's label is
        independent of the rest of the sequence, so segments between splits can be decoded alone.
        """
        indices = np.arange(
            start + JOINT_CONTEXT_SIZE, end - JOINT_CONTEXT_SIZE, JOINT_CONTEXT_SIZE
        )

        def emission_margin(offset: int) -> np.ndarray:
            scores = self.weights[features[:, indices + offset]].sum(axis=0)
            return scores - scores[:, :1]

        def bound_margin(direction: int, transitions: np.ndarray) -> np.ndarray:
            margin = (transitions - transitions[:, :1]).max(axis=0)
            for distance in reversed(range(1, JOINT_CONTEXT_SIZE)):
                paths = (margin + emission_margin(direction * distance))[
                    :, :, None
                ] + transitions
                margin = paths.max(axis=1) - transitions[0, 0]
                margin[:, 0] = 0
            return margin

        margin = (
            bound_margin(-1, self.transitions)
            + emission_margin(0)
            + bound_margin(1, self.transitions.T)
        )
        return indices[(margin[:, 1:] < 0).all(axis=1)]

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run :meth:`viterbi`, splitting very long sequences into segments decoded as a batch."""
        offsets = lengths_to_offsets(lengths)
        long_seqs = np.flatnonzero(lengths > 8 * _STRETCH)
        if not len(long_seqs):
            return self.viterbi(Lattice(features, lengths))
        candidates = np.concatenate(
            [self.joints(features, *offsets[i : i + 2]) for i in long_seqs]
        )
        splits = candidates[np.diff(candidates // _STRETCH, prepend=-1) > 0]
        # Duplicate each split token: it ends one segment and starts the next.
        tokens = np.insert(np.arange(lengths.sum()), splits, splits)
        starts = np.union1d(
            tokens.searchsorted(offsets), tokens.searchsorted(splits) + 1
        )
        labels = np.empty(lengths.sum(), np.int64)
        labels[tokens] = self.viterbi(Lattice(features[:, tokens], np.diff(starts)))
        return labels

    def viterbi(self, lattice: Lattice) -> np.ndarray:
        """Return the most likely labels for each sequence, in the original token order."""
        scores = self._emissions(lattice)
        transitions = self.transitions[:, :, None]
        for prev, curr in lattice.steps():
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
        labels = scores.argmax(axis=0)
        for prev, curr in lattice.steps(backward=True):
            labels[prev] = (scores[:, prev] + self.transitions[:, labels[curr]]).argmax(
                axis=0
            )
        return labels[lattice.slots]

    def gradients(
        self, lattice: Lattice, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the weights and transitions.

        Each is the expected counts, computed by forward-backward, minus the observed counts.
        """
        emissions = self._emissions(lattice).astype(float)
        potential = np.exp(emissions - emissions.max(axis=0))
        exp_transitions = np.exp(self.transitions.astype(float))
        forward = potential.copy()
        backward = np.ones_like(potential)
        for prev, curr in lattice.steps():
            forward[:, curr] *= exp_transitions.T @ forward[:, prev]
            forward[:, curr] /= forward[:, curr].sum(axis=0)

        one_hot = np.eye(len(exp_transitions))[:, labels[lattice.tokens]]
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in lattice.steps(backward=True):
            message = potential[:, curr] * backward[:, curr]
            message /= (forward[:, prev] * (exp_transitions @ message)).sum(axis=0)
            backward[:, prev] = exp_transitions @ message
            transition_grad += exp_transitions * (forward[:, prev] @ message.T)
            transition_grad -= one_hot[:, prev] @ one_hot[:, curr].T

        marginals = forward * backward
        errors = np.tile(
            marginals / marginals.sum(axis=0) - one_hot, len(lattice.features)
        )
        features = lattice.features.ravel()
        weight_grad = [
            np.bincount(features, error, len(self.weights)) for error in errors
        ]
        return np.transpose(weight_grad), transition_grad

    def train(
        self,
        batches: Sequence[tuple[Lattice, np.ndarray]],
        epochs: int,
        learning_rate: float = 0.5,
        l2_penalty: float = 0.002,
    ) -> None:
        """Maximise the L2-regularised log-likelihood of the labelled batches with AdaGrad."""
        parameters = (self.weights, self.transitions)
        sq_sums = [np.ones_like(param) for param in parameters]
        for lattice, labels in list(batches) * epochs:
            for param, sq_sum, grad in zip(
                parameters, sq_sums, self.gradients(lattice, labels)
            ):
                grad = grad + l2_penalty * param
                sq_sum += grad**2
                param -= learning_rate * grad / np.sqrt(sq_sum)
