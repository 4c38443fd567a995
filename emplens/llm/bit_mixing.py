"""A byte model of words: hashed-context bit predictors, mixed by gated weights and refined.

Each byte of a word is predicted bit by bit, most significant first. Counts of zeros and ones
under several hashed contexts (the last one to four bytes of the word) give one opinion each. A logistic mixer weighs them, with a set of weights for each degree of
experience that the longer contexts have. A last table corrects what the mixer over- or
underrates. Words end in a space, so the probabilities of all words add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

#: Each context hashes into this many pairs of counts, whatever the size of the corpus.
SLOT_BITS = 20
CONTEXTS = 4
GATES = 32
#: Steps of the correcting table, which spans log-odds from -8 to 8.
STEPS = 33
PRIOR = 0.3
RATE = 0.3

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _bits(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits of all bytes: the slot under each context, and the bit."""
    flat = np.frombuffer(b"".join(word + b" " for word in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = np.arange(len(flat)) - starts
    contexts, last = np.zeros((CONTEXTS, len(flat)), np.uint64), np.zeros(len(flat), np.uint64)
    for back in range(1, CONTEXTS + 1):
        last = last | np.where(place >= back, np.roll(flat, back), np.uint64(0)) << np.uint64(8 * (back - 1))
        contexts[back - 1] = last
    contexts = (contexts + np.arange(1, CONTEXTS + 1, dtype=np.uint64)[:, None]) * _SPREAD
    for bit in reversed(range(8)):
        known = ((flat | np.uint64(256)) >> np.uint64(bit + 1)) * np.uint64(0xBF58476D1CE4E5B9)
        hashed = contexts ^ known
        hashed *= _SPREAD
        hashed >>= np.uint64(64 - SLOT_BITS)
        yield hashed.view(np.int64), (flat >> np.uint64(bit) & np.uint64(1)).view(np.int64)


def count_slots(words: list[bytes], counts: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Add to ``seen`` the zeros and ones in every slot of every context, for words that occur ``counts`` times."""
    weights = np.repeat(counts, np.fromiter(map(len, words), np.int64, len(words)) + 1).astype(np.float64)
    seen = np.zeros((CONTEXTS, 2 << SLOT_BITS)) if seen is None else seen
    for slots, bits in _bits(words):
        for context in range(CONTEXTS):
            np.add.at(seen[context], 2 * slots[context] + bits, weights)
    return seen


class Mixer:
    """Weights and correcting table over given slot counts."""

    def __init__(self, seen: np.ndarray, weights: np.ndarray | None = None, corrections: np.ndarray | None = None):
        self.seen = seen.reshape(CONTEXTS, -1, 2)
        self.weights = np.full((GATES, CONTEXTS), 1 / CONTEXTS) if weights is None else weights
        # Per gate and step: weight of ones and of all bits, starting from the step's own odds.
        centres = 1 / (1 + np.exp(-np.linspace(-8, 8, STEPS)))
        self.corrections = np.stack([np.tile(centres, GATES), np.ones(GATES * STEPS)]) if corrections is None else corrections

    @cached_property
    def _known(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds in every slot, and what the slots of the two longest contexts add to the gate."""
        return self._judged(self.seen[..., 0], self.seen[..., 1])

    @cached_property
    def _known_before(self) -> tuple[np.ndarray, np.ndarray]:
        """The same for every slot and bit, with that bit taken out once, as if its word had not been seen yet."""
        zeros, ones = self.seen[..., 0], self.seen[..., 1]
        parts = [self._judged(np.maximum(zeros - (1 - bit), 0), np.maximum(ones - bit, 0)) for bit in (0, 1)]
        return tuple(np.stack(pair, axis=-1).reshape(len(pair[0]), -1) for pair in zip(*parts))

    @staticmethod
    def _judged(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        level = np.log2(1 + zeros[2:] + ones[2:])
        gate = np.stack([np.minimum(level[0] / 3, 3).astype(np.int8), np.minimum(level[1], 7).astype(np.int8) * 4])
        return np.log((ones + PRIOR) / (zeros + PRIOR)).astype(np.float32), gate

    def _mix(self, known: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Opinions ``known`` at the places ``at`` of each context, the gate, the step of the correcting table and the mixed chance of a one."""
        opinions = [known[0][context].take(at[context]) for context in range(CONTEXTS)]
        gate = (known[1][0].take(at[2]) + known[1][1].take(at[3])).astype(np.int64)
        odds = sum(weights.take(gate) * opinion for weights, opinion in zip(self.weights.T.astype(np.float32), opinions))
        step = gate * STEPS + np.rint((np.clip(odds, -8, 8) + 8) * ((STEPS - 1) / 16)).astype(np.int64)
        return opinions, gate, step, 1 / (1 + np.exp(-np.clip(odds, -12, 12)))

    def learn(self, words: list[bytes], counts: np.ndarray) -> None:
        """One online step per bit: predict, then move the weights and the corrections towards what came."""
        weight = np.repeat(counts, np.fromiter(map(len, words), np.int64, len(words)) + 1).astype(np.float32)
        for slots, bits in _bits(words):
            opinions, gate, step, chance = self._mix(self._known_before, 2 * slots + bits)
            error = (bits.astype(np.float32) - chance) * weight
            came = np.stack([np.bincount(step, weight * bits, GATES * STEPS), np.bincount(step, weight, GATES * STEPS)])
            total = np.maximum(came[1].reshape(GATES, STEPS).sum(axis=1), 1e-9)
            for context in range(CONTEXTS):
                self.weights[:, context] += RATE * np.bincount(gate, error * opinions[context], GATES) / total
            self.corrections += came

    def log10_probability(self, words: list[bytes]) -> np.ndarray:
        """log10 of the probability of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        refined = (self.corrections[0] / self.corrections[1]).astype(np.float32)
        right = np.ones(int(lengths.sum()))
        for slots, bits in _bits(words):
            _, _, step, chance = self._mix(self._known, slots)
            chance = np.clip((chance + refined.take(step)) / 2, 1e-6, 1 - 1e-6)
            right *= np.where(bits, chance, 1 - chance)
        return np.add.reduceat(np.log10(right), np.cumsum(lengths) - lengths)
