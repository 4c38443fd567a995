"""Predicting words from the words before them: hashed-context bit predictors, mixed by gated weights.

Frequent words are the leaves of a binary tree, frequent ones near the root, and one more leaf stands for all
others. A word is predicted bit by bit along its path, so the probabilities of all leaves add up to one. At each node
the word frequencies give a first opinion; counts of the turns taken there after the same last word and
after the same two last words give further ones. A logistic mixer weighs them, with a set of
weights for each degree of experience that the contexts have. While a document is read, its own errors shift
the weights after every block of words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

#: Each context hashes into this many pairs of counts, whatever the size of the corpus.
SLOT_BITS = 20
CONTEXTS = 2
GATES = 16
#: Words after which a document's errors shift its weights.
BLOCK = 32
#: Words learned from at once, and words read at once.
STEP_WORDS, READ_WORDS = 40_000, 100_000
#: Words whose bits fit into a processor's cache.
PIECE_WORDS = 8_000
#: Turns that the opinion of a shorter context counts for in a longer one.
BACKING = 2.0
#: How fast weights follow the errors, over all text and within a document.
RATE, OWN_RATE = 0.2, 0.004

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordTree:
    """A binary code for ``counts`` of frequent words; the last leaf stands for ``others``."""

    def __init__(self, counts: list[int], others: float):
        weights = [*map(float, counts), float(others)]
        leaves = self.leaves = len(weights)
        heap = [(weight, node) for node, weight in enumerate(weights)]
        heapq.heapify(heap)
        parent, turn = np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int8)
        odds = np.zeros(leaves, np.float32)
        for node in range(leaves, 2 * leaves - 1):
            (zero, left), (one, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left] = parent[right] = node
            turn[right] = 1
            odds[node - leaves] = np.log((one + 0.5) / (zero + 0.5))
            heapq.heappush(heap, (zero + one, node))
        #: Log-odds of the second turn at each inner node, by word frequency.
        self.odds = odds
        #: Second turns that this opinion counts for in a context.
        self.backing = (BACKING / (1 + np.exp(-odds))).astype(np.float32)
        root, at, leaf = 2 * leaves - 2, np.arange(leaves), np.arange(leaves)
        steps = []
        while True:
            leaf, at = leaf[at != root], at[at != root]
            if not len(at):
                break
            steps.append((leaf, parent[at] - leaves, turn[at]))
            at = parent[at]
        owner = np.concatenate([s[0] for s in steps]) if steps else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        self.lengths = np.bincount(owner, minlength=leaves)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.nodes = np.concatenate([s[1] for s in steps])[order] if steps else np.zeros(0, np.int32)
        self.turns = np.concatenate([s[2] for s in steps])[order] if steps else np.zeros(0, np.int8)

    def paths(self, leaves: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node and the turn taken there for each bit of all ``leaves``, whose codes have ``lengths`` and add up to ``ends``."""
        at = np.arange(ends[-1]) + np.repeat(self.starts[leaves] - ends + lengths, lengths)
        return self.nodes[at], self.turns[at]


def _contexts(words: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A hash of each context of every word; before a document's first word stand words of their own."""
    last = np.where(place > 0, np.roll(words, 1), -1).astype(np.int64).view(np.uint64)
    before = np.where(place > 1, np.roll(words, 2), -2).astype(np.int64).view(np.uint64)
    return np.stack([(last + np.uint64(3)) * _SPREAD, (last * _SPREAD + before + np.uint64(5)) * _SPREAD])


def _steps(place: np.ndarray, size: int) -> Iterator[slice]:
    """Cuts of about ``size`` words that never cut a block."""
    starts = np.append(np.flatnonzero(place % BLOCK == 0), len(place))
    at = 0
    while at < len(place):
        end = int(starts[np.searchsorted(starts, at + size)]) if at + size < len(place) else len(place)
        yield slice(at, end)
        at = end


def _chance(odds: np.ndarray) -> np.ndarray:
    """The chance of a one by its log-odds, which are overwritten."""
    np.clip(odds, -14, 14, out=odds)
    np.exp(np.negative(odds, out=odds), out=odds)
    odds += 1
    return np.reciprocal(odds, out=odds)


class WordMixer:
    """Turn counts of every context, and the weights by which they are mixed."""

    def __init__(self, tree: WordTree, seen: np.ndarray | None = None, weights: np.ndarray | None = None):
        self.tree = tree
        self.seen = np.zeros((CONTEXTS, 2 << SLOT_BITS), np.float32) if seen is None else seen.reshape(CONTEXTS, -1)
        self.weights = np.repeat(np.array([[1], [0.4], [0.4]], np.float32), GATES, axis=1) if weights is None else weights
        self.steps = 0

    def _slots(self, contexts: np.ndarray, lengths: np.ndarray, node: np.ndarray) -> list[np.ndarray]:
        """Where each context keeps its counts of the turns at every node."""
        spread, slots = node.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9), []
        for context in contexts:
            hashed = np.repeat(context, lengths)
            hashed ^= spread
            hashed *= _SPREAD
            hashed >>= np.uint64(64 - SLOT_BITS)
            slots.append(hashed.view(np.int64))
        return slots

    def _opinions(self, slots: list[np.ndarray], node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds by frequency and what each context adds to them, and the gate."""
        opinions, gate = np.empty((CONTEXTS + 1, len(node)), np.float32), np.zeros(len(node), np.int8)
        first = opinions[0] = self.tree.odds.take(node)
        ones_before = self.tree.backing.take(node)
        zeros_before = np.float32(BACKING) - ones_before
        for k in range(CONTEXTS):
            seen = self.seen[k].view(np.complex64).take(slots[k])
            zeros, ones = seen.real, seen.imag
            turns = zeros + ones
            # Experience grows by a level at 1, 3 and 7 turns.
            gate *= 4
            for level in (1, 3, 7):
                gate += turns >= level
            opinion = ones + ones_before
            opinion /= zeros + zeros_before
            np.log(opinion, out=opinion)
            np.subtract(opinion, first, out=opinions[k + 1])
        return opinions, gate.astype(np.int64)

    def learn(self, words: np.ndarray, place: np.ndarray) -> None:
        """Count the turns of all ``words`` (leaves) at their ``place`` in a document, and fit the weights to what came."""
        if self.tree.leaves == 1:
            return
        contexts = _contexts(words, place)
        for step in _steps(place, STEP_WORDS):
            leaves, behind = words[step], contexts[:, step]
            moves, size, counted = np.zeros((CONTEXTS + 1, GATES)), np.full(GATES, 1000), []
            for at in range(0, len(leaves), PIECE_WORDS):
                piece = slice(at, at + PIECE_WORDS)
                lengths = self.tree.lengths[leaves[piece]]
                node, turn = self.tree.paths(leaves[piece], lengths, np.cumsum(lengths))
                slots = self._slots(behind[:, piece], lengths, node)
                counted.append([2 * slots[k] + turn for k in range(CONTEXTS)])
                # Nothing is known of the first words, so weights can't be learned from them.
                if self.steps:
                    opinions, gate = self._opinions(slots, node)
                    error = turn - _chance(sum(self.weights[k].take(gate) * opinions[k] for k in range(CONTEXTS + 1)))
                    size += np.bincount(gate, minlength=GATES)
                    for k in range(CONTEXTS + 1):
                        moves[k] += np.bincount(gate, error * opinions[k], GATES)
            self.weights += (RATE * moves / size).astype(np.float32)
            for k in range(CONTEXTS):
                for turns in counted:
                    np.add.at(self.seen[k], turns[k], np.float32(1))
            self.steps += 1

    def log10_probability(self, words: np.ndarray, place: np.ndarray, document: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word (a leaf) at its ``place`` in its ``document`` (numbered from 0)."""
        total = np.zeros(len(words))
        if self.tree.leaves == 1:
            return total
        contexts = _contexts(words, place)
        own = np.zeros((CONTEXTS + 1, int(document.max(initial=-1)) + 1), np.float32)
        for step in _steps(place, READ_WORDS):
            # The first blocks of all documents come first, then the second ones.
            reader, block = document[step], place[step] // BLOCK
            starts = np.flatnonzero(np.append(True, reader[1:] != reader[:-1]))
            nth = block - np.repeat(block[starts], np.diff(np.append(starts, len(reader))))
            order = np.argsort(nth, kind="stable")
            leaves, reader, nth = words[step][order], reader[order], nth[order]
            lengths = self.tree.lengths[leaves]
            ends = np.cumsum(lengths)
            opinions, turn = np.empty((CONTEXTS + 1, ends[-1]), np.float32), np.empty(ends[-1], np.int8)
            odds, right = np.empty((2, ends[-1]), np.float32)
            behind = contexts[:, step][:, order]
            for at in range(0, len(leaves), PIECE_WORDS):
                piece = slice(at, at + PIECE_WORDS)
                bits = slice(ends[at] - lengths[at], ends[piece][-1])
                node, turn[bits] = self.tree.paths(leaves[piece], lengths[piece], ends[piece] - bits.start)
                views, gate = self._opinions(self._slots(behind[:, piece], lengths[piece], node), node)
                odds[bits] = sum(self.weights[k].take(gate) * views[k] for k in range(CONTEXTS + 1))
                opinions[:, bits] = views
            # A part is one document's block; parts of the same number are read together.
            first = np.flatnonzero(np.append(True, (reader[1:] != reader[:-1]) | (nth[1:] != nth[:-1])))
            begins, who = np.append((ends - lengths)[first], ends[-1]), reader[first]
            cuts = np.searchsorted(nth[first], np.arange(nth[-1] + 2)).tolist()
            for low, high in zip(cuts, cuts[1:]):
                bits, here, size = slice(begins[low], begins[high]), who[low:high], np.diff(begins[low:high + 1])
                views = opinions[:, bits]
                chance = _chance(odds[bits] + np.einsum("kn,kn->n", np.repeat(own[:, here], size, axis=1), views))
                right[bits] = chance
                own[:, here] += OWN_RATE * np.add.reduceat((turn[bits] - chance) * views, begins[low:high] - begins[low], axis=1)
            # How far the chance of a one lies from the turn's opposite is the chance of the turn.
            right = np.abs(right - (1 - turn))
            total[step.start + order] = np.log10(np.multiply.reduceat(right, ends - lengths, dtype=np.float64))
        return total
