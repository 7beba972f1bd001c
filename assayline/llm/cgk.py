"""Locality-sensitive hashing (LSH) for edit distance, with exact matching to verify collisions.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit determined by that symbol and the step decides whether to advance. Two walks
misaligned by an edit eventually realign, so a small edit distance becomes a small Hamming distance. Each LSH key
is a hash of a few sampled positions of the embedding.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from assayline.llm.ragged import HASH_STEP, lengths_to_bounds, mix64

KEYS_PER_WALK = 8
POSITIONS_PER_KEY = 4

_TRIALS = 600
_MAX_WALKS = 512


@dataclass(frozen=True)
class WalkHasher:
    """CGK hasher for windows of ``size`` symbols. Each walk has a random multiplier per step and positions to sample."""

    size: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int, rng: np.random.Generator) -> WalkHasher:
        # A walk advances with probability 1/2, so traversing a window takes about 2 * size steps.
        multipliers = rng.integers(
            2**64, size=(2 * size, n_walks), dtype=np.uint64
        ) | np.uint64(1)
        return cls(
            size,
            multipliers,
            rng.integers(2 * size, size=(POSITIONS_PER_KEY, n_walks, KEYS_PER_WALK)),
        )

    @classmethod
    def reaching(
        cls, recall: float, size: int, length: int, n_edits: int, seed: int = 0
    ) -> WalkHasher:
        """Add walks until the hasher reaches ``recall`` on random ``length``-symbol sequences with ``n_edits`` edits."""
        rng = np.random.default_rng([seed, size])
        originals = rng.integers(2**64, size=(_TRIALS, length), dtype=np.uint64)
        sequences = [
            *originals,
            *(_apply_random_edits(original, n_edits, rng) for original in originals),
        ]
        symbols = np.concatenate(sequences)
        bounds = lengths_to_bounds([len(sequence) for sequence in sequences])
        n_walks = 4
        while n_walks <= _MAX_WALKS:
            hasher = cls.draw(size, n_walks, rng)
            keys = hasher.keys(symbols, bounds[:-1], bounds[1:])
            if (keys[:_TRIALS] == keys[_TRIALS:]).any(axis=1).mean() >= recall:
                return hasher
            n_walks += n_walks // 2
        raise ValueError(
            f"{_MAX_WALKS} walks do not reach a recall of {recall}; allow fewer edits"
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one row of LSH keys per window. Walks are clamped to the last symbol of the window or sequence."""
        n_steps, n_walks = self.coins.shape
        last_positions = np.minimum(starts + self.size, ends) - 1
        positions = np.tile(starts, (n_walks, 1))
        embedded = np.empty((n_steps, n_walks, len(starts)), np.uint64)
        for step, multipliers in enumerate(self.coins):
            embedded[step] = symbols[positions]
            advance_bits = (embedded[step] * multipliers[:, None]) >> np.uint64(63)
            positions = np.minimum(
                positions + advance_bits.view(np.int64), last_positions
            )

        keys = mix64(np.arange(n_walks * KEYS_PER_WALK, dtype=np.uint64)).reshape(
            n_walks, KEYS_PER_WALK, 1
        )
        for sampled_steps in self.samples:
            keys = (
                keys * HASH_STEP + embedded[sampled_steps, np.arange(n_walks)[:, None]]
            )
        return keys.reshape(n_walks * KEYS_PER_WALK, len(starts)).T


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the earliest such match's end.

    Uses the bit-vector algorithm of Myers (1999), with integers as wide as the pattern.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        matches = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _apply_random_edits(
    sequence: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with ``n_edits`` random deletions, substitutions or insertions at distinct positions."""
    symbols = sequence.tolist()
    positions = np.sort(rng.choice(len(symbols), n_edits, replace=False))[::-1]
    for pos, op, new_symbol in zip(
        positions,
        rng.integers(3, size=n_edits),
        rng.integers(2**63, size=n_edits).tolist(),
    ):
        symbols[pos : pos + 1] = ([], [new_symbol], [symbols[pos], new_symbol])[op]
    return np.array(symbols, np.uint64)
