"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayline.llm.ragged import (
    HASH_STEP,
    lengths_to_bounds,
    ranges,
    mix64,
    sequence_hashes,
    segment_value_counts,
)
from assayline.llm.words import Words


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ASCII-lowercased ``width``-word shingles as sorted 64-bit hashes and their bounds.

    A text with fewer than ``width`` words is a single shingle, and a text without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts
    ngram_hashes = hashes
    for shift in range(1, width):
        ngram_hashes = ngram_hashes * HASH_STEP + np.roll(hashes, -shift)
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    shingles = ngram_hashes[ranges(words.bounds[:-1], shingle_counts)]
    bounds = lengths_to_bounds(shingle_counts)
    short_rows = np.flatnonzero((counts > 0) & (counts < width))
    shingles[bounds[short_rows]] = sequence_hashes(
        hashes, words.bounds[short_rows], counts[short_rows]
    )
    distinct, _, bounds = segment_value_counts(mix64(shingles), bounds)
    return distinct, bounds


class Signatures(NamedTuple):
    """Parallel arrays of each signature's set index, size band, part, hash and whether it covers no shingles."""

    sets: np.ndarray
    bands: np.ndarray
    parts: np.ndarray
    hashes: np.ndarray
    empty: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which any two sets with a Jaccard similarity of at least ``percent`` share a signature.

    Sets are grouped into size bands, and a pair belongs to the band of its smaller set, which bounds their Hamming
    distance ``k``. A band partitions all possible shingles into parts, and each part into ``cells``. A set has one
    signature for every leave-one-out subset of a part's cells: the hash of its shingles in those cells. It takes
    two differences to change all signatures of a part, and there are more than ``k / 2`` parts. ``slack`` adds
    extra parts so that a set's most frequent signatures can be pruned.
    """

    percent: int = 80
    cells: int = 3
    slack: float = 1.25

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.cells >= 2 and self.slack >= 1):
            raise ValueError(
                "percent must lie in 1..100, cells be at least 2 and slack at least 1"
            )

    @property
    def band_tops(self) -> list[int]:
        """The maximum set size in each band. Sizes grow fast enough that similar sets are at most one band apart."""
        max_sizes = [2]
        while max_sizes[-1] < 2**31:
            max_sizes.append(
                max(max_sizes[-1] * 3 // 2, -(-max_sizes[-1] * 100 // self.percent))
            )
        return max_sizes

    @property
    def band_parts(self) -> list[int]:
        """The number of parts in each band."""
        distances = (
            max_size * (100 - self.percent) // self.percent
            for max_size in self.band_tops
        )
        return [
            math.ceil(self.slack * (distance + 1) / 2) + 2 for distance in distances
        ]

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> Signatures:
        """Compute each set's signatures in its own band, and in the band below if that could hold a similar set."""
        sizes = np.diff(bounds)
        own_band, min_band = (
            np.searchsorted(self.band_tops, size)
            for size in (sizes, -(-sizes * self.percent // 100))
        )
        non_empty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(min_band < own_band)
        sets = np.concatenate([non_empty, cross_band])
        bands = np.concatenate([own_band[non_empty], min_band[cross_band]])

        cell_counts = np.array(self.band_parts)[bands] * self.cells
        cell_bounds = lengths_to_bounds(cell_counts)
        set_sizes = sizes[sets]
        set_shingles = shingles[ranges(bounds[sets], set_sizes)]
        cell_ids = (set_shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            cell_counts, set_sizes
        ) >> 31
        cell_sums = np.zeros(cell_bounds[-1], np.uint64)
        np.add.at(
            cell_sums, np.repeat(cell_bounds[:-1], set_sizes) + cell_ids, set_shingles
        )

        by_part = cell_sums.reshape(-1, self.cells)
        projections = (by_part.sum(axis=1, keepdims=True) - by_part).ravel()
        subsets = ranges(0, cell_counts)
        bands = np.repeat(bands, cell_counts)
        hashes = mix64(
            projections + (bands << 40 | subsets).view(np.uint64) * HASH_STEP
        )
        return Signatures(
            np.repeat(sets, cell_counts),
            bands,
            subsets // self.cells,
            hashes,
            projections == 0,
        )
