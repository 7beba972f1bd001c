"""Vectorised word splitting and hashing that avoids allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from assayline.llm.ragged import (
    HASH_STEP,
    lengths_to_bounds,
    ranges,
    mix64,
    segment_sums,
)

# Texts are processed in slices of about this size to bound task memory. A single longer text is never split.
SLICE_BYTES = 2**20
ARROW_BATCH_BYTES = 4 * SLICE_BYTES

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words, where word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``i`` covers the words ``bounds[i]:bounds[i + 1]`` and the UTF-8 bytes ``offsets[i]:offsets[i + 1]``, the
    last of which is an appended line feed. A null text is treated as empty.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_white_space,
    ) -> Words:
        empty, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        offsets = lengths_to_bounds(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        transitions = np.flatnonzero(np.diff(is_separator(data), prepend=True))
        starts = transitions[0::2].copy()
        ends = transitions[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        block_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(
            block_starts: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return mix64(
                (
                    block_view[block_starts]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
                + remaining_bytes.view(np.uint64) * HASH_STEP
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_indices] - 1) // 8
        block_starts = np.repeat(
            self.starts[long_indices], n_extra_blocks
        ) + 8 * ranges(1, n_extra_blocks)
        hashes[long_indices] += segment_sums(
            hash_blocks(
                block_starts,
                np.repeat(self.ends[long_indices], n_extra_blocks) - block_starts,
            ),
            lengths_to_bounds(n_extra_blocks),
        )
        return hashes

    def spelled(self, word_indices: np.ndarray) -> str:
        """Concatenate the selected words into a string, prefixing each with a space."""
        lengths = self.ends[word_indices] - self.starts[word_indices] + 1
        text_bytes = self.data[ranges(self.starts[word_indices] - 1, lengths)]
        text_bytes[lengths_to_bounds(lengths)[:-1]] = ord(" ")
        return text_bytes.tobytes().decode()


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split all rows into consecutive slices. A slice may exceed ``limit``, but by less than its last row's size."""
    split_points = np.flatnonzero(np.diff(lengths_to_bounds(sizes)[:-1] // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to about ``limit`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], limit)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures it.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of a text column and any further columns."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], limit)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)
