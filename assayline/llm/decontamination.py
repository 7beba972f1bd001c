"""Detect benchmark contamination in documents, including approximate matches.

Every item-sized window of a document is a candidate match. Windows are embedded with CGK random walks and looked up
in an LSH index of the items, using enough walks to reach the target recall. Each collision is then verified by exact
edit distance. A window is skipped only if it provably shares too few bigrams with the benchmark to be a match.

The benchmark is sent to tasks in blocks of bounded size, with one corpus scan per block. No document text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.cgk import WalkHasher, find_best_match
from assayline.llm.frames import broadcast_if_small
from assayline.llm.ragged import HASH_STEP, lengths_to_bounds, parent_indices, ranges
from assayline.llm.words import Words, limit_arrow_batches, slice_batches
from assayline.sources.folders import materialise, create_scratch_folder

BLOCK_BYTES = 2 * 2**20

# Items are grouped by the largest window size that fits within them. Longer items are split into segments, at
# least one of which has no more than its proportional share of the edits (pigeonhole principle).
_WINDOW_SIZES = np.array([1, 2, 3, 4, 5, 7, 9, 12, 15, 19, 24, 30, 38, 48])
_MAX_SEGMENT_WORDS = 60

_PAIR_TABLE_BITS = 22
_WINDOWS_PER_BATCH = 256
_MATCH_SCHEMA = "doc_id long, item_id long, edits long, end_word long"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item.

    Word comparison ignores case and ASCII punctuation. A match is a document span that differs from the item by at
    most ``edit_percent`` word insertions, deletions and substitutions per hundred item words. Exact matches are
    always found; matches with that many random edits are found with probability at least ``recall``.
    Items shorter than ``min_words`` words are treated as common phrases and never match.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50 and 0 < self.recall <= 1 and self.min_words >= 1
        ):
            raise ValueError(
                "edit_percent must lie in 0..49, recall in (0, 1] and min_words be at least 1"
            )

    def edits(self, n_words: np.ndarray | int) -> np.ndarray | int:
        return n_words * self.edit_percent // 100


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, item_id, edits, end_word`` for each document and ``benchmark (item_id, text)`` item it contains.

    ``edits`` is the edit distance of the best match found and ``end_word`` is its exclusive end offset in words. Ties
    go to the earliest match. Null and empty texts on either side never match. Duplicate items count once, duplicate
    documents produce duplicate rows, null ids are passed through and other columns are ignored.
    """
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    n_blocks = (
        benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    output_dir = create_scratch_folder(spark, "contamination")
    for block in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        index = _ItemIndex(items.filter(in_block).toArrow(), config)
        texts.mapInArrow(index.search, _MATCH_SCHEMA).write.mode("append").parquet(
            output_dir
        )
    return spark.read.schema(_MATCH_SCHEMA).parquet(output_dir)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop contaminated documents, keeping all columns. Rows with the same id (including null) are dropped together."""
    matched_ids = materialise(
        find_contamination(documents, benchmark, config).select("doc_id").distinct(),
        "tainted",
    )
    return documents.join(
        broadcast_if_small(matched_ids),
        documents["doc_id"].eqNullSafe(matched_ids["doc_id"]),
        "left_anti",
    )


@dataclass(frozen=True)
class _WindowSizeIndex:
    """LSH index for one window size: the sorted keys, each key's segment, and each segment's item and offset."""

    bit: np.uint16
    reach: int
    fewest_pairs: int
    hasher: WalkHasher
    keys: np.ndarray
    pieces: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class _ItemIndex:
    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        words = _tokenize_normalized(items["text"])
        self.matching = config
        self.item_ids = items["item_id"].to_pylist()
        self.symbols = words.hashes()
        self.bounds = words.bounds

        n_segments = np.where(
            words.counts >= config.min_words, -(-words.counts // _MAX_SEGMENT_WORDS), 0
        )
        item_idx = parent_indices(n_segments)
        segment_idx = ranges(0, n_segments)
        offsets, ends = (
            words.counts[item_idx] * (segment_idx + side) // n_segments[item_idx]
            for side in (0, 1)
        )
        size_classes = np.searchsorted(_WINDOW_SIZES, ends - offsets, side="right") - 1

        # Map each bigram hash to a bitmask of the size classes that contain it.
        self.pair_table = np.zeros(2**_PAIR_TABLE_BITS, np.uint16)
        self.classes = []
        for size_class in np.unique(size_classes).tolist():
            in_class = size_classes == size_class
            self._add_class(
                size_class,
                item_idx[in_class],
                offsets[in_class],
                (ends - offsets)[in_class],
            )

    def _add_class(
        self,
        size_class: int,
        items: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        starts = self.bounds[items] + offsets
        edits = self.matching.edits(lengths)
        bit = np.uint16(1 << size_class)
        self.pair_table[_bigram_slots(self.symbols)[ranges(starts, lengths - 1)]] |= bit
        worst_case = np.argmax(edits / lengths)
        hasher = WalkHasher.reaching(
            self.matching.recall,
            int(_WINDOW_SIZES[size_class]),
            lengths[worst_case],
            edits[worst_case],
        )
        ends = starts + lengths
        keys = np.vstack(
            [
                hasher.keys(self.symbols, starts[batch], ends[batch])
                for batch in _batch_slices(len(starts))
            ]
        )
        order = np.argsort(keys, axis=None)
        segments = (order // keys.shape[1]).astype(np.int32)

        # Each edit removes at most two bigrams and adds at most one word.
        max_span = int((lengths + edits - 1).max())
        min_bigrams = int((lengths - 1 - 2 * edits).min())
        self.classes.append(
            _WindowSizeIndex(
                bit,
                max_span,
                min_bigrams,
                hasher,
                keys.ravel()[order],
                segments,
                items,
                offsets,
            )
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _tokenize_normalized(batch["text"])
            symbols = words.hashes()
            candidates = np.unique(
                np.vstack(
                    [np.empty((0, 3), np.int64), *self._collisions(words, symbols)]
                ),
                axis=0,
            )
            matches = []
            for (row, item_idx), group in groupby(
                candidates.tolist(), itemgetter(0, 1)
            ):
                text = symbols[words.bounds[row] : words.bounds[row + 1]]
                if match := self._verify(
                    item_idx, text, [start for _, _, start in group]
                ):
                    matches.append(
                        (batch["doc_id"][row].as_py(), self.item_ids[item_idx], *match)
                    )
            if matches:
                columns = [pa.array(column, pa.int64()) for column in zip(*matches)]
                yield pa.record_batch(
                    columns, ["doc_id", "item_id", "edits", "end_word"]
                )

    def _collisions(self, words: Words, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of LSH candidates as rows of (document index, item index, estimated start offset in words)."""
        bigram_masks = self.pair_table[_bigram_slots(symbols)]
        for index in self.classes:
            rows, starts = _find_candidate_windows(
                bigram_masks & index.bit > 0,
                words.bounds,
                index.reach,
                index.fewest_pairs,
            )
            for batch in _batch_slices(len(starts)):
                keys = index.hasher.keys(
                    symbols, starts[batch], words.bounds[rows[batch] + 1]
                )
                lo, hi = (
                    np.searchsorted(index.keys, keys.ravel(), side)
                    for side in ("left", "right")
                )
                segments = index.pieces[ranges(lo, hi - lo)]
                windows = parent_indices(hi - lo) // keys.shape[1]
                windows, segments = np.divmod(
                    np.unique(windows * len(index.items) + segments), len(index.items)
                )
                row = rows[batch][windows]
                start = starts[batch][windows] - index.offsets[segments]
                yield np.column_stack(
                    [row, index.items[segments], start - words.bounds[row]]
                )

    def _verify(
        self, item_idx: int, text: np.ndarray, starts: list[int]
    ) -> tuple[int, int] | None:
        """Return ``(edits, end)`` for the best match near the ascending ``starts``, or None if over the edit limit."""
        pattern = self.symbols[
            self.bounds[item_idx] : self.bounds[item_idx + 1]
        ].tolist()
        max_edits = self.matching.edits(len(pattern))
        margin = max_edits + min(len(pattern), _MAX_SEGMENT_WORDS)
        regions: list[list[int]] = []
        for start in starts:
            if not regions or start - margin > regions[-1][1]:
                regions.append([max(start - margin, 0), 0])
            regions[-1][1] = start + len(pattern) + margin
        matches = (
            (lo, *find_best_match(pattern, text[lo:hi].tolist())) for lo, hi in regions
        )
        edits, end = min((edits, lo + end) for lo, edits, end in matches)
        return (edits, end) if edits <= max_edits else None


def _tokenize_normalized(texts: pa.Array | pa.ChunkedArray) -> Words:
    def is_separator(data: np.ndarray) -> np.ndarray:
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        return ~(is_letter | is_digit) & (data < 0x80)

    return Words.of(
        pa.array(
            [text and text.casefold() for text in texts.to_pylist()], pa.large_string()
        ),
        is_separator,
    )


def _bigram_slots(symbols: np.ndarray) -> np.ndarray:
    return (
        (symbols * HASH_STEP + np.roll(symbols, -1)) >> np.uint64(64 - _PAIR_TABLE_BITS)
    ).view(np.int64)


def _find_candidate_windows(
    is_known_bigram: np.ndarray, bounds: np.ndarray, span: int, min_bigrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and start offset of each window with at least ``min_bigrams`` known bigrams in the next ``span``."""
    prefix_sums = lengths_to_bounds(np.append(is_known_bigram, np.zeros(span, bool)))
    starts = np.flatnonzero(
        prefix_sums[span : span + bounds[-1]] - prefix_sums[: bounds[-1]] >= min_bigrams
    )
    rows = np.searchsorted(bounds, starts, side="right") - 1
    within_text = (
        prefix_sums[np.minimum(starts + span, bounds[rows + 1] - 1)]
        - prefix_sums[starts]
        >= min_bigrams
    )
    return rows[within_text], starts[within_text]


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOWS_PER_BATCH)
        for start in range(0, count, _WINDOWS_PER_BATCH)
    )
