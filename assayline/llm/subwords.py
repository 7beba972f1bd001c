"""Subword tokenization with a published byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from assayline.llm.ragged import lengths_to_bounds, ranges
from assayline.llm.words import Words

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_CACHED_IDS = 2**22

# Splits text before the BPE merges. Each word is prefixed with a single space, so no chunk spans two words.
# Merging takes quadratic time, so very long character runs are split into several chunks.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}{1,32}| ?\p{N}{1,32}| ?[^\s\p{L}\p{N}]{1,32}|\s"
)


class SubwordEncoder:
    """BPE encoder loaded from a merge-ranks file, by default ``VOCABULARY_FILE`` under ``$TOKENIZER_DIR``.

    Only the driver needs the file. Token ids are cached per word, and the cache is cleared once it holds more
    than ``remembered_ids`` ids. This bounds memory use without affecting the output.
    """

    def __init__(
        self, path: str | None = None, remembered_ids: int = MAX_CACHED_IDS
    ) -> None:
        lines = (
            Path(path or f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}")
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.end_id = max(ranks.values()) + 1
        self.size = self.end_id + 1
        self.id_type = np.min_scalar_type(self.size)
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._byte_counts = np.zeros(self.size, np.int64)
        self._byte_counts[list(ranks.values())] = [len(token) for token in ranks]
        self._remembered_ids = remembered_ids
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the bounds of each text.

        Words are ASCII-lowercased and prefixed with a space, and ``end_id`` is appended to each text.
        """
        words = Words.of(pc.ascii_lower(texts))
        return self.encode_words(words, words.hashes())

    def encode_words(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, for texts that are already lowercased, split and hashed."""
        dictionary_array = pa.array(word_hashes).dictionary_encode()
        codes = dictionary_array.indices.to_numpy()
        unique_hashes = dictionary_array.dictionary.to_numpy()
        word_indices = np.empty(len(unique_hashes), np.intp)
        cache_indices = np.empty(len(unique_hashes), np.intp)
        sort_order = np.argsort(unique_hashes)
        word_indices[codes] = np.arange(len(codes))
        cache_indices[sort_order] = self._remember(
            words, word_indices[sort_order], unique_hashes[sort_order]
        )

        starts = self._starts[cache_indices][codes]
        lengths = self._lengths[cache_indices][codes]
        token_ids = self._ids[ranges(starts, lengths)]
        bounds = lengths_to_bounds(lengths)[words.bounds]
        return np.insert(token_ids, bounds[1:], self.end_id), bounds + np.arange(
            len(bounds)
        )

    def decode(self, token_ids: Sequence[int]) -> str:
        """Decode token ids to text. The ids must not include ``end_id``."""
        return self._encoding.decode(token_ids)

    def _forget(self) -> None:
        """Reset the cache.

        ``_hashes`` is kept sorted, and word ``i`` has ``_lengths[i]`` tokens in ``_ids`` at offset ``_starts[i]``.
        """
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, self.id_type)
        self._starts, self._lengths = np.empty((2, 0), np.int32)

    def _remember(
        self, words: Words, word_indices: np.ndarray, sorted_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the cache index of each selected word, encoding and caching any misses.

        The selected words must be in ascending hash order.
        """
        if len(self._ids) > self._remembered_ids:
            self._forget()
        positions = np.searchsorted(self._hashes, sorted_hashes)
        is_new = (
            self._hashes.take(positions, mode="clip") != sorted_hashes
            if len(self._hashes)
            else np.ones(len(sorted_hashes), bool)
        )
        new_indices = word_indices[is_new]
        insert_positions = positions[is_new]
        token_ids = self._encoding.encode_to_numpy(words.spelled(new_indices)).astype(
            self.id_type
        )
        bounds = np.searchsorted(
            lengths_to_bounds(self._byte_counts[token_ids]),
            lengths_to_bounds(words.ends[new_indices] - words.starts[new_indices] + 1),
        )

        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes[is_new])
        self._starts = np.insert(
            self._starts, insert_positions, len(self._ids) + bounds[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_positions, np.diff(bounds))
        self._ids = np.concatenate([self._ids, token_ids])
        return positions + lengths_to_bounds(is_new)[:-1]
