"""A baseline unigram language model with add-one smoothing and an unbounded vocabulary.

Words are ASCII-lowercased and represented as 64-bit hashes. Tasks look up the most frequent words in a bounded
in-memory table; all others are joined with the counts table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.ragged import lengths_to_bounds, segment_sums, to_lists
from assayline.llm.words import Words, slice_batches
from assayline.sources.folders import materialise

MAX_COMMON_WORDS = 2**22

_WORDS_PER_FLUSH = 2**22


class CommonWords:
    """A bounded in-memory lookup table of word counts, for use within tasks."""

    TOTALS = "struct<total:long,common:long,common_logs:double,others:array<long>>"

    def __init__(self, counts: pa.Table) -> None:
        self._known = pd.Index(counts["word"].to_numpy())
        self._logs = np.append(np.log10(counts["count"].to_numpy() + 1), 0)

    def look_up(self, hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return a ``TOTALS`` struct per text.

        It holds the total and common word counts, the sum of the common words' smoothed log counts, and the hashes
        of the remaining words.
        """
        signed_hashes = hashes.view(np.int64)
        lookup_indices = self._known.get_indexer(signed_hashes)
        unmatched_indices = np.flatnonzero(lookup_indices < 0)
        unmatched_bounds = np.searchsorted(unmatched_indices, bounds)
        fields = {
            "total": np.diff(bounds),
            "common": np.diff(bounds - unmatched_bounds),
            "common_logs": segment_sums(self._logs[lookup_indices], bounds),
            "others": to_lists(signed_hashes[unmatched_indices], unmatched_bounds),
        }
        return pa.record_batch(fields).to_struct_array()


class WordCounts:
    """Materialised counts of all words in the ``text`` column of the training data."""

    def __init__(
        self, training: DataFrame, common_words: int = MAX_COMMON_WORDS
    ) -> None:
        partial_counts = training.select("text").mapInArrow(
            _compute_partial_counts, "word long, count long"
        )
        counts = materialise(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        self.total, self.distinct = counts.agg(
            F.expr("coalesce(sum(count), 0)"), F.count("*")
        ).first()
        self.ends = training.count()

        # Fewer than ``common_words`` words can exceed this threshold, which bounds the lookup table.
        is_common = F.col("count") > self.total // common_words
        self.common = CommonWords(counts.where(is_common).toArrow())
        self._rare = counts.where(~is_common)

    def score(self, word_stats: DataFrame) -> DataFrame:
        """Compute ``n_tokens, n_known, train_tokens, base_score`` for each row.

        ``word_stats`` must be materialised, with a unique ``row`` key and a ``words`` column from
        :meth:`CommonWords.look_up`. The end of a text counts as one extra token.
        """
        occurrences = word_stats.select("row", F.explode("words.others").alias("word"))
        # Use fixed-point integers so that the sum is deterministic regardless of aggregation order.
        rare_log_counts = self._rare.selectExpr(
            "word", "bigint(rint(1e10 * log10(count + 1))) AS scaled_log"
        )
        rare_totals = (
            occurrences.join(rare_log_counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare"),
                (F.sum("scaled_log") / 1e10).alias("rare_logs"),
            )
        )
        n_tokens = F.col("words.total") + 1
        train_tokens = self.total + self.ends
        end_token_known = int(self.ends > 0)
        log_count_sum = (
            F.col("words.common_logs")
            + F.col("rare_logs")
            + F.log10(F.lit(self.ends + 1))
        )
        return (
            word_stats.join(rare_totals, "row", "left")
            .fillna(0, ["rare", "rare_logs"])
            .select(
                "row",
                n_tokens.alias("n_tokens"),
                (F.col("words.common") + F.col("rare") + end_token_known).alias(
                    "n_known"
                ),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (
                    log_count_sum
                    - n_tokens
                    * F.log10(F.lit(train_tokens + self.distinct + end_token_known + 1))
                ).alias("base_score"),
            )
        )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts across many slices, so that the task emits few rows for each frequent word."""
    buffer = []
    for batch in slice_batches(batches):
        buffer.append(Words.of(pc.ascii_lower(batch["text"])).hashes().view(np.int64))
        if sum(map(len, buffer)) >= _WORDS_PER_FLUSH:
            yield _count_words(buffer)
            buffer = []
    if buffer:
        yield _count_words(buffer)


def _count_words(word_hashes: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(np.concatenate(word_hashes), return_counts=True)),
        ["word", "count"],
    )
