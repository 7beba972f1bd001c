"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

This is "Learn then Test" (Angelopoulos et al., 2021). Every combination of cutoffs from a fixed grid is a
hypothesis, tested per stratum with an exact binomial tail on labelled documents. The grid is not fitted to the
labels, so all of them serve as the holdout. A weighted Bonferroni correction over combinations and strata makes
all certificates hold together, which leaves each stratum free to take its most accurate certified combination.

Everything is a built-in expression. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.frames import WORD_PATTERN, evaluate_once, text_or_empty
from assayline.operators.skew import first_per_key, look_up
from assayline.sources.folders import materialise

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``statistic``, an SQL expression over its measures, exceeds a cutoff.

    ``cutoffs`` run from lenient to strict. Level 0 turns the rule off and level ``i`` uses the ``i``-th cutoff.
    """

    name: str
    statistic: str
    cutoffs: tuple[float, ...]

    def strictest_level_passed(self) -> Column:
        fired = (
            F.coalesce(F.expr(self.statistic) > cutoff, F.lit(False)).cast("int")
            for cutoff in self.cutoffs
        )
        return len(self.cutoffs) - sum(fired)

    def cutoff_at(self, level: Column) -> Column:
        return F.get(F.lit([float(cutoff) for cutoff in self.cutoffs]), level - 1)

    def weight_at(self, level: Column) -> Column:
        """The level's share of the error budget: half for "off", so that using few rules takes few labels."""
        return F.when(level == 0, 0.5).otherwise(0.5 / len(self.cutoffs))


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (1.0, 0.4, 0.2, 0.1, 0.05)),
    Rule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0.7, 0.5, 0.4, 0.3, 0.2)
    ),
    Rule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        (0.45, 0.4, 0.3, 0.2, 0.1),
    ),
    Rule(
        "word_length",
        "abs(log2(try_divide(word_chars, n_words) / 5))",
        (1.5, 1.0, 0.8, 0.6, 0.4),
    ),
)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Measure every document, calibrate the rules on ``labels (doc_id, quality)`` and judge each row.

    Returns the columns of :func:`measure`, then ``kept``, ``failed_rules`` and the stratum's
    ``false_rejection_bound``. See :func:`calibrate` for the guarantee.

    Each input row, repeated or without an id, gives one output row; other input columns are ignored. A null or
    empty text fails the base rules. A null stratum is a stratum like any other. A stratum with too few labels
    for any certificate rejects nothing beyond the base rules.
    """
    measures = materialise(compute_quality_metrics(documents, stratum), "measures")
    cutoffs = materialise(
        calibrate_cutoffs(measures, labels, rules, max_false_rejection, confidence),
        "cutoffs",
    )
    fired = [
        F.when(F.expr(rule.statistic) > F.col("cutoffs")[rule.name], rule.name)
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*fired))
    return look_up(measures, cutoffs, ["stratum"]).select(
        *measures.columns,
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        F.coalesce("false_rejection_bound", F.lit(0.0)).alias("false_rejection_bound"),
    )


def compute_quality_metrics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Count what the rules look at, in each whole text.

    ``word_chars`` counts code points in words, ``n_lines`` lines with a word and ``n_dup_lines`` those equal to
    an earlier one. ``n_repeat_words`` counts words inside a three-word window that the text has twice or more.
    ``base_failed`` marks texts that are too short or mostly repetition, whatever the labels say.
    """
    text = text_or_empty()
    pieces = documents.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(F.col("words")),
    }
    measures = pieces.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return measures.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    measures: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose ``cutoffs`` for each stratum that has enough labels; a null cutoff turns its rule off.

    With probability ``confidence``, in all strata at once, the cutoffs reject at most ``false_rejection_bound``
    (never above ``max_false_rejection``) of the good documents that pass the base rules. That takes labelled
    documents drawn independently from their stratum. Null labels are ignored, a repeated document counts once,
    and one labelled both ways counts as good. Among equally accurate combinations the most lenient wins.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
        )
    outcomes = materialise(_evaluate_cutoff_grid(measures, labels, rules), "outcomes")
    levels = [F.col("levels")[place] for place in range(len(rules))]
    weight = reduce(
        operator.mul, (rule.weight_at(level) for rule, level in zip(rules, levels))
    )
    strata = outcomes.select("stratum").distinct().agg(F.count("*")).scalar()
    rejected = F.col("good_rejected")
    good = F.col("n_good")
    allowed_error = F.col("allowed_error")

    # At or above the mean, the tail is at least a half, so there is no need to sum it.
    p_value = F.when(
        rejected < good * max_false_rejection,
        binomial_tail(rejected, good, F.lit(max_false_rejection)),
    )
    certified = outcomes.withColumn(
        "allowed_error", (1 - confidence) * weight / strata
    ).filter(p_value <= allowed_error)
    best = first_per_key(
        certified, ["stratum"], [rejected + F.col("bad_kept"), sum(levels), "levels"]
    )
    return best.select(
        "stratum",
        F.struct(
            *(
                rule.cutoff_at(level).alias(rule.name)
                for rule, level in zip(rules, levels)
            )
        ).alias("cutoffs"),
        "n_good",
        "good_rejected",
        "bad_kept",
        upper_confidence_bound(rejected, good, allowed_error).alias(
            "false_rejection_bound"
        ),
    )


def binomial_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """The exact probability of at most so many successes, for a rate strictly between 0 and 1."""

    def add_term(state: Column, count: Column) -> Column:
        next_ratio = F.log((trials - count) / (count + 1) * rate / (1 - rate))
        total = state.sum + F.exp(state.log_term)
        return F.struct(
            (state.log_term + next_ratio).alias("log_term"), total.alias("sum")
        )

    start = F.struct(
        (trials * F.log1p(-rate)).alias("log_term"), F.lit(0.0).alias("sum")
    )
    return F.aggregate(F.sequence(F.lit(0), successes), start, add_term).sum


def upper_confidence_bound(
    successes: Column, trials: Column, error: Column, precision: float = 1e-9
) -> Column:
    """The Clopper-Pearson bound: the rate at which so few successes have probability ``error``, by bisection."""

    def narrow(bound: Column, halving: Column) -> Column:
        middle = bound - F.pow(0.5, halving)
        return F.when(
            binomial_tail(successes, trials, middle) <= error, middle
        ).otherwise(bound)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(math.ceil(-math.log2(precision)))),
        F.lit(1.0),
        narrow,
    )


def _evaluate_cutoff_grid(
    measures: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """The holdout's errors under each combination of ``levels``. Its size follows the grid, not the corpus."""
    verdicts = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    passed = F.array(*(rule.strictest_level_passed() for rule in rules))
    graded = measures.filter("NOT base_failed").select(
        "doc_id", "stratum", passed.alias("passed")
    )
    holdout = (
        graded.join(verdicts, "doc_id")
        .groupBy(*graded.columns)
        .agg(F.max("quality").alias("quality"))
    )
    cells = holdout.groupBy("stratum", "passed").agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("quality") == 0).alias("bad"),
    )

    # A cell's documents are kept by every combination that is nowhere stricter than what they pass.
    names = [f"level_{place}" for place in range(len(rules))]
    for place, name in enumerate(names):
        cells = cells.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.col("passed")[place]))
        )
    kept = cells.groupBy("stratum", F.array(*names).alias("levels")).agg(
        F.sum("good").alias("good_kept"), F.sum("bad").alias("bad_kept")
    )
    counted = kept.withColumn(
        "n_good", F.max("good_kept").over(Window.partitionBy("stratum"))
    )
    return counted.selectExpr(
        "stratum", "levels", "n_good", "n_good - good_kept AS good_rejected", "bad_kept"
    )


def _words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """Sorting brings equal windows together, so a text of n words takes n log n steps."""
    count = F.size(words) - (width - 1)
    shifted = F.arrays_zip(
        *(F.slice(words, shift + 1, count) for shift in range(width))
    )
    windows = F.transform(
        shifted,
        lambda run, start: F.struct(F.xxhash64(run).alias("key"), start.alias("start")),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return (window.key == F.get(ordered, place - 1).key) | (
                window.key == F.get(ordered, place + 1).key
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, place: F.least(
                F.lit(width), start - F.get(starts, place - 1)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    return F.when(
        count > 1,
        evaluate_once(evaluate_once(F.sort_array(windows), repeated_starts), covered),
    ).otherwise(0)
