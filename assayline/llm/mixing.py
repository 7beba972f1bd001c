"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

Each document has an expected number of copies. The whole part is certain. The fraction is its probability of
getting one more: documents are ranked by random odds divided by the odds of that probability, and taken in rank
order until the source's sample has its fixed size. Size is counted in words by default; with a size of 1 per
document this is the classic sample of a fixed number of documents.

Everything is a built-in expression. Ranking moves a few numbers per document and no text, and no task sees more
than about the square root of a source's documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.frames import broadcast_if_small, word_count
from assayline.operators.skew import look_up
from assayline.sources.folders import materialise

Weights = Mapping[str | None, float] | Sequence[float]

# Favours whole articles over fragments: 0.5 at a hundred words, approaching 1 for long texts.
PREFER_LONGER = "size / (size + 100)"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    preference: str = PREFER_LONGER,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each document the mix takes.

    ``weights`` maps each ``source`` to its weight (0 if absent), or is a cycle of weights dealt to the sources
    in code-point order, null last. See :func:`source_targets` for the targets. ``preference`` is an SQL
    expression from 0 to 1, over the document's columns and its ``size``, that makes the probabilities within a
    source unequal; a constant makes them equal, and null counts as 0.5.

    Returns ``doc_id, source, size, source_size, target, expected_copies, copies, taken``. A source's ``taken``
    misses its target by at most half a document. The result depends on the seed but not on row order.

    Every row is a document of its own, also if it is repeated or has no id. A null or empty text has size 0 and
    is never taken. A null source is a source like any other. Equal ranks go to the smaller id.
    """
    measured = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    liking = F.least(
        F.greatest(
            F.coalesce(F.expr(preference).cast("double"), F.lit(0.5)), F.lit(0.0)
        ),
        F.lit(1.0),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + 0.5
    ) / 2**52
    facts = [
        "doc_id",
        "source",
        "size",
        liking.alias("preference"),
        uniform.alias("uniform"),
    ]
    sized = materialise(documents.withColumn("size", measured).select(*facts), "sizes")

    # Decimal sums do not depend on the order of addition, so reruns agree to the last bit.
    preferred_size = F.sum(
        (F.col("size") * F.col("preference")).cast("decimal(28, 9)")
    ).cast("double")
    sources = sized.groupBy("source").agg(
        F.count("*").alias("n_documents"),
        F.sum("size").alias("source_size"),
        F.try_divide(preferred_size, F.sum("size")).alias("mean_preference"),
    )
    targets = materialise(
        compute_source_targets(sources, weights, budget_share, max_copies), "targets"
    )

    # Preferences shift copies within a source without changing its total or leaving [0, max_copies].
    rate = F.try_divide("target", "source_size")
    shift = F.least(rate, max_copies - rate) * (
        F.col("preference") - F.col("mean_preference")
    )
    expected = F.when(F.col("size") > 0, rate + shift).otherwise(0.0)
    drawn = _sample_copy_counts(
        look_up(sized, targets, ["source"]).withColumn("expected_copies", expected)
    )
    return drawn.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "expected_copies",
        "copies",
        "copies * size AS taken",
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget_share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Add a ``target`` to a table with one row of ``source, source_size`` per source.

    The sources share ``budget_share`` of their total size by weight. None gets more than ``max_copies`` times
    its own size; the excess is shared again among the others, by weight.
    """
    weighted = sources.withColumn("weight", _source_weight(weights))
    ceiling = max_copies * F.col("source_size").cast("double")
    weight = F.col("weight")

    # Sources reach their ceilings in this order. Supposing that those before a row are full gives a size per
    # unit of weight that is never too high, and exact at the first source that is not full.
    filling = Window.orderBy(F.try_divide(ceiling, weight).asc_nulls_last(), "source")
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    full = F.coalesce(
        F.sum(ceiling).over(filling.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    open_weight = F.sum(weight).over(everything) - F.sum(weight).over(filling) + weight
    left = budget_share * F.sum("source_size").over(everything) - full
    supposed = weighted.withColumn("level", F.when(weight > 0, left / open_weight))
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return supposed.withColumn("target", F.least(ceiling, level * weight)).drop("level")


def build_mixed_corpus(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document as often as a plan of :func:`plan_mix` says, numbered by ``copy`` from 1.

    All columns are kept, except one named ``copy``. Rows that share an id share its copies evenly, rounded up.
    """
    per_id = plan.groupBy(F.col("doc_id").alias("id")).agg(
        F.ceil(F.avg("copies")).cast("int").alias("copies")
    )
    taken = broadcast_if_small(materialise(per_id.filter("copies > 0"), "copies"))
    rows = documents.select(F.struct("*").alias("row")).join(
        taken, F.expr("row.doc_id <=> id")
    )
    repeated = rows.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return repeated.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        named = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return F.coalesce(*named, F.lit(0.0))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in values])[place % len(values)]


def _sample_copy_counts(documents: DataFrame) -> DataFrame:
    """Turn ``expected_copies`` into whole ``copies``."""
    certain = F.floor("expected_copies")
    chance = F.col("expected_copies") - certain
    ranked = documents.withColumns(
        {
            "certain": certain,
            "rank": _log_odds(F.col("uniform"))
            - F.when(chance > 0, _log_odds(chance)).otherwise(0.0),
            "offered": F.when(chance > 0, F.col("size")).otherwise(0),
        }
    )

    # Random log odds have a density of at most 1/4, so of n documents a bucket expects at most the root of n.
    bucketed = ranked.withColumn(
        "bucket", F.floor(F.col("rank") * F.sqrt("n_documents") / 4)
    )
    buckets = bucketed.groupBy("source", "bucket").agg(
        F.sum("offered").alias("offered"),
        F.sum(F.col("certain") * F.col("size")).alias("certain_size"),
    )
    source = Window.partitionBy("source")
    in_lower_buckets = F.sum("offered").over(source.orderBy("bucket")) - F.col(
        "offered"
    )
    starts = buckets.select(
        "source",
        "bucket",
        (F.sum("certain_size").over(source) + in_lower_buckets).alias("start"),
    )

    in_bucket = Window.partitionBy("source", "bucket").orderBy("rank", "doc_id")
    so_far = F.sum("offered").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = F.col("start") + so_far - F.col("offered") / 2
    is_drawn = (F.col("offered") > 0) & (midpoint < F.col("target"))
    copies = (F.col("certain") + is_drawn.cast("int")).cast("int")
    return look_up(bucketed, starts, ["source", "bucket"]).withColumn("copies", copies)


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
