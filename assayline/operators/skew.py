"""Joins and window operations for skewed data, where a single key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.sources.buckets import BucketSpec
from assayline.sources.folders import materialise


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prefix the grouping keys with their hash, so sorts compare one number instead of similar strings."""
    return [F.xxhash64(*keys).alias("_hash"), *keys]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order.

    Spark plans this filter as a window group limit that also runs before the shuffle, so each task emits at
    most one row per key.
    """
    window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only when both sides were shuffled for that join, and
    the lookup table is usually already partitioned by an aggregation. Adding a hash of the key to the join keys
    forces the join to shuffle both sides. Spark decides whether to broadcast the lookup table.
    """
    left_df = df.withColumn("_key_hash", F.hash(*keys))
    key_aliases = {key: f"_table_{key}" for key in ("_key_hash", *keys)}
    right_df = lookup_df.withColumn("_key_hash", F.hash(*keys)).withColumnsRenamed(
        key_aliases
    )
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left_df.join(right_df, F.expr(join_condition), how).drop(
        "_key_hash", *key_aliases.values()
    )


def look_up_bucketed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], buckets: BucketSpec | None
) -> DataFrame:
    """Run a left :func:`look_up` without shuffling a side that is already bucketed by ``buckets``.

    The bucket keys must be a subset of the join keys. Spark ignores bucketing for a null-safe join, but uses it
    for a window over the union of both sides.
    """
    if not buckets:
        return look_up(df, lookup_df, keys)
    entries_df = lookup_df.select(
        *keys, F.struct(*lookup_df.drop(*keys).columns).alias("_entry")
    )
    union_df, column_renames = buckets.stack(df, entries_df, keys)
    matched_df = union_df.withColumn(
        "_found",
        F.collect_list("_entry").over(
            Window.partitionBy(*hash_prefixed_keys(list(column_renames)))
        ),
    )
    return (
        matched_df.filter("_entry IS NULL")
        .withColumnsRenamed(column_renames)
        .select(*df.columns, F.inline_outer("_found"))
    )


def symmetric_difference(
    left_df: DataFrame, right_df: DataFrame, buckets: BucketSpec
) -> DataFrame:
    """Return the rows that appear in exactly one of two DataFrames.

    Neither input may contain duplicates. A side that is already bucketed by ``buckets`` is not shuffled.
    """
    union_df, column_renames = buckets.stack(left_df, right_df, buckets.keys)
    counts_df = union_df.groupBy(*union_df.columns).agg(F.count("*").alias("_tables"))
    return (
        counts_df.filter("_tables = 1")
        .drop("_tables")
        .withColumnsRenamed(column_renames)
    )


def look_up_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    num_salts: int = 16,
) -> DataFrame:
    """Run an inner :func:`look_up` salted by a hash of ``spread_by``, for join keys known to be skewed."""
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    return look_up(salted_df, replicated_df, [*keys, "_salt"], "inner").drop("_salt")


def flag_members(
    df: DataFrame,
    members_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``members_df``."""
    flags_df = (
        (buckets.deal(members_df) if buckets else members_df)
        .select(*keys)
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return look_up_bucketed(df, flags_df, keys, buckets).fillna(False, [flag_col])


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the ``previous`` row's ``order_by`` columns.

    Equivalent to ``row_number`` and ``lag`` without sending all of a key's rows to one task. The data is range
    partitioned, so a hot key spans several partitions of similar size, each numbered independently.
    The state carried between partitions is at most two rows per partition, so it is safe to broadcast.

    ``order_by`` sorts ascending, nulls first, and must uniquely identify the rows within a key.
    """
    ranges_df = (
        df.repartitionByRange(num_partitions, *keys, *order_by)
        if num_partitions
        else df.repartitionByRange(*keys, *order_by)
    )
    partitioned_df = materialise(
        ranges_df.withColumn("_slice", F.spark_partition_id()), "ranges"
    )
    segment_keys = ["_slice", *keys]
    order_struct = F.struct(*order_by)

    # Only a partition's first and last keys can span other partitions.
    key_struct = F.struct(*keys)
    boundary_keys_df = partitioned_df.groupBy("_slice").agg(
        F.array(F.min(key_struct), F.max(key_struct)).alias("ends")
    )
    boundary_rows_df = look_up(
        partitioned_df,
        F.broadcast(boundary_keys_df.select("_slice", F.inline("ends"))),
        segment_keys,
        "left_semi",
    )
    segment_stats_df = boundary_rows_df.groupBy(*segment_keys).agg(
        F.count("*").alias("size"), F.max(order_struct).alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = segment_stats_df.select(
        *segment_keys,
        F.sum("size")
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_rows_before"),
        F.lag("last").over(key_window).alias("_row_before"),
    )

    segment_window = Window.partitionBy(*hash_prefixed_keys(segment_keys)).orderBy(
        *order_by
    )
    numbered_df = partitioned_df.withColumns(
        {
            "position": F.row_number().over(segment_window),
            "previous": F.lag(order_struct).over(segment_window),
        }
    )
    adjusted_cols = {
        "position": F.expr("position + coalesce(_rows_before, 0)"),
        "previous": F.coalesce("previous", "_row_before"),
    }
    adjusted_df = look_up(
        numbered_df, F.broadcast(offsets_df), segment_keys
    ).withColumns(adjusted_cols)
    return adjusted_df.drop("_slice", "_rows_before", "_row_before")
