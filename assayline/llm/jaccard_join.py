"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count shared PartEnum signatures in one shuffle. Filter out sets that share too few to have a similar set.
3. Group equivalent sets: those that differ only in shingles no other set has, such as copies of a page with
   different serial numbers. They are equally similar to every other set, so one representative is enough.
4. Apply prefix filtering: drop each set's most frequent signatures, as far as the PartEnum guarantee allows.
5. Group sets that still share a signature under the smallest id that has it, and compare them exactly. Large
   candidate groups are split into tiles of bounded size. A tile returns one row per document, never one per pair.
6. Compute connected components over those rows to get the near-duplicate clusters.

Counting links requires every tile of a candidate group. Clustering alone does not: sets already known to be in a
group's largest component are not compared with each other, so a huge cluster of near duplicates takes linear time.

No step loses a link. Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.frames import broadcast_if_small
from assayline.llm.partenum import PartEnum, shingle_sets
from assayline.llm.ragged import (
    from_lists,
    parent_indices,
    mix64,
    segment_sums,
    to_lists,
)
from assayline.llm.words import (
    SLICE_BYTES,
    slice_batches,
    slices_by_size,
    make_text_udf,
)
from assayline.operators.components import (
    connected_components,
    local_connected_components,
)
from assayline.operators.skew import first_per_key, flag_members, look_up
from assayline.sources.folders import materialise

SHINGLES_PER_SHARD = 2**20
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**19

_COLUMNS_PER_PRODUCT = 2048
_SHARED_SENTINEL = 0


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    scheme: PartEnum = PartEnum(),
    sets_per_block: int = SETS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles are at least ``scheme.percent`` percent similar.

    Returns ``doc_id, n_shingles, component_id, n_links``. ``component_id`` is the smallest id in the document's
    connected component, and ``n_links`` is the number of other documents it is linked to. If ``count_links`` is
    false, ``n_links`` is omitted and the components are unchanged.

    A text with fewer than ``width`` words is a single shingle. A null or wordless text has no links. Rows are
    deduplicated by id, keeping the one with the most shingles. Rows with a null id and extra columns are ignored.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    sets = materialise(
        _build_shingle_summaries(texts, width, with_shingles=False), "sets"
    )
    by_digest = sets.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    distinct_sets = materialise(
        by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "classes",
    )

    n_shards = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_PER_SHARD + 1
    shared_counts = _count_shared_signatures(texts, width, scheme, n_shards).join(
        distinct_sets, "doc_id"
    )
    candidate_ids = (
        shared_counts.filter(F.col("shared") >= _min_shared_signatures(scheme))
        .select("doc_id", "copies")
        .distinct()
    )
    candidate_texts = texts.join(
        broadcast_if_small(materialise(candidate_ids, "hopeful")), "doc_id"
    )
    candidates = materialise(
        _build_shingle_summaries(candidate_texts, width, with_shingles=True),
        "candidates",
    )

    equivalent_sets = materialise(
        _group_equivalent_sets(candidates, scheme.percent), "twins"
    )
    representatives = equivalent_sets.filter("doc_id = eldest").selectExpr(
        "doc_id", "all_copies AS copies"
    )
    candidates = candidates.drop("copies").join(
        broadcast_if_small(representatives), "doc_id"
    )
    groups = materialise(
        _assign_candidate_groups(_select_prefix_signatures(candidates, scheme)),
        "meetings",
    )
    members = groups.withColumns(
        {"leader": F.explode("leaders"), "settled": F.lit(False)}
    )
    find_links = _find_all_links if count_links else _find_spanning_links
    links = find_links(candidates, members, scheme.percent, sets_per_block)

    components = distinct_sets.join(
        _propagate_components_and_links(equivalent_sets, links), "doc_id", "left"
    ).selectExpr(
        "digest",
        "coalesce(root, doc_id) AS root",
        "coalesce(links, 0) + copies - 1 AS links",
    )
    joined = look_up(sets, components, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, with all its columns.

    If several rows share a retained id, the one with the longest text is kept. All rows with a null id are kept.
    """
    rows_per_id = documents.groupBy("doc_id").agg(F.count("*").alias("rows"))
    components = jaccard_join(documents, width, scheme, count_links=False).join(
        rows_per_id, "doc_id"
    )
    keep_flags = components.withColumn(
        "stays", F.col("doc_id") == F.col("component_id")
    )
    duplicate_ids = keep_flags.filter("NOT stays OR rows > 1").select("doc_id", "stays")
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    flagged = rows.join(
        broadcast_if_small(materialise(duplicate_ids, "duplicates")), "doc_id", "left"
    )
    deduplicated = first_per_key(
        flagged.filter("stays"), ["doc_id"], [F.length("row.text").desc(), "row.text"]
    )
    return flagged.filter("stays IS NULL").unionByName(deduplicated).select("row.*")


def _build_shingle_summaries(
    texts: DataFrame, width: int, with_shingles: bool
) -> DataFrame:
    """Return one row per id, replacing the text with ``n_shingles``, ``digest`` and optionally ``shingles``."""

    def summarise_batch(batch: pa.Array) -> pa.Array:
        shingles, bounds = shingle_sets(batch, width)
        digests = np.column_stack(
            [segment_sums(shingles, bounds), segment_sums(mix64(shingles), bounds)]
        )
        fields = {
            "n_shingles": np.diff(bounds),
            "digest": pa.array([row.tobytes() for row in digests], pa.binary()),
        }
        if with_shingles:
            fields["shingles"] = to_lists(shingles.view(np.int64), bounds)
        return pa.record_batch(fields).to_struct_array()

    fields = "n_shingles:long,digest:binary" + (
        ",shingles:array<long>" if with_shingles else ""
    )
    sets = texts.withColumn(
        "text", make_text_udf(summarise_batch, f"struct<{fields}>")("text")
    ).select("*", "text.*")
    return first_per_key(
        sets.drop("text"), ["doc_id"], [F.desc("n_shingles"), "digest"]
    )


def _band_part_count(scheme: PartEnum) -> Column:
    return F.lit(scheme.band_parts)[F.col("band")]


def _max_hamming_distance(scheme: PartEnum) -> Column:
    """Return the maximum number of shingles by which a set can differ from a similar set in this ``band``."""
    size = F.least("n_shingles", F.lit(scheme.band_tops)[F.col("band")])
    return F.floor(size * (100 - scheme.percent) / scheme.percent)


def _min_shared_signatures(scheme: PartEnum) -> Column:
    """Return the minimum number of signatures that a set must share with a similar set.

    The first difference in a part changes all but one of its signatures, and a second can change the last one.
    """
    n_parts = _band_part_count(scheme)
    max_distance = _max_hamming_distance(scheme)
    return (
        scheme.cells * n_parts
        - (scheme.cells - 2) * F.least(n_parts, max_distance)
        - max_distance
    )


def _count_shared_signatures(
    texts: DataFrame, width: int, scheme: PartEnum, n_shards: int
) -> DataFrame:
    """Return an upper bound on the number of signatures shared with other documents, per document and band.

    Signatures are shuffled as 32-bit fingerprints, in one list per shard and slice of texts. To avoid skew, empty
    signatures and those already seen twice in a slice are counted as shared without being routed to their shard.
    """

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * SLICE_BYTES):
            signatures = scheme.signatures(*shingle_sets(batch["text"], width))
            order = np.argsort(signatures.hashes)
            hashes = signatures.hashes[order]
            is_shared = signatures.empty[order]
            is_shared[2:] |= hashes[2:] == hashes[:-2]
            order = np.concatenate([order[~is_shared], order[is_shared]])
            hashes = hashes[~is_shared]
            shard_ids, starts = np.unique(
                (hashes >> np.uint64(33)).view(np.int64) * n_shards >> 31,
                return_index=True,
            )
            bounds = np.append(starts, [len(hashes), len(order)])
            fingerprints = np.append(
                hashes.astype(np.int32),
                np.full(is_shared.sum(), _SHARED_SENTINEL, np.int32),
            )
            columns = {
                "shard": np.append(shard_ids, int(signatures.hashes.sum()) % n_shards),
                "fingerprint": to_lists(fingerprints, bounds),
                "doc_id": to_lists(
                    batch["doc_id"].to_numpy()[signatures.sets[order]], bounds
                ),
                "band": to_lists(signatures.bands[order].astype(np.int8), bounds),
            }
            yield pa.record_batch(columns)

    def filter_shared(shard: pa.Table) -> pa.Table:
        fingerprints, doc_ids, bands = (
            pc.list_flatten(shard[name]) for name in ("fingerprint", "doc_id", "band")
        )
        ordered = np.sort(fingerprints.to_numpy())
        duplicates = np.append(
            ordered[1:][ordered[1:] == ordered[:-1]], np.int32(_SHARED_SENTINEL)
        )
        is_shared = pc.is_in(fingerprints, pa.array(duplicates))
        return (
            pa.table({"doc_id": doc_ids, "band": bands})
            .filter(is_shared)
            .combine_chunks()
        )

    sharded = texts.mapInArrow(
        partition_signatures,
        "shard long, fingerprint array<int>, doc_id array<long>, band array<byte>",
    )
    shared = sharded.groupBy("shard").applyInArrow(
        filter_shared, "doc_id long, band byte"
    )
    return shared.groupBy("doc_id", "band").agg(F.count("*").alias("shared"))


def _group_equivalent_sets(candidates: DataFrame, percent: int) -> DataFrame:
    """Group equal-sized sets that differ only in shingles no other candidate has.

    Returns each set that shares enough shingles to be linked, with its group's representative (``eldest``), the
    group's document count (``all_copies``), and whether the group's sets are linked to each other (``alike``).
    """
    postings = candidates.select("doc_id", F.explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    private_stats = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"), F.bit_xor("shingle").alias("private"))
    )
    cores = candidates.selectExpr(
        "doc_id",
        "copies",
        "n_shingles",
        "reduce(shingles, 0L, (x, y) -> x ^ y) AS whole",
    )
    cores = cores.join(private_stats, "doc_id", "left").fillna(
        0, ["n_private", "private"]
    )
    n_shared = F.col("n_shingles") - F.col("n_private")
    cores = cores.filter(100 * n_shared >= percent * F.col("n_shingles")).withColumn(
        "core", F.expr("whole ^ private")
    )

    cores = materialise(cores, "cores")
    group_keys = ["core", "n_shingles", "n_private"]
    groups = cores.groupBy(*group_keys).agg(
        F.min("doc_id").alias("eldest"), F.sum("copies").alias("all_copies")
    )
    is_similar = 100 * n_shared >= percent * (F.col("n_shingles") + F.col("n_private"))
    return look_up(cores, groups, group_keys, "inner").select(
        "doc_id", "copies", "eldest", "all_copies", is_similar.alias("alike")
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with the ``root`` of its connected component."""
    edges = links.selectExpr("doc_id AS node", "root AS neighbour")
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _propagate_components_and_links(
    equivalent_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate each representative's component and link count to its group, adding the links within the group."""
    totals = (
        links.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(_find_component_roots(links), "doc_id")
    )
    return look_up(
        equivalent_sets, totals.withColumnRenamed("doc_id", "eldest"), ["eldest"]
    ).selectExpr(
        "doc_id",
        "coalesce(root, IF(alike, eldest, doc_id)) AS root",
        "coalesce(links, 0) + IF(alike, all_copies - copies, 0) AS links",
    )


def _select_prefix_signatures(candidates: DataFrame, scheme: PartEnum) -> DataFrame:
    """Select the shared signatures each set needs to still have one in common with every similar set.

    Signatures are ordered globally by frequency. Each set drops its most frequent ones as long as changing all the
    rest would take more differences than the threshold allows, so a similar pair keeps its rarest shared signature.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(
                batch["n_shingles"].to_numpy(), SLICE_BYTES // 8
            ):
                shingles, bounds = from_lists(batch["shingles"][rows])
                sigs = scheme.signatures(shingles.view(np.uint64), bounds)
                doc_columns = {
                    name: batch[name][rows].take(sigs.sets)
                    for name in ("doc_id", "n_shingles")
                }
                part_columns = {"band": sigs.bands.astype(np.int32), "part": sigs.parts}
                yield pa.record_batch(
                    doc_columns
                    | part_columns
                    | {"signature": sigs.hashes.view(np.int64)}
                )

    schema = "doc_id long, n_shingles long, band int, part long, signature long"
    signatures = candidates.select("doc_id", "n_shingles", "shingles").mapInArrow(
        compute_signatures, schema
    )
    frequencies = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared = look_up(signatures, frequencies, ["signature"], "inner").repartition(
        "doc_id", "band"
    )

    frequency_order = [F.desc("frequency"), "signature"]
    rank_in_part = F.row_number().over(
        Window.partitionBy("doc_id", "band", "part").orderBy(*frequency_order)
    )
    with_cost = shared.withColumn(
        "weakens", rank_in_part.isin(1, scheme.cells).cast("int")
    )
    drop_cost = F.sum("weakens").over(
        Window.partitionBy("doc_id", "band").orderBy(*frequency_order)
    )
    flagged = with_cost.withColumn(
        "needed",
        2 * _band_part_count(scheme) - drop_cost <= _max_hamming_distance(scheme),
    )
    return materialise(
        flagged.filter("needed").select("doc_id", "n_shingles", "signature"),
        "signatures",
    )


def _assign_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return each set's candidate group keys (``leaders``): the smallest id for each signature it shares."""
    buckets = signatures.groupBy("signature").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    with_leader = look_up(
        signatures, buckets.filter("members > 1"), ["signature"], "inner"
    )
    return with_leader.groupBy("doc_id", "n_shingles").agg(
        F.collect_set("leader").alias("leaders")
    )


def _find_all_links(
    candidates: DataFrame, members: DataFrame, percent: int, sets_per_block: int
) -> DataFrame:
    """Compare all pairs of sets within each candidate group."""
    return _compare_blocks(candidates, _assign_blocks(members, sets_per_block), percent)


def _find_spanning_links(
    candidates: DataFrame, members: DataFrame, percent: int, sets_per_block: int
) -> DataFrame:
    """Find a subset of the links that yields the same connected components.

    The first pass compares every set with one block of its candidate group, which connects most of a large cluster.
    Sets in the group's largest component are then marked ``settled``, and only the rest are compared with all members.
    """
    assigned = materialise(_assign_blocks(members, sets_per_block), "members")
    first_pass = _compare_blocks(
        candidates,
        assigned.withColumn("partners", F.expr("IF(block = 0, partners, 1)")),
        percent,
    )
    pending = assigned.filter("partners > 1").drop("settled")
    if pending.isEmpty():
        return first_pass

    with_root = look_up(
        pending, _find_component_roots(first_pass), ["doc_id"]
    ).withColumn("root", F.coalesce("root", "doc_id"))
    largest = first_per_key(
        with_root.groupBy("leader", "root").count(),
        ["leader"],
        [F.desc("count"), "root"],
    )
    remaining = materialise(
        flag_members(with_root, largest, ["leader", "root"], "settled").drop("root"),
        "members",
    )
    return first_pass.unionByName(
        _compare_blocks(candidates, _assign_blocks(remaining, sets_per_block), percent)
    )


def _assign_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Assign each candidate group member to a ``block``, to be compared with the first ``partners`` blocks.

    Members marked ``settled`` go into separate trailing blocks, which are not compared with each other.
    """

    def count_blocks(condition: Column) -> Column:
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / sets_per_block, n_shingles / SHINGLES_PER_BLOCK
            )
        )

    settled = F.col("settled")
    counts = members.groupBy("leader").agg(
        count_blocks(~settled).alias("open"), count_blocks(settled).alias("closed")
    )
    columns = {
        "block": F.expr(
            "IF(settled, open, 0) + pmod(xxhash64(doc_id), IF(settled, closed, open))"
        ),
        "partners": F.expr("open + IF(settled, 0, closed)"),
    }
    return (
        look_up(members, counts.filter("open > 0"), ["leader"], "inner")
        .withColumns(columns)
        .drop("open", "closed")
    )


def _compare_blocks(
    candidates: DataFrame, assignments: DataFrame, percent: int
) -> DataFrame:
    """Compare pairs of blocks (tiles) and materialise each set's ``links`` count and local ``root`` per tile."""
    sets = assignments.join(candidates.select("doc_id", "copies", "shingles"), "doc_id")
    paired = sets.withColumn("other", F.explode(F.expr("sequence(0, partners - 1)")))
    tiles = paired.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, percent)

    links = tiles.groupBy("leader", "low", "high").applyInArrow(
        compare, "doc_id long, root long, links long"
    )
    return materialise(links, "links")


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("doc_id")
    doc_ids, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "copies", "block")
    )
    overlaps = _intersection_sizes(
        parent_indices(sizes), from_lists(tile["shingles"])[0], len(tile)
    )
    linked = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
    linked &= (
        ~np.eye(len(tile), dtype=bool)
        if tile["low"][0] == tile["high"][0]
        else blocks[:, None] != blocks
    )
    roots = local_connected_components(len(tile), *np.nonzero(np.triu(linked)))

    # To avoid double counting, a pair in several candidate groups is counted only under the smallest leader.
    leaders, bounds = from_lists(tile["leaders"])
    is_smaller = leaders < tile["leader"][0].as_py()
    count_mask = (
        _intersection_sizes(
            parent_indices(np.diff(bounds))[is_smaller], leaders[is_smaller], len(tile)
        )
        == 0
    )
    result = pa.table(
        {
            "doc_id": doc_ids,
            "root": doc_ids[roots],
            "links": (linked & count_mask) @ copies,
        }
    )
    return result.filter(linked.any(axis=1))


def _intersection_sizes(
    set_ids: np.ndarray, values: np.ndarray, count: int
) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by multiplying their incidence matrix in chunks."""
    order = np.argsort(values)
    _, occurrences = np.unique(values[order], return_counts=True)
    rows = set_ids[order][np.repeat(occurrences > 1, occurrences)]
    columns = parent_indices(occurrences[occurrences > 1])
    overlaps = np.zeros((count, count), np.int64)
    for offset in range(0, (occurrences > 1).sum(), _COLUMNS_PER_PRODUCT):
        start, end = np.searchsorted(columns, [offset, offset + _COLUMNS_PER_PRODUCT])
        chunk = np.zeros((count, columns[end - 1] - offset + 1), np.float32)
        chunk[rows[start:end], columns[start:end] - offset] = 1
        overlaps += (chunk @ chunk.T).astype(np.int64)
    return overlaps
