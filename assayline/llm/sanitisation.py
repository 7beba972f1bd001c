"""Masking personal identifiers, and the terms that would still give them away.

The *protected entities* are the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus.
Masking one is not enough if a name or a street beside it occurs nowhere else. Following Sánchez and Batet (2016),
an entity's information content is ``-log p(entity)``, and a term discloses ``log p(entity | term) / p(entity)`` of
it, with all probabilities counted in documents of the whole corpus. In a document that mentions the entity, a term
that discloses too much is generalised, or removed if its generalisation still discloses too much.

Everything is a built-in expression. Texts without an identifier are only counted and passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.frames import evaluate_once, text_or_empty
from assayline.operators.skew import look_up
from assayline.sources.folders import materialise

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_MASK = "[REMOVED]"

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<kind:string,start:long,end:long>>)"


@dataclass(frozen=True)
class Identifier:
    """A kind of personal identifier: its pattern, the test a match must pass, and the form that names the entity."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & F.call_function(
        "luhn_check", _extract_digits(match)
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


# Possessive repeats and the looks behind change no match, but keep the search linear in long runs of one class.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    Identifier(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address, F.lower
    ),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        _extract_digits,
    ),
)

# Every text with a match of IDENTIFIERS has one of this much cheaper pattern.
_IDENTIFIER_PREFILTER = (
    r"[@+0-9](?:(?<=@)[A-Za-z0-9-]|(?<=\+)[0-9]|\.[0-9]++\.[0-9]|(?:[\x20-]?[0-9]){12})"
)


def first_letters(term: Column) -> Column:
    """Generalise a term to all terms that begin like it, keeping under half of it and three characters at most."""
    return F.concat(
        F.left(term, F.least(F.lit(3), ((F.length(term) - 1) / 2).cast("int"))),
        F.lit("*"),
    )


def sanitise(
    documents: DataFrame,
    max_disclosure: float = 0.8,
    generalise: Callable[[Column], Column] = first_letters,
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and its ``spans`` for every row; other columns are ignored.

    A term, compared in lower case, is too telling if it discloses at least ``max_disclosure`` of an entity's
    information, however few texts hold either. Around an entity that only one of ``n`` texts mentions, that is each
    term found in at most ``n ** (1 - max_disclosure)`` texts. ``generalise`` maps a term to a broader one, for
    instance through a taxonomy.

    Spans are ``(kind, start, end)`` in code points of the original, end exclusive, ordered by kind (as in
    ``IDENTIFIERS``, then ``term``) and start. Matches of one kind are leftmost and do not overlap, and one that
    fails its test is dropped. Where identifiers overlap, the text gets the one mask of that which starts first.

    A null or empty text stays as it is, without spans. Repeated rows and rows without an id are all returned.
    """
    texts = documents.select("doc_id", "text")
    is_suspect = text_or_empty().rlike(_IDENTIFIER_PREFILTER)
    suspects = materialise(
        texts.filter(is_suspect).withColumn("row", F.monotonically_increasing_id()),
        "suspects",
    )
    identifiers = materialise(_find_identifier_spans(suspects), "identifiers")
    telling = _find_disclosive_terms(
        texts, suspects, identifiers, max_disclosure, generalise
    )
    spans = identifiers.drop("entity").unionByName(
        _find_term_spans(suspects, materialise(telling, "terms"), generalise)
    )
    untouched = texts.filter(~is_suspect).withColumn("spans", F.expr(_EMPTY_SPANS_SQL))
    return _apply_redactions(suspects, spans).unionByName(untouched)


def _matches_with_gaps(pattern: str) -> Column:
    """Each match in ``text`` with the gap before it; the last gap has no match."""
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    return F.arrays_zip(F.split("text", pattern).alias("gap"), matches.alias("match"))


def _explode_match_offsets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn each row's ``pieces`` into rows of ``match, start, end``."""
    pieces = rows.select(*keys, F.posexplode("pieces").alias("place", "piece")).filter(
        "piece.match IS NOT NULL"
    )
    steps = pieces.selectExpr(
        *keys, "place", "piece.match", "length(piece.gap) + length(piece.match) AS step"
    )
    ended = steps.withColumn(
        "end", F.sum("step").over(Window.partitionBy(*keys).orderBy("place"))
    )
    return ended.selectExpr(*keys, "match", "end - length(match) AS start", "end")


def _find_identifier_spans(suspects: DataFrame) -> DataFrame:
    def by_kind(value: Callable[[Identifier], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("rank") == rank, value(kind))
                for rank, kind in enumerate(IDENTIFIERS)
            )
        )

    searches = F.posexplode(
        F.array(*(_matches_with_gaps(identifier.pattern) for identifier in IDENTIFIERS))
    )
    matches = _explode_match_offsets(
        suspects.select("row", searches.alias("rank", "pieces")), ["row", "rank"]
    )
    match = F.col("match")
    return matches.filter(by_kind(lambda identifier: identifier.accepts(match))).select(
        "row",
        "rank",
        "start",
        "end",
        by_kind(lambda identifier: F.lit(f"[{identifier.kind.upper()}]")).alias("mask"),
        F.xxhash64(
            "rank", by_kind(lambda identifier: identifier.canonical(match))
        ).alias("entity"),
    )


def _find_disclosive_terms(
    texts: DataFrame,
    suspects: DataFrame,
    identifiers: DataFrame,
    max_disclosure: float,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Each ``row`` with every ``term`` or generalisation that discloses too much about an entity in it."""
    lowered = F.transform(
        F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0)),
        lambda term: F.lower(term),
    )
    forms = evaluate_once(
        lowered,
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda term: generalise(term))
        ),
    )
    each_term = F.explode(forms).alias("term")

    # Entities in exactly the same documents have the same statistics. Treating them as one keeps a much-copied
    # list of addresses from pairing each of its addresses with each of its terms.
    mentions = identifiers.select("row", "entity").distinct()
    entities = mentions.groupBy("entity").agg(
        F.count("*").alias("entity_docs"),
        F.bit_xor(F.xxhash64("row")).alias("entity_group"),
    )
    exposed = suspects.join(
        look_up(mentions, entities, ["entity"], "inner").drop("entity").distinct(),
        "row",
    )
    beside = materialise(
        exposed.select("row", "entity_group", "entity_docs", each_term),
        "co-occurrences",
    )
    together = beside.groupBy("entity_group", "entity_docs", "term").agg(
        F.count("*").alias("both_docs")
    )

    frequencies = (
        texts.select(each_term).groupBy("term").agg(F.count("*").alias("term_docs"))
    )
    pairs = look_up(together, frequencies, ["term"], "inner")
    information = F.log(texts.count() / F.col("entity_docs"))
    disclosed = information + F.log(F.col("both_docs") / F.col("term_docs"))
    telling = pairs.filter(
        F.try_divide(disclosed, information) >= max_disclosure
    ).select("entity_group", "term")
    return (
        look_up(beside, telling, ["entity_group", "term"], "inner")
        .select("row", "term")
        .distinct()
    )


def _find_term_spans(
    suspects: DataFrame, telling: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    affected = suspects.join(telling, "row", "left_semi").select(
        "row", _matches_with_gaps(TERM_PATTERN).alias("pieces")
    )
    found = (
        _explode_match_offsets(affected, ["row"])
        .withColumn("term", F.lower("match"))
        .join(telling, ["row", "term"])
    )
    broader = found.withColumn("term", generalise(F.col("term")))
    checked = broader.join(
        telling.withColumn("still_telling", F.lit(True)), ["row", "term"], "left"
    )
    mask = F.coalesce(
        F.when(F.isnull("still_telling"), F.col("term")), F.lit(REDACTION_MASK)
    )
    return checked.select(
        "row", F.lit(len(IDENTIFIERS)).alias("rank"), "start", "end", mask.alias("mask")
    )


def _apply_redactions(suspects: DataFrame, spans: DataFrame) -> DataFrame:
    """Gather each row's spans and rewrite its text. A term that starts inside an identifier is no span of its own."""
    in_order = Window.partitionBy("row").orderBy("start", "rank")
    is_term = F.col("rank") == len(IDENTIFIERS)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    is_outside = F.col("start") >= F.coalesce(
        F.max(F.when(~is_term, F.col("end"))).over(before), F.lit(0)
    )
    # The generalisation of a term that runs into an identifier could spell part of it.
    runs_on = is_term & (F.lead("start").over(in_order) < F.col("end"))
    mask = F.when(
        is_outside, F.when(runs_on, F.lit(REDACTION_MASK)).otherwise(F.col("mask"))
    )
    swept = spans.withColumns(
        {"done": F.coalesce(F.max("end").over(before), F.lit(0)), "mask": mask}
    )
    edit = F.struct("start", "rank", "end", "done", "mask")
    edits = swept.groupBy("row").agg(
        F.sort_array(F.collect_list(edit)).alias("edits"),
        F.max("end").alias("last_end"),
    )

    def rewritten(characters: Column) -> Column:
        def gap_and_mask(edit: Column) -> Column:
            gap = F.slice(
                characters, edit.done + 1, F.greatest(edit.start - edit.done, F.lit(0))
            )
            return F.concat(F.array_join(gap, ""), edit.mask)

        return F.concat(
            F.array_join(F.transform("edits", gap_and_mask), ""),
            F.substr("text", F.col("last_end") + 1),
        )

    kinds = F.lit([identifier.kind for identifier in IDENTIFIERS] + ["term"])
    reported = F.filter(
        "edits", lambda edit: (edit.rank < len(IDENTIFIERS)) | (edit.start >= edit.done)
    )
    by_kind = F.sort_array(
        F.transform(reported, lambda edit: F.array(edit.rank, edit.start, edit.end))
    )
    listed = F.transform(
        by_kind,
        lambda span: F.struct(
            kinds[span[0]].alias("kind"), span[1].alias("start"), span[2].alias("end")
        ),
    )
    return suspects.join(edits, "row", "left").select(
        "doc_id",
        F.when(F.isnull("edits"), F.col("text"))
        .otherwise(evaluate_once(F.split("text", ""), rewritten))
        .alias("text"),
        F.coalesce(listed, F.expr(_EMPTY_SPANS_SQL)).alias("spans"),
    )
