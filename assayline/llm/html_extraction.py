"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

All pages from a host are merged into one tree whose nodes are layout positions. A node's *presentation* importance
is the entropy of its child layouts across pages. Its *content* importance is one minus the entropy of its text
blocks across pages, so text repeated on every page scores lowest. Subtrees with no important content are then
pruned from each page.

Entropy is uninformative for single-page hosts, and for adverts and reader comments that differ on every page. The
markup is therefore used as a prior: link text and elements marked up as boilerplate have zero importance, while
article elements and headlines help to locate the content root.

The tree is built with two aggregations over hashes, so even a heavily skewed host is partially aggregated in every
task. Frequent nodes are joined to pages as one row per host; rare nodes are joined only to pages that contain them.
"""

from __future__ import annotations

import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.frames import MAX_BROADCAST_ROWS
from assayline.llm.page_tree import (
    DIGITS,
    HEADINGS,
    PROSE,
    Element,
    Page,
    fingerprint,
    parse_page,
)
from assayline.llm.words import slice_batches, make_text_udf
from assayline.operators.skew import look_up
from assayline.sources.folders import materialise

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select svg object video audio canvas".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alert menu menubar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies foot "
    "footer masthead menu nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "side sidebar signup social sponsor sponsored subscribe widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# The more styles a node has, the more its own entropy is weighted relative to that of its descendants.
_ATTENUATION = 0.9
# Additive smoothing: assume this many extra pages without the text, so two identical pages are only weak evidence.
_SMOOTHING_PAGES = 2
_FEATURE_SCHEMA = "site long, node long, feature long, chars long"


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.35,
    min_support: float = 0.01,
    broadcast_nodes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``pages (page_id, url, html)``; other columns are ignored.

    The retained text blocks are joined with newlines in page order. A subtree is pruned if its maximum importance
    is below ``threshold`` times the maximum importance under the page's content root.

    The other two parameters do not affect the result. Nodes found in at least a ``min_support`` fraction of a host's
    pages are stored in one row per host, which bounds that row at ``1 / min_support`` times the average page's node
    count. Rarer nodes are stored per page. Each table is broadcast if it has at most ``broadcast_nodes`` nodes, and
    uses a shuffle join otherwise.

    Null or empty HTML produces empty text. Pages without a host are scored on markup alone. Duplicate rows count as
    separate pages and are all returned. Ties between content roots go to the first.
    """

    def materialise_lookup(df: DataFrame, column: str) -> DataFrame:
        df = materialise(df, "style-trees")
        return (
            F.broadcast(df)
            if (df.agg(F.sum(F.size(column))).first()[0] or 0) <= broadcast_nodes
            else df
        )

    nodes = site_style_nodes(pages)
    node_struct = F.struct("node", "styles", "presentation", "content")
    is_rare = F.col("node_pages") < min_support * F.col("site_pages")
    nodes_by_site = nodes.groupBy("site").agg(
        F.collect_list(F.when(~is_rare, node_struct)).alias("nodes"),
        F.bool_or(is_rare).alias("has_rare_nodes"),
    )
    keyed_pages = pages.select(
        "page_id",
        "url",
        "html",
        _site_hash().alias("site"),
        F.xxhash64("html").alias("version"),
    )
    with_site_nodes = keyed_pages.join(
        materialise_lookup(nodes_by_site, "nodes"), "site", "left"
    )

    missing_keys = make_text_udf(_find_missing_node_keys, "array<long>")(
        "html", "site", "nodes"
    )
    lookup_keys = with_site_nodes.filter("has_rare_nodes").select(
        "site", "version", F.explode(missing_keys).alias("node")
    )
    matched_nodes = look_up(
        lookup_keys, nodes.filter(is_rare), ["site", "node"], "inner"
    )
    rare_nodes_by_page = matched_nodes.groupBy("site", "version").agg(
        F.collect_set(node_struct).alias("rare_nodes")
    )
    with_all_nodes = look_up(
        with_site_nodes,
        materialise_lookup(rare_nodes_by_page, "rare_nodes"),
        ["site", "version"],
    )

    text = make_text_udf(partial(_extract_text_batch, threshold), "string")(
        "html", "site", "nodes", "rare_nodes"
    )
    return with_all_nodes.select("page_id", "url", text.alias("text"))


def site_style_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per ``site`` (host hash) and ``node`` that appears on at least two of the site's pages.

    Each row has the node's ``styles, presentation, content``, the number of pages containing it (``node_pages``)
    and the site's total page count (``site_pages``).
    """
    site_html = pages.select(
        _site_hash().alias("site"), F.col("html").alias("text")
    ).filter("site IS NOT NULL")
    feature_counts = (
        site_html.mapInArrow(_extract_node_features, _FEATURE_SCHEMA)
        .groupBy("site", "node", "feature")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
    )
    pages_with_style = F.when(F.col("chars") == 0, F.col("pages"))
    n_pages = F.sum(pages_with_style)
    style_entropy = 1 - F.try_divide(
        F.sum(pages_with_style * F.log("pages")), n_pages * F.log(n_pages)
    )
    text_entropy = F.try_divide(
        F.sum(F.col("chars") * F.log("pages")),
        F.sum("chars") * F.log(n_pages + _SMOOTHING_PAGES),
    )
    node_stats = feature_counts.groupBy("site", "node").agg(
        n_pages.alias("node_pages"),
        F.count(pages_with_style).alias("styles"),
        F.round(style_entropy, 9).alias("presentation"),
        F.round(1 - text_entropy, 9).alias("content"),
    )
    nodes = materialise(node_stats.filter("node_pages > 1"), "style-nodes")
    roots = nodes.filter("node = 0").selectExpr("site", "node_pages AS site_pages")
    return look_up(nodes, roots, ["site"], "inner")


def _site_hash() -> Column:
    host = F.lower(
        F.regexp_extract("url", r"^(?:[^:/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )
    return F.when(host != "", F.xxhash64(host))


def _extract_node_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each node of each page, emit one style row (with ``chars`` = 0) and one row per distinct text block."""
    for batch in slice_batches(batches):
        rows = []
        for site, html in zip(batch["site"].to_pylist(), batch["text"].to_pylist()):
            page, char_counts = parse_page(html), Counter()
            for element in {element.key: element for element in page.elements}.values():
                style = " ".join(
                    label
                    for label, _ in groupby(child.label for child in element.children)
                )
                char_counts[element.key, fingerprint(style, seed=1)] = 0
            for element, block in page.blocks:
                char_counts[element.key, fingerprint(DIGITS.sub("0", block))] += len(
                    block
                )
            rows += [
                (site, node, feature, count)
                for (node, feature), count in char_counts.items()
            ]
        if rows:
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.record_batch(columns, ["site", "node", "feature", "chars"])


def _index_nodes_by_key(nodes: pa.ListScalar) -> dict[int, dict]:
    return {node["node"]: node for node in nodes.as_py() or ()}


def _parse_pages_with_site_trees(
    html_docs: pa.Array, sites: pa.Array, nodes: pa.Array
) -> Iterator[tuple[Page, dict[int, dict]]]:
    """Yield each parsed page with its site's frequent nodes."""
    trees = {}
    for row, (html, site) in enumerate(zip(html_docs.to_pylist(), sites.to_pylist())):
        if site not in trees:
            trees[site] = _index_nodes_by_key(nodes[row])
        yield parse_page(html), trees[site]


def _find_missing_node_keys(
    html_docs: pa.Array, sites: pa.Array, nodes: pa.Array
) -> pa.Array:
    """Return each page's node keys that are not among its site's frequent nodes."""
    pages = _parse_pages_with_site_trees(html_docs, sites, nodes)
    keys = [
        list({element.key for element in page.elements if element.key not in tree})
        for page, tree in pages
    ]
    return pa.array(keys, pa.list_(pa.int64()))


def _extract_text_batch(
    threshold: float,
    html_docs: pa.Array,
    sites: pa.Array,
    nodes: pa.Array,
    rare_nodes: pa.Array,
) -> pa.Array:
    pages = zip(
        _parse_pages_with_site_trees(html_docs, sites, nodes),
        map(_index_nodes_by_key, rare_nodes),
    )
    texts = [
        _extract_page_text(page, ChainMap(rare, tree) if rare else tree, threshold)
        for (page, tree), rare in pages
    ]
    return pa.array(texts, pa.string())


@dataclass
class _SubtreeStats:
    """Character count, importance-weighted character counts and maximum importance of an element's subtree."""

    chars: int = 0
    mass: float = 0.0
    composite_mass: float = 0.0
    peak: float = 0.0


def _extract_page_text(page: Page, tree: Mapping[int, dict], threshold: float) -> str:
    subtrees = _score_subtrees(_remove_boilerplate(page), tree)
    content_root = _find_content_root(subtrees, threshold)
    cutoff = threshold * subtrees[content_root].peak
    content_elements = {content_root}
    for element, stats in subtrees.items():
        # Keep the article's plain paragraphs and headings even if they are repeated across many articles.
        is_prose = element.label in PROSE and element.parent.tag not in ("", "tr")
        if element.parent in content_elements and (stats.peak >= cutoff or is_prose):
            content_elements.add(element)
    return "\n".join(
        block for element, block in page.blocks if element in content_elements
    )


def _remove_boilerplate(page: Page) -> list[Element]:
    """Return the elements in page order, excluding subtrees marked up as boilerplate."""
    char_counts, has_landmark = Counter(), set()
    for element in reversed(page.elements):
        char_counts[element] += sum(map(len, element.blocks)) - element.link_chars
        char_counts[element.parent] += char_counts[element]
        if element.tag in ("h1", "main") or element in has_landmark:
            has_landmark |= {element, element.parent}

    root = page.elements[0]
    in_article = {root: False}
    for element in page.elements[1:]:
        if element.parent not in in_article or _is_boilerplate(element):
            continue
        # An article's wrapper can look like boilerplate, e.g. a form or an element with the class "with-sidebar".
        wraps_article = (
            element in has_landmark and 4 * char_counts[element] > char_counts[root]
        )
        is_site_header = element.tag == "header" and not in_article[element.parent]
        if wraps_article or not (is_site_header or _is_likely_boilerplate(element)):
            in_article[element] = in_article[element.parent] or _is_article(element)
    return list(in_article)


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    is_hidden = (
        "hidden" in attributes
        or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    )
    return (
        is_hidden
        or element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
    )


def _is_likely_boilerplate(element: Element) -> bool:
    # Skip headings because their ids are usually derived from their text, e.g. "related-work".
    tokens = () if element.tag in HEADINGS else _NAME_WORD.findall(element.label)
    return element.tag == "form" or any(
        token.lower() in _BOILERPLATE_KEYWORDS for token in tokens
    )


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _score_subtrees(
    elements: list[Element], tree: Mapping[int, dict]
) -> dict[Element, _SubtreeStats]:
    """Propagate importance bottom-up. Elements missing from the site tree are treated as unique to the page."""
    subtrees = {element: _SubtreeStats() for element in elements}
    for element, stats in reversed(subtrees.items()):
        node = tree.get(element.key)
        own_chars = sum(map(len, element.blocks))
        if own_chars:
            weighted_chars = max(own_chars - element.link_chars, 0) * (
                node["content"] if node else 1.0
            )
            stats.chars += own_chars
            stats.mass += weighted_chars
            stats.composite_mass += weighted_chars
            stats.peak = max(stats.peak, weighted_chars / own_chars)
        composite = stats.composite_mass / max(stats.chars, 1)
        if node and element.children:
            descendant_weight = _ATTENUATION ** node["styles"]
            composite = (
                descendant_weight * composite
                + (1 - descendant_weight) * node["presentation"]
            )
        stats.peak = max(stats.peak, composite)
        if parent_stats := subtrees.get(element.parent):
            parent_stats.chars += stats.chars
            parent_stats.mass += stats.mass
            parent_stats.composite_mass += composite * stats.chars
            parent_stats.peak = max(parent_stats.peak, stats.peak)
    return subtrees


def _find_content_root(
    subtrees: dict[Element, _SubtreeStats], threshold: float
) -> Element:
    """Return the article element, or else the lowest common ancestor of the headline and the highest-scoring text.

    The headline is the highest-scoring ``h1``, or else the first ``h2``, ignoring headings repeated across the site.
    If there is no suitable article element or headline, fall back to the page root.
    """

    def score(element: Element) -> float:
        return subtrees[element].mass

    def prose_score(element: Element) -> float:
        containers = (
            child
            for child in element.children
            if child in subtrees and child.tag not in PROSE
        )
        return (
            0.0
            if element.tag in PROSE
            else score(element) - sum(map(score, containers))
        )

    root = next(iter(subtrees))
    headings = [
        element
        for element in subtrees
        if element.tag in HEADINGS and subtrees[element].peak >= threshold
    ]
    headline = max(
        (heading for heading in headings if heading.tag == "h1"),
        key=score,
        default=None,
    )
    headline_ancestors = [
        element
        for element in _self_and_ancestors(headline)
        if score(element) > score(headline)
    ]
    if article := next(filter(_is_article, headline_ancestors), None):
        return article
    article_candidates = [
        element
        for element in subtrees
        if _is_article(element) and 4 * score(element) >= score(root)
    ]
    if article_candidates and not headline:
        return max(article_candidates, key=score)

    headline = headline or next(
        (heading for heading in headings if heading.tag == "h2"), None
    )
    body = max(
        subtrees,
        key=lambda element: prose_score(element)
        - (score(headline) if headline in element.children else 0),
    )
    body_ancestors = set(_self_and_ancestors(body))
    return next(
        (
            element
            for element in _self_and_ancestors(headline)
            if element in body_ancestors
        ),
        root,
    )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent
