"""Parse HTML, including malformed markup, into a tree of block elements in one linear pass."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
DIGITS = re.compile(r"[0-9]+")

# Inline tags do not end a text block, break tags end one without creating an element, and prose tags hold body text.
_INLINE = frozenset(
    "a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input ins kbd label link "
    "mark meta nobr param picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var "
    "wbr".split()
)
_BREAKS = frozenset("br hr html head body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "p li dt dd blockquote pre figcaption caption thead tbody tr td th".split()
)

# Maps each element with an optional end tag to the start tags that close it. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}


@dataclass(eq=False)
class Element:
    """A block element. Elements with the same ``key`` have the same layout position across pages."""

    tag: str
    attributes: dict[str, str]
    label: str = ""
    key: int = 0
    parent: Element | None = None
    children: list[Element] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page: its elements in document order (root first) and each text block with its containing element."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(markup: str | None) -> Page:
    """Parse HTML into a tree, stripping scripts, styles and comments, decoding entities and collapsing whitespace."""
    builder = _TreeBuilder()
    offset = 0
    markup = markup or ""
    for match in _MARKUP.finditer(markup):
        builder.add_text(markup[offset : match.start()])
        offset = match.end()
        if match["closing"]:
            builder.close(match["tag"].lower())
        elif match["tag"]:
            builder.open(match["tag"].lower(), match["attributes"])
    builder.add_text(markup[offset:])
    builder.end_block()
    return builder.page


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page([Element("", {})], [])
        self.stack = list(self.page.elements)
        self.open_tags: Counter[str] = Counter()
        self.siblings: Counter[tuple[Element, str]] = Counter()
        self.pieces: list[str] = []
        self.in_link = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        if text:
            self.pieces.append(text)
            if self.in_link:
                self.stack[-1].link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if block := " ".join("".join(self.pieces).split()):
            self.stack[-1].blocks.append(block)
            self.page.blocks.append((self.stack[-1], block))
        self.pieces.clear()

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in raw_attributes.lower()
        if tag in _INLINE:
            return
        self.end_block()
        if (
            tag in _BREAKS
            or raw_attributes == "/"
            or raw_attributes.endswith((" /", '"/', "'/"))
        ):
            return
        while self.stack[-1].tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self.stack[-1].tag, ()
        ):
            self._pop()

        parent = self.stack[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        names = [
            *sorted(attributes.get("class", "").split()),
            *attributes.get("id", "").split(),
        ]
        label = f"{tag}.{DIGITS.sub('0', '.'.join(names))}" if names else tag

        # Among siblings with the same label, paragraphs and list items share a layout key; containers get their own.
        self.siblings[parent, label] += tag not in PROSE or tag == "td"
        key = fingerprint(f"{label} {self.siblings[parent, label]}", parent.key)
        element = Element(tag, attributes, label, key, parent)
        parent.children.append(element)
        self.page.elements.append(element)
        self.stack.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in _INLINE:
            self.end_block()
            open_count = self.open_tags[tag]
            while open_count and self.open_tags[tag] == open_count:
                self._pop()

    def _pop(self) -> None:
        self.open_tags[self.stack.pop().tag] -= 1
        self.in_link = False
