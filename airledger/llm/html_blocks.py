"""Parse HTML into text blocks with markup metadata. Tolerates unclosed and unmatched tags."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Zones inferred from a block's enclosing elements, from least to most likely main content. FURNITURE is boilerplate.
FURNITURE, UNDECLARED, MAIN, ARTICLE = range(4)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|template)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |[!?][^>]*>?
    |(?P<slash>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Block-level elements, void elements, and boilerplate elements that never contain the article.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav select svg".split()
)
# Elements that are implicitly closed by the next start tag with the same name.
_SIBLING_TAGS = frozenset("a dd dt li td th tr".split())

_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!no-)(?<!with-)"
    r"(?:ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie|footer|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sidebar|social"
    r"|sponsor|sponsored|subscribe)s?(?![a-z])"
)
_HIDDEN = re.compile(
    r"""display\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])"""
)


class Block(NamedTuple):
    """A block's `text`, the `tags` since the previous block, its `zone`, and whether it is mostly link text."""

    tags: str
    text: str
    zone: int
    is_links: bool


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    attribute_values = (
        " ".join(_NAME_ATTRIBUTES.findall(attributes)) if attributes else ""
    )
    if tag == "main" or attribute_values.strip("\"'") == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    if tag in _BOILERPLATE_TAGS or (tag == "header" and parent_zone != ARTICLE):
        return FURNITURE
    if attributes and (
        _BOILERPLATE_NAME.search(attribute_values) or _HIDDEN.search(attributes)
    ):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_zone


class _BlockReader:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [("", UNDECLARED)]
        self._n_open = Counter()
        self._tags = []
        self._parts = []
        self._n_linked = 0
        self._zone = UNDECLARED

    def add_text(self, text: str) -> None:
        """Append text to the current block, skipping inline boilerplate such as a button within other text."""
        zone = self._open[-1][1]
        if zone != self._zone and not text.isspace():
            if self._parts and zone == FURNITURE:
                return
            self.end_block()
            self._zone = zone
        if self._parts or not text.isspace():
            self._parts.append(unescape(text))
            self._n_linked += len(text) if self._n_open["a"] else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        " ".join(self._tags),
                        text,
                        self._zone,
                        2 * self._n_linked > len(text),
                    )
                )
                self._tags = []
            self._parts, self._n_linked = [], 0

    def _close(self, tag: str) -> None:
        target_depth = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > target_depth:
            self._n_open[self._open.pop()[0]] -= 1

    def add_tag(self, slash: str, tag: str, attributes: str) -> None:
        self._tags.append(f"<{slash}{tag}>")
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
        elif tag == "br":
            self.add_text(" ")
        if slash or (tag in _SIBLING_TAGS and self._open[-1][0] == tag):
            self._close(tag)
        if (
            not slash
            and tag not in _VOID_TAGS
            and (tag in _BLOCK_TAGS or not attributes.endswith("/"))
        ):
            self._open.append(
                (tag, _classify_zone(tag, attributes.lower(), self._open[-1][1]))
            )
            self._n_open[tag] += 1


def read_blocks(html: str) -> tuple[Block, ...]:
    """Return the visible text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    reader, position = _BlockReader(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            reader.add_text(html[position : match.start()])
        if match["name"]:
            reader.add_tag(match["slash"], match["name"].lower(), match["attributes"])
        position = match.end()
    reader.add_text(html[position:] + " ")
    reader.end_block()
    return tuple(reader.blocks)
