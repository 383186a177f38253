"""Parse an HTML page into a sequence of leaf text blocks, each with its ancestor path.

The meaning of a class or id depends on its position in the path: ``sidebar`` directly above a block
describes the block, while on a wrapper around the whole article it only describes the layout. Each
tag and name is therefore recorded with its distance from the block and with scope flags that
describe what else its element contains.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from pantrylens.llm.html_names import BOILERPLATE_WORDS

# Elements that delimit a text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements whose content is code, metadata, a control or a fallback rather than readable text.
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

# Optional end tags: maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Attributes whose values describe an element's purpose.
NAMING_ATTRIBUTES = frozenset(["class", "id", "itemprop", "role"])

# A marker's distance from its block is capped at this value.
FAR = 2

# Scope bit flags describing what an element is or contains. LANDMARK marks the main element, or an
# h1 together with its article element or with prose. MOST_TEXT marks an element with over half the
# prose of its nearest ancestor that has either other flag, or of the page if there is none.
LANDMARK, FIRST_ARTICLE, MOST_TEXT = 1, 2, 4

# Minimum non-link characters for a headline's container to count as prose rather than a masthead.
MIN_PROSE_LENGTH = 200

# Separators between consecutive leaves, in increasing order of precedence.
SEPARATORS = ("", " ", "\n")
TIGHT, SPACE, LINE = range(3)

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class PathMarker(NamedTuple):
    """The nearest occurrence of a tag or dot-prefixed name token in a block's ancestor path."""

    word: str
    distance: int
    scope: int


class Block(NamedTuple):
    """A text leaf inside the block element ``tag``.

    An inline element with a boilerplate name becomes its own leaf, so that it can be classified
    separately from the rest of its line. ``joint`` is the index in ``SEPARATORS`` of the separator
    after the previous leaf. ``closed`` and ``opened`` count the block elements that end and begin
    between the two leaves.
    """

    text: str
    tag: str
    path: frozenset[PathMarker]
    link_share: float
    closed: int
    opened: int
    joint: int


def split_blocks(html: str | None) -> list[Block]:
    """Split a page's readable text into blocks, decoding entities and collapsing whitespace.

    A single ``<br>`` becomes a space, and two in a row end the block. Malformed HTML is tolerated.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions fail on them.
    parser.feed((html or "").replace("<![", "<! ["))
    # Any buffered input is either text or a truncated tag or comment. Only flush it if it is text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    paths = _paths(parser.nodes)
    return [
        Block(text, tag, paths[node_idx], *rest)
        for text, tag, node_idx, *rest in parser.leaves
    ]


def join_blocks(blocks: Iterable[Block], chosen: Iterable[bool]) -> str:
    """Concatenate the selected leaves, with each block element's text on its own line."""
    parts, separator = [], TIGHT
    for block, is_selected in zip(blocks, chosen):
        separator = max(separator, block.joint)
        if is_selected:
            parts += [SEPARATORS[separator], block.text]
            separator = TIGHT
    return "".join(parts[1:])


def flag_shared_lines(blocks: list[Block]) -> list[bool]:
    """Return whether each leaf shares its line with another leaf."""
    continues_line = [block.joint != LINE for block in blocks]
    return [
        joins_prev or joins_next
        for joins_prev, joins_next in zip(continues_line, [*continues_line[1:], False])
    ]


@dataclass(slots=True)
class _PathNode:
    """An element in the path tree. ``prose`` counts the non-link characters it contains."""

    parent: int
    words: frozenset[str]
    prose: int = 0
    titled: bool = False
    scope: int = 0


class _OpenElement(NamedTuple):
    """An open element. ``block`` and ``depth`` describe the innermost block element."""

    tag: str
    block: str
    depth: int
    node: int
    unread: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.leaves: list[tuple] = []
        self.nodes = [_PathNode(0, frozenset())]
        self._open = [_OpenElement("", "", 0, 0, False, False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_length = 0
        self._after_break = False
        self._joint = LINE
        self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
        if tag in BLOCK_TAGS and self._open[-1].tag not in SKIPPED_TAGS:
            while (
                open_tag := self._open[-1].block
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br":
            self._line_break()
        if tag in VOID_TAGS:
            return
        _, block_tag, depth, node_idx, is_skipped, in_link = self._open[-1]
        if tag in BLOCK_TAGS or tag in SKIPPED_TAGS:
            block_tag, depth = tag, depth + 1
        is_skipped = is_skipped or tag in SKIPPED_TAGS or _is_hidden(tag, attrs)
        names = " ".join(
            [value or "" for name, value in attrs if name in NAMING_ATTRIBUTES]
        )
        if not is_skipped and (tokens := _extract_path_tokens(tag, names)):
            self._end_leaf()
            self.nodes.append(_PathNode(node_idx, tokens))
            node_idx = len(self.nodes) - 1
        self._open.append(
            _OpenElement(
                tag, block_tag, depth, node_idx, is_skipped, in_link or tag == "a"
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # A misnested inline end tag must not close blocks opened after its start tag.
        if (
            tag not in BLOCK_TAGS
            and tag not in SKIPPED_TAGS
            and not self._is_open_here(tag)
        ):
            return
        while True:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS and not element.unread:
                self.end_block()
            elif element.node != self._open[-2].node:
                self._end_leaf()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            self._least_depth = min(self._least_depth, self._open[-1].depth)
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._parts.append(data)
            self._linked_length += len(data.strip()) * element.linked
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        """Flush the buffered text and start a new line."""
        self._end_leaf()
        self._joint, self._after_break = LINE, False

    def _end_leaf(self) -> None:
        if not (raw_text := "".join(self._parts)):
            return
        separator = max(self._joint, SPACE * raw_text[0].isspace())
        if text := " ".join(raw_text.split()):
            _, tag, depth, node_idx, _, _ = self._open[-1]
            closed = self._last_depth - self._least_depth
            opened = depth - self._least_depth
            link_length = min(self._linked_length, len(text))
            self.leaves.append(
                (
                    text,
                    tag,
                    node_idx,
                    link_length / len(text),
                    closed,
                    opened,
                    separator,
                )
            )
            self.nodes[node_idx].prose += len(text) - link_length
            self._last_depth = self._least_depth = depth
            separator = SPACE * raw_text[-1].isspace()
        self._parts, self._linked_length, self._joint = [], 0, separator

    def _line_break(self) -> None:
        if self._after_break:
            self.end_block()
        elif not self._open[-1].unread:
            self._parts.append(" ")
            self._after_break = True

    def _is_open_here(self, tag: str) -> bool:
        for element in reversed(self._open):
            if element.tag in (tag, element.block):
                return element.tag == tag
        return False


def _paths(nodes: list[_PathNode]) -> list[frozenset[PathMarker]]:
    """Return each node's path. Parents precede children, so scopes are aggregated in reverse."""
    next((node for node in nodes if "article" in node.words), nodes[0]).scope = (
        FIRST_ARTICLE
    )
    for node in nodes[:0:-1]:
        node.titled |= "h1" in node.words
        is_titled_content = node.titled and (
            node.prose >= MIN_PROSE_LENGTH or "article" in node.words
        )
        node.scope |= LANDMARK * (is_titled_content or "main" in node.words)
        parent = nodes[node.parent]
        parent.prose += node.prose
        parent.titled |= node.titled
        parent.scope |= node.scope

    paths = [frozenset()]
    prose_totals = [nodes[0].prose]
    for node in nodes[1:]:
        scope = node.scope | MOST_TEXT * (2 * node.prose > prose_totals[node.parent])
        paths.append(_extend_path(paths[node.parent], node.words, scope))
        prose_totals.append(node.prose if node.scope else prose_totals[node.parent])
    return paths


@lru_cache(maxsize=4096)
def _extract_path_tokens(tag: str, names: str) -> frozenset[str]:
    """Return the tokens that an element adds to a path.

    ``html`` and ``body`` add none, since page-level names say nothing about individual sections.
    """
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
    if (
        tag in ("html", "body")
        or tag not in BLOCK_TAGS
        and tokens.isdisjoint(BOILERPLATE_WORDS)
    ):
        return frozenset()
    return frozenset([tag, *[f".{token}" for token in tokens]])


@lru_cache(maxsize=1024)
def _extend_path(
    path: frozenset[PathMarker], words: frozenset[str], scope: int
) -> frozenset[PathMarker]:
    inherited = [
        (
            marker
            if marker.distance == FAR
            else PathMarker(marker.word, marker.distance + 1, marker.scope)
        )
        for marker in path
        if marker.word not in words
    ]
    return frozenset([*inherited, *[PathMarker(word, 0, scope) for word in words]])


def _is_hidden(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag not in ("html", "body") and any(
        name == "hidden"
        or name == "style"
        and "display:none" in (value or "").replace(" ", "")
        for name, value in attrs
    )
