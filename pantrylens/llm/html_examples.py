"""Generate training examples for the block classifier without hand-labelled pages.

Pages with semantic markup are weakly labelled from that markup. Their texts are also recomposed
into synthetic pages with random layouts that use semantic tags, descriptive class names or neither,
so that the classifier also learns from position, length, links and neighbouring blocks. Many of
these layouts put boilerplate names such as "sidebar" or "comments" on the article's wrappers, so
that the classifier learns where in the path a name is informative.
"""

import random
from collections.abc import Sequence
from html import escape
from string import ascii_lowercase

from pantrylens.llm.html_blocks import (
    FIRST_ARTICLE,
    LANDMARK,
    MOST_TEXT,
    Block,
    flag_shared_lines,
    split_blocks,
)
from pantrylens.llm.html_names import (
    ARTICLE_NAMES,
    NEUTRAL_NAMES,
    BOILERPLATE_NAMES,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
)

Example = tuple[list[Block], list[bool]]

_ARTICLE_MARKERS = frozenset(
    ["article", "main", ".article", ".entry", ".post", ".story"]
)
_BOILERPLATE_MARKERS = frozenset(
    [*BOILERPLATE_TAGS.values(), *[f".{name}" for name in BOILERPLATE_WORDS]]
)
_HEADER_MARKERS = frozenset(["header", ".header"])
_ADVERT_MARKERS = frozenset(f".{name}" for name in BOILERPLATE_NAMES["advert"].split())

# Private-use character that identifies article text while a synthetic page is parsed.
_ARTICLE_SENTINEL = "\ue000"


def label_by_markup(blocks: list[Block]) -> Example | None:
    """Label a page's blocks from its markup, or return None if no article content is marked."""
    block_tokens = [
        (
            {marker.word for marker in block.path}
            if _is_content_block(block, shares_line)
            else set()
        )
        for block, shares_line in zip(blocks, flag_shared_lines(blocks))
    ]
    article_markers = (
        {"article"}
        if any("article" in tokens for tokens in block_tokens)
        else _ARTICLE_MARKERS
    )
    labels = [not article_markers.isdisjoint(tokens) for tokens in block_tokens]
    return (blocks, labels) if any(labels) else None


def _is_content_block(block: Block, shares_line: bool) -> bool:
    """Return whether the block has no boilerplate signals. Headlines may be inside a header.

    Markers on the article's wrappers are ignored. If the block shares its line, markers on its own
    element count only when they indicate an advert.
    """
    boilerplate_markers = _BOILERPLATE_MARKERS.intersection(
        word
        for word, distance, scope in block.path
        if not (scope & LANDMARK or scope == FIRST_ARTICLE | MOST_TEXT)
        and (distance or not shares_line or word in _ADVERT_MARKERS)
    )
    if block.tag in ("h1", "h2"):
        return boilerplate_markers <= _HEADER_MARKERS
    return not boilerplate_markers and (block.link_share < 0.8 or block.tag == "p")


class SyntheticPageGenerator:
    """Generate labelled pages with random layouts from the given texts."""

    def __init__(self, texts: Sequence[str], seed: int = 0):
        self._texts = [
            text.replace(_ARTICLE_SENTINEL, "-").split() for text in texts
        ] or [["text"]]
        self._random = random.Random(seed)
        self._tagged = self._named = self._misleading = 0.0

    def example(self) -> Example:
        """Generate a page and return its blocks and labels."""
        blocks = split_blocks(self._page())
        labels = [_ARTICLE_SENTINEL in block.text for block in blocks]
        return [
            b._replace(text=b.text.replace(_ARTICLE_SENTINEL, "")) for b in blocks
        ], labels

    def _page(self) -> str:
        self._tagged, self._named = self._random.choice(
            [
                (1.0, 1.0),
                (1.0, 0.5),
                (1.0, 0.0),
                (0.5, 0.8),
                (0.0, 1.0),
                (0.0, 0.7),
                (0.0, 0.0),
            ]
        )
        self._misleading = self._random.choice([0.0, 0.3, 0.8]) * bool(
            self._named or self._tagged
        )
        top = self._parts(
            notice=0.3, header=0.6, menu=0.8, advert=0.4, form=0.15, sidebar=0.2
        )
        below_article = self._parts(share=0.2, advert=0.2, comments=0.5, form=0.2)
        sidebar = self._parts(sidebar=0.5, advert=0.2)
        bottom = self._parts(footer=0.9) + self._parts(notice=0.2)
        content = self._maybe_wrapped(self._article() + below_article)
        if self._chance(self._tagged / 2):
            content = self._frame("main", NEUTRAL_NAMES, content)
        if self._chance(0.08):
            return f"<table><tr><td>{top}<td>{content}<td>{sidebar}<tr><td>{bottom}</table>"
        if self._chance(0.12):
            return self._random.choice(
                [self._maybe_wrapped(content), self._article(), self._body()]
            )
        if self._chance(0.03):
            return top + sidebar + bottom
        page = top + self._maybe_wrapped(content + sidebar) + bottom
        return (
            f"<form>{page}</form>" if self._chance(0.02) else self._maybe_wrapped(page)
        )

    def _article(self) -> str:
        header = self._own(
            self._random.choice(["h1", "h1", "h1", "h2"]), 1, 14
        ) * self._chance(0.85)
        if self._named or self._tagged:
            byline = self._part("byline", marked=True) * self._chance(0.25)
            header = (
                f"<header>{header}{byline}</header>"
                if self._chance(0.15)
                else header + byline
            )
        body = self._body()
        if self._chance(0.4):
            body = self._frame("div", ARTICLE_NAMES, body)
        tag = (
            "article"
            if self._chance(self._tagged)
            else self._random.choice(["div", "section"])
        )
        if self._named or self._tagged:
            kinds = ("share", "menu", "footer", "comments")
            body += "".join(
                self._part(kind, marked=True) for kind in kinds if self._chance(0.12)
            )
        return self._frame(tag, ARTICLE_NAMES, header + body)

    def _body(self) -> str:
        paragraph_tag = self._random.choice(["p"] * 8 + ["div", "br"])
        insert_probability = self._random.choice([0.0, 0.3, 0.6])
        fragments = []
        for _ in range(self._random.choice([1, 2, 3, 4, 6, 9, 14, 24])):
            if fragments and self._chance(insert_probability):
                fragments.append(self._insert())
            else:
                fragments.append(
                    self._own(
                        paragraph_tag,
                        *self._random.choice([(1, 12), (8, 60), (25, 250)]),
                    )
                )
        return "".join(fragments)

    def _insert(self) -> str:
        """Generate a content or boilerplate element to insert between article paragraphs."""
        kinds = ["heading", "list", "table", "quote", "caption"]
        match self._random.choice(
            kinds + ["part"] * 2 * bool(self._named or self._tagged)
        ):
            case "heading":
                return self._own(self._random.choice(["h2", "h3", "h4"]), 1, 10)
            case "list":
                tag = self._random.choice(["ul", "ol"])
                max_words = self._random.choice([6, 30])
                return f"<{tag}>{self._several(1, 5, self._own, 'li', 1, max_words)}</{tag}>"
            case "table":
                return (
                    f"<table><tr>{self._several(2, 4, self._own, 'td', 1, 6)}</table>"
                )
            case "quote":
                return f"<blockquote>{self._own('p', 3, 60)}</blockquote>"
            case "caption":
                tag = self._random.choice(["blockquote", "figcaption", "pre", "dd"])
                return self._own(tag, 3, 40)
        kind = self._random.choice(
            ["advert", "advert", "sidebar", "form", "notice", "share"]
        )
        return self._part(kind, marked=True)

    def _parts(self, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]
        if self._chance(0.3):
            self._random.shuffle(kinds)
        return "".join(map(self._part, kinds))

    def _part(self, kind: str, marked: bool = False) -> str:
        """Generate a boilerplate section.

        Set ``marked`` for sections inside the article, where only markup can distinguish them.
        """
        names = BOILERPLATE_NAMES[kind].split()
        inner_html = self._filling(kind)
        if kind in BOILERPLATE_TAGS and self._chance(
            self._tagged * (0.1 if kind == "notice" else 0.9)
        ):
            return self._element(BOILERPLATE_TAGS[kind], names, inner_html)
        while self._chance(0.2):
            inner_html = self._element("div", NEUTRAL_NAMES, inner_html)
        tag = self._random.choice(["div", "div", "div", "section"])
        if "<" not in inner_html and self._chance(0.3):
            return f"<p>{self._element('span', names, inner_html, marked)}</p>"
        if "<" not in inner_html and self._chance(0.4):
            tag = "p"
        return self._element(tag, names, inner_html, marked, self._spacing())

    def _filling(self, kind: str) -> str:
        title = f"<h3>{self._words(1, 4)}</h3>" * self._chance(0.6)
        if kind in ("menu", "share"):
            return self._links(1, 2)
        if kind == "header":
            tag = self._random.choice(["h1", "div", "p"])
            return f"<{tag}>{self._words(1, 6)}</{tag}>" + self._links(
                1, 2
            ) * self._chance(0.4)
        if kind == "sidebar" and self._chance(0.25 * self._tagged):
            return title + self._several(
                1, 3, self._teaser, self._random.choice(["h2", "h3"])
            )
        if kind == "sidebar":
            return title + self._random.choice([self._links(2, 12), self._prose(8, 60)])
        if kind == "form":
            return f"{self._prose(2, 20)}<label>{self._words(1, 3)}</label><input>"
        if kind == "byline":
            return self._words(2, 8)
        if kind == "comments":
            tag = self._random.choice(
                ["div", "div", "li", "article" if self._tagged else "div"]
            )
            return title + self._several(1, 5, self._comment, tag, self._chance(0.7))
        links = self._links(1, 3) * self._chance(0.5 if kind == "footer" else 0.15)
        return self._prose(2, 40) + links

    def _teaser(self, tag: str) -> str:
        return f"<article><{tag}><a>{self._words(2, 9)}</a></{tag}>{self._prose(5, 30)}</article>"

    def _comment(self, tag: str, has_author: bool) -> str:
        author = f"<div>{self._words(1, 5)}</div>" * has_author
        return self._element(
            tag, ["comment", "item", "reply"], author + self._prose(3, 90)
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        text = self._words(
            min_words, max_words
        ) + f" <a>{self._words(1, 3)}</a>" * self._chance(0.25)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a>{self._words(min_words, max_words)}</a>"
            for _ in range(self._random.randint(1, 7))
        ]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return (
            f"<div>{self._random.choice([' ', ' | ', '</div><div>']).join(links)}</div>"
        )

    def _own(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a block of article content."""
        text = _ARTICLE_SENTINEL + self._words(min_words, max_words)
        text += f" <a>{self._words(1, 5)}</a>" * self._chance(0.15)
        if self._chance(0.1 * self._named):
            text += self._inline() + (
                _ARTICLE_SENTINEL + self._words(1, 20)
            ) * self._chance(0.7)
        if tag == "br":
            return f"{text}<br><br>"
        return f'<{tag} class="{self._spacing() * self._chance(0.3)}">{text}</{tag}>'

    def _inline(self) -> str:
        """Generate an inline element with a boilerplate class. It is content unless an advert."""
        kind = (
            "advert"
            if self._chance(0.4)
            else self._random.choice(list(BOILERPLATE_NAMES))
        )
        text = _ARTICLE_SENTINEL * (kind != "advert") + self._words(1, 12)
        tag = self._random.choice(["span", "span", "a"])
        return f" {self._element(tag, BOILERPLATE_NAMES[kind].split(), text, marked=True)} "

    def _frame(self, tag: str, names: Sequence[str], inner_html: str) -> str:
        """Wrap article content in an element that may have misleading boilerplate class names."""
        misleading_classes = self._several(1, 3, self._mention, list(BOILERPLATE_NAMES))
        return self._element(
            tag,
            names,
            inner_html,
            also=misleading_classes * self._chance(self._misleading),
        )

    def _spacing(self) -> str:
        """Optionally generate a styling class whose top/bottom suffix looks like boilerplate."""
        side = self._random.choice(["top", "bottom"])
        return f" {self._meaningless()}-{side}" * self._chance(self._misleading / 2)

    def _mention(self, kinds: Sequence[str]) -> str:
        names = BOILERPLATE_NAMES[self._random.choice(kinds)].split()
        return f" {self._meaningless()}-{self._random.choice(names)}"

    def _meaningless(self) -> str:
        return "".join(self._random.choices(ascii_lowercase, k=4))

    def _element(
        self,
        tag: str,
        names: Sequence[str],
        inner_html: str,
        marked: bool = False,
        also: str = "",
    ) -> str:
        is_semantic_tag = tag in ("article", *BOILERPLATE_TAGS.values())
        if marked or self._chance(self._named * (0.4 if is_semantic_tag else 1.0)):
            class_name = self._random.choice(names)
        else:
            fallback_names = [
                "",
                "",
                self._meaningless(),
                self._random.choice(NEUTRAL_NAMES),
            ]
            class_name = self._random.choice(fallback_names)
        return f'<{tag} class="{class_name}{also}">{inner_html}</{tag}>'

    def _maybe_wrapped(self, inner_html: str) -> str:
        names = [*NEUTRAL_NAMES, "content", "main"]
        return (
            self._frame("div", names, inner_html) if self._chance(0.4) else inner_html
        )

    def _several(
        self, min_count: int, max_count: int, generate_fn, *args: object
    ) -> str:
        return "".join(
            generate_fn(*args)
            for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        words = []
        while len(words) < count:
            words += self._random.choice(self._texts)[:count]
        return escape(" ".join(words[:count]))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
