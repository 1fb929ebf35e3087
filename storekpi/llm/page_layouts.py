"""Generate training pages for the block labeller without manual annotation.

Pages with semantic content markup are labelled from that markup. A crawl sample may cover few
templates, so its paragraphs are also inserted into random synthetic layouts, where the labels are
known by construction. Some of these have no semantic tags or class names, and can be classified
only from their text, links and block order.
"""

from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

from storekpi.llm.html_blocks import (
    CONTENT_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Block,
    split_blocks,
)

# Tags for article blocks other than regular paragraphs.
_RARE_LEAF_TAGS = (
    "blockquote",
    "dd",
    "div",
    "figcaption",
    "h2",
    "h3",
    "h4",
    "li",
    "pre",
    "td",
)


class LabelledPage(NamedTuple):
    blocks: list[Block]
    is_main: list[bool]


def label_by_markup(html: str) -> LabelledPage | None:
    """Label a page's blocks from its markup, or return None if no main content is marked up."""
    blocks = split_blocks(html)
    is_main = [block.in_content for block in blocks]
    return LabelledPage(blocks, is_main) if any(is_main) else None


class _LayoutBuilder:
    """Builds one synthetic page with a random layout of content and boilerplate."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs = paragraphs
        self._random = rng
        self._names_furniture = rng.random() < 0.85
        self._names_content = self._names_furniture and rng.random() < 0.75
        self._size = rng.choice([1, 2, 2, 3, 4, 5])
        self._html, self._is_main = [], []

    def page(self) -> LabelledPage:
        wrappers = [self._start("div") for _ in range(self._random.randrange(3))]
        self._html += [self._random.choice(["<html><body>", ""]), *wrappers]
        self._add_furniture(self._random.randrange(self._size))
        self._add_article()
        self._add_furniture(self._random.randrange(self._size))
        return LabelledPage(split_blocks("".join(self._html)), self._is_main)

    def _add_article(self) -> None:
        rng = self._random
        tag, css_class = (
            self._pick(CONTENT_TAGS, CONTENT_WORDS)
            if self._names_content
            else ("div", "")
        )
        is_wrapped = self._names_content or rng.random() < 0.5
        self._html.append(self._start(tag, css_class) * is_wrapped)
        if rng.random() < 0.5:
            self._add_block("h1", True, words=rng.randint(1, 10))
        paragraph_tag = rng.choice(["p", "p", "p", "div", ""])
        for _ in range(1 + int(rng.expovariate(1 / self._size**1.7))):
            leaf_tag = (
                paragraph_tag if rng.random() < 0.8 else rng.choice(_RARE_LEAF_TAGS)
            )
            self._add_block(
                leaf_tag, True, linked=self._names_content and rng.random() < 0.05
            )
            if self._names_furniture and rng.random() < 0.1:
                self._add_furniture(1, always_named=True)
        self._html.append(f"</{tag}>" * is_wrapped)

    def _add_furniture(self, num_sections: int, always_named: bool = False) -> None:
        rng = self._random
        for _ in range(num_sections):
            is_semantic = always_named or (
                self._names_furniture and rng.random() < 0.55
            )
            tag, css_class = (
                self._pick(BOILERPLATE_TAGS, BOILERPLATE_WORDS)
                if is_semantic
                else ("div", "")
            )
            if always_named and tag == "header":
                continue
            # Comments and teasers are often marked up as articles themselves.
            has_nested_article = is_semantic and rng.random() < 0.2
            self._html.append(
                self._start(tag, css_class) + "<article>" * has_nested_article
            )
            if rng.random() < 0.25:
                for _ in range(rng.randint(1, 7)):
                    self._add_block("li", False, words=rng.randint(1, 3), linked=True)
            elif is_semantic or self._names_content:
                leaf_tag = rng.choice(
                    ["p", "p", "div", "h1", rng.choice(_RARE_LEAF_TAGS)]
                )
                for _ in range(1 + int(rng.expovariate(1 / 2))):
                    self._add_block(leaf_tag, False)
            else:
                self._add_block("div", False, words=rng.randint(2, 15))
            self._html.append(f"</{tag}>")

    def _add_block(
        self, tag: str, is_main: bool, words: int | None = None, linked: bool = False
    ) -> None:
        text = escape(" ".join(self._random.choice(self._paragraphs).split()[:words]))
        text = f"<a>{text}</a>" if linked else text
        start_tag = self._start(tag) if self._random.random() < 0.2 else f"<{tag}>"
        self._html.append(f"{start_tag}{text}</{tag}>" if tag else f"{text}<hr>")
        self._is_main.append(is_main)

    def _pick(self, tags: Sequence[str], words: Sequence[str]) -> tuple[str, str]:
        """Choose a semantic tag, or a generic tag with a semantic CSS class."""
        if self._random.random() < 0.5:
            return self._random.choice(tags), ""
        return self._random.choice(["div", "section"]), self._random.choice(words)

    def _start(self, tag: str, css_class: str = "") -> str:
        """Build a start tag with up to two random CSS classes added as noise."""
        noise = [
            "x" + "".join(self._random.choices(ascii_lowercase, k=4)) for _ in range(2)
        ]
        return f'<{tag} class="{" ".join([css_class, *noise[: self._random.randrange(3)]])}">'


def generate_random_page(paragraphs: Sequence[str], rng: Random) -> LabelledPage:
    """Generate a labelled page with a random layout and text sampled from `paragraphs`."""
    return _LayoutBuilder(paragraphs, rng).page()
