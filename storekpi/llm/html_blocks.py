"""Split HTML into leaf text blocks in linear time, tolerating malformed markup."""

import re
import zlib
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# A block's tag path is a bitset: the hashed tags and class words of all its ancestors, followed
# by the hashed tag of the innermost one.
ANCESTOR_BITS = 96
PATH_BITS = 128

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = (
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "select",
)
BOILERPLATE_WORDS = tuple(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    byline comment comments complementary consent contentinfo cookie cookies copyright disclaimer
    foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo recommended related replies reply share side sidebar signup social
    sponsor sponsored subscribe teaser toolbar topbar trending widget""".split()
)

# Tags and attribute words that indicate main content.
CONTENT_TAGS = ("article", "main")
CONTENT_WORDS = ("article", "content", "entry", "main", "post", "story")

# Inline elements and void elements (no end tag), per the HTML standard.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that are implicitly closed by a start tag from the same group.
_SIBLING_TAG_GROUPS = {
    "li": "li",
    "dd": "dd",
    "dt": "dd",
    "td": "td",
    "th": "td",
    "option": "option",
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>
        .*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+{_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""\s([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Class names such as "has-sidebar" describe the layout around an element, not the element.
_LAYOUT_CLASS = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S+")
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block(NamedTuple):
    """A run of text between two block-level tags, with its location in the DOM tree."""

    text: str
    link_share: float
    path: int
    in_furniture: bool
    in_content: bool


class _Tag(NamedTuple):
    name: str
    closes: bool
    is_inline: bool
    is_empty: bool
    bits: int
    leaf_bit: int
    is_header: bool
    is_furniture: bool
    is_content: bool


class _Element(NamedTuple):
    name: str = ""
    bits: int = 0
    leaf_bit: int = 0
    in_furniture: bool = False
    in_content: bool = False


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with entities decoded and whitespace collapsed.

    Comments, scripts, styles, the title and other text that browsers do not render are skipped.
    """
    blocks, fragments = [], []
    stack = _OpenElements()
    in_link, link_chars = False, 0
    parts = _MARKUP.split(html)
    for text, source in zip(parts[::3], [*parts[2::3], "hr"]):
        if text:
            fragments.append(unescape(text) if "&" in text else text)
            link_chars += in_link and len(fragments[-1])
        if source is None:
            continue
        tag = _parse_tag(source)
        if tag.name == "a":
            in_link = not tag.closes
        elif tag.name == "br":
            fragments.append(" ")
        if tag.is_inline and tag.name != stack.innermost.name:
            continue
        if fragments:
            raw_text = "".join(fragments)
            if words := raw_text.split():
                _, bits, leaf_bit, *roles = stack.innermost
                blocks.append(
                    Block(
                        " ".join(words),
                        link_chars / len(raw_text),
                        bits | leaf_bit,
                        *roles,
                    )
                )
            fragments, link_chars = [], 0
        if tag.closes:
            stack.close(tag.name)
        elif not tag.is_empty:
            stack.open(tag)
    return blocks


class _OpenElements:
    """The stack of currently open elements. Unmatched end tags are ignored."""

    def __init__(self):
        self.innermost = _Element()
        self._outer = []
        self._open = defaultdict(int)

    def open(self, tag: _Tag) -> None:
        if self.innermost.name == "p" and tag.name not in _INLINE_TAGS:
            self.close("p")
        if tag.name in _SIBLING_TAG_GROUPS and _SIBLING_TAG_GROUPS[
            tag.name
        ] == _SIBLING_TAG_GROUPS.get(self.innermost.name):
            self.close(self.innermost.name)
        parent = self.innermost
        # <main> is content even inside a page-wide form. An article's header is also content.
        is_article_header = tag.is_header and self._open["article"] > 0
        in_boilerplate = tag.name != "main" and (
            parent.in_furniture or (tag.is_furniture and not is_article_header)
        )
        in_content = (parent.in_content or tag.is_content) and not in_boilerplate
        self._outer.append(parent)
        self._open[tag.name] += 1
        self.innermost = _Element(
            tag.name, parent.bits | tag.bits, tag.leaf_bit, in_boilerplate, in_content
        )

    def close(self, name: str) -> None:
        remaining = self._open[name] - 1
        while self._open[name] > remaining >= 0:
            self._open[self.innermost.name] -= 1
            self.innermost = self._outer.pop()


@lru_cache(maxsize=4096)
def _parse_tag(source: str) -> _Tag:
    name = _TAG_NAME.match(source)[1].lower()
    attributes = {key.lower(): value for key, value in _ATTRIBUTE.findall(source)}
    attr_values = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = {
        word.lower() for word in _CLASS_WORD.findall(_LAYOUT_CLASS.sub("", attr_values))
    }
    if name in ("html", "body"):
        words = set()
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    markers = {name}.intersection(BOILERPLATE_TAGS) | words.intersection(
        BOILERPLATE_WORDS
    )
    is_boilerplate = is_hidden or bool(markers)
    return _Tag(
        name=name,
        closes=source[0] == "/",
        is_inline=name == "br" or (name in _INLINE_TAGS and not is_boilerplate),
        is_empty=name in _VOID_TAGS or (source.endswith("/") and name != "a"),
        bits=sum(
            {
                1 << zlib.crc32(word.encode()) % ANCESTOR_BITS
                for word in {f"<{name}", *words}
            }
        ),
        leaf_bit=1
        << ANCESTOR_BITS + zlib.crc32(name.encode()) % (PATH_BITS - ANCESTOR_BITS),
        is_header=markers == {"header"} and not is_hidden,
        is_furniture=is_boilerplate,
        is_content=name in CONTENT_TAGS or not words.isdisjoint(CONTENT_WORDS),
    )
