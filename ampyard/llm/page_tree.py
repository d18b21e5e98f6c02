"""Parse a web page into a tree of block elements and a list of text blocks, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Inline elements, which do not start a new text block.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark math mfrac mi mn mo mrow
    msub msup nobr picture q rp rt ruby s samp small source span strike strong sub sup time
    tt u var wbr""".split()
)
# Void elements and document-level wrappers.
NO_CONTENT_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
# Elements whose content is neither markup nor readable page text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements that can repeat any number of times, so their sibling index does not identify their role.
REPEATABLE_TAGS = frozenset(
    "blockquote dd dl dt figure h2 h3 h4 h5 h6 li ol option p pre tr ul".split()
)
# Media and controls that appear inline but are not part of the surrounding text.
EMBEDDED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Markers of main content and boilerplate: tag names, followed by keywords found in class, id or role
# attributes.
ARTICLE_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_END_TAG = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS | EMBEDDED_TAGS
}
# Numeric character references with more digits than any code point, which may exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of the text, which fits in a Spark long."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True)
class Node:
    """A block element. Its `key` is stable across a host's pages for elements at the same DOM path."""

    key: int
    parent: int
    tag: str
    in_article: bool = False
    furniture: bool = False
    children: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A text block with its node index and link density (the fraction of its text inside links)."""

    node: int
    text: str
    link_share: float


def _names(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role attributes, and whether the element is hidden."""
    if not attributes:
        return [], False
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = _STATE_CLASS.sub(
        "", " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    return [word.lower() for word in _NAME_WORD.findall(identifiers)], is_hidden


class Page:
    """A parsed page, with `nodes` in preorder (root first) and text `blocks` in document order."""

    def __init__(self, html: str, host: str):
        self.nodes = [Node(signed_hash(host), -1, "")]
        self.blocks = []
        self._open, self._open_tags = [0], Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        position, unclosed_tags = 0, set()
        while token := _TOKEN.search(html, position):
            self._text(html[position : token.start()])
            position, (closing_slash, tag, attributes) = token.end(), token.groups("")
            tag = tag.lower()
            if tag == "a":
                self._in_link = not closing_slash
            elif tag == "br":
                self._text(" ")
            elif tag in RAW_TEXT_TAGS and not closing_slash:
                position = _END_TAG[tag].search(html, position).start()
            elif tag in EMBEDDED_TAGS:
                if closing_slash or attributes.endswith("/") or tag in unclosed_tags:
                    continue
                if (end_match := _END_TAG[tag].search(html, position)).group():
                    position = end_match.start()
                else:
                    unclosed_tags.add(tag)
            elif tag == "hr":
                self._end_block()
            elif not tag or tag in INLINE_TAGS or tag in NO_CONTENT_TAGS:
                continue
            elif closing_slash:
                self._close(tag)
            elif not attributes.endswith("/"):
                self._start(tag, attributes)
        self._text(html[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text:
            self._parts.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1], text, min(self._linked / len(text), 1))
            )
        self._parts, self._linked = [], 0

    def _close(self, tag: str) -> None:
        current_tag = self.nodes[self._open[-1]].tag
        if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
            tag = current_tag
        if self._open_tags[tag]:
            self._end_block()
            self._in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag = self.nodes[self._open.pop()].tag
                self._open_tags[closed_tag] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        if self.nodes[self._open[-1]].tag == "p":
            self._close("p")
        while (current_tag := self.nodes[self._open[-1]].tag) in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(current_tag)
        parent, (words, is_hidden) = self.nodes[self._open[-1]], _names(attributes)
        selector = ".".join([tag, *words])
        parent.children[selector] = parent.children.get(selector, 0) + 1
        boilerplate_markers = {tag} & BOILERPLATE_TAGS | BOILERPLATE_WORDS.intersection(
            words
        )
        if parent.in_article:
            boilerplate_markers -= {"header"}
        key = signed_hash(
            f"{selector} {0 if tag in REPEATABLE_TAGS else parent.children[selector]}",
            parent.key,
        )
        in_article = parent.in_article or tag in ARTICLE_TAGS
        self.nodes.append(
            Node(
                key,
                self._open[-1],
                tag,
                in_article,
                is_hidden or bool(boilerplate_markers),
            )
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1
