"""Split an HTML page into text blocks, each with its tag path of enclosing block-level elements.

The parser is lenient and runs in linear time. It tolerates missing or unmatched end tags and any nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Elements whose content is neither parsed as markup nor included in the extracted text.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noframes",
    )
}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
# Elements that can appear inside a block but are excluded from its text.
CONTROL_TAGS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADING_TAGS | {
    "address",
    "article",
    "aside",
    "blockquote",
    "caption",
    "center",
    "dd",
    "details",
    "dialog",
    "div",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "footer",
    "form",
    "header",
    "hgroup",
    "legend",
    "li",
    "main",
    "menu",
    "nav",
    "ol",
    "p",
    "pre",
    "section",
    "summary",
    "table",
    "tbody",
    "td",
    "tfoot",
    "th",
    "thead",
    "tr",
    "ul",
}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_WORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "adverts",
    "alert",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "copyright",
    "dialog",
    "disqus",
    "footer",
    "gdpr",
    "login",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pager",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "share",
    "sidebar",
    "signup",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "toolbar",
    "widget",
}


@dataclass(eq=False)
class TagPath:
    """A group of elements that share the same sequence of tags and classes from the root."""

    parent: TagPath | None
    tag: str
    is_furniture: bool = False
    in_article: bool = False
    elements: int = 0


class Block(NamedTuple):
    path: TagPath
    text: str
    link_length: int


def split_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the page's tag paths (parents before children) and its visible blocks in document order."""
    state, position = _ParserState(), 0
    while match := MARKUP.search(html, position):
        state.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            state.close(tag)
        elif tag in RAW_TEXT_END_PATTERNS and not match["attributes"].endswith("/"):
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            state.open(tag, match["attributes"].lower())
    state.add_text(html[position:])
    state.end_block()
    return [state.root, *state.paths.values()], state.blocks


class _Element(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int  # stack index of the nearest block-level element
    is_hidden: bool
    is_link: bool


class _ParserState:
    """Tracks the stack of open elements while a page is parsed."""

    def __init__(self) -> None:
        self.root = TagPath(None, "body", elements=1)
        self.paths: dict[tuple, TagPath] = {}
        self.blocks: list[Block] = []
        self._stack = [_Element("", self.root, 0, False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_length = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_hidden:
            text = unescape(OVERLONG_REFERENCE.sub("�", raw_text))
            self._parts.append(text)
            if self._stack[-1].is_link:
                self._link_length += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(self._stack[-1].path, text, self._link_length))
            self._parts, self._link_length = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or raw_attributes.endswith("/")
            and tag not in BLOCK_TAGS
        ):
            return
        attributes = {
            name: value.strip("\"'")
            for name, value in ATTRIBUTE.findall(raw_attributes)
        }
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[-1].path.tag
            ) == "p" or open_tag in CLOSED_BY.get(tag, ()):
                self._pop_to(self._stack[-1].block_depth)
        _, path, block_depth, is_hidden, is_link = self._stack[-1]
        if tag in BLOCK_TAGS:
            path = self._extend(path, tag, attributes)
            block_depth = len(self._stack)
        is_hidden |= tag in CONTROL_TAGS or "hidden" in attributes
        is_hidden |= bool(INVISIBLE_STYLE.search(attributes.get("style", "")))
        self._stack.append(
            _Element(
                tag,
                path,
                block_depth,
                is_hidden,
                is_link or tag == "a" and "href" in attributes,
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open[tag]:
            return
        if tag in BLOCK_TAGS:
            self.end_block()
        depth = len(self._stack) - 1
        while self._stack[depth].tag != tag:
            depth -= 1
        self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth:
            self.end_block()
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1

    def _extend(self, parent: TagPath, tag: str, attributes: dict[str, str]) -> TagPath:
        attribute_text = STATE_CLASS.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        words = frozenset(re.findall("[a-z]+", attribute_text))
        if (key := (parent, tag, words)) not in self.paths:
            is_page_header = (
                tag == "header" or "header" in words
            ) and not parent.in_article
            is_boilerplate = (
                is_page_header
                or tag in BOILERPLATE_TAGS
                or not words.isdisjoint(BOILERPLATE_WORDS)
            )
            path_tag = "main" if attributes.get("role") == "main" else tag
            self.paths[key] = TagPath(
                parent,
                path_tag,
                is_boilerplate,
                parent.in_article or path_tag in ("article", "main"),
            )
        self.paths[key].elements += 1
        return self.paths[key]
