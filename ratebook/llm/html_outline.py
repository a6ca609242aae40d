"""Tokenize an HTML page into block elements and text blocks for template detection."""

import functools
import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>])
             (.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML block-level elements, which start a text block, and void elements, which have no content.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_ELEMENTS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that a start tag implicitly closes. Every block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

# Elements and class, id or role keywords that indicate boilerplate rather than main content.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Class prefixes that describe an element's topic or state rather than its purpose.
_IGNORED_CLASS_PREFIXES = ("category-", "tag-", "has-", "with-", "no-")


class Node(NamedTuple):
    """An element, or a text block if ``name`` is empty. ``parent`` indexes into ``Outline.nodes``.

    ``token`` hashes the node and its path from the root, so the same tag or text gets different
    tokens under different paths. ``is_furniture`` flags boilerplate. ``prose`` counts a text
    block's characters outside links.
    """

    token: int
    parent: int
    name: str = ""
    is_furniture: bool = False
    text: str = ""
    prose: int = 0


class Outline(NamedTuple):
    title: str
    nodes: list[Node]


class OutlineParser:
    """Lenient HTML parser that implicitly closes unclosed elements as a browser would."""

    def __init__(self):
        self._describe = functools.lru_cache(1 << 12)(_describe)

    def outline(self, page: str) -> Outline:
        """Parse a page into its title and nodes in document order, under a synthetic root."""
        builder, title = _OutlineBuilder(), ""
        parts = iter(_MARKUP.split(page.removeprefix("﻿")))
        builder.add_text(next(parts))
        for raw_text_tag, content, closing_slash, name, attributes, text in zip(
            *[parts] * 6
        ):
            if closing_slash:
                builder.end(name.lower())
            elif name:
                builder.start(*self._describe(name, attributes))
            elif raw_text_tag and not title and raw_text_tag.lower() == "title":
                title = content
            if text:
                builder.add_text(text)
        builder.end_block()
        return Outline(title, builder.nodes)


class _OutlineBuilder:
    def __init__(self):
        self.nodes = [Node(0, 0, "html")]
        # Stack of open elements as (tag name, node index). Inline boilerplate has no index, and
        # its content is skipped.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._n_open = Counter()
        self._pieces = []
        self._n_prose = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(_unescape(text))
            self._n_prose += 0 if self._in_link else len(text.strip(" \t\r\n|"))

    def start(self, name: str, signature: bytes, is_boilerplate: bool) -> None:
        if name in _BLOCK_ELEMENTS:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(name, ()):
                self._close_innermost()
        self._in_link |= name == "a"
        # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
        is_boilerplate &= not self._n_open["pre"]
        parent_index, node_index = self._open[-1][1], None
        if name in _VOID_ELEMENTS:
            self.add_text(" " if name == "br" else "")
            return
        if name in _BLOCK_ELEMENTS and parent_index is not None:
            node_index = len(self.nodes)
            self.nodes.append(
                Node(
                    self._token(signature, parent_index),
                    parent_index,
                    name,
                    is_boilerplate,
                )
            )
        elif parent_index is not None and not is_boilerplate:
            return
        self._open.append((name, node_index))
        self._n_open[name] += 1

    def end(self, name: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self.end_block()
        self._in_link &= name != "a" and name not in _BLOCK_ELEMENTS
        if self._n_open[name]:
            while self._close_innermost() != name:
                pass

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent_index = next(
                index for _, index in reversed(self._open) if index is not None
            )
            token = self._token(b">" + text.encode(), parent_index)
            self.nodes.append(Node(token, parent_index, "", False, text, self._n_prose))
        self._pieces, self._n_prose = [], 0

    def _close_innermost(self) -> str:
        name, _ = self._open.pop()
        self._n_open[name] -= 1
        return name

    def _token(self, content: bytes, parent_index: int) -> int:
        return xxhash.xxh3_64_intdigest(content, self.nodes[parent_index].token) >> 1


def _describe(name: str, attributes: str) -> tuple[str, bytes, bool]:
    """Return a start tag's name, a signature to distinguish siblings, and a boilerplate flag."""
    name = name.lower()
    attr_map = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_self_closing = attributes.endswith("/") and name not in _BLOCK_ELEMENTS
    if name in ("html", "body", "main") or is_self_closing:
        return name, name.encode(), False
    classes = [
        c
        for c in attr_map.get("class", "").split()
        if not c.startswith(_IGNORED_CLASS_PREFIXES)
    ]
    # Ignore heading and section IDs, which are usually slugs generated from the text.
    element_id = (
        ""
        if name in HEADINGS or attr_map.get("id", "").count("-") > 1
        else attr_map.get("id", "")
    )
    keywords = re.findall(
        "[a-z]+", " ".join([*classes, element_id, attr_map.get("role", "")])
    )
    is_boilerplate = (
        name in _BOILERPLATE_ELEMENTS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        or "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
    )
    label = classes[0] if classes else element_id
    return (
        name,
        f"{name}.{re.sub('[0-9]{2,}|(?<=[-_])[0-9]', '', label)}".encode(),
        is_boilerplate,
    )


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Entities with thousands of digits exceed Python's int conversion limit and are not
        # valid code points.
        return html.unescape(re.sub("&#[0-9]{100,};?", "�", text))
