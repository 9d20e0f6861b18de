"""Parse a web page into blocks of visible text, skipping elements marked up as boilerplate."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes xmp".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form header menu nav object select svg template".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
CONTAINER_TAGS = frozenset("article body center div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
}
IMPLICITLY_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Boilerplate keywords in a class, id or role, and modifiers that cancel a match ("has-sidebar").
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply search
    share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Article depth: how strongly the markup identifies an element as the article.
_ELSEWHERE, _MAIN_PART, _ARTICLE = range(3)
_ROLES = {"main": _MAIN_PART, "article": _ARTICLE, "articlebody": _ARTICLE}

_MARKUP_RE = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: =\s*"[^"]*" | =\s*'[^']*' | [^>=]+ | = )*) (?:>|\Z)
           | !--.*?(?:-->|\Z) | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NUMERIC_ENTITY_RE = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A text block. ``path`` hashes its ancestor tags; ``container`` is its nearest container's id."""

    text: str
    path: int
    container: int
    in_article: bool
    is_heading: bool
    is_links: bool


class _Element(NamedTuple):
    tag: str = ""
    path: int = 0
    container: int = 0
    article_depth: int = 0
    is_furniture: bool = False
    is_heading: bool = False
    is_link: bool = False


def parse_blocks(page: str) -> list[Block]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML never raises: unclosed elements end with their parent, and unmatched end tags are
    ignored. Line breaks are treated as whitespace.
    """
    parser, pos = _BlockParser(), 0
    while match := _MARKUP_RE.search(page, pos):
        parser.add_text(page[pos : match.start()])
        closing_slash, tag, attributes = match.groups()
        pos, tag = match.end(), (tag or "").lower()
        if closing_slash:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(page[pos:])
    return parser.finish()


class _BlockParser:
    """Tracks the stack of open elements and buffers text until a block ends."""

    def __init__(self) -> None:
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._containers = 0
        self._parts: list[str] = []
        self._linked_length = 0
        self._blocks: list[tuple[str, _Element, bool]] = []

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            if "&" in text:
                text = html.unescape(_NUMERIC_ENTITY_RE.sub(r"&#\1", text))
            self._parts.append(text)
            self._linked_length += len(text.strip()) * self._open[-1].is_link

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(
                unclosed := self._innermost_block(), ()
            ):
                self.close(unclosed)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            self.add_text(" " if tag == "br" else "")
            return
        parent = self._open[-1]
        is_boilerplate, article_depth = _classify_element(
            tag, attributes, parent.article_depth > 0
        )
        # Main content never inherits the flag: some sites wrap the page in a form or sidebar class.
        is_boilerplate |= parent.is_furniture and article_depth != _MAIN_PART
        self._containers += tag in CONTAINER_TAGS
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                (
                    zlib.crc32(tag.encode(), parent.path)
                    if tag in BLOCK_TAGS
                    else parent.path
                ),
                self._containers if tag in CONTAINER_TAGS else parent.container,
                max(article_depth, parent.article_depth),
                is_boilerplate,
                tag in HEADING_TAGS or parent.is_heading,
                tag == "a" or parent.is_link,
            )
        )

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def finish(self) -> list[Block]:
        """Flush and return the blocks, falling back to ``main`` only if the page has no article."""
        self._end_block()
        depth = max(
            [_MAIN_PART, *(element.article_depth for _, element, _ in self._blocks)]
        )
        return [
            Block(
                text,
                elem.path,
                elem.container,
                elem.article_depth == depth,
                elem.is_heading,
                is_links,
            )
            for text, elem, is_links in self._blocks
        ]

    def _innermost_block(self) -> str:
        return next(
            (elem.tag for elem in self._open[:-20:-1] if elem.tag in BLOCK_TAGS), ""
        )

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append(
                    (text, self._open[-1], 2 * self._linked_length > len(text))
                )
            self._parts, self._linked_length = [], 0


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[bool, int]:
    """Return whether an element is boilerplate, and its article depth.

    A header inside an article contains the title, so it is not treated as boilerplate.
    """
    keywords, is_hidden, role = (
        _parse_attributes(attributes) if attributes else (frozenset(), False, "")
    )
    depth = max(_ROLES.get(name, _ELSEWHERE) for name in (tag, role))
    if tag in ("html", "body", "main"):
        return False, depth
    markers = keywords | {tag} if tag in BOILERPLATE_TAGS else keywords
    return is_hidden or bool(markers - {"header"} if in_article else markers), depth


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool, str]:
    """Return an element's boilerplate keywords, whether it is hidden, and its role."""
    values = {
        name.lower(): "".join(captures)
        for name, *captures in _ATTRIBUTE_RE.findall(attributes)
    }
    keywords: set[str] = set()
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", name)}
        if not words & MODIFIER_WORDS:
            keywords |= words & BOILERPLATE_NAMES
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        frozenset(keywords),
        is_hidden,
        values.get("role", values.get("itemprop", "")).lower(),
    )
