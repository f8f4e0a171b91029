"""Extract text blocks from a single HTML page, skipping elements that its markup identifies as boilerplate."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements whose content is not page text and may contain arbitrary characters up to the end tag.
RAW_TAGS = "script|style|title|textarea|noscript|template|iframe"
TOKEN_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<raw>{RAW_TAGS})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Start tags that implicitly close an open sibling, and the containers that bound the search for that sibling.
SIBLING_TAGS = {
    tag: tags for tags in (("li",), ("dt", "dd"), ("td", "th"), ("tr",)) for tag in tags
}
LIST_TAGS = frozenset("ul ol menu dl table".split())

# Tags and class, id or role keywords that mark an element as boilerplate or content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" don't indicate the element's own role, so they are ignored.
MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

# Page zones in ascending priority; FURNITURE is boilerplate. Text is taken from the highest non-empty zone.
FURNITURE, BODY, CONTENT, ARTICLE = range(4)


class PageContent(NamedTuple):
    """The text blocks of a page. `is_article` is true if they come from an `<article>` element."""

    blocks: list[str]
    is_article: bool


class _Element(NamedTuple):
    tag: str
    zone: int
    heading_zone: int


def extract_page_content(page: str) -> PageContent:
    """Return the page's article blocks, falling back to its main content, then to all but boilerplate and link lists.

    Character references are decoded and whitespace is collapsed. Unclosed and unmatched tags are tolerated.
    """
    parser, position = _BlockParser(), 0
    for token in TOKEN_PATTERN.finditer(page):
        start, end = token.span()
        if start > position:
            parser.add_text(page[position:start])
        _, is_end_tag, tag, attributes = token.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        position = end
    parser.add_text(page[position:])
    parser.end_block()
    zone = max(
        (zone for zone, blocks in enumerate(parser.blocks) if blocks), default=BODY
    )
    return PageContent(parser.blocks[zone], zone == ARTICLE)


class _BlockParser:
    """Tracks the stack of open elements and groups text blocks by zone."""

    def __init__(self) -> None:
        self.blocks: list[list[str]] = [[], [], [], []]
        self._open = [_Element("", BODY, BODY)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._zone, self._n_linked = BODY, 0

    def add_text(self, text: str) -> None:
        zone = self._open[-1].zone
        if zone != FURNITURE:
            self._zone = zone
            self._parts.append(html.unescape(text))
            self._n_linked += len(text.strip()) if self._n_open.get("a") else 0

    def end_block(self) -> None:
        if self._parts:
            block = " ".join("".join(self._parts).split())
            if block and (self._zone == ARTICLE or 3 * self._n_linked < 2 * len(block)):
                self.blocks[self._zone].append(block)
            self._parts, self._n_linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._close("p")
            if tag in SIBLING_TAGS and any(map(self._n_open.get, SIBLING_TAGS[tag])):
                nearest_tag = next(
                    element.tag
                    for element in reversed(self._open)
                    if element.tag in LIST_TAGS or element.tag in SIBLING_TAGS[tag]
                )
                if nearest_tag not in LIST_TAGS:
                    self._close(nearest_tag)
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append(_classify_element(tag, attributes, self._open[-1]))
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open.get(tag) and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1


def _classify_element(tag: str, attributes: str, parent: _Element) -> _Element:
    """Assign an element to a zone. A header inside the content is boilerplate, except for its headings."""
    keywords = (
        _extract_attribute_keywords(attributes)
        if attributes and tag not in ("html", "body", "main")
        else frozenset()
    )
    zone = parent.heading_zone if tag in HEADING_TAGS else parent.zone
    if tag == "main":
        zone = max(zone, CONTENT)
    elif (
        tag in BOILERPLATE_TAGS
        or "hidden" in keywords
        or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    ):
        return _Element(tag, FURNITURE, FURNITURE)
    elif tag == "header" or "header" in keywords and tag not in HEADING_TAGS:
        return _Element(
            tag,
            FURNITURE,
            parent.heading_zone if parent.heading_zone > BODY else FURNITURE,
        )
    elif zone == FURNITURE:
        return _Element(tag, FURNITURE, parent.heading_zone)
    elif tag == "article":
        zone = ARTICLE
    elif tag in BLOCK_TAGS and keywords and keywords <= CONTENT_KEYWORDS | {"body"}:
        zone = max(zone, CONTENT)
    return _Element(tag, zone, zone)


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return the keywords in an element's class, id and role, plus "hidden" if the element is not displayed."""
    keywords = set()
    for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            labels = (
                label
                for label in value.strip("\"'").split()
                if not label.startswith(MODIFIER_CLASS_PREFIXES)
            )
            keywords.update(
                word
                for label in labels
                for word in re.findall("[a-z]+", label)
                if word != "hidden"
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            keywords.add("hidden")
    return keywords
