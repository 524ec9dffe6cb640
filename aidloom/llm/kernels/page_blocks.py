"""Segment HTML pages into text blocks annotated with markup metadata."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_HIDDEN_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object select textarea button".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | frozenset(
        "html body main article section div center p pre blockquote address hr hgroup ul ol li "
        "dl dt dd table caption thead tbody tfoot tr th td figure figcaption details summary fieldset legend".split()
    )
)
# Open elements that a start tag implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))
# Attribute keywords that identify user comments and other boilerplate, plus qualifiers ignored when matching.
_COMMENT_WORDS = frozenset("comment comments reply replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead header footer contentinfo sidebar "
    "complementary widget widgets related share social notice notices cookie cookies consent alert dialog modal "
    "popup banner ad ads advert adverts advertisement sponsor sponsored promo newsletter subscribe signup".split()
)
_QUALIFIERS = frozenset(
    "site page main global primary secondary top middle bottom left right side inline inner outer user reader "
    "post posts stories articles list item items thread links buttons icons tools bar box block panel area section "
    "module slot unit leaderboard form container wrap wrapper".split()
)
# Attribute values that identify the article body and the main content area around it.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:article|(?:article|entry|post|story)[-_]?(?:body|content|text))(?!\S)"
)
_MAIN_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:main|(?:main[-_]?)?content|entry|post|story)(?!\S)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits; character references this long are invalid anyway.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")

COMMENTS = "comments"
FURNITURE = "furniture"
CONTENT = "content"
HEAD = "head"
UNMARKED = "unmarked"
_HIDDEN = "hidden"
_FORM = "form"
_FRAME = "frame"
_MAIN = "main"


def extract_page_blocks(html: str) -> list[dict]:
    """Return visible blocks in document order, each with ``text``, ``link_chars``, ``tag``, ``parent`` and ``zone``.

    ``parent`` is the ID of the parent block element. ``zone`` is inferred from the markup: user comments, other
    boilerplate such as menus and ads, content, article header, or unmarked. The main area counts as content only if
    no article is marked. Forms containing most of an unmarked page are treated as wrappers rather than boilerplate.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    chars = Counter()
    for block in parser.blocks:
        chars[block["zone"]] += len(block["text"]) - block["link_chars"]
    resolved_zones = {
        _FORM: (
            UNMARKED
            if chars[_FORM] > chars[UNMARKED] and not chars[CONTENT] + chars[_MAIN]
            else FURNITURE
        ),
        _FRAME: FURNITURE,
        _MAIN: UNMARKED if chars[CONTENT] else CONTENT,
    }
    return [
        block | {"zone": resolved_zones.get(block["zone"], block["zone"])}
        for block in parser.blocks
    ]


def _classify_zone(tag: str, attributes: dict, parent_zone: str) -> str:
    if parent_zone == _HIDDEN or tag in _HIDDEN_TAGS or "hidden" in attributes:
        return _HIDDEN
    if "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"] or ""
    ):
        return _HIDDEN
    if tag not in _BLOCK_TAGS or tag in ("html", "body") or parent_zone == COMMENTS:
        return parent_zone
    if tag == "main" or attributes.get("role") == "main":
        return _MAIN
    names = " ".join(
        value
        for key, value in attributes.items()
        if value and key in _NAMING_ATTRIBUTES
    ).lower()
    # A heading's id repeats its text and does not indicate its role.
    keywords = (
        set()
        if tag in _HEADING_TAGS
        else set().union(*map(_extract_boilerplate_words, names.split()))
    )
    if keywords & _COMMENT_WORDS:
        return COMMENTS
    # Some boilerplate tags can contain content: a header may hold the title, and a form may wrap the whole page.
    if zone := {
        ("header", CONTENT): HEAD,
        ("header", _MAIN): _FRAME,
        ("form", UNMARKED): _FORM,
    }.get((tag, parent_zone)):
        return zone
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (keywords and tag != "article")
    ):
        return FURNITURE
    if (
        parent_zone == CONTENT
        or tag == "article"
        or _ARTICLE_NAME_PATTERN.search(names)
    ):
        return CONTENT
    return (
        _MAIN
        if _MAIN_NAME_PATTERN.search(names) or (tag, parent_zone) == ("h1", _FRAME)
        else parent_zone
    )


def _extract_boilerplate_words(name: str) -> set[str]:
    """Return a name's boilerplate keywords if its other words are all qualifiers: "site-footer", not "related-work"."""
    words = set(re.findall("[a-z]{2,}", name)) - _QUALIFIERS
    return words if words <= _BOILERPLATE_WORDS else set()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        # Stack of open elements: tag, zone, and the (tag, ID, parent ID) of the nearest block element.
        self._open = [("", UNMARKED, ("", 0, 0))]
        self._n_open, self._n_elements = Counter(), 0
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._place = None

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and self._open[-1][1] != _HIDDEN:
            self.end_block()
            self._close("p")
            while self._open[-1][2][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][2][0])
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            attributes, (_, parent_zone, block) = dict(attrs), self._open[-1]
            self._n_elements += 1
            block = (tag, self._n_elements, block[1]) if tag in _BLOCK_TAGS else block
            self._open.append(
                (tag, _classify_zone(tag, attributes, parent_zone), block)
            )
            self._n_open[tag] += 1
            self._in_link = "href" in attributes if tag == "a" else self._in_link

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data):
        _, zone, (tag, _, parent_id) = self._open[-1]
        if zone == _HIDDEN:
            return
        if not data.isspace():
            context = {"tag": tag, "parent": parent_id, "zone": zone}
            if context != self._place:
                self.end_block()
            self._place = context
            self._link_chars += (
                len(" ".join(data.split()))
                if self._in_link and self._n_open["a"]
                else 0
            )
        self._parts.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on most such sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if self._place and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                {"text": text, "link_chars": self._link_chars, **self._place}
            )
        self._parts, self._link_chars, self._place = [], 0, None

    def _close(self, tag):
        n_remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(n_remaining, 0):
            self._n_open[self._open.pop()[0]] -= 1
