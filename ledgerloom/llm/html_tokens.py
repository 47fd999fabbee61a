"""Tokenize an HTML page into tags and text runs, each with the two features that determine its weight.

A token's *kind* is ``words``, ``link words`` or a tag category, where ``box`` is a container element with a single
text block. Its *zone* is the page region it belongs to:

- ``article``: inside the element that the markup declares as the article, or ``outside`` if elsewhere;
- ``prose``: if no article is declared, inside the element whose paragraphs contain the most words;
- ``furniture``: inside boilerplate such as a menu, advert or form, or ``inset`` if that is within the main content;
- ``other``: anywhere else, or ``unmarked`` if the page has no boilerplate markers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from operator import attrgetter
from typing import NamedTuple

WORD_KINDS = ("words", "link words")

# Tag names by token kind. Unlisted tags are treated as inline.
_TAGS_BY_KIND = {
    "paragraph": "p pre blockquote br hr",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "media": "figure figcaption img picture source video audio",
    "link": "a",
    "division": (
        "html body div section article main header footer nav aside form fieldset address center details summary menu"
    ),
}
_KIND_BY_TAG = {
    name: kind for kind, names in _TAGS_BY_KIND.items() for name in names.split()
}
_BLOCK_TAGS = set(_KIND_BY_TAG) - set("a br img picture source video audio".split())
# Void elements, elements whose content is not readable text, and elements that implicitly close an open sibling.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "script style title noscript template svg iframe object canvas video audio select textarea button dialog".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Boilerplate markers: tag names, and keywords matched against the first or last word of a class, id or role.
_BOILERPLATE_TAGS = set("nav header footer aside form menu".split())
_BOILERPLATE_KEYWORDS = set("""
    ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot
    footer gdpr header legal login masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo promotion recommended related replies reply respond search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Class name prefixes that describe an element's state or topic, and prefixes that identify a part of the article.
_MODIFIER_KEYWORDS = set("has is no with without tag category".split())
_ARTICLE_KEYWORDS = set("article content entry post story".split())

# Matches a comment, tag or declaration. If unclosed, it consumes the rest of the page, which avoids backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"(?i)</{name}\b|\Z")
    for name in ("script", "style", "title", "textarea")
}
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """A tag (``text`` is ``<`` for a start tag, ``>`` for an end tag) or a text run with its count of ``words``."""

    zone: str
    kind: str
    block: int
    text: str
    words: int


class ParsedPage:
    """A parsed HTML page. Tolerates missing and unmatched end tags, and parses in linear time at any nesting depth."""

    def __init__(self, html: str) -> None:
        self._current = _Element(None, "", {})
        self._elements = [self._current]
        self._open: dict[str, list[_Element]] = defaultdict(list)
        self._tokens: list[tuple[_Element, str, int, str, int]] = []
        self._block = 0
        self._counted_block = None
        self._after_line_break = False
        self._parse(html)
        self._sum_up()

    def tokens(
        self, use_declarations: bool = True, use_marks: bool = True
    ) -> list[Token]:
        """Return the tokens in document order with their zones.

        Zones are assigned using ``article`` and ``main`` elements if ``use_declarations`` is set, and boilerplate
        markers if ``use_marks`` is set.
        """
        root = self._elements[0]
        candidates = [element for element in self._elements if not element.in_furniture]
        substantial = [
            e
            for e in candidates
            if 3 * e.words >= max(root.words, 1) or e.has_title and e.text_blocks > 1
        ]
        declared = [
            element for element in substantial if element.declares and use_declarations
        ]
        article = max(
            (e for e in declared if e.declares == "article"),
            key=attrgetter("words"),
            default=None,
        )
        main_content = article or max(
            candidates,
            key=lambda element: element.paragraph_words * (1 + 2 * element.has_title),
        )
        default_zone = (
            "other"
            if use_marks and len(candidates) < len(self._elements)
            else "unmarked"
        )
        zones = (
            {main_content: "article"}
            if article
            else dict.fromkeys(declared, default_zone) | {main_content: "prose"}
        )
        zones.setdefault(root, "outside" if declared else default_zone)
        for element in self._elements[1:]:
            zone = zones[element.parent]
            if use_marks and element.is_furniture and not element.parent.in_furniture:
                zone = "inset" if zone in ("article", "prose") else "furniture"
            zones.setdefault(element, zone)

        def get_features(element: _Element, kind: str) -> tuple[str, str]:
            if kind != "division":
                return zones[element], kind
            # The main content element's own tags mark its boundary, so they take the parent's zone.
            if element is main_content:
                return zones[element.parent], kind
            return zones[element], "box" if element.text_blocks == 1 else kind

        return [
            Token(*get_features(element, kind), *fields)
            for element, kind, *fields in self._tokens
        ]

    def _parse(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (is_end_tag, name, attributes) = markup.end(), markup.groups("")
            if is_end_tag:
                self._end(name.lower())
            elif name := name.lower():
                self._start(
                    name,
                    {
                        key.lower(): value.strip("\"'")
                        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
                    },
                )
                if name in _NON_CONTENT_TAGS and attributes.endswith("/"):
                    self._end(name)
                elif name in _RAW_TEXT_END_PATTERNS:
                    position = (
                        _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
                    )
        self._add_text(html[position:])

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and self._current.unseen == self._current.block.unseen:
            while self._current.block.name in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._leave(self._current.block)
        element = _Element(self._current, tag, attributes)
        self._elements.append(element)
        self._add_tag(element, tag, "<")
        if tag not in _VOID_TAGS:
            self._open[tag].append(element)
            self._current = element

    def _end(self, tag: str) -> None:
        element = self._open[tag][-1] if self._open[tag] else None
        if element and (
            tag in _BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or element.block is self._current.block
        ):
            self._add_tag(element, tag, ">")
            self._leave(element)
        elif tag == "p":
            self._add_tag(self._current, tag, ">")

    def _add_text(self, raw_text: str) -> None:
        element = self._current
        if element.unseen or not raw_text:
            return
        text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
        word_count = len(text.split())
        self._tokens.append(
            (element, WORD_KINDS[element.linked], self._block, text, word_count)
        )
        self._after_line_break &= not word_count
        if word_count and self._counted_block != self._block:
            element.block.text_blocks += 1
            self._counted_block = self._block
        if not element.linked:
            element.block.own_words += word_count

    def _add_tag(self, element: _Element, name: str, bracket: str) -> None:
        if element.unseen:
            return
        self._block += name in _BLOCK_TAGS or name == "br" and self._after_line_break
        self._tokens.append(
            (
                element,
                _KIND_BY_TAG.get(name, "inline"),
                self._block,
                ">" if name in _VOID_TAGS else bracket,
                0,
            )
        )
        if name == "br":
            self._add_text(" ")
            self._after_line_break = True

    def _leave(self, element: _Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.name].pop().parent

    def _sum_up(self) -> None:
        """Aggregate word counts bottom-up. Wrappers of the main content are never boilerplate, even if marked so."""
        descendants = self._elements[1:]
        page_words = sum(element.own_words for element in self._elements)
        for element in reversed(descendants):
            element.all_words += element.own_words
            is_likely_content = (
                element.declares
                or 2 * element.all_words > page_words
                and element.name not in ("header", "nav")
            )
            element.wraps_content |= element.declares == "main" or bool(
                element.has_title and is_likely_content
            )
            element.is_furniture &= not element.wraps_content
            element.parent.all_words += element.all_words
            element.parent.text_blocks += element.text_blocks
            element.parent.has_title |= element.has_title
            element.parent.wraps_content |= element.wraps_content
        for element in descendants:
            element.in_furniture = element.is_furniture or element.parent.in_furniture
            if element.text_blocks < 2 or element.block is not element:
                element.holder = element.parent.holder
        for element in reversed(self._elements):
            if not element.in_furniture:
                element.words += element.own_words
                element.holder.paragraph_words += element.own_words
                if element.parent:
                    element.parent.words += element.words


class _Element:
    """A node in the element tree, with its word counts and classification flags.

    ``words`` excludes links and boilerplate, while ``all_words`` excludes only links. ``holder`` is the nearest
    enclosing block with multiple ``text_blocks``; this element's words count towards its ``paragraph_words``.
    """

    own_words = all_words = words = paragraph_words = text_blocks = 0
    in_furniture = wraps_content = False

    def __init__(
        self, parent: _Element | None, name: str, attributes: dict[str, str]
    ) -> None:
        self.parent, self.name, self.has_title, self.holder = (
            parent,
            name,
            name == "h1",
            self,
        )
        self.block = parent.block if parent and name not in _BLOCK_TAGS else self
        self.declares = next(
            (
                role
                for role in ("article", "main")
                if role in (name, attributes.get("role"))
            ),
            None,
        )
        self.in_article = self.declares == "article" or bool(
            parent and parent.in_article
        )
        self.linked = (
            name == "a" and "href" in attributes or bool(parent and parent.linked)
        )
        self.unseen = (
            name in _NON_CONTENT_TAGS
            or bool(parent and parent.unseen)
            or _is_hidden(attributes)
        )
        self.in_code = (
            name in ("pre", "code") or self.block is not self and parent.in_code
        )
        is_content = self.in_code or name == "header" and self.in_article
        self.is_furniture = not is_content and (
            name in _BOILERPLATE_TAGS or _has_boilerplate_marker(name, attributes)
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _has_boilerplate_marker(name: str, attributes: dict[str, str]) -> bool:
    if (
        not attributes
        or name in ("html", "body")
        or _KIND_BY_TAG.get(name) == "heading"
    ):
        return False
    for label in " ".join(
        attributes.get(attribute, "") for attribute in ("class", "id", "role")
    ).split():
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(label)] or [""]
        is_exempt = (
            parts[0] in _MODIFIER_KEYWORDS
            or parts[0] in _ARTICLE_KEYWORDS
            and parts[-1] == "header"
        )
        if not is_exempt and (
            parts[0] in _BOILERPLATE_KEYWORDS or parts[-1] in _BOILERPLATE_KEYWORDS
        ):
            return True
    return False
