"""Lenient, linear-time tokenizer that splits an HTML page into tags and text runs."""

import re
from collections import Counter
from itertools import takewhile
from typing import NamedTuple

WORDS = "words"
LINK_WORDS = "link words"
FURNITURE = "furniture"

# Content levels implied by the enclosing markup, from least to most likely to be main content.
BODY, MAIN, ARTICLE = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <[!?][^>]*+>?
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# HTML elements grouped by their role in a page.
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article body div header hr html main section table td th tr".split()
)
_KNOWN_TAGS = INLINE_TAGS | TEXT_BLOCK_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())

# Tag names and class, id or role keywords that indicate boilerplate. A navigation element may be
# left unclosed or wrap the whole page, so an article nested in one still counts as content.
_NAVIGATION_HINTS = frozenset(
    "form header masthead menu menubar nav navbar navigation toolbar topbar topnav".split()
)
_ASIDE_HINTS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs button comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer "
    "modal newsletter notice pagination popup promo related replies select share sharing sidebar "
    "signup social sponsor sponsored subscribe svg template widget".split()
)
# After one of these words, the rest of a class name describes state or topic rather than purpose.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_HEADLINE_OR_ARTICLE = re.compile(r"(?P<headline><h1\b)|</?article\b|\Z", re.IGNORECASE)


class Token(NamedTuple):
    """A run of ``count`` tokens of one ``kind`` at character ``start``, with its output ``text``."""

    kind: str
    count: int
    level: int
    start: int
    text: str


class _Element(NamedTuple):
    name: str
    level: int
    in_frame: bool
    in_aside: bool

    @property
    def is_furniture(self) -> bool:
        return self.in_frame or self.in_aside


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a page, dropping raw-text elements and emitting one tag per boilerplate block.

    A wrapper may be named after boilerplate that it merely contains, such as ``sidebar-left``. If
    no article or headline is found, rescan and treat articles that have a headline as content.
    """
    tokens = _scan_tokens(html, free_articles=False)
    if any(token.level == ARTICLE or token.kind == "h1" for token in tokens):
        return tokens
    return (
        _scan_tokens(html, free_articles=True) if "<article" in html.lower() else tokens
    )


def _scan_tokens(html: str, *, free_articles: bool) -> list[Token]:
    tokens = []
    stack = [_Element("", BODY, False, False)]
    open_counts = Counter()
    pos = 0

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                break

    while pos < len(html):
        markup = _MARKUP_PATTERN.search(html, pos)
        end = markup.start() if markup else len(html)
        if end > pos and not stack[-1].is_furniture:
            text = html[pos:end]
            kind = LINK_WORDS if open_counts["a"] else WORDS
            tokens.append(Token(kind, len(text.split()), stack[-1].level, pos, text))
        pos = markup.end() if markup else end
        if not markup or not markup["name"]:
            continue

        slash, name, attributes = (
            markup["slash"],
            markup["name"].lower(),
            markup["attributes"],
        )
        if name in _RAW_TEXT_END_PATTERNS:
            if not slash and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
            continue
        if slash:
            outer = inner = stack[-1]
            close_element(name)
        else:
            if name == "a" or (
                name in _IMPLICITLY_CLOSED_TAGS and stack[-1].name == name
            ):
                close_element(name)
            if name not in INLINE_TAGS and name in _KNOWN_TAGS and name != "br":
                close_element("p")
            outer = stack[-1]
            inner = _build_child_element(outer, name, attributes)
            is_recoverable = (
                free_articles and name == "article" and not open_counts["aside"]
            )
            if is_recoverable and _HEADLINE_OR_ARTICLE.search(html, pos)["headline"]:
                inner = inner._replace(in_aside=False)
            if name not in _VOID_TAGS and not (
                attributes.endswith("/") and name != "a"
            ):
                stack.append(inner)
                open_counts[name] += 1

        separator = "" if name in INLINE_TAGS else " "
        if not inner.is_furniture:
            kind = slash + (name if name in _KNOWN_TAGS else "other")
            tokens.append(
                Token(kind, 1, min(outer.level, stack[-1].level), end, separator)
            )
        elif not outer.is_furniture:
            tokens.append(Token(FURNITURE, 1, outer.level, end, separator))
    return tokens


def _build_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    """Derive an element's content level and boilerplate flags from its markup and its parent."""
    hints = (
        {name}
        if not attributes or name in ("html", "body")
        else {name, *_extract_attribute_hints(attributes)}
    )
    level = ARTICLE if name == "article" or "articlebody" in hints else BODY
    level = MAIN if name == "main" else level
    if parent.level == ARTICLE:
        hints.discard("header")
    return _Element(
        name,
        max(level, parent.level),
        in_frame=level == BODY
        and (parent.in_frame or not hints.isdisjoint(_NAVIGATION_HINTS)),
        in_aside=level != MAIN
        and (parent.in_aside or not hints.isdisjoint(_ASIDE_HINTS)),
    )


def _extract_attribute_hints(attributes: str) -> list[str]:
    hints = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            hints.append("aside")
        elif name == "itemprop":
            hints.append(value.lower())
        elif name in ("class", "id", "role"):
            for label in value.split():
                words = [
                    word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)
                ]
                hints += takewhile(lambda word: word not in _MODIFIER_WORDS, words)
    return hints
