"""Split HTML into text blocks and classify them by their markup. Malformed HTML never raises an error."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that do not interrupt a block of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that never contain article content.
NON_CONTENT_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
# Keywords in a class, id or role that mark an element as non-content.
NON_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe topbar "
    "widget".split()
)
# Exact class, id, role or itemprop values treated as equivalent to <article> or <main>.
CONTAINER_NAMES = {
    **dict.fromkeys(
        "article article-body articlebody entry entry-content post post-body story".split(),
        "article",
    ),
    **dict.fromkeys("content main main-content".split(), "main"),
}
# Elements that contain an article's body text, and those that contain its list and table items.
PARAGRAPH_TAGS = frozenset("article blockquote h1 h2 h3 h4 h5 h6 p pre".split())
ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())

# A block with more than this fraction of its text in links is treated as navigation.
MAX_LINK_DENSITY = 0.7
# Text outside <article> or <main> is non-content if at least this fraction of the remaining text is inside.
MIN_CONTAINER_SHARE = 0.25

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
# Classes such as has-sidebar or tag-social are modifiers and do not identify the element's role.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Splits names such as comment-list, comment_list2 or commentList into words.
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches generated hashes such as 3ad7f, which may contain a keyword by accident.
_GENERATED_NAME_PATTERN = re.compile(r"\b(?=[A-Za-z]*+[0-9]++[A-Za-z])[A-Za-z0-9]++")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A text block with HTML entities decoded and whitespace collapsed.

    ``furniture`` flags non-content markup, and ``prose`` flags an article paragraph or item. Blocks with neither flag
    must be classified by other signals. Sibling blocks within one element share a ``section``.
    """

    text: str
    tag: str
    section: int
    furniture: bool
    prose: bool


class _Element(NamedTuple):
    """An open element and the context inherited by its direct text nodes."""

    tag: str
    block_tag: str = "body"
    number: int = 0
    section: int = 0
    furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, excluding scripts, styles, comments and the title."""
    raw_blocks = _BlockParser().read(html)
    if all(element.furniture for _, element in raw_blocks):
        # A wrapper with a misleading name caused the whole page to be flagged as non-content.
        raw_blocks = [
            (text, element._replace(furniture=not element.in_article))
            for text, element in raw_blocks
        ]
    candidates = [
        (len(text), element) for text, element in raw_blocks if not element.furniture
    ]
    min_container_size = MIN_CONTAINER_SHARE * sum(size for size, _ in candidates)
    only_article = (
        sum(size for size, element in candidates if element.in_article)
        >= min_container_size
    )
    only_main = (
        sum(size for size, element in candidates if element.in_main)
        >= min_container_size
    )
    blocks = []
    for text, element in raw_blocks:
        in_container = (
            element.in_article if only_article else element.in_main or not only_main
        )
        is_non_content = element.furniture or not in_container
        is_prose = (
            not is_non_content
            and element.in_article
            and (element.block_tag in PARAGRAPH_TAGS or element.block_tag in ITEM_TAGS)
        )
        blocks.append(
            Block(text, element.block_tag, element.section, is_non_content, is_prose)
        )
    return blocks


class _BlockParser:
    """Single-pass HTML parser that tracks open elements on a stack."""

    def __init__(self) -> None:
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._found: list[tuple[str, _Element]] = []

    def read(self, html: str) -> list[tuple[str, _Element]]:
        cursor = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > cursor:
                self._add(html[cursor : match.start()])
            cursor = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if self._parts and tag not in INLINE_TAGS:
                self._end_block()
            if closing_slash:
                self._close(tag)
            elif tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
                self._start(tag, attributes, cursor)
        self._add(html[cursor:])
        self._end_block()
        return self._found

    def _start(self, tag: str, attributes: str, element_id: int) -> None:
        enclosing_tag = self._stack[-1].block_tag
        if tag not in INLINE_TAGS and (
            enclosing_tag == "p" or (enclosing_tag == tag and tag in ITEM_TAGS)
        ):
            self._close(enclosing_tag)
        (
            _,
            block_tag,
            parent_id,
            section,
            is_non_content,
            in_article,
            in_main,
            in_link,
        ) = self._stack[-1]
        roles = (
            _infer_roles(attributes)
            if attributes and tag not in ("html", "body")
            else ()
        )
        if tag == "main":
            is_non_content = False
        elif tag == "h1" and in_article and not self._stack[-2].furniture:
            is_non_content = (
                False  # Keep the headline even when it is inside the article's header.
            )
        else:
            is_non_content = (
                is_non_content or tag in NON_CONTENT_TAGS or "furniture" in roles
            )
        if tag in INLINE_TAGS:
            element_id = parent_id
        else:
            block_tag, section = tag, parent_id
        in_article = in_article or tag == "article" or "article" in roles
        in_main = in_main or tag == "main" or "main" in roles
        in_link = in_link or tag == "a"
        self._stack.append(
            _Element(
                tag,
                block_tag,
                element_id,
                section,
                is_non_content,
                in_article,
                in_main,
                in_link,
            )
        )
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _add(self, text: str) -> None:
        element = self._stack[-1]
        if self._parts and self._parts[-1][1].furniture != element.furniture:
            self._end_block()
        self._parts.append((_decode_entities(text), element))

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        if text := " ".join("".join([part for part, _ in parts]).split()):
            element = parts[0][1]
            if not element.furniture and not (
                element.in_article and element.block_tag in PARAGRAPH_TAGS
            ):
                n_link_chars = sum(
                    len(part.strip()) for part, parent in parts if parent.in_link
                )
                element = element._replace(
                    furniture=n_link_chars > MAX_LINK_DENSITY * len(text)
                )
            self._found.append((text, element))


def _decode_entities(text: str) -> str:
    # Python rejects integer strings with thousands of digits, and such values are not valid code points anyway.
    return unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text


def _infer_roles(attributes: str) -> set[str]:
    """Infer an element's roles from its attributes: any of ``article``, ``main`` and ``furniture`` (non-content)."""
    roles = set()
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "itemprop", "role"):
            labels = " ".join(
                label
                for label in value.split()
                if not label.lower().startswith(_DESCRIPTIVE_PREFIXES)
            )
            roles.update(
                CONTAINER_NAMES[label]
                for label in labels.lower().split()
                if label in CONTAINER_NAMES
            )
            words = _NAME_WORD_PATTERN.findall(
                _GENERATED_NAME_PATTERN.sub("", labels.replace("_", " "))
            )
            if not NON_CONTENT_NAMES.isdisjoint(map(str.lower, words)):
                roles.add("furniture")
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value.lower())
        ):
            roles.add("furniture")
    return roles
