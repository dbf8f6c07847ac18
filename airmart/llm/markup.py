"""A lenient HTML parser that converts a page to a sequence of tokens and text blocks.

A token is an integer hash of an opening tag, closing tag or text block together with its *role*, i.e. its DOM path. The
same tag or text under a different path gets a different token. Tag tokens are even and text tokens are odd.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

# Container tags only lay out their content. Text tags hold a paragraph of text or a list of paragraphs.
CONTAINER_TAGS = frozenset(
    "html body div section article main header footer nav aside form td center dialog menu".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = frozenset(
    "p ul ol li dl dt dd blockquote pre table tr th caption figure figcaption address details summary fieldset".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _HEADING_TAGS | _TEXT_TAGS
# Maps an opening tag to the open elements that it implicitly closes. Any block tag also closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Boilerplate around an article is identified by its tag, or by a word in its class, id or role attribute.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form dialog menu button select label svg video audio object".split()
)
_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar
    footer foot contentinfo copyright disclaimer
    sidebar side aside rail complementary widget related recommended teaser share sharing social
    notice alert banner cookie cookies consent gdpr popup modal dialog
    ad ads advert adverts advertisement advertising promo promotion sponsor sponsored
    newsletter subscribe signup login
    comment comments discussion reply replies
    """.split())
_HEADER_WORDS = frozenset({"header", "masthead", "topbar", "navbar", "banner", "logo"})
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_WORDS = frozenset({"has", "with", "without", "no", "tag", "category"})

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?![\w-]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+[0-9]*|[A-Z0-9]+")
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, or any element marked as boilerplate (`is_furniture`). `role` is its opening token."""

    tag: str
    role: int
    parent: "Element | None"
    is_furniture: bool = False
    is_header: bool = False
    unnamed_boxes: int = 0


@dataclass(slots=True)
class Block:
    """Decoded, whitespace-normalized text between two tags. `prose` is the number of characters outside links."""

    text: str
    prose: int
    element: Element
    position: int


class Page:
    """A parsed page's `tokens`, `elements` and `blocks`, in document order. Malformed HTML is handled as in browsers."""

    def __init__(self, source: str):
        self.tokens: list[int] = []
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, None)]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0
        self._has_content = False

        end = 0
        for match in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[end : match.start()])
            end = match.end()
            _, is_closing, tag, raw_attrs = match.groups()
            if tag and is_closing:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), raw_attrs)
        self._add_text(source[end:])
        self._end_block()
        while self._current.parent:
            self._pop()
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            self._linked += self._in_link * len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(
                    text,
                    max(len(text) - self._linked, 0),
                    self._current,
                    len(self.tokens),
                )
            )
            self.tokens.append(_hash_token(self._current.role, text) | 1)
        self._pieces, self._linked = [], 0

    def _open(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag not in _BLOCK_TAGS):
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        self._in_link = tag == "a" or (self._in_link and tag not in CONTAINER_TAGS)
        name, is_boilerplate, is_header = self._describe(tag, raw_attrs)
        if tag not in _BLOCK_TAGS and not is_boilerplate:
            return
        self._end_block()
        while tag in _BLOCK_TAGS and (
            self._current.tag == "p"
            or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._pop()
        parent = self._current
        if not name and (tag == "td" or (tag == "div" and parent.tag == "body")):
            parent.unnamed_boxes += 1
            name = str(parent.unnamed_boxes)
        self._current = Element(
            tag,
            _hash_token(parent.role, f"<{tag} {name}"),
            parent,
            is_boilerplate,
            is_header,
        )
        self._open_tags[tag] += 1
        self.elements.append(self._current)
        self.tokens.append(self._current.role)
        if not self._has_content and tag in ("main", "h1"):
            self._clear_wrappers(
                is_declared=tag == "main" or self._open_tags["article"] > 0
            )

    def _clear_wrappers(self, is_declared: bool) -> None:
        """Clear the boilerplate flag on elements that wrap the main content, even forms or those named after a sidebar.

        A headline outside an article marks the main content only if it is not in a header, where it is the site title.
        """
        ancestors = [self._current]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        if is_declared or not any(ancestor.is_header for ancestor in ancestors):
            for ancestor in ancestors:
                ancestor.is_furniture &= ancestor.tag in ("aside", "nav", "footer")
            self._has_content = not any(ancestor.is_furniture for ancestor in ancestors)

    def _close(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if tag in _BLOCK_TAGS or self._open_tags[tag]:
            self._end_block()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._pop()

    def _pop(self) -> None:
        self.tokens.append(self._current.role ^ 2)
        self._open_tags[self._current.tag] -= 1
        self._current = self._current.parent

    def _describe(self, tag: str, raw_attrs: str) -> tuple[str, bool, bool]:
        """Return (name, is_boilerplate, is_header) for an element. The name distinguishes it from its siblings."""
        if tag in ("html", "body") or self._open_tags["pre"]:
            return "", False, False
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        # Ignore heading ids, which are usually generated from the heading text.
        keys = ("class",) if tag in _HEADING_TAGS else ("class", "id", "role")
        names = [name for key in keys if key in attrs for name in attrs[key].split()]
        words_by_name = {
            name: {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            for name in names
        }
        names = [
            name for name in names if _LAYOUT_WORDS.isdisjoint(words_by_name[name])
        ]
        words = set().union(*map(words_by_name.get, names))
        is_header = (
            tag == "header" or not words.isdisjoint(_HEADER_WORDS)
        ) and words.isdisjoint(_ARTICLE_WORDS)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not words.isdisjoint(_BOILERPLATE_WORDS)
            or (
                is_header
                and not self._open_tags["article"]
                and not self._open_tags["main"]
            )
            or "hidden" in attrs
            or (
                "style" in attrs
                and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
            )
            or (tag not in _BLOCK_TAGS and self._open_tags[tag] > 0)
        )
        return (
            _SERIAL_NUMBER_PATTERN.sub("", " ".join(names)),
            is_boilerplate,
            is_header,
        )


def _hash_token(parent_role: int, content: str) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), parent_role) >> 2 << 1
