"""Parse possibly malformed HTML into a tree of block elements and their text."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by their role in a page.
_NON_RENDERED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_STRUCTURAL_TAGS = {"html", "head", "body", "hr"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p li dt dd tr pre blockquote figcaption caption summary".split()
)
_BOILERPLATE_TAGS = set(
    "nav menu header footer aside form dialog button select svg object".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup "
    "main menu nav ol section table td th ul".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Names such as "has-sidebar" or "tag-social" are modifiers and do not identify the element's role.
_MODIFIER_KEYWORDS = {"has", "with", "without", "no", "tag", "category"}

_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({_NON_RENDERED_TAGS_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHARREF_RE = re.compile("&#[0-9]{100,};?")


class Tag(NamedTuple):
    """A parsed start tag. `label` is the tag name plus its classes, id and role without digits."""

    name: str
    label: str
    furniture: bool
    header: bool
    content: bool


class Element:
    """A block element. Pages that share a template have the same `path` at the same position."""

    __slots__ = (
        "tag",
        "parent",
        "path",
        "children",
        "chars",
        "link_chars",
        "open_text",
    )

    def __init__(self, tag: Tag, parent: "Element | None") -> None:
        self.tag, self.parent = tag, parent
        self.children: dict[str, int] = {}
        self.open_text: list[str] = []
        self.path = self.chars = self.link_chars = 0
        if parent:
            sibling_index = parent.children[tag.label] = (
                parent.children.get(tag.label, 0) + 1
            )
            path_segment = (
                tag.label if tag.name in _PROSE_TAGS else f"{tag.label}#{sibling_index}"
            )
            self.path = xxh3_64_intdigest(path_segment.encode(), parent.path) >> 1

    @property
    def style(self) -> str:
        """The element's layout signature: its distinct child labels in order of appearance."""
        return ",".join(self.children)

    @property
    def is_prose(self) -> bool:
        return self.tag.name in _PROSE_TAGS

    @property
    def is_plain_prose(self) -> bool:
        """Whether this is a prose element (paragraph, heading, etc.) with no class or id."""
        return self.tag.label in _PROSE_TAGS


class Page:
    """A parsed page: `elements` (parents first) and (element, text) `blocks` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element(_parse_tag("body", ""), None)]
        self.blocks: list[tuple[Element, str]] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        in_link = False
        tokens = iter([*_MARKUP_RE.split(html), None, None, None, None])
        for text, _, closing, name, attributes in zip(*[tokens] * 5):
            if text:
                self._current.open_text.append(
                    _decode_entities(text) if "&" in text else text
                )
                if in_link:
                    self._current.link_chars += len(text.strip())
            if not name:
                continue
            name = name.lower()
            if name == "a":
                in_link = not closing
            elif name in _BLOCK_TAGS:
                in_link = in_link and not closing
            if name == "br":
                self._current.open_text.append(" ")
            elif name in _STRUCTURAL_TAGS:
                self._end_block()
            elif closing:
                self._close(name)
            elif name not in _VOID_TAGS and (name != "a" or "class" in attributes):
                self._start(
                    _parse_tag(name, attributes), empty=attributes.endswith("/")
                )
        while self._current:
            self._leave()

    def _start(self, tag: Tag, empty: bool) -> None:
        if tag.name in _BLOCK_TAGS:
            while self._current.tag.name in _IMPLIED_END_TAGS.get(tag.name, ("p",)):
                self._leave()
            self._end_block()
        elif empty or not (tag.furniture or self._open[tag.name]):
            return
        self._current = Element(tag, self._current)
        self.elements.append(self._current)
        self._open[tag.name] += 1

    def _close(self, name: str) -> None:
        if self._open[name] > 0:
            while self._leave() != name:
                pass
        elif name in _BLOCK_TAGS:
            self._end_block()

    def _leave(self) -> str:
        self._end_block()
        name, self._current = self._current.tag.name, self._current.parent
        self._open[name] -= 1
        return name

    def _end_block(self) -> None:
        element = self._current
        if element.open_text:
            if text := " ".join("".join(element.open_text).split()):
                self.blocks.append((element, text))
                element.chars += len(text)
            element.open_text.clear()


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", text))


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> Tag:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes)
    }
    # Ignore heading ids: they are generated from the heading text and do not indicate its role.
    label_attrs = (
        ("class", "role") if name in _HEADING_TAGS else ("class", "id", "role")
    )
    raw_names = " ".join(attrs.get(key, "") for key in label_attrs).split()
    names = [
        [word.lower() for word in _NAME_TOKEN_RE.findall(raw_name)]
        for raw_name in raw_names
    ]
    roles = {
        word
        for words in names
        if _MODIFIER_KEYWORDS.isdisjoint(words)
        for word in words
    }
    roles = roles & _BOILERPLATE_KEYWORDS | {name} & _BOILERPLATE_TAGS
    if "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", "")):
        roles.add("hidden")
    return Tag(
        name,
        label=".".join([name, *sorted("-".join(words) for words in names)]),
        furniture=bool(roles) and name != "main",
        header=roles == {"header"},
        content=name in ("article", "main") or attrs.get("role") in ("article", "main"),
    )
