"""Strip HTML markup from a web page, producing one line of text per block."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# HTML tags grouped by their effect on text extraction. Containers are the block elements used for page layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | frozenset(
        "address blockquote body br caption details dialog dl fieldset figcaption figure hgroup hr html menu ol p pre "
        "summary table tbody tfoot thead ul".split()
    )
)

# Tags, and keywords in a class, id or role, that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

_TAG_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names such as "has-sidebar" or "tag-social" are modifiers and do not identify an element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Used to truncate numeric entities: Python rejects integers with thousands of digits, and code points need at most 7.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``number`` is its index in document order, and ``last`` is the last index in its subtree."""

    name: str
    number: int = 0
    last: float = float("inf")
    parent: "Element | None" = None
    hint: str = ""
    # Path hash, equal for elements with the same sequence of tags and classes from the root.
    shape: int = 0
    # The nearest block, nearest container and outermost article among this element and its ancestors.
    block: "Element | None" = None
    box: "Element | None" = None
    article: "Element | None" = None
    in_main: bool = False
    in_link: bool = False

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class Line:
    """The text of one block, with its non-link character count (``length``)."""

    text: str
    length: int
    links: int
    block: Element


def strip_markup(html: str) -> list[Line]:
    """Return a page's text lines in document order, excluding scripts, styles, hidden elements and boilerplate.

    Accepts any string and runs in linear time.
    """
    page, position = _PageState(), 0
    while tag := _TAG_PATTERN.search(html, position):
        page.add_text(html[position : tag.start()])
        position = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.close(name)
        elif name not in _RAW_TEXT_END_PATTERNS:
            page.open(name, tag[3])
        elif not tag[3].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
    page.add_text(html[position:])
    return page.lines()


class _PageState:
    """The elements and text fragments parsed so far."""

    def __init__(self):
        self._current = Element("")
        self._current.block = self._current
        self._elements = [self._current]
        self._open = Counter()
        self._blocks: list[list[tuple[str, Element]]] = [[]]

    def add_text(self, text: str) -> None:
        if self._blocks[-1] and text or text.strip():
            self._blocks[-1].append(
                (unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)), self._current)
            )

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
            enclosing_tag = self._current.block.name
            if enclosing_tag == "p" or (
                enclosing_tag == name and name in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(enclosing_tag)
        if (
            name in _VOID_TAGS
            or name not in _BLOCK_TAGS
            and name != "a"
            and attributes.endswith("/")
        ):
            return
        parent = self._current
        hint, classes, is_link = _parse_attributes(name, attributes)
        element = Element(name, len(self._elements), parent=parent, hint=hint)
        element.shape = hash((parent.shape, name, classes))
        element.block = element if name in _BLOCK_TAGS else parent.block
        element.box = element if name in _CONTAINER_TAGS else parent.box
        element.article = parent.article or (element if hint == "article" else None)
        element.in_main = parent.in_main or hint == "main"
        element.in_link = parent.in_link or is_link
        self._elements.append(element)
        self._open[name] += 1
        self._current = element

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name, if any, along with its unclosed descendants."""
        if name in _BLOCK_TAGS:
            self._end_line()
        depth = self._open[name]
        while depth and self._open[name] == depth:
            self._open[self._current.name] -= 1
            self._current.last = len(self._elements) - 1
            self._current = self._current.parent

    def lines(self) -> list[Line]:
        boilerplate, lines = self._furniture(), []
        for block in self._blocks:
            fragments = [
                (text, element) for text, element in block if element not in boilerplate
            ]
            if text := " ".join("".join(text for text, _ in fragments).split()):
                link_lengths = [
                    len(" ".join(text.split()))
                    for text, element in fragments
                    if element.in_link
                ]
                lines.append(
                    Line(
                        text,
                        len(text) - sum(link_lengths),
                        len(link_lengths),
                        fragments[0][1].block,
                    )
                )
        return lines

    def _end_line(self) -> None:
        if self._blocks[-1]:
            self._blocks.append([])

    def _furniture(self) -> set[Element]:
        """Return the boilerplate elements. Within an article's own header, only headings count as content."""
        wrappers = self._wrappers()
        boilerplate = set()
        header_elements = set()
        for element in self._elements[1:]:
            parent, hint = element.parent, element.hint
            # A nested article is treated as a user comment or a teaser.
            is_likely_boilerplate = (
                hint == "suspect"
                or element.name == "article"
                and parent.article is not None
            )
            if (
                parent in boilerplate
                or hint == "furniture"
                or is_likely_boilerplate
                and element not in wrappers
            ):
                boilerplate.add(element)
            elif hint == "header" and not (element.article or element.in_main):
                boilerplate.add(element)
            elif hint in ("header", "title") or parent in header_elements:
                header_elements.add(element)
        return boilerplate | {
            element
            for element in header_elements
            if element.block.name not in HEADING_TAGS
        }

    def _wrappers(self) -> set[Element]:
        """Return ancestors of an ``h1`` or main element that contain most of the text, regardless of tag or class."""
        text_lengths = Counter()
        for block in self._blocks:
            for text, element in block:
                text_lengths[element] += len(text)
        content_ancestors = set()
        for element in reversed(self._elements):
            text_lengths[element.parent] += text_lengths[element]
            if (
                element.name == "h1"
                or element.hint == "main"
                or element in content_ancestors
            ):
                content_ancestors.add(element.parent)
        return {
            element
            for element in content_ancestors
            if 2 * text_lengths[element] > text_lengths[self._elements[0]]
        }


@lru_cache(maxsize=1024)
def _parse_attributes(name: str, attributes: str) -> tuple[str, str, bool]:
    """Parse a start tag and return its role hint, its classes, and whether it is a link."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(
        attrs.get(key, "")
        for key in ("class", "role", "" if name in HEADING_TAGS else "id")
    )
    keywords = {
        word.lower()
        for word in _WORD_PATTERN.findall(_DESCRIPTIVE_CLASS_PATTERN.sub("", labels))
        if name not in ("html", "body")
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if name in _BOILERPLATE_TAGS or is_hidden:
        hint = "furniture"
    elif name == "main" or attrs.get("role") == "main":
        hint = "main"
    elif name == "form" or keywords & _BOILERPLATE_KEYWORDS:
        hint = "suspect"
    elif name == "header" or "header" in keywords:
        hint = (
            "title"
            if keywords & {"article", "entry", "post"} or name in HEADING_TAGS
            else "header"
        )
    elif name == "article" or attrs.get("itemprop") == "articleBody":
        hint = "article"
    else:
        hint = ""
    return hint, attrs.get("class", ""), name == "a" and "href" in attrs
