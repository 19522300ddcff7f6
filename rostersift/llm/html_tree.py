"""Parse HTML, including malformed markup, into an element tree and its text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, whose content is not parsed as markup, mapped to their end tag patterns.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Maps a start tag to the tags it implicitly closes and the container tags that limit its scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}

# Elements and ARIA roles that are never part of an article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer iframe label menu nav noembed noframes noscript object script
    select style svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords in a class or id that indicate boilerplate or content, respectively.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Suffixes often appended to boilerplate keywords without a separator, e.g. "commentlist".
_CONTAINER_SUFFIXES = ("", "area", "bar", "box", "list")
_BOILERPLATE_NAMES = frozenset(
    word + suffix for word in _BOILERPLATE_WORDS for suffix in _CONTAINER_SUFFIXES
)
# Class prefixes (as in "has-sidebar") and class names that describe an element's state rather than its purpose.
_STATE_PREFIXES = frozenset("category has no tag with without".split())
_STATE_CLASSES = frozenset(
    "comments-closed comments-disabled comments-enabled comments-open layout-sidebar".split()
)
# Elements that may be pure layout wrappers, regardless of their class or id.
_LAYOUT_TAGS = frozenset("article div form section table td".split())
# Boilerplate elements that precede the article and end up enclosing it if their end tag is missing.
_LEADING_TAGS = ("header", "nav")

# Matches a comment, declaration or tag. Each may extend to the end of input, so a match never fails partway.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <[!?][^>]*>?
      | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element. ``furniture`` flags boilerplate (e.g. menus, ads); ``content`` flags main-content markup."""

    tag: str
    parent: Element | None
    depth: int
    furniture: bool = False
    content: bool = False
    in_article: bool = False


class TextRun(NamedTuple):
    """The text between two tags, with its innermost enclosing element."""

    text: str
    element: Element
    linked: bool


class TextBlock(NamedTuple):
    """Text runs rendered without a forced line break, with their enclosing block element."""

    owner: Element
    runs: list[TextRun]


class PageTree:
    """A page's ``elements`` and text ``blocks``, both in document order. Parsing takes linear time for any input.

    ``wrappers`` holds elements that look like boilerplate but appear to contain the article.
    """

    def __init__(self, html: str):
        root = Element("html", None, 0)
        self.elements: list[Element] = [root]
        self.blocks: list[TextBlock] = []
        self.wrappers: set[Element] = set()
        self._has_headline = False
        self._open, self._open_blocks = [root], [root]
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._doubtful_boxes: list[Element] = []
        self._runs: list[TextRun] = []

        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closes"]:
                if tag in ("br", "p"):
                    self._end_block()
                self._end(tag)
            elif tag:
                self._start(tag, markup["attributes"])
                if markup["attributes"][-2:] in ("/", " /", '"/', "'/"):
                    self._end(tag)
                elif tag in _RAW_TEXT_END_PATTERNS:
                    pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        if tag == "a" and self._innermost([tag]) > self._open_blocks[-1].depth:
            self._end(tag)
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, container_depth = map(
                self._innermost, _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > container_depth:
                self._close_from(sibling_depth)
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _VOID_TAGS:
            return

        in_article = bool(self._open_depths["article"])
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or (tag == "header" and not in_article)
        )
        element = Element(
            tag,
            self._open[-1],
            len(self._open),
            is_boilerplate,
            content=tag in ("article", "main"),
        )
        element.in_article = in_article or tag == "article"
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        is_highlight = tag == "span" and self._innermost(["code", "pre"])
        if raw_attrs and tag not in ("body", "html", "main") and not is_highlight:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            _classify_element(element, attrs, in_article)
        if tag in ("article", "h1", "main") and not self._open_depths[tag]:
            self._note_wrappers(element)
        if element.furniture and tag in _LAYOUT_TAGS:
            self._doubtful_boxes.append(element)

        self.elements.append(element)
        self._open.append(element)
        self._open_depths[tag].append(element.depth)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline formatting end tags never close a block."""
        depth = self._innermost([tag])
        can_close_blocks = (
            tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or tag == "a" or "-" in tag
        )
        if depth > (0 if can_close_blocks else self._open_blocks[-1].depth):
            if tag in _LEADING_TAGS:
                self.wrappers.discard(self._open[depth])
            self._close_from(depth)

    def _add_text(self, text: str) -> None:
        if text:
            # Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
            decoded = (
                unescape(re.sub(r"&#[0-9]{99,};?", "&#0;", text))
                if "&" in text
                else text
            )
            self._runs.append(
                TextRun(decoded, self._open[-1], bool(self._open_depths["a"]))
            )

    def _note_wrappers(self, landmark: Element) -> None:
        """Record possible article wrappers, such as forms and containers around the first headline.

        Containers around ``main`` are only layout, so their boilerplate flag is cleared.
        """
        self.wrappers.update(
            self._open[depth]
            for tag in ("form", *_LEADING_TAGS)
            if (depth := self._innermost([tag]))
        )
        if landmark.tag == "main":
            while self._doubtful_boxes:
                self._doubtful_boxes.pop().furniture = False
        elif landmark.tag == "h1" and landmark.in_article and not self._has_headline:
            self._has_headline = True
            self.wrappers.update(self._doubtful_boxes)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._open_depths[tag])),
            default=0,
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._open_depths[element.tag].pop()
            if element in self._doubtful_boxes[-1:]:
                self._doubtful_boxes.pop()
            if element.tag in _BLOCK_TAGS:
                self._end_block()
                self._open_blocks.pop()

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append(TextBlock(self._open_blocks[-1], self._runs))
            self._runs = []


def _classify_element(
    element: Element, attrs: dict[str, str], in_article: bool
) -> None:
    """Set an element's boilerplate and content flags from its role, visibility, and class and id keywords."""
    words = set()
    # Ignore heading ids, which are usually generated from the heading text.
    element_id = None if element.tag in HEADINGS else attrs.get("id")
    for name in f"{attrs.get('class', '')} {element_id or ''}".split():
        parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
        if parts and parts[0] not in _STATE_PREFIXES and name not in _STATE_CLASSES:
            words.update(parts)
    role = attrs.get("role", "").lower()
    hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    page_header = (
        "header" in words
        and not in_article
        and words.isdisjoint(("article", "entry", "post", "story"))
    )
    element.furniture |= (
        hidden
        or page_header
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_NAMES)
    )
    element.content |= role in ("article", "main") or not words.isdisjoint(
        _CONTENT_WORDS
    )
