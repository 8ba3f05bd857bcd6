"""Event-based parsing of HTML pages into lines of text with per-line markup counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section table tbody td tfoot th thead tr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in class, id and role attributes that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "a": ("a",),
}
_BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
_WHITESPACE_PATTERN = re.compile(r"[ \t-\r]{2,}|[\t-\r]")
_TAG_OPEN_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names like "has-sidebar" or "tag-social" describe an element's layout or topic, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|no|and|tag|category)[-_]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its ancestors, inherited flags and line range ``[first, stop)``."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    is_main: bool = False
    is_unseen: bool = False
    wraps_page: bool = False
    first: int = 0
    stop: int = 0

    @property
    def is_furniture(self) -> bool:
        """Whether the element is part of boilerplate, such as a menu, ad or comment section."""
        return self.furniture is not None and not self.furniture.wraps_page


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, and the number of tags since the previous line."""

    text: str
    tags: int
    link_chars: int
    block: Element


def extract_visible_lines(html: str) -> list[Line]:
    """Return a page's visible lines in order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_repair_html(html))
    parser.close()
    return parser.lines


def _repair_html(html: str) -> str:
    """Repair markup that the parser would reject or misread as text.

    Marked sections become comments, overlong numeric character references become ``&#0``, and a
    tag or comment truncated by the end of the page is dropped.
    """
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-[")
    if truncated_tag := _TAG_OPEN_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    # Append an empty comment to terminate any unclosed comment.
    return _OVERLONG_CHAR_REF_PATTERN.sub("&#0", html) + "<!---->"


class _LineParser(HTMLParser):
    """A parser that tracks only the open-element stack and tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.container = root
        self.lines: list[Line] = []
        self._stack = [root]
        self._blocks = [root]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._in_unseen_inline():
            self._end_line()
            if self._blocks[-1].tag == "p":
                self._close("p")
        while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._stack[-1].tag)
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag] and tag not in ("body", "html"):
            self._close(tag)
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unseen:
            self._texts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._stack:
            element.stop = len(self.lines)

    def _in_unseen_inline(self) -> bool:
        return self._stack[-1].is_unseen and not self._blocks[-1].is_unseen

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        is_block = tag in _BLOCK_TAGS and not self._in_unseen_inline()
        element = Element(
            tag, attributes.get("class") or "", parent, first=len(self.lines)
        )
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.article = element if tag == "article" else parent.article
        element.furniture, element.is_main = parent.furniture, parent.is_main
        if tag == "main" or attributes.get("role") == "main":
            element.furniture, element.is_main = None, True
        elif tag in BOILERPLATE_TAGS or _has_boilerplate_name(tag, attributes):
            element.furniture = element
        elif tag in HEADING_TAGS and parent.is_furniture:
            _unmark_heading_boilerplate(element)
        is_inline_boilerplate = element.furniture is element and not is_block
        element.is_unseen = (
            parent.is_unseen or is_inline_boilerplate or _is_hidden(tag, attributes)
        )
        self._stack.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._blocks.append(element)

    def _close(self, tag: str) -> None:
        while True:
            element = self._stack.pop()
            if element is self._blocks[-1]:
                self._end_line()
                self._blocks.pop()
            element.stop = len(self.lines)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", "".join(self._texts)).strip(" ")
        if text and not text.isspace():
            link_chars = min(self._link_chars, len(text))
            self.lines.append(Line(text, self._tags, link_chars, self._blocks[-1]))
            self._tags = 0
        self._texts, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    return (
        tag in NON_RENDERED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(style))
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str | None]) -> bool:
    if not attributes or tag in ("html", "body") or tag in HEADING_TAGS:
        return False
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    tokens = _NAME_TOKEN_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", names))
    return not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, tokens))


def _unmark_heading_boilerplate(heading: Element) -> None:
    """Treat a form with an h1 as a page wrapper, and an article header's heading as content."""
    ancestor = heading.furniture
    if ancestor.parent.is_furniture:
        return
    if ancestor.tag == "form" and heading.tag == "h1":
        ancestor.wraps_page = True
    elif ancestor.article and (
        ancestor.tag == "header" or "header" in ancestor.classes
    ):
        heading.furniture = None
