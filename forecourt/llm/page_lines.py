"""Parse an HTML page into visible text lines, each with its position in the element tree."""

import re
from bisect import bisect_left
from collections import Counter
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Elements that start a new line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Block elements used as layout containers.
LAYOUT_TAGS = frozenset("article body center div form main section td".split())
# Elements without content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Ambiguous keywords: like a form, such an element may wrap both the article and boilerplate.
WRAPPER_WORDS = frozenset("ad ads menu nav share sidebar social widget".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


class Element:
    """An HTML element spanning lines ``first:stop``. Descendants inherit its flags.

    ``block`` and ``box`` are the nearest enclosing block and layout elements, possibly this one.
    ``region`` records whether the element is inside an ``article`` or a ``main``. ``furniture``
    flags boilerplate, and ``doubtful`` flags suspected boilerplate that may wrap the article.
    """

    def __init__(self, tag: str, parent: "Element | None", first: int):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.names = set()
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.box = self if parent is None or tag in LAYOUT_TAGS else parent.box
        self.region = parent and parent.region
        self.furniture = parent and parent.furniture
        self.doubtful = parent and parent.doubtful
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.first, self.stop = first, first
        if parent:
            parent.children.append(self)


class Line(NamedTuple):
    number: int
    text: str
    link_chars: int
    element: Element


def read_lines(html: str | None) -> list[Line]:
    """Return the page's text blocks in order, skipping those marked up as boilerplate.

    Decodes character references and collapses whitespace. A single ``br`` counts as whitespace;
    two in a row end the line. Tolerates unclosed, misnested and truncated markup.
    """
    parser = _LineParser()
    position = 0
    html = html or ""
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.text(html[position:])
    return parser.finish()


def select_article_lines(lines: list[Line]) -> list[Line]:
    """Return the lines in the ``article`` element, falling back to the main body of prose."""
    article_lines = [line for line in lines if line.element.region == "article"]
    if headings := _headings(article_lines, "h1"):
        return _find_enclosing_article(headings, article_lines, is_declared=True)
    if 3 * _count_chars(article_lines) > _count_chars(lines):
        return [
            x for x in _headings(lines, "h1") if x.number == article_lines[0].number - 1
        ] + article_lines
    main_lines = [line for line in lines if line.element.region == "main"]
    prose = [
        line
        for line in main_lines or lines
        if line.element.tag == "h1" or 3 * line.link_chars < 2 * len(line.text)
    ]
    return prose and _find_enclosing_article(
        _headings(prose, "h1") or _headings(prose, "h2"), prose
    )


def _find_enclosing_article(
    headings: list[Line], lines: list[Line], is_declared: bool = False
) -> list[Line]:
    """Return the lines of the smallest article candidate that encloses the headings.

    An element qualifies if it is an ``article``, holds over a third of the text, or contains the
    longest run of paragraphs. Siblings with the same tag and names are included to handle
    articles split across several containers.
    """
    line_numbers = [line.number for line in lines]
    chars_by_container = Counter()
    sizes = [len(line.text) * (line.element.tag not in ("h1", "h2")) for line in lines]
    char_offsets = list(accumulate(sizes, initial=0))
    for line, size in zip(lines, sizes):
        container = line.element.box
        while container.parent and container.stop == container.first + 1:
            container = container.parent.box
        chars_by_container[container] += size
    longest_run = max(chars_by_container, key=chars_by_container.get)

    def get_line_slice(element: Element) -> slice:
        return slice(
            bisect_left(line_numbers, element.first),
            bisect_left(line_numbers, element.stop),
        )

    def is_article_candidate(element: Element) -> bool:
        n_chars = (
            char_offsets[get_line_slice(element).stop]
            - char_offsets[get_line_slice(element).start]
        )
        has_longest_run = (
            element.first <= longest_run.first and longest_run.stop <= element.stop
        )
        is_large = not is_declared and (
            has_longest_run or 3 * n_chars > char_offsets[-1]
        )
        return (element.tag == "article" or is_large) and element.stop > headings[
            -1
        ].number

    candidate = headings[0].element if headings else longest_run
    while headings and candidate.parent and not is_article_candidate(candidate):
        candidate = candidate.parent
    parts, signature = [candidate], (candidate.tag, candidate.names)
    if (
        candidate.parent
        and candidate.tag != "article"
        and (candidate.names or candidate.tag == "section")
    ):
        parts = [
            part
            for part in candidate.parent.children
            if (part.tag, part.names) == signature
        ]
    article_lines = [line for part in parts for line in lines[get_line_slice(part)]]
    return (
        article_lines
        if headings or 3 * _count_chars(article_lines) > _count_chars(lines)
        else lines
    )


def _headings(lines: list[Line], tag: str) -> list[Line]:
    return [line for line in lines if line.element.tag == tag]


def _count_chars(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.current = Element("", None, 0)
        self.open_tags: dict[str, int] = {}
        self.parts: list[str] = []
        self.link_chars = 0
        self.after_break = False

    def text(self, text: str) -> None:
        if not self.current.furniture and not self.current.doubtful:
            self.parts.append(_decode_entities(text))
            self.link_chars += (
                len(self.parts[-1].strip()) if self.current.in_link else 0
            )
            self.after_break = self.after_break and text.isspace()

    def end_line(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.lines.append(
                    Line(len(self.lines), text, self.link_chars, self.current.block)
                )
            self.parts, self.link_chars = [], 0

    def finish(self) -> list[Line]:
        self.end_line()
        while self.current:
            self.current.stop, self.current = len(self.lines), self.current.parent
        return self.lines

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "br" and self.after_break:
            self.end_line()
        if tag == "br":
            self.parts.append(" ")
            self.after_break = True
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and attributes.endswith((" /", '"/'))
        ):
            return
        while tag in BLOCK_TAGS and self.current.block.tag in (
            "p",
            *IMPLICITLY_CLOSED_BY.get(tag, ()),
        ):
            self.close(self.current.block.tag)
        self.current = Element(tag, self.current, len(self.lines))
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1
        _classify_element(self.current, attributes)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        while self.open_tags.get(tag):
            element = self.current
            if (
                element.block is element
                and tag not in BLOCK_TAGS
                and tag not in BOILERPLATE_TAGS
            ):
                return
            element.stop, self.current = len(self.lines), element.parent
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return


def _classify_element(element: Element, attributes: str) -> None:
    """Flag an element as main content or boilerplate based on its tag and attributes.

    A possible wrapper is flagged ``doubtful`` and treated as boilerplate until main content is
    found inside it.
    """
    tag, attrs, tokens = element.tag, {}, set()
    if attributes and tag not in ("a", "body", "html"):
        attrs = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        tokens = element.names = set(re.findall("[a-z0-9]+", _MODIFIER.sub("", names)))
    is_main = tag == "main" or attrs.get("role") == "main"
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    hints = tokens & BOILERPLATE_WORDS
    if is_main or tag == "article" and not hints - WRAPPER_WORDS:
        element.region = "article" if tag == "article" else "main"
    elif (
        tag in BOILERPLATE_TAGS
        or hints - WRAPPER_WORDS
        or is_hidden
        or _is_page_header(element, tokens)
    ):
        element.furniture = True
    elif tag == "form" or hints:
        element.doubtful = True
    while (is_main or tag == "h1") and element.doubtful:
        element.doubtful, element = False, element.parent


def _is_page_header(element: Element, tokens: set[str]) -> bool:
    is_top_level = element.tag == "header" and element.parent.tag in (
        "body",
        "html",
        "",
    )
    return not element.region and (
        is_top_level or tokens in ({"header"}, {"site", "header"})
    )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits is invalid and exceeds Python's int limit.
        return unescape(re.sub(r"&#\d{99,};?", "\N{REPLACEMENT CHARACTER}", text))
