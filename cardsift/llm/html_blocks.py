"""Parse HTML into DOM leaf blocks: the runs of visible text between block-level tags."""

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# HTML tag groups: block-level elements, void elements, and elements whose content is not
# rendered as page text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_ENCLOSING_TAGS = _BLOCK_TAGS | _NON_CONTENT_TAGS
# Elements implicitly closed by the next sibling, unless a nested container was opened in between.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Page zones inferred from the markup. FURNITURE is the boilerplate around the article.
PLAIN, CONTENT, ARTICLE, HEADING, FORM, FURNITURE = (
    "plain content article article-header form furniture".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Keywords matched against the class, id, role and itemprop attributes.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
_CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_UNCLOSED_MARKUP_PATTERN = re.compile(r"<!--.*|<[a-zA-Z/!?][^>]*", re.DOTALL)
# Python raises on numeric character references with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its inherited state. ``parent`` is its nearest block-level ancestor."""

    tag: str
    parent: "Element | None" = None
    ancestors: frozenset[str] = frozenset()
    zone: str = PLAIN
    unseen: bool = False
    linked: bool = False
    # The element contains the page's blocks in the range [first, end).
    first: int = 0
    end: int = 0
    # The line and column of its start tag.
    place: tuple[int, int] = (0, 0)


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text, its enclosing block element, and its link character count."""

    text: str
    element: Element
    link_chars: int


@dataclass(frozen=True)
class Page:
    """A page's title and its blocks in document order."""

    title: str
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML into a page, tolerating malformed and deeply nested markup."""
    page = _BlockParser().read(html)
    wrappers = _find_content_wrappers(page.blocks)
    return _BlockParser(wrappers).read(html) if wrappers else page


def _find_content_wrappers(blocks: list[Block]) -> set[tuple[int, int]]:
    """Return the positions of boilerplate-zone elements containing the headline and most text.

    A class such as ``content-sidebar-wrap`` would otherwise mark the whole article as boilerplate.
    """
    headlines = [
        b.element for b in blocks if b.element.tag == "h1" and not b.link_chars
    ]
    if not headlines or any(element.zone != FURNITURE for element in headlines):
        return set()
    char_offsets = [
        0,
        *accumulate(len(block.text) - block.link_chars for block in blocks),
    ]
    element, positions = headlines[-1].parent, set()
    while element.zone == FURNITURE:
        if (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        ):
            positions.add(element.place)
        element = element.parent
    return positions


class _BlockParser(HTMLParser):
    def __init__(self, wrapper_positions: Container[tuple[int, int]] = ()):
        super().__init__()
        self._misnamed = wrapper_positions
        self.title: list[str] = []
        self.blocks: list[Block] = []
        self._open = [Element("root")]
        # Indices into the ``_open`` stack, for block-level elements and for each tag.
        self._block_depths = [0]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._pending: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> Page:
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
        # Skip an unterminated tag or comment, as browsers do. The base class would retry
        # from each "<" in it, which takes quadratic time.
        if not _UNCLOSED_MARKUP_PATTERN.fullmatch(self.rawdata):
            self.close()
        self._close_from(1)
        self._end_block()
        self._open[0].end = len(self.blocks)
        return Page(" ".join("".join(self.title).split()), self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_implied(tag)
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._pending.append(" ")
            return
        if tag == "a":
            self.handle_endtag("a")
        enclosing = self._open[-1]
        attributes = dict(attrs)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_invisible = (
            enclosing.unseen
            or tag in _NON_CONTENT_TAGS
            or bool(hidden and tag not in ("html", "body"))
        )
        if is_block and not is_invisible:
            self._end_block()
        if self.getpos() in self._misnamed:
            attributes = {}
        element = Element(
            tag,
            parent=self._open[self._block_depths[-1]],
            ancestors=enclosing.ancestors | {tag} if is_block else enclosing.ancestors,
            zone=(
                _classify_zone(enclosing.zone, tag, attributes)
                if is_block
                else enclosing.zone
            ),
            unseen=is_invisible,
            linked=enclosing.linked or (tag == "a" and "href" in attributes),
            first=len(self.blocks),
            place=self.getpos(),
        )
        if is_block:
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if not depth and tag in ("p", "br"):
            self._pending.append(" ")
        # A misplaced inline end tag must not close the blocks that were opened inside it.
        elif depth and (tag in _ENCLOSING_TAGS or depth > self._block_depths[-1]):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pending.append(data)
            self._link_chars += len(data.strip()) if element.linked else 0
        elif element.tag == "title" and not self._depths["svg"][-1]:
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def _end_implied(self, tag: str) -> None:
        if (
            self._depths["p"][-1] == self._block_depths[-1] > 0
            and not self._open[-1].unseen
        ):
            self._close_from(self._block_depths[-1])
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, container_depth = (
                max(self._depths[name][-1] for name in names)
                for names in _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > container_depth:
                self._close_from(sibling_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                if not element.unseen:
                    self._end_block()
                self._block_depths.pop()
            element.end = len(self.blocks)
            self._depths[element.tag].pop()
            self._open.pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self.blocks.append(
                Block(text, self._open[self._block_depths[-1]], self._link_chars)
            )
        self._pending.clear()
        self._link_chars = 0


def _classify_zone(
    parent_zone: str, tag: str, attributes: dict[str, str | None]
) -> str:
    """Return the zone of a block-level element nested in ``parent_zone``."""
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    names: set[str] = set()
    if attributes:
        attr_text = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        normalised = re.sub(
            r"(?<=[a-z])(?=[A-Z])", " ", _STATE_CLASS_PATTERN.sub("", attr_text)
        )
        names = set(re.findall("[a-z]+", normalised.lower()))
    if tag == "header" or "header" in names:
        return HEADING if parent_zone in (CONTENT, ARTICLE, HEADING) else FURNITURE
    if tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES:
        return FURNITURE
    # Some sites wrap the whole page in a form, so content may still begin inside one.
    if tag == "form":
        return FORM
    if tag == "article":
        return ARTICLE
    if parent_zone in (PLAIN, FORM) and (tag == "main" or names & _CONTENT_NAMES):
        return CONTENT
    return parent_zone
