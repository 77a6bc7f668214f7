"""Split an HTML page into blocks of visible text, annotated with signals from their markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from hostsieve.llm.page_names import (
    HEADING_TAGS,
    ContentSignal,
    BoilerplateSignal,
    classify_markup,
)

# Block-level elements, which delimit blocks of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, and elements whose content is not readable page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Maps elements with an optional end tag to the open elements they implicitly close.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element, with state inherited from its ancestors and totals for its subtree."""

    tag: str
    parent: "Element | None" = None
    claim: ContentSignal = ContentSignal.NONE
    furniture: BoilerplateSignal = BoilerplateSignal.NO
    is_unseen: bool = False
    is_link: bool = False
    first_block: int = 0
    n_blocks: int = 0
    plain_chars: int = 0
    has_title: bool = False
    article: "Element | None" = None

    @property
    def blocks(self) -> range:
        """The indices of the blocks inside this element."""
        return range(self.first_block, self.first_block + self.n_blocks)


@dataclass(frozen=True)
class Block:
    """A run of text between block tags, with its non-link character count and link density."""

    text: str
    plain_chars: int
    link_density: float
    element: Element

    @property
    def is_furniture(self) -> bool:
        """Whether the markup strongly indicates boilerplate."""
        return self.element.furniture >= BoilerplateSignal.YES

    @property
    def is_title(self) -> bool:
        """Whether the block is an `h1` heading."""
        return self.element.tag == "h1"

    @property
    def is_sentence(self) -> bool:
        """Whether the text ends with sentence-final punctuation."""
        return self.text[-1] in ".!?。！？"


def split_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    _propagate_sizes_and_boilerplate(parser.elements)
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        self.blocks: list[Block] = []
        self.elements = [root]
        self._open, self._open_blocks = [root], [root]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._texts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, set()) | {"p"}
            while (
                self._open_blocks[-1].tag in tags_to_close
                and self._open[-1].tag not in _HIDDEN_TAGS
            ):
                self.handle_endtag(self._open_blocks[-1].tag)
        if tag not in _VOID_TAGS:
            element = _build_element(tag, dict(attrs), self._open[-1], len(self.blocks))
            self.elements.append(element)
            self._open.append(element)
            self._n_open[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        n_remaining = max(self._n_open[tag] - 1, 0)
        # A misnested inline end tag must not close the block elements opened inside it.
        may_close_blocks = tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or tag == "a"
        while self._n_open[tag] > n_remaining:
            if self._open[-1] is self._open_blocks[-1]:
                if not may_close_blocks:
                    return
                self.end_block()
                self._open_blocks.pop()
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._texts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].is_link:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on most of them."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if words := "".join(self._texts).split():
            text = " ".join(words)
            element = self._open_blocks[-1]
            n_chars = len(text) - len(words) + 1
            plain_chars = n_chars - self._link_chars
            element.plain_chars += plain_chars
            element.n_blocks += 1
            self.blocks.append(
                Block(text, plain_chars, self._link_chars / n_chars, element)
            )
        self._texts, self._link_chars, self._after_break = [], 0, False


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element, first_block: int
) -> Element:
    attr_values = (
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    content, boilerplate = classify_markup(
        tag, *attr_values, within_content=parent.claim > ContentSignal.NONE
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    return Element(
        tag,
        parent,
        max(content, parent.claim),
        boilerplate,
        is_unseen=parent.is_unseen or is_hidden or tag in _HIDDEN_TAGS,
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        first_block=first_block,
        has_title=tag in ("h1", "main"),
    )


def _propagate_sizes_and_boilerplate(elements: list[Element]) -> None:
    """Aggregate sizes up the tree and propagate boilerplate signals down, except from wrappers.

    A wrapper contains most of the page's text as well as its top-level heading, or several blocks
    if the page has no heading.
    """
    root, *descendants = elements
    headings = [element for element in descendants if element.tag in HEADING_TAGS]
    min(headings, key=lambda heading: heading.tag, default=root).has_title = True
    for element in reversed(descendants):
        element.parent.n_blocks += element.n_blocks
        element.parent.plain_chars += element.plain_chars
        element.parent.has_title |= element.has_title
    for element in descendants:
        has_most_text = 2 * element.plain_chars > root.plain_chars
        is_layout = (
            not headings and element.n_blocks > 2 and element.tag in ("div", "form")
        )
        can_be_wrapper = (
            element.tag != "header"
            and element.furniture is not BoilerplateSignal.COMMENTS
        )
        if has_most_text and can_be_wrapper and (element.has_title or is_layout):
            element.furniture = BoilerplateSignal.NO
        element.furniture = max(element.furniture, element.parent.furniture)
        element.article = (
            element if element.tag == "article" else element.parent.article
        )
