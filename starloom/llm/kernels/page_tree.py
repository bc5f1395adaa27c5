"""Extract the main text of a web page by scoring its element tree."""

import re
from collections import Counter
from collections.abc import Sequence
from enum import IntEnum
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block-level tags: paragraph tags hold text directly and container tags hold paragraphs. Both end a text block.
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "address",
    "caption",
    "figcaption",
    "summary",
    "hr",
}
CONTAINER_TAGS = set(
    """html body main article section div center blockquote figure details hgroup ul ol dl table thead tbody tfoot tr
    td th nav menu header footer aside form fieldset dialog""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Ignored tags render no body text. Landmark tags mark the boilerplate around an article.
IGNORED_TAGS = set(
    "title script style noscript template iframe object svg canvas video audio select textarea button".split()
)
LANDMARK_TAGS = {"nav", "menu", "header", "footer", "aside", "dialog"}
# Keywords in a class, id or role that indicate boilerplate and main content, respectively.
BOILERPLATE_NAMES = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead banner header footer contentinfo
    sidebar complementary widget related recommended share sharing social search toolbar cookie cookies consent gdpr
    notice alert popup modal dialog newsletter subscribe signup login ad ads adv advert adverts advertisement
    advertising sponsor sponsored promo comment comments replies disqus""".split()
)
CONTENT_NAMES = {"article", "main", "content", "post", "entry", "story", "text", "body"}
# Neutral keywords that only describe an element's position or layout.
LAYOUT_NAMES = set(
    """site page top bottom left right inner outer primary secondary global inline wrap wrapper container area section
    block box bar slot unit panel list item items links buttons icons tools form thread posts articles stories reader
    readers user""".split()
)
# In "page-with-sidebar", "tag-social" or "comments-open", the keyword describes the page rather than the element.
DESCRIPTIVE_PREFIXES = {"has", "with", "without", "no", "tag", "category"}
DESCRIPTIVE_SUFFIXES = {"open", "closed", "enabled", "disabled", "free"}
# Maps a start tag to the open elements it implicitly closes while they are the innermost block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

COMMAS = ",،、，"
SENTENCE_TERMINATORS = tuple('.!?:…。！？"”»')
FULL_PARAGRAPH_CHARS = 25
LONG_LINE_CHARS = 80
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers: boost article and main elements and content keywords, and penalize suspected boilerplate.
CONTENT_TAG_FACTOR = 4.0
CONTENT_NAME_FACTOR = 1.5
SUSPECTED_BOILERPLATE_FACTOR = 0.25
SIBLING_SCORE_RATIO = 0.2
MIN_UNMARKED_SIBLING_SCORE = 10.0
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8
MIN_MENU_LINKS = 3

# Python rejects integer strings with thousands of digits. Truncating is safe: eight already exceed the Unicode range.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate, based on its markup."""

    NO = 0
    # A boilerplate keyword mixed with unknown words, as in "related-work". Kept inside the article if it is prose.
    PERHAPS = 1
    # A form, or a name such as "post-comments" or "content-sidebar-wrap". Kept only if it wraps the article.
    LIKELY = 2
    # A landmark tag, or a name with only boilerplate and layout keywords. Never scored.
    SURELY = 3


class Element:
    """An HTML element with aggregate statistics for the readable text in its subtree."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        # Skip names inside code listings, where classes such as "comment" are used for syntax highlighting.
        use_names = attributes and tag not in ("html", "body") and not parent.in_listing
        names = _extract_name_words(tag, attributes) if use_names else []
        self.tag, self.parent = tag, parent
        self.in_listing = tag in ("pre", "code") or (
            tag == "span" and parent.in_listing
        )
        self.block = (
            self
            if parent is None or tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS
            else parent.block
        )
        self.article = self if tag == "article" else parent and parent.article
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.is_unread = (
            tag in IGNORED_TAGS
            or _is_hidden(attributes)
            or bool(parent and parent.is_unread)
        )
        has_content_name = any(
            name & CONTENT_NAMES and not name & BOILERPLATE_NAMES for name in names
        )
        self.factor = (
            CONTENT_TAG_FACTOR
            if tag in ("article", "main")
            else CONTENT_NAME_FACTOR**has_content_name
        )
        self.furniture = _classify_boilerplate(
            tag, names, holds_title=bool(self.article) or tag in HEADING_TAGS
        )
        self.is_kept = self.holds_article = self.holds_paragraphs = (
            self.holds_sentence
        ) = self.is_wrapper = False
        self.n_chars = self.n_link_chars = self.n_links = 0
        # The multiplier for this element's text, its subtree's depth-weighted points, and their sum without depth decay.
        self.weight = 1.0
        self.points = 0.0
        self.total_points = 0.0

    def link_density(self) -> float:
        """Return the fraction of the text that is inside links."""
        return min(self.n_link_chars / max(self.n_chars, 1), 1)

    def merit(self) -> float:
        """Return the points from paragraphs in this subtree, discounted by link density."""
        return self.points * (1 - self.link_density())

    def score(self) -> float:
        """Return :meth:`merit`, boosted if the markup identifies the element as content."""
        return self.merit() * self.factor

    def is_prose(self) -> bool:
        """Return whether the subtree contains a sentence and has low link density."""
        return self.holds_sentence and self.link_density() < PROSE_LINK_DENSITY

    def is_menu(self) -> bool:
        """Return whether this is a container with several links and little other text."""
        return (
            self.tag in CONTAINER_TAGS
            and self.n_links >= MIN_MENU_LINKS
            and self.link_density() >= MENU_LINK_DENSITY
        )


class Page(HTMLParser):
    """A parsed page: its elements in document order, and its text blocks as lists of ``(element, text)`` fragments."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.current = Element("", {}, None)
        self.elements = [self.current]
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self.n_open = Counter()
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        # Skip close() if the page ends in an unterminated tag or comment, which it would otherwise emit as text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip "<![...>" sections as browsers do. The base class raises an error on unrecognized ones."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
            while (innermost_tag := self.current.block.tag) in (
                "p",
                *HEADING_TAGS,
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(innermost_tag)
            self.blocks.append([])
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self.current.tag == "a":
            self.handle_endtag("a")
        if tag not in VOID_TAGS:
            self.current = Element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        n_open = self.n_open[tag]
        while n_open and self.n_open[tag] == n_open:
            closed, self.current = self.current, self.current.parent
            self.n_open[closed.tag] -= 1
            if closed.block is closed:
                self.blocks.append([])

    def handle_data(self, data: str) -> None:
        self.blocks[-1].append((self.current, data))


def main_texts(pages: Sequence[str]) -> pa.Array:
    """Apply :func:`main_text` to each page."""
    return pa.array([main_text(html) for html in pages], pa.string())


def main_text(html: str) -> str:
    """Extract the text of the highest-scoring container and its related siblings, in document order."""
    page = Page(html)
    _downweight_boilerplate(page)
    paragraphs = [
        paragraph
        for block in page.blocks
        if block and (paragraph := _score_block(block))
    ]
    if not paragraphs:
        return ""
    for element in reversed(page.elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.n_link_chars += element.n_link_chars
        element.parent.n_links += element.n_links
        element.parent.total_points += element.total_points
        element.parent.holds_sentence |= element.holds_sentence

    best = max(
        (element for element in page.elements if element.points), key=Element.score
    )
    best = best.article or best
    while best.parent and (
        best.parent.n_chars == best.n_chars
        or best.tag in ("ul", "ol", "dl", "li", "dd")
    ):
        best = best.parent
    for element in page.elements:
        if element.parent is best.parent:
            element.is_kept = element is best or _should_include_sibling(element, best)
        elif element.parent:
            element.is_kept = element.parent.is_kept
        element.is_kept = (
            element.is_kept
            and not element.is_menu()
            and not _is_embedded_boilerplate(element, best)
        )
    return "\n\n".join(
        text for block_element, text in paragraphs if block_element.is_kept
    )


def _downweight_boilerplate(page: Page) -> None:
    """Set ``weight`` to zero for definite boilerplate and reduce it for blocks of suspected boilerplate.

    An element that wraps ``main`` or an article's headline is never boilerplate. A form is definite boilerplate unless
    it wraps a headline or a container of paragraphs. An article nested in another article that has paragraphs is
    treated as a reader comment and is also definite boilerplate.
    """
    for element in reversed(page.elements[1:]):
        element.holds_article |= element.tag == "main" or (
            element.tag == "h1" and element.article is not None
        )
        element.parent.holds_article |= element.holds_article
        element.parent.is_wrapper |= (
            element.is_wrapper or element.tag == "h1" or element.factor > 1
        )
        if element.tag == "p" and element.parent.parent:
            element.parent.parent.is_wrapper = True
    articles_with_paragraphs = {
        element.article
        for element in page.elements
        if element.tag == "p" and element.article
    }

    for element in page.elements[1:]:
        if element.holds_article:
            element.furniture = BoilerplateLevel.NO
        elif element.tag == "form" and not element.is_wrapper:
            element.furniture = BoilerplateLevel.SURELY
        elif (
            element.tag == "article"
            and element.parent.article in articles_with_paragraphs
        ):
            element.furniture = BoilerplateLevel.SURELY
        element.weight = (
            0.0
            if element.furniture == BoilerplateLevel.SURELY
            else element.parent.weight
        )
        if element.furniture and element.block is element:
            element.weight = min(element.weight, SUSPECTED_BOILERPLATE_FACTOR)


def _score_block(block: list[tuple[Element, str]]) -> tuple[Element, str] | None:
    """Score a text block and propagate its points to its ancestors.

    Return the block's element and text, or ``None`` if it has no readable text outside definite boilerplate.
    """
    fragments = [
        (element, fragment) for element, fragment in block if not element.is_unread
    ]
    if not any(element.weight and fragment.strip() for element, fragment in fragments):
        return None
    text = " ".join("".join(fragment for _, fragment in fragments).split())
    block_element = fragments[0][0].block
    link_lengths = [
        len(fragment.strip()) for element, fragment in fragments if element.in_link
    ]
    block_element.n_chars += len(text)
    block_element.n_link_chars += sum(link_lengths)
    block_element.n_links += len(link_lengths)
    block_element.holds_sentence |= len(text) > LONG_LINE_CHARS or text.endswith(
        SENTENCE_TERMINATORS
    )

    points = (
        min(len(text) / FULL_PARAGRAPH_CHARS, 1)
        + min(len(text) / 100, 3)
        + sum(map(text.count, COMMAS))
    )
    points *= block_element.weight
    block_element.total_points += points
    ancestor = (
        block_element.parent.block
        if block_element.tag in PARAGRAPH_TAGS
        else block_element
    )
    for ancestor_weight in ANCESTOR_WEIGHTS:
        ancestor.points += ancestor_weight * points
        ancestor.holds_paragraphs |= block_element.tag in PARAGRAPH_TAGS
        if not ancestor.parent:
            break
        ancestor = ancestor.parent.block
    return block_element, text


def _should_include_sibling(sibling: Element, best: Element) -> bool:
    """Return whether a sibling of the best container is part of the main text.

    Siblings of an ``article`` or ``main`` element must be marked up as content. For other containers, standalone
    headings and sentences also qualify.
    """
    if sibling.furniture or (best.tag in ("article", "main") and sibling.factor == 1):
        return False
    if sibling.tag in PARAGRAPH_TAGS:
        is_sentence_fragment = (
            sibling.tag == "p" and best.holds_sentence and not sibling.holds_sentence
        )
        return sibling.link_density() < PROSE_LINK_DENSITY and not is_sentence_fragment
    is_unmarked = (
        sibling.factor == 1 and best.holds_paragraphs and not sibling.holds_paragraphs
    )
    min_score = max(
        SIBLING_SCORE_RATIO * best.total_points / best.weight,
        MIN_UNMARKED_SIBLING_SCORE * is_unmarked,
    )
    return (
        sibling.total_points * (1 - sibling.link_density())
        >= min_score * sibling.weight
    )


def _is_embedded_boilerplate(element: Element, best: Element) -> bool:
    """Return whether a block of suspected boilerplate inside the selected content should be dropped."""
    if (
        not element.furniture
        or element.block is not element
        or 2 * element.total_points > best.total_points
    ):
        return False
    return element.furniture > BoilerplateLevel.PERHAPS or not element.is_prose()


def _classify_boilerplate(
    tag: str, names: list[set[str]], holds_title: bool
) -> BoilerplateLevel:
    """Return the highest level implied by the tag or any name. Headers are allowed where a title is expected."""
    allowed = {"header"} if holds_title else set()
    if tag in LANDMARK_TAGS and tag not in allowed:
        return BoilerplateLevel.SURELY
    level = BoilerplateLevel.LIKELY if tag == "form" else BoilerplateLevel.NO
    for name in (name for name in names if (name - allowed) & BOILERPLATE_NAMES):
        other_words = name - BOILERPLATE_NAMES - LAYOUT_NAMES
        if other_words <= CONTENT_NAMES:
            level = max(
                level,
                BoilerplateLevel.LIKELY if other_words else BoilerplateLevel.SURELY,
            )
        elif tag not in ("section", "article"):
            level = max(level, BoilerplateLevel.PERHAPS)
    return level


def _extract_name_words(tag: str, attributes: dict[str, str | None]) -> list[set[str]]:
    """Tokenize each class, id and role that describes the element. Heading ids only repeat the text and are skipped."""
    names = []
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        words = map(str.lower, _NAME_WORD_PATTERN.findall(name))
        keywords = list(takewhile(lambda word: word not in DESCRIPTIVE_PREFIXES, words))
        if keywords and keywords[-1] not in DESCRIPTIVE_SUFFIXES:
            names.append(set(keywords))
    return names


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(style))
    )
