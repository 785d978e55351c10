"""Extract the main text of a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count. The scores propagate to their ancestors and are
discounted by link density. The top-scoring container is kept, along with any siblings that belong
to the same article.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column

from driftlens.llm.batches import apply_text_udf
from driftlens.llm.html_tree import HEADING_TAGS, TextBlock, Element, parse

# Tags, roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus foot footer gdpr header masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo promotion recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Keywords that indicate article content.
ARTICLE_KEYWORDS = frozenset(
    "article body content entry main post prose story text".split()
)
# Class names with one of these prefixes describe an element's state rather than its purpose.
MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
# Paragraph-level elements, and the containers (such as lists and tables) that group them.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
TEXT_CONTAINER_TAGS = frozenset(
    "blockquote dl figure ol table tbody thead tr ul".split()
)

ARTICLE_SCORE_BONUS = 25
# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
MAX_LINK_DENSITY = 0.5
MAX_LABEL_LENGTH = 80

_ATTRIBUTE_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_main_text(html: Column | str) -> Column:
    """Extract the article text from a full HTML page, one block per line in document order.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and hidden content
    are removed. Character references are decoded, whitespace within a block is collapsed, and
    ``<br>`` ends a block. Null or empty HTML, or a page with no article, yields an empty string.
    Handles unclosed tags, truncated pages and any length or nesting depth in linear time.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(main_text_of, pages.to_pylist()), pa.string())

    return apply_text_udf(extract_batch, pa.string(), html)


def main_text_of(html: str) -> str:
    elements, blocks = parse(html)
    boilerplate = _with_descendants(elements, _find_boilerplate(elements, blocks))
    blocks = [block for block in blocks if block.holder not in boilerplate]
    comments = _with_descendants(elements, _find_comment_threads(elements, blocks))
    blocks = [block for block in blocks if block.element not in comments]
    if not blocks:
        return ""
    scorer = _PageScorer(elements, blocks)
    best = scorer.best_container()
    if scorer.link_density(best) == 1 and not _is_article(best):
        return ""
    article_roots = [
        el for el in elements if el.parent is best.parent and scorer.continues(el, best)
    ]
    article = _with_descendants(elements, article_roots)
    link_lists = (el for el in article if el is not best and scorer.is_link_list(el))
    article -= _with_descendants(elements, link_lists)
    return "\n".join(block.text for block in blocks if block.element in article)


class _PageScorer:
    """Scores a page's elements based on its non-boilerplate text blocks."""

    def __init__(self, elements: list[Element], blocks: list[TextBlock]):
        self._length = _subtree_totals(
            elements, ((block.element, len(block.text)) for block in blocks)
        )
        self._linked = _subtree_totals(
            elements, ((block.element, block.linked) for block in blocks)
        )
        headlines = (
            block for block in blocks if block.element.tag == "h1" and not block.linked
        )
        self._headline = _subtree_totals(
            elements, ((block.element, len(block.text)) for block in headlines)
        )
        self._points = Counter()
        for element, _, text, _ in blocks:
            comma_count = sum(map(text.count, ",،，、"))
            block_score = min(len(text) / 25, 1) + comma_count + min(len(text) / 100, 3)
            # Treat plain wrappers around a single block as part of that paragraph.
            container = element.parent if element.tag in PARAGRAPH_TAGS else element
            while container.parent and self._length[container] == len(text):
                if _is_article(container):
                    break
                container = container.parent
            for weight, ancestor in zip(
                ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container)
            ):
                self._points[ancestor] += weight * block_score

    def link_density(self, element: Element) -> float:
        return min(self._linked[element] / max(self._length[element], 1), 1)

    def score(self, element: Element) -> float:
        article_signals = _is_article(element) + (
            element.tag == "article" and self._headline[element] > 0
        )
        return (self._points[element] + ARTICLE_SCORE_BONUS * article_signals) * (
            1 - self.link_density(element)
        )

    def best_container(self) -> Element:
        """Return the top-scoring element, expanded to its ``<article>`` or past plain wrappers."""
        best = max(self._points, key=self.score)
        for ancestor in _iter_self_and_ancestors(best):
            if ancestor.tag == "article":
                return ancestor
        while best.parent and (
            self._length[best.parent] == self._length[best]
            or best.tag in TEXT_CONTAINER_TAGS
        ):
            best = best.parent
        return best

    def continues(self, sibling: Element, best: Element) -> bool:
        """Return whether a sibling of the best container belongs to the same article."""
        if sibling is best:
            return True
        if self.link_density(sibling) > MAX_LINK_DENSITY:
            return False
        has_high_score = self.score(sibling) >= max(
            SIBLING_POINTS, SIBLING_SHARE * self.score(best)
        )
        best_class = best.attributes.get("class")
        has_same_markup = (
            sibling.tag == best.tag and sibling.attributes.get("class") == best_class
        )
        is_headline = 2 * self._headline[sibling] > self._length[sibling]
        if is_headline and not self._headline[best]:
            return sibling.tag == "h1" or best.parent.tag not in ("", "body")
        if best.tag in ("article", "main"):
            return has_high_score and has_same_markup
        is_text = sibling.tag in PARAGRAPH_TAGS or sibling.tag in TEXT_CONTAINER_TAGS
        if best.parent.tag in ("", "body"):
            is_text = is_text and self._length[sibling] > MAX_LABEL_LENGTH
        return has_high_score or is_text or (has_same_markup and best_class is not None)

    def is_link_list(self, element: Element) -> bool:
        is_text = element.tag in PARAGRAPH_TAGS or element.tag in ("td", "th", "tr")
        return not is_text and self.link_density(element) > MAX_LINK_DENSITY


def _find_boilerplate(
    elements: list[Element], blocks: list[TextBlock]
) -> Iterator[Element]:
    """Yield boilerplate elements, excluding an article's own header and its wrappers."""
    prose_lengths = _subtree_totals(
        elements, ((block.element, len(block.text) - block.linked) for block in blocks)
    )
    h1_counts = _subtree_totals(
        elements, ((el, 1) for el in elements if el.tag == "h1")
    )
    main_counts = _subtree_totals(
        elements, ((el, 1) for el in elements if el.tag == "main")
    )
    articles = [el for el in elements if el.tag == "article" and h1_counts[el]]
    article_elements = _with_descendants(elements, articles)
    article_counts = _subtree_totals(elements, ((el, 1) for el in articles))
    for element in elements:
        keywords = BOILERPLATE_KEYWORDS.intersection(_attribute_tokens(element))
        if element.tag in HEADING_TAGS:
            keywords -= {"header"}
        if element.tag in ("html", "body") or not (
            keywords or element.tag in BOILERPLATE_TAGS
        ):
            continue
        can_be_wrapper = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        has_most_prose = (
            2 * prose_lengths[element] > prose_lengths[elements[0]]
            and prose_lengths[element] > 200
        )
        is_wrapper = (
            can_be_wrapper
            and has_most_prose
            and (h1_counts[element] or element.tag == "form")
        )
        is_article_header = element in article_elements and h1_counts[element]
        if not (
            is_wrapper
            or is_article_header
            or main_counts[element]
            or article_counts[element]
        ):
            yield element


def _find_comment_threads(
    elements: list[Element], blocks: list[TextBlock]
) -> Iterator[Element]:
    """Detect comment threads by structure: lists of posts with bylines that follow the prose.

    This catches threads with no identifying class or id. A byline is a short leading label that is
    not a heading. A list among prose paragraphs is treated as article content.
    """
    first_index = {}
    block_counts = _subtree_totals(elements, ((block.element, 1) for block in blocks))
    for index, block in enumerate(blocks):
        for ancestor in takewhile(
            lambda el: el not in first_index, _iter_self_and_ancestors(block.element)
        ):
            first_index[ancestor] = index
    prose_indices = [
        i
        for i, block in enumerate(blocks)
        if len(block.text) - block.linked > MAX_LABEL_LENGTH
    ]
    prose_parents = {
        blocks[i].element.parent for i in prose_indices if blocks[i].element.tag == "p"
    }
    post_counts = Counter()
    post_block_counts = Counter()
    for element, index in first_index.items():
        label = blocks[index]
        has_byline = (
            len(label.text) <= MAX_LABEL_LENGTH
            and label.element.tag not in PARAGRAPH_TAGS
        )
        if (
            has_byline
            and block_counts[element] > 1
            and element.tag in ("article", "div", "li")
        ):
            post_counts[element.parent] += 1
            post_block_counts[element.parent] += block_counts[element]
    for thread, post_count in post_counts.items():
        is_list = (
            post_count > 2 and post_block_counts[thread] >= block_counts[thread] - 1
        )
        if (
            is_list
            and prose_indices
            and prose_indices[0] < first_index[thread]
            and thread.parent not in prose_parents
        ):
            yield thread


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or not ARTICLE_KEYWORDS.isdisjoint(
        _attribute_tokens(element)
    )


def _attribute_tokens(element: Element) -> Iterator[str]:
    for attribute in ("class", "id", "role", "itemprop") if element.attributes else ():
        for name in (element.attributes.get(attribute) or "").split():
            tokens = [token.lower() for token in _ATTRIBUTE_TOKEN_PATTERN.findall(name)]
            if MODIFIER_KEYWORDS.isdisjoint(tokens[:1]):
                yield from tokens


def _subtree_totals(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter:
    """Sum the values over each element's subtree, including the element itself."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _with_descendants(
    elements: list[Element], roots: Iterable[Element]
) -> set[Element]:
    selected = set(roots)
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
