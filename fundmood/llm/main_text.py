"""Main text extraction from web pages using composite text density (Sun, Song and Liao 2011).

A node's density is its characters per tag, penalized by its link ratio. The article is the subtree
with the largest sum of child densities. The minimum density on the path from there to the body is
the threshold: siblings must reach it to count as part of the article, and link lists inside the
article that fall below it are dropped.

Density cannot distinguish notices or reader comments from article prose, so elements that the
markup identifies as boilerplate are removed first, and prose under the headline gets extra weight.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from fundmood.llm.html_tree import BLOCK_TAGS, Element, parse_html
from fundmood.llm.words import map_text_batches

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search toolbar""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright discussion foot footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Class name prefixes that only describe the page, as in "has-sidebar" or "tag-cookies".
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())

# Words in class names that indicate article content, as in "entry-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement",
    re.IGNORECASE,
)

_CONTAINERS = frozenset("article body center div form main section td".split())
_NON_PARAGRAPH_TAGS = _CONTAINERS | {"h1", "table"}
_LINK_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# An element gets a bonus if it contains a headline or starts within a byline's length after one.
# Its paragraph density gets extra weight, and story-length text or an article tag doubles its score.
_BYLINE_CHARS = 100
_HEADLINE_BONUS = 3
_STORY_CHARS = 250
_STORY_BONUS = 2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages yield an empty string, and malformed markup is parsed on a best-effort
    basis. Density ties go to the outermost subtree, then the first. Pages are processed
    independently without a shuffle, so duplicate rows are preserved.
    """

    def extract_batch(html: pa.Array) -> dict[str, list[str]]:
        return {"text": [main_text(page) for page in html.to_pylist()]}

    return map_text_batches(pages, extract_batch, "text string", "html")


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    body = parse_html(html)
    _remove_boilerplate(body)
    metrics = measure_densities(body)

    path = list(_find_densest_element(body, metrics).path())
    articles = [element for element in path if element.tag == "article"]
    content_root = (
        articles[0] if articles else next(e for e in path if e.tag in _CONTAINERS)
    )
    if (
        metrics[content_root].link_chars > 0.9 * metrics[content_root].chars
        and not articles
    ):
        return ""
    threshold = min(metrics[element].density for element in content_root.path())

    def is_link_list(element: Element) -> bool:
        stats = metrics[element]
        return (
            stats.density < threshold
            and stats.is_mostly_links
            and element.tag in _LINK_CONTAINER_TAGS
        )

    parts = (
        [content_root]
        if articles
        else _expand_to_siblings(content_root, metrics, threshold)
    )
    return _render(
        _add_lead_or_body(parts, metrics, threshold), set(filter(is_link_list, metrics))
    )


@dataclass
class DensityMetrics:
    """Character counts, tag counts and derived densities for a subtree, excluding its root tag."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return self.chars - self.link_chars

    @property
    def is_mostly_links(self) -> bool:
        """Whether more characters are inside links than outside."""
        return self.link_chars > self.plain_chars

    def composite_density(self, page_link_ratio: float) -> float:
        """Return characters per tag, penalized for links. Zero denominators are treated as 1."""
        if not self.chars:
            return 0.0
        tags = self.tags or 1
        link_chars = self.link_chars or 1
        noise = (
            self.chars / (self.plain_chars or 1) * link_chars
            + page_link_ratio * self.chars
        )
        signal = self.chars / link_chars * tags / (self.link_tags or 1)
        return self.chars / tags * math.log(signal, math.log(noise + math.e))


def measure_densities(body: Element) -> dict[Element, DensityMetrics]:
    """Compute density metrics for every element, treating its direct text as an extra child."""
    elements = body.subtree()
    link_elements = set()
    for element in elements:
        if _is_link(element) or element.parent in link_elements:
            link_elements.add(element)

    metrics, direct_text_metrics = {}, {}
    for element in reversed(elements):
        chars = _count_direct_chars(element)
        link_chars = chars if element in link_elements else 0
        direct_text_metrics[element] = DensityMetrics(chars, link_chars)
        total = metrics[element] = DensityMetrics(chars, link_chars)
        for child in element.elements():
            child_stats = metrics[child]
            total.chars += child_stats.chars
            total.link_chars += child_stats.link_chars
            total.tags += child_stats.tags + 1
            total.link_tags += child_stats.link_tags + _is_link(child)

    page_link_ratio = (metrics[body].link_chars or 1) / (metrics[body].chars or 1)
    for element, total in metrics.items():
        total.density = total.composite_density(page_link_ratio)
        total.density_sum += direct_text_metrics[element].composite_density(
            page_link_ratio
        )
        if element.parent:
            metrics[element.parent].density_sum += total.density
    return metrics


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.written_attributes.lower()


def _count_direct_chars(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )


def _remove_boilerplate(body: Element) -> None:
    """Clear boilerplate elements in place, except those that wrap the article."""
    wrappers = _find_article_wrappers(body)
    stack = [(element, False) for element in body.elements()]
    while stack:
        element, in_article = stack.pop()
        if element not in wrappers and _is_boilerplate(element, in_article):
            element.children = []
        elif element.tag not in ("pre", "code"):
            in_article = in_article or element.tag == "article"
            stack.extend((child, in_article) for child in element.elements())


def _find_article_wrappers(body: Element) -> set[Element]:
    """Find elements whose subtree contains ``main``, or a headline and most of the page's text."""
    elements = body.subtree()
    chars = {element: _count_direct_chars(element) for element in elements}
    main_wrappers, headline_wrappers = set(), set()
    for element in reversed(elements[1:]):
        chars[element.parent] += 0 if _is_link(element) else chars[element]
        if element.tag == "main" or element in main_wrappers:
            main_wrappers.update((element, element.parent))
        if element.tag == "h1" or element in headline_wrappers:
            headline_wrappers.add(element.parent)
    large_wrappers = {
        e for e in headline_wrappers if 2 * chars[e] > chars[body] and e.tag != "header"
    }
    return main_wrappers | large_wrappers


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Check whether an element's markup identifies it as boilerplate.

    An article's own header is kept because it holds the headline. Nested articles are treated as
    comments.
    """
    allowed = {"header"} if in_article or _is_article_header(element) else set()
    if element.tag in _BOILERPLATE_TAGS and element.tag not in allowed:
        return True
    if (element.tag == "article" and in_article) or _has_boilerplate_heading(element):
        return True
    if not element.written_attributes:
        return False
    attributes = element.attributes()
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    if (
        attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    # Ignore a heading's id, which repeats its text and does not indicate its role.
    element_id = "" if element.tag[1:].isdigit() else attributes.get("id", "")
    for name in f"{attributes.get('class', '')} {element_id}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        matched_words = _BOILERPLATE_WORDS.intersection(words) - allowed
        is_article_header = matched_words == {"header"} and _ARTICLE_WORDS.intersection(
            words
        )
        if matched_words and words[0] not in _QUALIFIER_WORDS and not is_article_header:
            return True
    return False


def _is_article_header(element: Element) -> bool:
    """Check whether an element has a headline and starts a non-body parent that has paragraphs."""
    parent = element.parent
    if not parent.parent or element not in parent.children[:2]:
        return False
    has_headline = any(child.tag == "h1" for child in element.elements())
    return has_headline and any(sibling.tag == "p" for sibling in parent.elements())


def _has_boilerplate_heading(element: Element) -> bool:
    """Check whether a container starts with a boilerplate heading such as "3 comments"."""
    content = (
        child
        for child in element.children
        if not isinstance(child, str) or child.strip()
    )
    first_child = next(content, "") if element.tag in _CONTAINERS else ""
    if isinstance(first_child, str) or first_child.tag not in (
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
    ):
        return False
    heading_text = "".join(
        child for child in first_child.children if isinstance(child, str)
    )
    return bool(_BOILERPLATE_HEADING.fullmatch(heading_text.strip()))


def _find_densest_element(
    body: Element, metrics: dict[Element, DensityMetrics]
) -> Element:
    """Return the element with the largest density sum, after applying a bounded headline bonus."""
    elements = body.subtree()
    headline_containers = _find_headline_containers(elements, metrics)

    def score_element(element: Element) -> float:
        stats = metrics[element]
        if element not in headline_containers:
            return stats.density_sum
        paragraph_stats = _measure_paragraphs(element, metrics)
        is_story = paragraph_stats.chars >= _STORY_CHARS or element.tag == "article"
        factor = _STORY_BONUS if is_story else 1
        return factor * (
            stats.density_sum + _HEADLINE_BONUS * paragraph_stats.density_sum
        )

    return max(elements, key=score_element)


def _measure_paragraphs(
    element: Element, metrics: dict[Element, DensityMetrics]
) -> DensityMetrics:
    """Return the non-link character count and density sum of an element's direct paragraphs."""
    stats = metrics[element]
    excluded_stats = [
        metrics[child]
        for child in element.elements()
        if child.tag in _NON_PARAGRAPH_TAGS
    ]
    return DensityMetrics(
        chars=stats.plain_chars - sum(s.plain_chars for s in excluded_stats),
        density_sum=stats.density_sum - sum(s.density for s in excluded_stats),
    )


def _find_headline_containers(
    elements: list[Element], metrics: dict[Element, DensityMetrics]
) -> set[Element]:
    """Find the containers that include a headline or start just after one."""
    start_offsets = {elements[0]: 0}
    for element in elements:
        offset = start_offsets[element]
        for child in element.children:
            if isinstance(child, str):
                offset += len(child.strip())
            else:
                start_offsets[child] = offset
                offset += metrics[child].chars
    headings = (e for e in elements if e.tag == "h1" and metrics[e].chars)
    # A heading whose parent is mostly links is assumed to be the site name.
    headlines = [
        heading for heading in headings if not metrics[heading.parent].is_mostly_links
    ]
    headline_ends = [
        *sorted(start_offsets[e] + metrics[e].chars for e in headlines),
        math.inf,
    ]

    def is_near_headline(element: Element) -> bool:
        nearest_end = headline_ends[
            bisect_left(headline_ends, start_offsets[element] - _BYLINE_CHARS)
        ]
        return (
            metrics[element].chars > 0
            and nearest_end <= start_offsets[element] + metrics[element].chars
        )

    return {
        element
        for element in elements
        if element.tag in _CONTAINERS and is_near_headline(element)
    }


def _expand_to_siblings(
    content_root: Element, metrics: dict[Element, DensityMetrics], threshold: float
) -> list[Element]:
    """Return the densest subtree and the siblings that belong to the same article.

    These are dense siblings with the same tag and class and, if the headline is outside
    ``content_root``, the headline and the paragraphs after it.
    """
    content_root = _find_outermost_wrapper(content_root, metrics)
    if not content_root.parent:
        return [content_root]

    def get_tag_and_class(element: Element) -> tuple[str, str | None]:
        return element.tag, element.attributes().get("class")

    root_tag_and_class = get_tag_and_class(content_root)
    is_repeatable = content_root.tag == "section" or bool(root_tag_and_class[1])
    lacks_headline = all(element.tag != "h1" for element in content_root.subtree())
    parts, after_headline = [], False
    for sibling in content_root.parent.elements():
        after_headline = after_headline or (lacks_headline and sibling.tag == "h1")
        is_dense = metrics[sibling].density >= threshold
        is_continuation = (
            is_repeatable
            and is_dense
            and get_tag_and_class(sibling) == root_tag_and_class
        )
        if (
            sibling is content_root
            or is_continuation
            or (after_headline and sibling.tag in BLOCK_TAGS - _CONTAINERS)
        ):
            parts.append(sibling)
    return parts


def _add_lead_or_body(
    parts: list[Element], metrics: dict[Element, DensityMetrics], threshold: float
) -> list[Element]:
    """Complete an article whose headline and lead are in one container and its body in the next.

    Either may be the densest, and a byline may separate them. A container after the lead counts as
    the body if it is mostly one run of paragraphs, no shorter than ``_STORY_CHARS`` or the lead.
    """
    first = _find_outermost_wrapper(parts[0], metrics)
    last = _find_outermost_wrapper(parts[-1], metrics)
    if not first.parent:
        return parts

    def has_headline(element: Element) -> bool:
        return any(e.tag == "h1" and metrics[e].plain_chars for e in element.subtree())

    def count_prose_chars(element: Element) -> int:
        containers = (e for e in element.subtree() if e.tag in _CONTAINERS)
        longest = max(
            (_measure_paragraphs(e, metrics).chars for e in containers), default=0
        )
        return longest if 2 * longest > metrics[element].chars else 0

    def collect_until(
        predicate: Callable[[Element], bool], elements: list[Element]
    ) -> list[Element]:
        collected, chars = [], 0
        for element in elements:
            if metrics[element].chars and not metrics[element].is_mostly_links:
                collected.append(element)
                if predicate(element):
                    return collected
                chars += metrics[element].chars
                if chars > _BYLINE_CHARS:
                    break
        return []

    siblings = first.parent.elements()
    if not any(map(has_headline, parts)):
        preceding = siblings[: siblings.index(first)][::-1]
        return collect_until(has_headline, preceding)[::-1] + parts

    min_chars = max(_STORY_CHARS, sum(metrics[part].plain_chars for part in parts))
    following = collect_until(
        lambda e: count_prose_chars(e) >= min_chars,
        siblings[siblings.index(last) + 1 :],
    )
    body_parts = (
        _expand_to_siblings(following[-1], metrics, threshold) if following else []
    )
    selected = {first, *parts, *following, *body_parts}
    return (
        [sibling for sibling in siblings if sibling in selected] if following else parts
    )


def _find_outermost_wrapper(
    element: Element, metrics: dict[Element, DensityMetrics]
) -> Element:
    """Return the outermost ancestor with no additional text, or the element itself if none."""
    while element.parent and metrics[element.parent].chars == metrics[element].chars:
        element = element.parent
    return element


def _render(parts: list[Element], excluded: set[Element]) -> str:
    """Render the text in document order, one line per block."""
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = parts[::-1]
    while stack:
        node = stack.pop()
        if node is None or node in excluded:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
        else:
            separator = [None] if node.tag in BLOCK_TAGS else []
            stack.extend([*separator, *reversed(node.children), *separator])
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(filter(None, lines))
