"""Extract the main text of web pages using text-to-tag ratios (after Weninger, Hsu and Han 2010).

A page is parsed into lines, one per text block. A line's ratio is its non-link character count
divided by its tag count, or 0 if the markup identifies it as boilerplate, such as a menu or advert.
The ratios are smoothed and split into two clusters to find the content threshold. The content
lines then determine a region of the page that is returned in full, which preserves short
paragraphs between and around them.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.batches import limit_batch_bytes, sanitize_text


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in text extraction.
_CONTAINER_TAGS = _word_set(
    "article aside body center div footer form header main nav section td"
)
_ROOT_TAGS = ("", "body")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _word_set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr"
        " li menu ol p pre summary table th tr ul"
    )
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _word_set(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video"
)
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner"
    " breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright dialog discussion disqus foot footer gdpr header masthead menu menubar modal nav"
    " navbar navigation newsletter notice pager pagination popup promo recommended related replies"
    " reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget"
)
# Modifier classes, such as `has-sidebar`, that describe page state rather than the element.
_MODIFIER_NAME_PATTERN = re.compile(r"(?:has|no|with|without|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_NAME_PATTERN = re.compile("article|entry|post|story", re.IGNORECASE)
# Class names for article parts, such as `lead` or `entry-content`, but not `text-muted`.
_ARTICLE_PART_PATTERN = re.compile(
    r"(?:body|content|intro|lead|standfirst|text)(?!\S)", re.IGNORECASE
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\w+ )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)[ ():\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A form that contains every line, and at least this many, is treated as a page wrapper.
_MIN_PAGE_LINES = 5
# A line with a link and fewer non-link characters than this is treated as a byline or UI control.
_LINK_LINE_CHARS = 30
# Score factor that boosts containers following a title and penalizes link-heavy ones.
_PREFERENCE_WEIGHT = 20
# Gaussian kernel with a standard deviation of one line.
_SMOOTHING_RADIUS = 3
_SMOOTHING_KERNEL = np.exp(
    -0.5 * np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) ** 2
)


def extract_pages(pages_df: DataFrame) -> DataFrame:
    """Apply `extract_main_text` to `html` and store the result in `text`, without a shuffle.

    Null HTML yields an empty string. All rows and all other columns are preserved.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py()) for html in html_batch], pa.string()
        )

    limit_batch_bytes(pages_df.sparkSession)
    return pages_df.withColumn("text", extract(sanitize_text("html")))


def extract_main_text(html: str) -> str:
    """Return the article's text blocks in order and single-spaced, or an empty string if none.

    Character references are decoded. Unclosed, unmatched and truncated tags are tolerated.
    """
    page = _Page(html)
    if not page.lines:
        return ""
    texts, link_chars, tag_counts, container_ids = zip(*page.lines)
    total_chars = np.array([len(text) for text in texts])
    non_link_chars = np.maximum(total_chars - link_chars, 0)
    is_candidate = _find_candidate_lines(page, non_link_chars)
    non_link_chars = non_link_chars * is_candidate
    if not non_link_chars.any():
        return ""

    # Use a log scale so that a single long paragraph does not form its own cluster.
    ratios = np.log1p(non_link_chars / np.maximum(tag_counts, 1))
    smoothed = np.convolve(ratios, _SMOOTHING_KERNEL)[
        _SMOOTHING_RADIUS:-_SMOOTHING_RADIUS
    ] * (non_link_chars > 0)
    content_chars = non_link_chars * (smoothed >= cluster_threshold(smoothed))
    article_mask = (
        _find_article_region(
            page,
            np.array(container_ids),
            total_chars * is_candidate,
            non_link_chars,
            content_chars,
        )
        & is_candidate
    )
    return " ".join(text for text, keep in zip(texts, article_mask) if keep)


def cluster_threshold(ratios: np.ndarray) -> float:
    """Return the threshold between two clusters, with the lower centroid fixed at 0 (pure markup).

    Fixing the centroid prevents a text-only page from being split in two.
    """
    threshold = ratios.max() / 2
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


class _Line(NamedTuple):
    text: str
    linked: int
    tags: int
    home: int


@dataclass(slots=True)
class _Element:
    """An HTML element with its line range and the indices of its enclosing containers and article.

    Containers share a `path` if they and all their ancestor containers match in tag and class.
    """

    tag: str
    style: str
    is_furniture: bool
    parent: int
    home: int
    article: int
    path: int
    first: int
    end: int = 0


class _Page(HTMLParser):
    """An HTML parser that collects a page's lines and elements. Element 0 is the document root."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.elements = [_Element("", "", False, 0, 0, 0, 0, 0)]
        self._open = [0]
        self._open_tags = Counter()
        self._paths = {}
        self._parts, self._linked, self._tags = [], 0, 0
        # Stack depth at which the current link or skipped text began, or 0 if there is none.
        self._link_at = self._muted_at = 0
        # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._close_from(0)

    def lines_in(self, elements: Iterable[_Element]) -> np.ndarray:
        """Return a boolean mask of the lines inside any of the given elements."""
        deltas = np.zeros(len(self.lines) + 1, np.int64)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return deltas.cumsum()[:-1] > 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and self._open_tags["p"] and not self._muted_at:
            self._close("p")
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return

        attributes = {name: value or "" for name, value in attrs}
        if tag == "a" and "href" in attributes:
            self._link_at = len(self._open)
        # Classes and ids on the body, headings and code describe their content, not their role.
        can_infer_role = (
            tag != "body" and tag not in _HEADING_TAGS and not self._open_tags["pre"]
        )
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _is_hidden_by_style(attributes)
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or can_infer_role
            and _has_boilerplate_name(attributes)
        )
        skip_text = tag != "body" and (
            is_hidden or is_boilerplate and tag not in _BLOCK_TAGS
        )
        if tag in _BLOCK_TAGS or skip_text or self._open_tags[tag]:
            self._push(tag, attributes, is_boilerplate)
            if skip_text and not self._muted_at:
                self._muted_at = len(self._open) - 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._link_at = 0
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._muted_at:
            self._parts.append(data)
            self._linked += len(data) + 1 if self._link_at else 0

    def _push(self, tag: str, attributes: dict[str, str], is_boilerplate: bool) -> None:
        element_id = len(self.elements)
        parent = self.elements[self._open[-1]]
        is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        container_id = element_id if tag in _CONTAINER_TAGS else parent.home
        article_id = element_id if is_article else parent.article
        css_class = attributes.get("class", "")
        first_line = len(self.lines)
        path_id = self._paths.setdefault(
            (self.elements[parent.home].path, tag, css_class), element_id
        )
        position_fields = (parent.home, container_id, article_id, path_id, first_line)
        self.elements.append(_Element(tag, css_class, is_boilerplate, *position_fields))
        self._open.append(element_id)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        depth = len(self._open) - 1
        while self.elements[self._open[depth]].tag != tag:
            depth -= 1
        self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        closing = [self.elements[element_id] for element_id in self._open[depth:]]
        if depth <= self._muted_at:
            self._muted_at = 0
        if depth < self._link_at:
            self._link_at = 0
        if depth == 0 or closing[0].tag in _BLOCK_TAGS:
            self._end_line()
        del self._open[depth:]
        for element in closing:
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if self._parts and not self._muted_at:
            if text := " ".join("".join(self._parts).split()):
                container_id = self.elements[self._open[-1]].home
                self.lines.append(_Line(text, self._linked, self._tags, container_id))
                self._tags = 0
            self._parts, self._linked = [], 0


def _is_hidden_by_style(attributes: dict[str, str]) -> bool:
    return "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = (
        name
        for key in ("class", "id", "role")
        for name in attributes.get(key, "").split()
    )
    return any(
        word.lower() in _BOILERPLATE_WORDS
        for name in names
        if not _MODIFIER_NAME_PATTERN.match(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    )


def _find_candidate_lines(page: _Page, non_link_chars: np.ndarray) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to article elements if any have text."""
    elements = page.elements
    title_mask, main_mask = (
        page.lines_in(e for e in elements if e.tag == tag) for tag in ("h1", "main")
    )
    count_non_link_chars, count_title_lines, count_main_lines = map(
        _make_range_sum, (non_link_chars, title_mask, main_mask)
    )

    def is_boilerplate(element: _Element) -> bool:
        num_lines = element.end - element.first
        if not element.is_furniture:
            is_section = (
                element.tag in ("div", "section")
                and num_lines > 1
                and not count_title_lines(element)
            )
            return is_section and bool(
                _COMMENTS_HEADING_PATTERN.fullmatch(page.lines[element.first].text)
            )
        # A form or a misleadingly named container may actually wrap the whole page.
        has_most_text = 2 * count_non_link_chars(element) > count_non_link_chars(
            elements[0]
        )
        return not (
            (count_main_lines(element) and not element.article)
            or (
                has_most_text and count_title_lines(element) and element.tag != "header"
            )
            or (
                element.tag == "form"
                and num_lines == len(non_link_chars) >= _MIN_PAGE_LINES
            )
        )

    boilerplate = list(filter(is_boilerplate, elements))
    # Keep a title that appears in the article's own header.
    is_site_boilerplate = page.lines_in(
        e
        for e in boilerplate
        if not (e.article or _ARTICLE_NAME_PATTERN.search(e.style))
    )
    is_candidate = ~is_site_boilerplate & (title_mask | ~page.lines_in(boilerplate))
    article_mask = is_candidate & page.lines_in(
        e for i, e in enumerate(elements) if i and e.article == i
    )
    return article_mask if non_link_chars[article_mask].any() else is_candidate


def _find_article_region(
    page: _Page,
    container_ids: np.ndarray,
    total_chars: np.ndarray,
    non_link_chars: np.ndarray,
    content_chars: np.ndarray,
) -> np.ndarray:
    """Return a line mask for the smallest container, or `<article>`, enclosing the body and title.

    Other nested containers are excluded if their text is mostly links. Those before the title or
    after the body are excluded if at least a third of their lines are links, or if the region is
    the page root.
    """
    elements = page.elements
    titles = [
        e for e in elements if e.tag == "h1" and non_link_chars[e.first : e.end].any()
    ]
    is_link = (non_link_chars < total_chars) & (non_link_chars < _LINK_LINE_CHARS)
    count_chars, count_non_link_chars, count_link_lines = map(
        _make_range_sum, (total_chars, non_link_chars, is_link)
    )

    def is_link_heavy(element: _Element) -> bool:
        return 3 * count_link_lines(element) >= element.end - element.first

    weights = np.array(
        [
            1 / _PREFERENCE_WEIGHT if is_link_heavy(element) else 1
            for element in elements
        ]
    )
    body_mask = _find_body_lines(
        elements, container_ids, non_link_chars, content_chars, titles, weights
    )
    parts = [
        e
        for e in elements
        if _ARTICLE_PART_PATTERN.search(e.style)
        and count_non_link_chars(e)
        and not is_link_heavy(e)
    ]
    body_mask |= (
        page.lines_in(_find_adjacent_parts(elements, parts, body_mask))
        & (non_link_chars > 0)
        & ~is_link
    )
    first, last = np.flatnonzero(body_mask)[[0, -1]]
    container = elements[container_ids[first]]
    # Include a heading of any level that immediately precedes the body.
    heading_starts = (
        e.first
        for e in elements
        if e.tag in _HEADING_TAGS and e.end == first and count_non_link_chars(e)
    )
    first = min(heading_starts, default=first)
    title_start = max(
        (title.first for title in titles if title.first <= first), default=first
    )
    # A title that is not adjacent to the body and shares only the page root is the site name.
    if (
        _find_enclosing_container(elements, container, title_start, last).tag
        not in _ROOT_TAGS
        or first - title_start == 1
    ):
        first = title_start
    container = _find_enclosing_container(elements, container, first, last)
    if elements[container.article].tag == "article":
        container = elements[container.article]

    count_body_lines = _make_range_sum(body_mask)

    def should_exclude(element: _Element) -> bool:
        if (
            count_body_lines(element)
            or element.tag not in _CONTAINER_TAGS
            and element.tag != "ul"
        ):
            return False
        if element.end <= first or element.first > last:
            return container.tag in _ROOT_TAGS or is_link_heavy(element)
        return 2 * count_non_link_chars(element) < count_chars(
            element
        ) and element.tag not in ("td", "ul")

    return page.lines_in([container]) & ~page.lines_in(filter(should_exclude, elements))


def _find_body_lines(
    elements: list[_Element],
    container_ids: np.ndarray,
    non_link_chars: np.ndarray,
    content_chars: np.ndarray,
    titles: list[_Element],
    weights: np.ndarray,
) -> np.ndarray:
    """Return a line mask for the top-scoring container and content containers sharing its path.

    Comments can outscore a short article, so the container with the first text after a title is
    boosted. So is the next container, if the title is accompanied by at most a lead and a byline.
    If the top-scoring container also contains the title, it is used as the entire body.
    """
    content_totals, non_link_totals = (
        np.bincount(container_ids, counts, len(elements))
        for counts in (content_chars, non_link_chars)
    )
    text_lines = np.flatnonzero(non_link_chars)
    scores = content_totals * weights
    for title in titles:
        title_container = elements[title.home]
        after_title, after_container = np.searchsorted(
            text_lines, [title.end, title_container.end]
        )
        if after_title < after_container:
            lead_id = container_ids[text_lines[after_title]]
            scores[lead_id] = _PREFERENCE_WEIGHT * non_link_totals[lead_id]
        is_nested = elements[title_container.parent].tag not in _ROOT_TAGS
        if (
            is_nested
            and after_container - after_title <= 2
            and after_container < len(text_lines)
        ):
            next_id = container_ids[text_lines[after_container]]
            scores[next_id] = (
                _PREFERENCE_WEIGHT * non_link_totals[next_id] * weights[next_id]
            )
    best_id = int(scores.argmax())
    if any(title.home == best_id for title in titles):
        return (container_ids == best_id) & (non_link_chars > 0)
    has_same_path = (
        np.array([element.path for element in elements]) == elements[best_id].path
    )
    return (has_same_path & (content_totals > 0))[container_ids] & (
        non_link_chars > 0
    ) | (container_ids == best_id)


def _find_adjacent_parts(
    elements: list[_Element], parts: list[_Element], body_mask: np.ndarray
) -> Iterable[_Element]:
    """Yield the `parts` adjacent to the body whose non-root parent also contains the body."""
    first, last = np.flatnonzero(body_mask)[[0, -1]]
    for part in parts:
        parent = elements[part.parent]
        shares_parent = (
            parent.first <= first and last < parent.end and parent.tag not in _ROOT_TAGS
        )
        if shares_parent and (part.end == first or part.first == last + 1):
            yield part


def _find_enclosing_container(
    elements: list[_Element], container: _Element, first: int, last: int
) -> _Element:
    """Return `container` or its nearest ancestor that contains lines `first` and `last`."""
    while container.first > first or container.end <= last:
        container = elements[container.parent]
    return container


def _make_range_sum(amounts: np.ndarray) -> Callable[[_Element], int]:
    prefix_sums = lengths_to_offsets(amounts).tolist()
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]
