"""Main-content extraction from web pages, based on text density.

Each line of a page gets a text-to-tag ratio that excludes link text and boilerplate (menus, ads,
comments and so on). The ratios are smoothed with a Gaussian kernel and thresholded into two
clusters. The dense cluster locates the content region, which is then expanded to the bounds of its
element so that headings and short paragraphs stay with their article.
"""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.html_lines import HEADING_TAGS, Element, Line, extract_visible_lines

SMOOTHING_LINES = 1.0
_MAX_LINK_DENSITY = 0.6
# Score multipliers for dense lines and for containers that are marked as content.
_DENSE_WEIGHT, _MARKED_WEIGHT = 4, 8
# A line after the main container with fewer characters per tag than this ends the region.
_MIN_TRAILING_RATIO = 2
_PAGE_TAGS = ("", "html", "body")


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Add ``text``, the article in each ``html`` page, and ``n_chars``, its length in code points.

    ``smoothing`` is the kernel's standard deviation in lines. Blocks are joined by a single space.
    Null, empty or boilerplate-only pages yield an empty string, and malformed markup is parsed on a
    best-effort basis. Rows are processed independently, without deduplication or a shuffle.
    Existing ``text`` and ``n_chars`` columns are replaced, and all other columns pass through.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(html.as_py() or "", smoothing) for html in htmls),
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", extract(F.make_valid_utf8(F.col("html").cast("string")))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main text of a single page."""
    lines = extract_visible_lines(html)
    ratios = np.array([_text_to_tag_ratio(line) for line in lines])
    if not ratios.any():
        return ""
    density = gaussian_smooth(np.log1p(ratios), smoothing) * (ratios > 0)
    container = _find_densest_container(lines, density >= find_split_threshold(density))
    return " ".join(
        line.text
        for line in lines[_find_article_region(container, lines)]
        if _is_prose(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, using symmetric padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(
        np.pad(values, radius, "symmetric"), kernel / kernel.sum(), "valid"
    )


def find_split_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's lowest value in the two-way split that minimizes squared error.

    A zero is always added to the lower cluster, so a page of uniform prose is not split in half.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    n_below = np.arange(1, len(sorted_values))
    n_above = len(sorted_values) - n_below
    sum_below = np.cumsum(sorted_values)[:-1]
    mean_diff = (sorted_values.sum() - sum_below) / n_above - sum_below / n_below
    return sorted_values[1 + np.argmax(n_below * n_above * mean_diff**2)]


def _count_content_chars(line: Line) -> int:
    return 0 if line.block.is_furniture else len(line.text) - line.link_chars


def _text_to_tag_ratio(line: Line) -> float:
    return _count_content_chars(line) / max(line.tags, 1)


def _is_prose(line: Line) -> bool:
    is_link_heavy = line.link_chars > _MAX_LINK_DENSITY * len(line.text)
    is_text_paragraph = line.block.tag == "p" and line.link_chars < len(line.text)
    allows_links = is_text_paragraph or line.block.tag in HEADING_TAGS
    return not line.block.is_furniture and (allows_links or not is_link_heavy)


def _find_densest_container(lines: list[Line], is_dense: np.ndarray) -> Element:
    """Return the container with the most dense text, boosted by a headline, article or main tag."""
    weights = Counter()
    with_headline = set()
    follows_headline = False
    for line, is_dense_line in zip(lines, is_dense.tolist()):
        if line.block.is_furniture:
            continue
        container = _get_container(line)
        weights[container] += _count_content_chars(line) * _DENSE_WEIGHT**is_dense_line
        if follows_headline and _is_prose(line):
            with_headline.add(container)
        follows_headline = line.block.tag == "h1"

    def score(container: Element) -> int:
        n_markers = (
            (container in with_headline)
            + (container.tag == "article")
            + container.is_main
        )
        return weights[container] * _MARKED_WEIGHT**n_markers

    return max(weights, key=score)


def _find_article_region(container: Element, lines: list[Line]) -> slice:
    """Return the article's line range. A container with no headline is treated as only part of it."""
    if container.tag in _PAGE_TAGS:
        indices = [
            i for i, line in enumerate(lines) if _get_container(line) is container
        ]
        return slice(indices[0], indices[-1] + 1)
    first, last = container.first, container.stop - 1
    has_headline = any(line.block.tag == "h1" for line in lines[first : last + 1])
    if container.tag == "section" or not has_headline:
        first, last = _extend_to_similar_siblings(container, lines)
    ancestor = container.parent.container
    headline = next(
        (i for i in range(first, container.first) if lines[i].block.tag == "h1"), None
    )
    if headline is None:
        while ancestor.first >= first and ancestor.tag not in _PAGE_TAGS:
            ancestor = ancestor.parent.container
        headline = _find_preceding_headline(lines, first, ancestor)
    if has_headline or headline is None:
        return slice(first, last + 1)
    if ancestor.tag not in _PAGE_TAGS and container.tag != "article":
        # The common ancestor of the headline and container is the article; include its trailing prose.
        end = _extend_boundary(
            lines[: ancestor.stop],
            last,
            1,
            lambda line: _text_to_tag_ratio(line) >= _MIN_TRAILING_RATIO,
        )
        last = _trim_trailing_heading(lines, last, end)
    return slice(headline, last + 1)


def _extend_to_similar_siblings(
    container: Element, lines: list[Line]
) -> tuple[int, int]:
    """Return the first and last line index of the container and its similar siblings.

    Siblings with the same tag and class are included regardless of what lies between them. Siblings
    without a class must be consecutive, apart from text directly inside their parent.
    """

    def is_in_similar_container(line: Line) -> bool:
        other = _get_container(line)
        return (other.parent, other.tag, other.classes) == (
            container.parent,
            container.tag,
            container.classes,
        )

    include_parent_text = (
        container.tag != "article" and container.parent.tag not in _PAGE_TAGS
    )

    def should_include(line: Line) -> bool:
        return is_in_similar_container(line) or (
            include_parent_text and _get_container(line) is container.parent
        )

    similar_indices = [
        i
        for i, line in enumerate(lines)
        if container.classes and is_in_similar_container(line)
    ]
    first = min([container.first, *similar_indices])
    last = max([container.stop - 1, *similar_indices])
    first = _extend_boundary(lines, first, -1, should_include)
    end = _extend_boundary(lines, last, 1, should_include)
    return first, _trim_trailing_heading(lines, last, end)


def _trim_trailing_heading(lines: list[Line], last: int, end: int) -> int:
    """Exclude a heading at the ``end`` of an extended region, as it belongs to the next section."""
    return end - (end > last and lines[end].block.tag in HEADING_TAGS)


def _extend_boundary(
    lines: list[Line], start: int, step: int, predicate: Callable[[Line], bool]
) -> int:
    """Advance ``start`` over prose lines that satisfy ``predicate``, skipping boilerplate."""
    for i in range(start + step, len(lines) if step > 0 else -1, step):
        if not lines[i].block.is_furniture:
            if not (_is_prose(lines[i]) and predicate(lines[i])):
                break
            start = i
    return start


def _find_preceding_headline(
    lines: list[Line], first: int, ancestor: Element
) -> int | None:
    """Find the nearest h1 in ``ancestor`` with no link list after it, or else an adjacent heading."""
    preceding = range(
        first - 1,
        max(_extend_boundary(lines, first, -1, _is_prose), ancestor.first) - 1,
        -1,
    )
    for indices, tags in ((preceding, {"h1"}), (preceding[:1], HEADING_TAGS)):
        for i in indices:
            if lines[i].block.tag in tags and _is_prose(lines[i]):
                return i
    return None


def _get_container(line: Line) -> Element:
    return line.block.article or line.block.container
