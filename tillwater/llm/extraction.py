"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

With markup stripped, a page is a sequence of lines: long ones in the article, and empty ones in place of
navigation and layout. Text density is the sum of text lengths over a sliding window of lines. The article
starts where the density rises above a threshold and ends where it drops to zero.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby, permutations
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwater.llm.batches import ColumnBatches, map_batches
from tillwater.llm.documents import text_or_empty
from tillwater.llm.markup import HEADING_TAGS, Element, Line, strip_markup

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80

# Minimum text length, relative to the main region, for including a region that no markup links to the article.
_MIN_REGION_SHARE = 0.5
# Content semantically marked as the article is trusted if it contains the headline or at least this share of the text.
_MIN_SEMANTIC_SHARE = 0.25
# A list item or a line with multiple links is treated as navigation if less than this share of it is plain text.
_MIN_PLAIN_SHARE = 0.4


def extract_pages(
    pages_df: DataFrame,
    window: int = WINDOW_LINES,
    surge: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Run ``extract_main_text`` on each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null or empty HTML and pages without an article produce empty text. Rows with null or duplicate
    ids and URLs are kept, and other columns are ignored. No shuffle is required.
    """
    html_df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), text_or_empty("html")
    )
    return map_batches(
        html_df,
        partial(_extract_batch, window, surge),
        "page_id long, url string, text string, n_chars long",
    )


def extract_main_text(
    html: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the article text, one block per line, with character references decoded and whitespace collapsed."""
    layout = _build_line_layout(_filter_to_semantic_content(strip_markup(html)), window)
    if not (regions := _find_dense_regions(layout, window, surge)):
        return ""
    article_regions = _select_article_regions(regions)
    article_lines = [
        line
        for line in layout[article_regions[0].start : article_regions[-1].stop]
        if line
    ]
    if article_lines[0].block.name not in HEADING_TAGS and not any(
        map(_is_headline, article_lines)
    ):
        # Headlines are too short to reach the density threshold and often have their own container just above the text.
        preceding_lines = [line for line in layout[: article_regions[0].start] if line][
            -window:
        ]
        article_lines = [*filter(_is_headline, preceding_lines)][-1:] + article_lines
    return "\n".join(line.text for line in article_lines)


@dataclass(frozen=True)
class _TextRegion:
    """The ``lines`` between two zero-density gaps, at ``[start, stop)`` in the layout, with total length ``weight``."""

    start: int
    stop: int
    lines: list[Line]
    weight: int

    @cached_property
    def longest_block(self) -> Element:
        return max(self.lines, key=attrgetter("length")).block


def _is_headline(line: Line) -> bool:
    return line.block.name == "h1"


def _filter_to_semantic_content(lines: list[Line]) -> list[Line]:
    for attr_path in ("block.in_main", "block.article"):
        semantic_lines = list(filter(attrgetter(attr_path), lines))
        share = sum(line.length for line in semantic_lines) / max(
            sum(line.length for line in lines), 1
        )
        if share >= _MIN_SEMANTIC_SHARE or any(map(_is_headline, semantic_lines)):
            lines = semantic_lines
    return lines


def _build_line_layout(lines: list[Line], window: int) -> list[Line | None]:
    """Replace navigation lines with blanks (``None``) and insert ``window`` blanks between unrelated containers."""
    container_line_counts = Counter(line.block.box for line in lines)
    headline_containers = {line.block.box for line in lines if _is_headline(line)}

    def are_unrelated(left: Element, right: Element) -> bool:
        if left.article or right.article:
            return left.article is not right.article
        # Treat single-line containers with the same shape as paragraphs of the same text.
        if (
            left.box is right.box
            or left.shape == right.shape
            and container_line_counts[left.box] == container_line_counts[right.box] == 1
        ):
            return False
        # A nested container is part of the outer container's text, unless it contains the headline.
        container_pairs = (
            permutations([left.box, right.box]) if left.box and right.box else []
        )
        return not any(
            outer.holds(inner) and inner not in headline_containers
            for outer, inner in container_pairs
        )

    layout, previous = [], None
    for line in lines:
        if (
            line.links > 1 or line.block.name == "li"
        ) and line.length < _MIN_PLAIN_SHARE * len(line.text):
            layout += [] if line.block.article else [None]
            continue
        if previous and are_unrelated(previous.block, line.block):
            layout += [None] * window
        layout.append(line)
        previous = line
    return layout


def _find_dense_regions(
    layout: list[Line | None], window: int, surge: int
) -> list[_TextRegion]:
    """Return regions whose peak density reaches the ``surge`` threshold, or the page's maximum if that is lower."""
    prefix_sums = [0, *accumulate(line.length if line else 0 for line in layout)]
    densities = [
        prefix_sums[i + 1] - prefix_sums[max(i + 1 - window, 0)]
        for i in range(len(layout))
    ]
    threshold = max(min(surge, max(densities, default=0)), 1)
    regions, start = [], 0
    for _, run in groupby(densities, bool):
        run = list(run)
        stop = start + len(run)
        if max(run) >= threshold:
            regions.append(
                _TextRegion(
                    start,
                    stop,
                    [*filter(None, layout[start:stop])],
                    prefix_sums[stop] - prefix_sums[start],
                )
            )
        start = stop
    return regions


def _select_article_regions(regions: list[_TextRegion]) -> list[_TextRegion]:
    """Select the main region, those in its container, ``<main>`` or a matching sibling section, and other long ones.

    The main region is the first with a headline and paragraphs, falling back to the longest. In the headline
    case, other long regions are kept only if their markup matches, which excludes reader comments.
    """
    longest_region = max(regions, key=attrgetter("weight"))
    headline_regions = [
        region
        for region in regions
        if len(region.lines) > 2 and any(map(_is_headline, region.lines))
        if region.weight >= _MIN_SEMANTIC_SHARE * longest_region.weight
    ]
    main_region = headline_regions[0] if headline_regions else longest_region
    is_in_sibling_section = _make_sibling_section_predicate(main_region.longest_block)

    def is_article_region(region: _TextRegion) -> bool:
        block = region.longest_block
        has_same_shape = region.longest_block.shape == main_region.longest_block.shape
        if block.in_main or is_in_sibling_section(block):
            return True
        if has_same_shape and block.box and block.box is main_region.longest_block.box:
            return True
        return region.weight >= _MIN_REGION_SHARE * main_region.weight and (
            has_same_shape or not headline_regions
        )

    return list(filter(is_article_region, regions))


def _make_sibling_section_predicate(block: Element) -> Callable[[Element], bool]:
    """Build a memoised predicate for elements within a same-shape sibling of a ``<section>`` enclosing ``block``."""
    cache, section_keys = {None: False}, set()
    while block:
        cache[block] = False
        if block.name == "section":
            section_keys.add((block.parent, block.shape))
        block = block.parent

    def is_in_sibling_section(element: Element) -> bool:
        path = []
        while (
            element not in cache and (element.parent, element.shape) not in section_keys
        ):
            path.append(element)
            element = element.parent
        found = cache.get(element, True)
        cache.update(dict.fromkeys(path, found))
        return found

    return is_in_sibling_section


def _extract_batch(window: int, surge: int, batch: pa.RecordBatch) -> ColumnBatches:
    texts = [
        extract_main_text(html, window, surge) for html in batch["html"].to_pylist()
    ]
    yield batch["page_id"], batch["url"], texts, [len(text) for text in texts]
