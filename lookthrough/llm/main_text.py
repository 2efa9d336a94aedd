"""Extract the main text of web pages using the line-block text density distribution.

Stripping the markup yields one line per text block, with blank lines in place of layout tags.
The sum of line lengths over a sliding window rises where body text starts and drops to zero where
it ends. Each such span is a *dense region*, and the one with the most text is the main text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lookthrough.llm.batches import with_batch_columns
from lookthrough.llm.columns import sanitize_text

# HTML tags, grouped by how they affect line extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = BOILERPLATE_TAGS | set("article center div main td".split())
BLOCK_TAGS = LAYOUT_TAGS | set(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4"
    " h5 h6 hr li ol p pre section summary table th tr ul".split()
)
# Keywords in a class, id or role attribute that identify an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sidebar social sponsor sponsored subscribe widget".split()
)
STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
# Marked sections and oversized numeric character references, which would make the parser raise.
UNPARSABLE_MARKUP_PATTERN = re.compile(r"(<!)\[|(&#)0*([0-9]{1,8})[0-9]*")
BLANKS_PER_TAG = 2
HEADLINE_WEIGHT = 3
# Score multiplier per content level, applied in full only if the level has more text than a teaser.
CONTENT_TAG_WEIGHT = 3
TEASER_LENGTH = 300
WHOLE_PAGE = 0


class Line(NamedTuple):
    """A page line. ``length`` excludes link text; ``box`` is the enclosing layout element's id."""

    text: str = ""
    length: int = 0
    box: int = -1
    mark: int = 0
    is_headline: bool = False


class _TextSegment(NamedTuple):
    """Indices and total length of the lines in a dense region that share a content level."""

    numbers: list[int]
    mark: int
    mass: int


@dataclass(slots=True)
class _Element:
    """An open element. ``mark`` is its content level: 2 in ``<article>``, 1 in ``<main>``, or 0."""

    tag: str = ""
    box: int = WHOLE_PAGE
    mark: int = 0
    dropped_by: str = ""
    attributes: list | None = None
    has_blocks: bool = False


class _BoilerplateStripper(HTMLParser):
    """Parses a page into ``lines``, skipping scripts, hidden elements and tagged boilerplate."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open, self._depth = [_Element()], Counter()
        self._parts = []
        self._unlinked = 0
        self._boxes = 0
        self._paragraph_like: _Element | None = None

    def handle_starttag(self, tag, attributes):
        if tag in BLOCK_TAGS:
            if tag != "br" and self._depth["p"]:
                self.handle_endtag("p")
            elif tag == self._open[-1].tag and tag in ("li", "td", "dd", "dt"):
                self.handle_endtag(tag)
            self.end_line()
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        parent.has_blocks |= tag in BLOCK_TAGS
        level = max(parent.mark, {"article": 2, "main": 1}.get(tag, 0))
        element = _Element(
            tag,
            parent.box,
            level,
            _get_excluding_tag(tag, attributes, parent),
            attributes,
        )
        if tag in LAYOUT_TAGS and parent.mark < 2:
            sibling = self._paragraph_like
            if sibling and (sibling.tag, sibling.attributes) == (tag, attributes):
                element.box = sibling.box
                del self.lines[-BLANKS_PER_TAG:]
            else:
                element.box = self._boxes = self._boxes + 1
                self.lines += [Line()] * BLANKS_PER_TAG
        self._paragraph_like = None
        self._open.append(element)
        self._depth[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_line()
        while self._depth[tag]:
            element = self._open.pop()
            self._depth[element.tag] -= 1
            self._paragraph_like = None
            if element.tag in LAYOUT_TAGS and self._open[-1].mark < 2:
                self.lines += [Line()] * BLANKS_PER_TAG
                self._paragraph_like = None if element.has_blocks else element
            if element.tag == tag:
                break

    def handle_data(self, data):
        if not self._open[-1].dropped_by:
            self._parts.append(data)
            self._unlinked += (
                0 if self._depth["a"] and not self._depth["h1"] else len(data.strip())
            )

    def end_line(self):
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            length = min(self._unlinked, len(text))
            self.lines.append(
                Line(text, length, element.box, element.mark, self._depth["h1"] > 0)
            )
            self._paragraph_like = None
        self._parts, self._unlinked = [], 0


def _get_excluding_tag(tag: str, attributes: list, parent: _Element) -> str:
    """Return the tag (its own or an ancestor's) that excludes an element, or an empty string."""
    wraps_page = tag == "main" or (parent.dropped_by == "form" and tag == "article")
    if parent.dropped_by and (parent.dropped_by in IGNORED_TAGS or not wraps_page):
        return parent.dropped_by
    if tag in IGNORED_TAGS or (
        tag in BOILERPLATE_TAGS and (tag, parent.mark) != ("header", 2)
    ):
        return tag
    if not attributes or tag in ("html", "body", "main"):
        return ""
    values = {name: (value or "").lower() for name, value in attributes}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return tag
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(STATE_PREFIXES)
    )
    words = set(re.findall("[a-z]+", semantic_names))
    return (
        tag
        if words & BOILERPLATE_KEYWORDS or ("header" in words and not parent.mark)
        else ""
    )


def extract_page_lines(html: str) -> list[Line]:
    """Return all non-boilerplate lines of a page, including those outside its article element."""
    stripper = _BoilerplateStripper()
    stripper.feed(UNPARSABLE_MARKUP_PATTERN.sub(r"\1\2\3", html))
    stripper.close()
    stripper.end_line()
    return stripper.lines


def find_dense_regions(lengths: list[int], window: int) -> list[slice]:
    """Return a slice of lines for each run of positive rolling sums over ``window`` lines."""
    prefix_sums = list(accumulate([0] * window + lengths + [0] * window))
    window_sums = [
        prefix_sums[end + window] - prefix_sums[end]
        for end in range(len(lengths) + window)
    ]
    regions = []
    for has_text, run in groupby(
        range(len(window_sums)), lambda end: window_sums[end] > 0
    ):
        if has_text:
            ends = list(run)
            regions.append(slice(ends[0], ends[-1] - window + 2))
    return regions


def _parts(lines: list[Line], window: int) -> list[_TextSegment]:
    """Split each dense region of a page into one segment per content level."""
    segments = []
    for region in find_dense_regions([line.length for line in lines], window):
        indices_by_level = defaultdict(list)
        for i, line in enumerate(lines[region], region.start):
            if line.text:
                indices_by_level[line.mark].append(i)
        for level, indices in indices_by_level.items():
            segments.append(
                _TextSegment(indices, level, sum(lines[i].length for i in indices))
            )
    return segments


def extract_article_text(
    html: str, window: int = 3, min_continuation_chars: int = 500
) -> str:
    """Return the top-scoring segment and its continuations, boosting headlines and content tags."""
    lines = extract_page_lines(html)
    segments = _parts(lines, window)
    if not segments:
        return ""
    max_length_by_level = {
        s.mark: s.mass for s in sorted(segments, key=lambda s: s.mass)
    }

    def score(segment: _TextSegment) -> float:
        has_headline = any(lines[i].is_headline for i in segment.numbers)
        exponent = segment.mark * min(
            1, max_length_by_level[segment.mark] / TEASER_LENGTH
        )
        return (
            segment.mass
            * (HEADLINE_WEIGHT if has_headline else 1)
            * CONTENT_TAG_WEIGHT**exponent
        )

    best = max(segments, key=score)
    container_id = max(
        (lines[i] for i in best.numbers), key=lambda line: line.length
    ).box
    min_length = max(min_continuation_chars, best.mass / 2)
    min_score = score(best) / 2

    def is_article_segment(segment: _TextSegment) -> bool:
        if segment.mark != best.mark:
            is_tagged_content = (
                segment.mark > best.mark and segment.mass > TEASER_LENGTH
            )
            return is_tagged_content or score(segment) >= min_score
        shares_container = container_id != WHOLE_PAGE and any(
            lines[i].box == container_id for i in segment.numbers
        )
        return segment is best or shares_container or segment.mass >= min_length

    article_indices = sorted(
        i for s in filter(is_article_segment, segments) for i in s.numbers
    )
    return "\n".join(lines[i].text for i in article_indices)


def extract_main_text(
    pages: DataFrame,
    window: int = 3,
    min_continuation_chars: int = 500,
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``, each page's article with one block per line, and its length ``n_chars``.

    A gap of ``window`` lines without text ends a region. The article continues past a gap if text
    resumes in the same layout element, or in a segment with at least ``min_continuation_chars``
    characters and half the length of the top-scoring segment. ``<article>`` and ``<main>`` boost
    the score. A segment at a different content level from the top one is kept if it has at least
    half its score, or a higher level and more than ``TEASER_LENGTH`` characters. Ties go to the
    first segment.

    Character references are decoded and whitespace is collapsed. Pages are parsed in full, even if
    long or malformed, and no shuffle is needed. A page that is null or contains only links and
    boilerplate yields an empty string.
    """

    def extract_batch(batch: pa.Array) -> tuple[list[str], list[int]]:
        texts = [
            extract_article_text(page, window, min_continuation_chars)
            for page in batch.to_pylist()
        ]
        return texts, [len(text) for text in texts]

    return with_batch_columns(
        pages, sanitize_text(html_column), extract_batch, "text string, n_chars bigint"
    )
