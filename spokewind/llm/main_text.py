"""Extract the main text of web pages using tag ratios (after Weninger, Hsu and Han, 2010).

Parser events are split into lines, one per block element, so minified and indented HTML give the
same result. A line's ratio is its characters per tag, excluding text in links and in elements
marked as boilerplate. Ratios are smoothed with a Gaussian kernel and clustered into a high and a
low group. High-ratio lines identify content regions. The highest-scoring region is extracted in
full, including its headings and short paragraphs.
"""

import itertools
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewind.llm.rows import map_text_batches

SIGMA_LINES = 1.0

# Multiplier for a region's score, applied once if it is an article and once if it has a headline.
ARTICLE_SIGNAL_FACTOR = 8

# Tag categories: void (no end tag), block (starts a new line), hidden, boilerplate and container.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTAINER_TAGS = frozenset("article div main section td".split())

# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


def with_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = SIGMA_LINES
) -> DataFrame:
    """Add a ``text`` column with each page's main content, excluding menus, ads, comments, etc.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Malformed or truncated HTML is parsed on a best-effort basis. Null, empty and
    boilerplate-only pages produce an empty string.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, sigma) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_text_batches(extract_batch, "string", html_col))


def extract_main_text(html: str, sigma: float = SIGMA_LINES) -> str:
    """Extract the main text from a single HTML page."""
    lines = _parse_lines(html)
    ratios = np.array([line.ratio for line in lines])
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(np.log1p(ratios), sigma) * (ratios > 0)
    selected = _select_content_lines(
        lines, np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist()
    )
    return "\n".join(lines[i].text for i in sorted(selected) if lines[i].text)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalising the weights at the array edges."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster found by exact 2-means clustering.

    A zero is appended so that a content-only page still has a lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_counts = np.arange(1, len(sorted_values))
    sums = np.cumsum(sorted_values)
    explained = (
        sums[:-1] ** 2 / lower_counts + (sums[-1] - sums[:-1]) ** 2 / lower_counts[::-1]
    )
    return sorted_values[1 + explained.argmax()]


@dataclass(eq=False)
class _Region:
    """The line range ``[first, end)`` of a container. The root region has no ``parent``."""

    first: int = 0
    end: int = 0
    tag: str = ""
    classes: str | None = None
    parent: "_Region | None" = None

    @property
    def is_article(self) -> bool:
        return self.tag == "article"


@dataclass
class _Element:
    """An open element, including the state inherited from its ancestors."""

    region: _Region
    tag: str = ""
    block: str = ""
    unseen: bool = False
    furniture: bool = False
    link: bool = False
    # Parser counters at the start tag. Only set for boilerplate that may wrap the main content.
    tally_before: Counter | None = None


@dataclass
class _Line:
    """A single block of the page. Boilerplate lines have empty text."""

    text: str
    ratio: float
    mostly_links: bool
    block: str
    region: _Region


def _parse_lines(html: str) -> list[_Line]:
    """Parse a page into lines, reparsing if the main content was misclassified as boilerplate.

    Some sites wrap the whole page in a form, or in an element such as "content-sidebar-wrap". Such
    a wrapper is detected when it contains a headline, most of the text, and either an article or
    other boilerplate.
    """
    parser = _LineParser()
    lines = parser.read(html)
    if any(
        line.text and (line.block == "h1" or line.region.is_article) for line in lines
    ):
        return lines
    wrappers = {
        n for n, chars in parser.enclosing.items() if 2 * chars > parser.tally["chars"]
    }
    return _LineParser(wrappers).read(html) if wrappers else lines


def _select_content_lines(lines: list[_Line], dense_indices: list[int]) -> set[int]:
    """Return the line indices of the top-scoring region, its related sections and the headline."""
    titles = [i for i, line in enumerate(lines) if line.block == "h1" and line.text]
    titled_regions = {lines[i].region for i in titles}
    scores = Counter()
    for line in (lines[i] for i in dense_indices):
        num_signals = line.region.is_article + (line.region in titled_regions)
        scores[line.region] += len(line.text) * ARTICLE_SIGNAL_FACTOR**num_signals
    main = max(scores, key=scores.get)
    if main.parent is None:
        return _expand_to_adjacent_prose(
            lines, [i for i in dense_indices if lines[i].region is main]
        )

    signature = main.parent, main.tag, main.classes
    siblings = [
        region
        for region in scores
        if (region.parent, region.tag, region.classes) == signature
    ]
    sections = [main] if main in titled_regions else siblings
    selected = {i for section in sections for i in range(section.first, section.end)}
    first, last = min(selected), max(selected)
    selected.update(i for i in range(first, last) if lines[i].region is main.parent)
    if selected.isdisjoint(titles):
        intro = range(max((i for i in titles if i < first), default=first), first)
        if not any(lines[i].mostly_links and lines[i].block == "li" for i in intro):
            selected.update(intro)
    link_indices = (i for i in selected if lines[i].mostly_links)
    # An article may contain a linked headline or source, so only its link lists count as menus.
    return selected - {
        i for i in link_indices if lines[i].block == "li" or not main.is_article
    }


def _expand_to_adjacent_prose(lines: list[_Line], seeds: list[int]) -> set[int]:
    """Expand seeds in both directions up to a link-heavy line, for pages without containers."""
    selected = set(seeds)
    for seed, step in itertools.product(seeds, (-1, 1)):
        i = seed + step
        while 0 <= i < len(lines) and i not in selected and not lines[i].mostly_links:
            selected.add(i)
            i += step
    return selected


class _LineParser(HTMLParser):
    """Convert parser events into lines using a stack of open elements, without building a tree.

    Boilerplate elements are numbered in start-tag order. Those in ``wrappers`` count as content.
    """

    def __init__(self, wrappers: Collection[int] = ()):
        super().__init__()
        self.wrappers, self.tally = wrappers, Counter()
        self.enclosing: dict[int, int] = {}
        self.lines: list[_Line] = []
        self.open = [_Element(_Region())]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.tags = 0
        self.has_furniture = False

    def read(self, html: str) -> list[_Line]:
        # Browsers treat marked sections as comments, but HTMLParser rejects unknown ones.
        self.feed(html.replace("<![", "<! ["))
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_line()
        while len(self.open) > 1:
            self._close(self.open[-1].tag)
        return self.lines

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS and not self.open[-1].unseen:
            self._end_line()
        if tag in BLOCK_TAGS and tag != "br":
            while (
                block := self.open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        self.tags += 1
        if tag not in VOID_TAGS:
            self.open.append(self._element(tag, dict(attrs)))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.unseen:
            return
        self.tally["chars"] += 0 if element.link else len(data.strip())
        if element.furniture:
            self.has_furniture |= not data.isspace()
        else:
            self.pieces.append(data)
            self.link_chars += len(" ".join(data.split())) if element.link else 0

    def _element(self, tag: str, attributes: dict) -> _Element:
        parent = self.open[-1]
        in_article = parent.region.is_article
        words = (
            _attribute_words(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        is_header = not in_article and (tag == "header" or "header" in words)
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or is_header
            or not BOILERPLATE_WORDS.isdisjoint(words)
        )
        self.tally["furniture"] += is_boilerplate
        is_boilerplate &= self.tally["furniture"] not in self.wrappers
        may_wrap_content = is_boilerplate and (tag == "form" or tag in CONTAINER_TAGS)
        tally_before = self.tally.copy() if may_wrap_content else None
        if tag in ("h1", "article"):
            self.tally[tag] += 1
        is_main = tag == "main" or attributes.get("role") == "main"
        style = (attributes.get("style") or "").replace(" ", "")
        is_hidden = "hidden" in attributes or "display:none" in style
        region = parent.region
        if tag in CONTAINER_TAGS and not in_article:
            region = _Region(
                len(self.lines), 0, tag, attributes.get("class"), parent=region
            )
        return _Element(
            region,
            tag,
            block=tag if tag in BLOCK_TAGS else parent.block,
            unseen=parent.unseen or tag in HIDDEN_TAGS or is_hidden,
            furniture=not is_main and (parent.furniture or is_boilerplate),
            link=parent.link or tag == "a" and "href" in attributes,
            tally_before=tally_before,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            element = self.open[-1]
            if element.tag in BLOCK_TAGS and not element.unseen:
                self._end_line()
            self.open.pop()
            self.open_tags[element.tag] -= 1
            if element.region is not self.open[-1].region:
                self._end_region(element.region)
            if (tally_before := element.tally_before) is not None:
                inner_counts = self.tally - tally_before
                if inner_counts["h1"] and (
                    inner_counts["article"] or inner_counts["furniture"]
                ):
                    self.enclosing[tally_before["furniture"]] = inner_counts["chars"]
            if element.tag == tag:
                return

    def _end_region(self, region: _Region) -> None:
        """Close a region. A single-line, non-article region has its line moved to the parent."""
        region.end = len(self.lines)
        if region.end - region.first == 1 and not region.is_article:
            self.lines[-1].region = self.open[-1].region

    def _end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text or self.has_furniture:
            element = self.open[-1]
            mostly_links = 2 * self.link_chars > len(text)
            ratio = (
                0.0
                if mostly_links
                else (len(text) - self.link_chars) / max(self.tags, 1)
            )
            self.lines.append(
                _Line(text, ratio, mostly_links, element.block, element.region)
            )
        self.pieces, self.link_chars, self.tags, self.has_furniture = [], 0, 0, False


def _attribute_words(attributes: dict) -> set[str]:
    values = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", values))
    }
