"""Extract the main text of web pages using line-block text density.

Markup is stripped so that each text block becomes a line and each container boundary a blank line.
Density is the sum of text lengths over a sliding window of lines. The article appears as a density
peak and ends where density drops to zero; menus and scattered labels stay below the threshold.
Elements that the markup identifies as boilerplate are removed first, since a footer can be longer
than a short article. If no peak remains, the page is reparsed with the headline's wrappers kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from rxmart.llm.columns import utf8

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre summary"
    " td th tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset figure footer form header html main menu"
    " nav section table".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script"
    " select style svg template textarea title video".split()
)
_ARTICLE_TAGS = {"article", "main"}
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}

# Boilerplate keywords in a class, id or role, excluding names that only describe a state or topic.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?!(?:has|with|no|tag|category)[-_])(?:\S*[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related"
    r"|share|side-?bar|social|sponsor\w*|subscribe)(?![a-z])"
)

# Matches names for the site header, as opposed to an article header.
_HEADER_NAME_PATTERN = re.compile(r"(?:^|\s)(?:(?:site|global|top)[-_]?)?header(?!\S)")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")

# Density weight for text outside the article, on pages that have article markup.
_OUTSIDE_WEIGHT = 0.1


def extract_main_text(
    pages: DataFrame, window: int = 3, min_peak_chars: int = 100
) -> DataFrame:
    """Replace ``html`` with the page's main ``text`` and its length in code points, ``n_chars``.

    A region of nonzero density is kept if some ``window`` consecutive lines in it have at least
    ``min_peak_chars`` non-link characters. If no region does, the page's maximum density is used as
    the threshold. An ``h1`` before the first kept region is included if the page title starts with
    it and the text has no other ``h1``. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined with newlines. Null or empty HTML yields an empty string,
    and malformed markup is parsed on a best-effort basis.

    All rows and other columns are preserved. An existing ``text`` or ``n_chars`` is overwritten.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two lines, not {window}")

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        decoded = (html.as_py().decode("utf-8-sig", errors="replace") for html in htmls)
        return pa.array(
            [_extract_page_text(html, window, min_peak_chars) for html in decoded],
            pa.string(),
        )

    extracted = pages.withColumn("text", extract_text_udf(utf8("html"))).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


class _Line(NamedTuple):
    text: str = ""
    plain_chars: int = 0
    in_article: bool = False
    is_headline: bool = False


def _extract_page_text(html: str, window: int, min_peak_chars: int) -> str:
    parser = _LineParser(window)
    lines = parser.read(html)
    indices, is_confident = _select_content_lines(lines, window, min_peak_chars)
    if not is_confident and parser.wrappers:
        fallback_lines = _LineParser(window, frozenset(parser.wrappers)).read(html)
        fallback_indices, is_confident = _select_content_lines(
            fallback_lines, window, min_peak_chars
        )
        if is_confident:
            lines, indices = fallback_lines, fallback_indices

    texts = [lines[i].text for i in indices]
    if indices and not any(lines[i].is_headline for i in indices):
        preceding_headlines = (
            line.text for line in lines[: indices[0]] if line.is_headline
        )
        texts[:0] = list(filter(parser.title.startswith, preceding_headlines))[-1:]
    return "\n".join(texts)


def _select_content_lines(
    lines: list[_Line], window: int, min_peak_chars: int
) -> tuple[list[int], bool]:
    """Return the indices of the main content lines and a confidence flag.

    The flag is true if density reaches ``min_peak_chars`` or any line is inside article markup.
    """
    if not lines:
        return [], False
    has_article = any(line.in_article for line in lines)
    outside_weight = _OUTSIDE_WEIGHT if has_article else 1
    lengths = [
        line.plain_chars * (1 if line.in_article else outside_weight) for line in lines
    ]
    density = np.convolve(lengths, np.ones(window))
    threshold = min(min_peak_chars, density.max())
    indices = []
    boundaries = np.flatnonzero(np.diff(density > 0, prepend=False, append=False))
    for start, end in boundaries.reshape(-1, 2):
        if density[start:end].max() >= threshold:
            # Density drops to zero only after the last line of text leaves the window.
            indices += [i for i in range(start, end - window + 1) if lines[i].text]
    return indices, has_article or threshold == min_peak_chars


class _Element(NamedTuple):
    """An open element, numbered in document order, with flags inherited from its ancestors."""

    tag: str = ""
    number: int = 0
    is_furniture: bool = False
    in_article: bool = False


class _LineParser(HTMLParser):
    """Parses HTML into text lines. Gaps within an article are capped to keep density above zero.

    ``wrappers`` collects the ancestors of a headline that were removed only because of their names
    or because they are forms. Wrappers passed in ``exempt_elements`` aren't treated as boilerplate.
    """

    def __init__(
        self, window: int, exempt_elements: frozenset[int] = frozenset()
    ) -> None:
        super().__init__()
        self.title = ""
        self.wrappers: set[int] = set()
        self._window = window
        self._spared = exempt_elements
        self._numbers = count(1)
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._plain_chars = self._gap = 0

    def read(self, html: str) -> list[_Line]:
        # Treat marked sections as comments, as browsers do; HTMLParser can fail on them otherwise.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_line()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = self._pass_border(tag)
        if tag in _VOID_TAGS:
            return
        if is_block and self._open_tags["p"]:
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        parent = self._open[-1]
        element_id = next(self._numbers)
        if tag == "h1" and parent.is_furniture:
            self._note_wrappers()
        # <main> doesn't inherit the flag: its wrapper may be named after a sibling sidebar.
        in_boilerplate = parent.is_furniture and tag != "main"
        is_boilerplate = in_boilerplate or _is_boilerplate(
            tag, dict(attrs), parent.in_article, element_id in self._spared
        )
        in_article = parent.in_article or tag in _ARTICLE_TAGS
        self._open.append(_Element(tag, element_id, is_boilerplate, in_article))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._pass_border(tag)
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not element.is_furniture:
            self._pieces.append(data)
            if element.in_article or not self._open_tags["a"]:
                self._plain_chars += len(data.strip())

    def _note_wrappers(self) -> None:
        for element in reversed(self._open):
            if not element.is_furniture or element.number in self.wrappers:
                break
            self.wrappers.add(element.number)

    def _pass_border(self, tag: str) -> bool:
        if tag not in _PARAGRAPH_TAGS and tag not in _CONTAINER_TAGS:
            return False
        self._end_line()
        self._gap += tag in _CONTAINER_TAGS
        return True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            in_article = self._open[-1].in_article
            if self._lines and self._lines[-1].in_article != in_article:
                gap = self._window
            else:
                gap = min(self._gap, self._window - in_article)
            plain_chars = min(self._plain_chars, len(text))
            line = _Line(
                text, plain_chars, in_article, is_headline=self._open_tags["h1"] > 0
            )
            self._lines += [*[_Line()] * gap, line]
            self._gap = 0
        self._pieces, self._plain_chars = [], 0


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool, is_wrapper: bool
) -> bool:
    is_exempt = (tag == "header" and in_article) or (tag == "form" and is_wrapper)
    if tag in _BOILERPLATE_TAGS and not is_exempt:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    style = (attributes.get("style") or "").replace(" ", "")
    if "hidden" in attributes or "display:none" in style:
        return True
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    names = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
    name_match = _BOILERPLATE_NAME_PATTERN.search(names) or (
        not in_article and _HEADER_NAME_PATTERN.search(names)
    )
    return bool(name_match) and not is_wrapper
