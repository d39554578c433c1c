"""The main text of web pages, by text-to-tag ratio.

A page is read as a stream of parser events into lines, one per block.  The
ratio of text to tags of each line is smoothed with a Gaussian, and the lines
above a threshold mark the content.  The smallest part of the page around
nearly all of their text is widened to the article or main element around it,
or else as long as that adds nothing but content.  All its lines are the text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geoevents.llm.frames import annotate

#: Elements that end a line.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead
tr ul""".split())
#: Elements that can hold an article; only these and SKIPPED are tracked.
PARTS = set("article body div main section table td".split())
#: Elements whose text is never content.
SKIPPED = set("""aside audio button canvas datalist dialog footer form head header iframe menu nav noscript object
script select style svg template textarea title video""".split())
#: Words in class, id and role of parts that are not content.
NOTICES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|contentinfo|
cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|
replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""".replace("\n", ""), re.I)
#: A tag that the end of the page cuts off; the parser would take it for text.
CUT_OFF = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
#: Standard deviation of the smoothing, in lines, and its window.
SIGMA = 1.0
KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA) ** 2)
#: Share of the marked text that the smallest part must hold.
SHARE = 0.9


class Lines(HTMLParser):
    """Collects the lines of a page: text, tags and the parts around it, from the outermost in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.text: list[str] = []
        self.tags = 0
        self.open: list[tuple[str, bool, tuple[int, ...]]] = [("", False, ())]
        self.parts = 0
        self.kinds: dict[int, str] = {}

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.tags, self.open[-1][2]))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        self.tags += 1
        if tag in SKIPPED or tag in PARTS or (attrs and tag in BLOCKS):
            _, skip, path = self.open[-1]
            said = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            hidden = tag not in ("html", "body", "main", "article") and bool(NOTICES.search(said))
            self.parts += 1
            if tag in PARTS:
                path = (*path, self.parts)
                self.kinds[self.parts] = tag
            self.open.append((tag, skip or hidden or tag in SKIPPED or ("hidden", None) in attrs, path))

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.text.append(data)


def widened(page: Lines, part: int, content: np.ndarray) -> int:
    """The innermost article around the part, or else main element, or else the largest part that adds only content."""
    path = next(path for _, _, path in page.lines if part in path)
    path = path[:path.index(part) + 1]
    for kind in ("article", "main"):
        if found := [p for p in path if page.kinds[p] == kind]:
            return found[-1]
    for outer in reversed(path):
        if any(not ok and outer in around and part not in around for (_, _, around), ok in zip(page.lines, content)):
            break
        part = outer
    return part


def main_text(html: str) -> str:
    """The article's lines, in page order; empty if there are none."""
    page = Lines()
    page.feed(CUT_OFF.sub("", html))
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    length = np.array([len(text) for text, _, _ in page.lines], float)
    ratio = length / np.array([max(1, tags) for _, tags, _ in page.lines])
    edge = np.pad(ratio, 3, mode="edge")
    smooth = np.convolve(edge, KERNEL / KERNEL.sum(), mode="valid")
    limit = smooth.mean() - smooth.std()
    marked = np.where(smooth >= limit, length, 0.0)
    held: dict[int, float] = {}
    for (_, _, path), n in zip(page.lines, marked):
        for part in path:
            held[part] = held.get(part, 0.0) + n
    article = max((p for p, n in held.items() if n >= SHARE * marked.sum()), default=None)
    if article is not None:
        article = widened(page, article, np.maximum(smooth, ratio) >= limit)
    return "\n".join(text for text, _, path in page.lines if article is None or article in path)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, and ``n_chars``, its length in code points.

    A null or empty html gives an empty text.  Broken or cut-off markup is
    read as far as it goes.
    """

    def start():
        def compute(pages: pa.Array) -> list[pa.Array]:
            texts = [main_text(html) if html else "" for html in pages.to_pylist()]
            return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

        return compute

    return annotate(pages, "html", [T.StructField("text", T.StringType()),
                                    T.StructField("n_chars", T.LongType())], start)
