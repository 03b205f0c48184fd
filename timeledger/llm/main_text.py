"""Main text of web pages by tag-path ratios.

A page's text is added up by tag path, the chain of elements from the root to
the text. A path's ratio of text and punctuation to its number of pieces is
high for prose and low for menus and lists of links. The ratios are smoothed
along the page and fused into one score. Where article and main elements hold
most of it, they are kept whole. On other pages, the article is the innermost
container around the page's heading and nearly all prose, without the links of
menus. Parts that are no article text by their element or their class are not
kept, unless such a class stands around most of the page's text.
"""

from __future__ import annotations

import html as references
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from timeledger.llm.columns import column_of, with_arrow_columns

#: Elements without article text.
SKIPPED = frozenset(
    "head script style noscript template nav header footer aside form button select textarea iframe svg math canvas object"
    " audio video dialog menu".split()
)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; any other begins a new block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
#: Elements that can hold an article.
CONTAINERS = frozenset("article main section div td body html".split())
#: Elements that end an open element of the first kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Whole class names, ids and roles that mark parts around the article; "has-sidebar" marks a page that has one.
AROUND = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|consent|footer|header|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|search|share|sharing|sidebar|signup|social"
    r"|sponsor\w*|subscribe|toolbar|widget"
    r"|ads?-(?:banner|block|box|container|slot|unit|wrapper)|cookie-(?:banner|consent|notice)|(?:main|post|site)-navigation|nav-(?:links|menu)"
    r"|related-(?:articles|posts)|(?:share|social)-(?:buttons|links)|site-(?:footer|header)|widget-area",
    re.IGNORECASE,
)
#: The same for what readers wrote, which can be longer than the article.
COMMENTS = re.compile(r"comments?|disqus|replies|reply|respond|comment-?list|comments?-(?:area|respond|section)|comments-list", re.IGNORECASE)
#: A quote opens a value only after an equals sign; anywhere else it is a letter like others.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>?", re.DOTALL)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?。，、]")
#: Elements that are kept whole.
WHOLE = frozenset(("article", "main"))
#: Share of the page's score that these elements must hold to be the article.
THRESHOLD = 0.8
#: Least ratio of prose; text below it is a menu's, but for a page's heading.
PROSE = 25
#: Share of all prose that the article of a page without article elements must hold; the rest is a line like a copyright notice.
NEARLY_ALL = 0.9


class _Page:
    """The elements of a page, by number, and its pieces of text outside skipped elements.

    Every element knows its parent, so a piece needs only the number of the
    element that it stands in, however deep that is.
    """

    def __init__(self, page: str):
        self.names, self.parents = ["#page"], [0]
        self.paths = [0]  # number of the chain of names that leads to the element
        self.linked, self.wholes = [False], [0]  # whether the element is in a link; the outermost whole element around it
        self.doubtful = [0]  # the outermost element around it whose class says that it isn't part of the article
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        self._known: dict[tuple[int, str], int] = {}
        self._read(page)

    def _open(self, name: str, parent: int, doubtful: bool) -> int:
        number = len(self.names)
        self.names.append(name)
        self.parents.append(parent)
        self.paths.append(self._known.setdefault((self.paths[parent], name), len(self._known) + 1))
        self.linked.append(self.linked[parent] or name == "a")
        self.wholes.append(self.wholes[parent] or (number if name in WHOLE else 0))
        self.doubtful.append(self.doubtful[parent] or (number if doubtful else 0))
        return number

    def _read(self, page: str) -> None:
        path = [(0, False)]  # open elements, and whether their text is skipped
        open_names: dict[str, int] = defaultdict(int)
        block = at = 0

        def close(i: int) -> None:
            for number, _ in path[i:]:
                open_names[self.names[number]] -= 1
            del path[i:]

        while at < len(page):
            tag = MARKUP.search(page, at)
            text = page[at : tag.start() if tag else len(page)]
            element, skipped = path[-1]
            if text and not skipped:
                self.pieces.append((element, block, references.unescape(text)))
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if name not in INLINE:
                block += 1
            if tag[1]:
                if open_names[name]:
                    close(next(i for i in range(len(path) - 1, -1, -1) if self.names[path[i][0]] == name))
                continue
            if name in EMPTY:
                continue
            ended = CLOSES.get(name, () if name in INLINE else ("p",))
            if any(open_names[e] for e in ended):
                for i in range(len(path) - 1, 0, -1):
                    if self.names[path[i][0]] in ended:
                        close(i)
                        break
                    if self.names[path[i][0]] in CONTAINERS or self.names[path[i][0]] in ("ul", "ol", "dl", "table"):
                        break
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
                if name in SKIPPED or name == "title":
                    continue
            element, skipped = path[-1]
            heads = name == "header" and self.wholes[element]  # an article's own heading
            words = [] if name in ("html", "body") else [word for v in NAMED.findall(tag[3]) for word in v.strip("\"'").split()]
            skipped = skipped or name in SKIPPED and not heads or any(COMMENTS.fullmatch(word) for word in words)
            path.append((self._open(name, element, name not in WHOLE and any(AROUND.fullmatch(word) for word in words)), skipped))
            open_names[name] += 1

    def summed(self, values: dict[int, float]) -> list[float]:
        """For each element, the sum of ``values`` of itself and all elements inside it."""
        sums = [values.get(i, 0) for i in range(len(self.names))]
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums


def _scored(page: _Page, pieces: list[tuple[int, int, str]]) -> tuple[list[float], list[float]]:
    """Each piece's ratio of text and punctuation by its tag path, and its score."""
    letters, marks, parts = defaultdict(int), defaultdict(int), defaultdict(int)
    for element, _, text in pieces:
        if size := len(text.strip()):
            path = page.paths[element]
            letters[path] += size
            marks[path] += len(PUNCTUATION.findall(text))
            parts[path] += 1
    ratio = [letters[p] * (1 + marks[p]) / parts[p] if parts[p] else 0.0 for p in (page.paths[element] for element, _, _ in pieces)]
    score = []
    for i, (element, _, text) in enumerate(pieces):
        near = ratio[max(0, i - 1) : i + 2]
        weight = (0.1 if page.linked[element] else 1.0) * (4.0 if page.wholes[element] else 1.0)
        score.append(len(text.strip()) * (sum(near) / len(near)) ** 0.5 * weight)
    return ratio, score


def main_text(html: str | None) -> str:
    """The article's blocks in page order, each with single blanks, joined by a blank; empty if there is no text."""
    page = _Page(html or "")
    sizes: dict[int, float] = defaultdict(int)
    for element, _, text in page.pieces:
        sizes[page.doubtful[element]] += 0 if page.linked[element] else len(text.strip())
    # Where no article element stands elsewhere, a class can't say of most of the page's text that it isn't part of the article.
    clear = any(page.wholes[element] and not page.doubtful[element] and text.strip() for element, _, text in page.pieces)
    article = {0} | {element for element, size in sizes.items() if not clear and 2 * size > sum(sizes.values())}
    pieces = [piece for piece in page.pieces if page.doubtful[piece[0]] in article]
    ratio, score = _scored(page, pieces)

    def is_prose(i: int) -> bool:
        return bool(pieces[i][2].strip()) and not page.linked[pieces[i][0]] and ratio[i] >= PROSE

    prose: dict[int, float] = defaultdict(int)
    heads: dict[int, float] = defaultdict(int)
    for i, (element, _, text) in enumerate(pieces):
        if is_prose(i):
            prose[element] += len(text.strip())
        if page.names[element] == "h1" and text.strip():
            heads[element] += 1
    in_prose, in_heads = page.summed(prose), page.summed(heads)
    in_whole = [bool(page.wholes[element]) for element, _, _ in pieces]
    if any(in_whole) and sum(s for s, w in zip(score, in_whole, strict=True) if w) >= THRESHOLD * sum(score):
        wholes = {page.wholes[element] for element, _, _ in pieces} - {0}
        chosen = {e for e in wholes if in_prose[e] or in_heads[e]} or wholes
        kept = [page.wholes[element] in chosen for element, _, _ in pieces]
    else:
        # Without a heading, no prose may be left out, as the first lines can stand apart from the rest.
        least = in_prose[0] * (NEARLY_ALL if in_heads[0] else 1.0)
        around = [i for i, name in enumerate(page.names) if name in CONTAINERS and in_prose[i] >= least and in_heads[i] == in_heads[0]]
        inside = [True] * len(page.names)
        if around and in_prose[0]:
            for i in range(len(inside)):
                inside[i] = i == around[-1] or bool(i) and i > around[-1] and inside[page.parents[i]]
        text_of = defaultdict(bool)  # blocks with more than a menu's links
        for i, (element, block, text) in enumerate(pieces):
            text_of[block] |= bool(text.strip()) and (not page.linked[element] or ratio[i] >= PROSE)
        kept = [inside[element] and (text_of[block] or not in_prose[0]) for element, block, _ in pieces]
    blocks: dict[int, list[str]] = {}
    for (_, block, text), keep in zip(pieces, kept, strict=True):
        if keep:
            blocks.setdefault(block, []).append(text)
    return " ".join(line for block in blocks.values() if (line := " ".join("".join(block).split())))


def extract_main_text(df: DataFrame, html: str = "html", text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``text``, the main text of each page in ``html``; empty for a null or empty page, or one without an article."""

    def make():
        def step(batch: pa.RecordBatch):
            return [pa.array([main_text(page) for page in column_of(batch, html).to_pylist()], type=pa.string())]
        return step

    return with_arrow_columns(df, make, [T.StructField(text, T.StringType())], drop)
