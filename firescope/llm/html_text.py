"""Main text of web pages from flat text blocks.

A page is cut into text blocks at the borders of its block elements.  Each
block is described by its word count and link share, those of the blocks
before and after it, the words of the stretch of text it belongs to, and whether it stands in an article element or in a frame
around the article (menus, headers, footers, side bars, adverts, notices,
forms, comments; told by element, role, class and id).  A decision tree says
which blocks are main text.  It is trained on `html_blocks.csv`, a small table
of labelled blocks beside this file, or on a table of the caller's.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                  "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre search section select summary table tbody td tfoot th "
                  "thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style head title noscript template svg math iframe object canvas audio video textarea button select datalist".split())
FRAME = frozenset("nav footer aside form menu dialog search".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
FRAME_NAMES = frozenset("ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                        "footer gdpr masthead nav navbar navigation related replies respond sidebar sponsor sponsored".split())
#: Names and elements that some pages also put around all they have.
WRAPPER_NAMES = frozenset("menu modal newsletter notice notices popup promo promoted share sharing social subscribe toolbar widget widgets".split())
WRAPPERS = frozenset("form search dialog alertdialog".split())
#: Parts of a compound name that leave its meaning to the others, as in main-menu; "no" or "with" do not.
NEUTRAL = frozenset("area article articles bar block bottom box buttons container content entry global group inner items left links list main outer page "
                    "post posts primary right secondary section site stories text top wrap wrapper".split())
HEADER_PARTS = frozenset("header site main global top page inner container wrap wrapper".split())
#: Letters of scripts that put no spaces between words; two of them count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]+")
WHITE = re.compile(r"\s+")
#: An open element is closed by the start of these.
CLOSED_BY = {"p": BLOCK - {"option", "body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}, "head": {"body"}}

Tree = tuple | int


@lru_cache(maxsize=1 << 14)
def named_frame(names: str) -> tuple[bool, bool, bool]:
    """Whether a whole class name or id says frame, possible wrapper, or header."""
    frame = wrapper = header = False
    for name in names.lower().split():
        parts = {p for p in re.split("[-_]+", name) if p and not p.isdigit()}
        if parts <= FRAME_NAMES | WRAPPER_NAMES | NEUTRAL:
            frame |= bool(parts & FRAME_NAMES)
            wrapper |= bool(parts & WRAPPER_NAMES)
        header |= "header" in parts and parts <= HEADER_PARTS
    return frame, wrapper, header


def word_count(text: str) -> int:
    return len(text.split()) + (0 if text.isascii() else sum(map(len, UNSPACED.findall(text))) // 2)


NOWHERE = ("", False, False, 0, False, False)  # outside all elements


class _Blocks(HTMLParser):
    """Collects (text, share of characters in links, in article, in a frame, innermost wrapper) of each block.

    Wrappers are frames that may surround the whole page.  They have numbers
    from 1, with the next one outside in `outer`; 0 is none.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int, bool, int]] = []
        self.open: list[tuple[str, bool, bool, int, bool, bool]] = []  # name, hidden, frame, wrapper, article, link
        self.names: Counter[str] = Counter()  # of the open elements
        self.outer = [0]
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            _, _, frame, wrapper, article, _ = self.open[-1] if self.open else NOWHERE
            self.blocks.append((text, min(1.0, self.linked / len(text)), int(article), frame, wrapper))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCK:
            self.end_block()
            if self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
                self.names[self.open.pop()[0]] -= 1
        if tag in VOID:
            return
        _, hidden, frame, wrapper, article, link = self.open[-1] if self.open else NOWHERE
        about = dict(attrs)
        role = (about.get("role") or "").lower()
        hidden = hidden or tag in HIDDEN or "hidden" in about or "display:none" in (about.get("style") or "").replace(" ", "").lower()
        if tag == "main":
            frame, wrapper = False, 0
        elif tag == "article":
            wrapper = 0
        elif tag not in ("html", "body"):
            named, wraps, header = named_frame(f"{about.get('class') or ''} {about.get('id') or ''}")
            if named or (tag in FRAME and tag not in WRAPPERS) or (role in FRAME_ROLES and role not in WRAPPERS) or (not article and (header or tag == "header")):
                frame = True
            elif wraps or tag in WRAPPERS or role in WRAPPERS:
                self.outer.append(wrapper)
                wrapper = len(self.outer) - 1
        self.open.append((tag, hidden, frame, wrapper, article or tag in ("article", "main"), link or tag == "a"))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_block()
        if not self.names[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.names.subtract(o[0] for o in self.open[i:])
                del self.open[i:]
                break
            if self.open[i][0] in BLOCK and tag not in BLOCK:
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        if self.open and self.open[-1][-1]:
            self.linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Unknown marked sections, which the library takes for an error, end at the next >."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1


def text_blocks(html: str) -> list[tuple[str, float, int, int]]:
    """(text, link share, in article, in frame) of each text block of a page, in order.

    A form, widget or the like that holds most of the page's text is no frame.
    """
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    words = [0] * len(page.outer)
    if len(words) > 1:
        for text, linked, _, frame, wrapper in page.blocks:
            if not frame:
                words[wrapper] += round(word_count(text) * (1 - linked))
    everything = sum(words)
    for wrapper in range(len(words) - 1, 0, -1):  # those inside come later
        if page.outer[wrapper]:
            words[page.outer[wrapper]] += words[wrapper]
    return [(text, linked, article, int(frame or (wrapper > 0 and 2 * words[wrapper] <= everything))) for text, linked, article, frame, wrapper in page.blocks]


def features(blocks: Sequence[tuple[str, float, int, int]]) -> list[tuple[float, ...]]:
    """What the tree sees of each block.

    Beyond the first and last block there are no words and no links.  The
    article feature is 1 inside an article, -1 outside it and 0 on pages
    without one.  The last feature is the words of the whole stretch of text
    around the block, which ends at frames and at blocks that are mostly links.
    """
    outside = -int(any(b[2] for b in blocks))
    size = [(0, 0.0), *((word_count(b[0]), b[1]) for b in blocks), (0, 0.0)]
    stretch: list[int] = []
    for plain, group in groupby(range(len(blocks)), lambda i: not blocks[i][3] and blocks[i][1] <= 0.5):
        places = list(group)
        stretch += [sum(size[i + 1][0] for i in places) if plain else 0] * len(places)
    return [(*size[i + 1], *size[i], *size[i + 2], b[2] or outside, b[3], stretch[i]) for i, b in enumerate(blocks)]


def train_tree(rows: Sequence[Sequence[float]], labels: Sequence[int], depth: int = 6) -> Tree:
    """A decision tree by Gini impurity: a label, or (feature, limit, tree up to the limit, tree above it)."""
    ones = sum(labels)
    if not depth or ones in (0, len(labels)):
        return int(2 * ones > len(labels))

    def impurity(part: list[int]) -> float:
        return 2 * sum(part) * (len(part) - sum(part)) / len(part)

    splits = []
    for f in range(len(rows[0])):
        values = sorted({r[f] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            limit = (low + high) / 2
            sides = [[y for r, y in zip(rows, labels, strict=True) if (r[f] > limit) == above] for above in (False, True)]
            splits.append((sum(map(impurity, sides)), -f, limit))
    if not splits:
        return int(2 * ones > len(labels))
    _, f, limit = min(splits)
    below, above = ([(r, y) for r, y in zip(rows, labels, strict=True) if (r[-f] > limit) == side] for side in (False, True))
    return (-f, limit, *(train_tree([r for r, _ in side], [y for _, y in side], depth - 1) for side in (below, above)))


def decide(tree: Tree, row: Sequence[float]) -> int:
    while isinstance(tree, tuple):
        tree = tree[3] if row[tree[0]] > tree[1] else tree[2]
    return tree


def labelled_blocks(path: str | Path = Path(__file__).with_name("html_blocks.csv")) -> tuple[list[list[float]], list[int]]:
    """Features and labels (1: main text) of the training table."""
    with open(path, newline="") as file:
        table = [[float(x) for x in row] for row in list(csv.reader(file))[1:]]
    return [r[:-1] for r in table], [int(r[-1]) for r in table]


def main_text(html: str | None, tree: Tree) -> str:
    """The main text of a page, one line for each block; empty for a null or empty page."""
    blocks = text_blocks(html or "")
    return "\n".join(b[0] for b, row in zip(blocks, features(blocks), strict=True) if decide(tree, row))


def extract_text(pages: DataFrame, html_col: str = "html", tree: Tree | None = None) -> DataFrame:
    """`pages` with `text` (its main text, never null) and `n_chars` (its code points) instead of the html.

    Columns named text or n_chars are replaced.  Without `tree`, one is
    trained on the table beside this module.
    """
    tree = tree if tree is not None else train_tree(*labelled_blocks())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py(), tree) for h in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, "text"])

    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    shape = pages.select(*kept).schema.add("text", "string")
    return pages.select(*kept, html_col).mapInArrow(extract, shape).withColumn("n_chars", F.length("text").cast("long"))
