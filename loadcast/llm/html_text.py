"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks at block-level tags. Each block has its word count and
link density, those of its neighbours, the number of linked blocks in a row, the
kind of region it lies in and how much text the page has in better regions. A
tree trained on the labelled table below tells article blocks from menus,
notices, comments and other page furniture.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page; the first kinds run to the end of the page if nothing ends them.
ENDLESS = frozenset("script style title textarea".split())
SILENT = ENDLESS | frozenset("template noscript svg iframe object select button".split())
# Those that cannot hold one of their own kind: the next one shows that the end tag is missing.
SINGLE = frozenset("select button".split())
ENDS = {tag: re.compile(rf"<(/{'?' if tag in SINGLE else ''}){tag}(?=[\s/>])[^>]*>", re.I) for tag in SILENT}
PART = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)>""", re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold the main text.
FURNITURE = frozenset("nav footer aside menu dialog head".split())
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# What names of elements say: page furniture wherever it stands,
FURNITURE_NAMES = re.compile(
    r"ads?|advert.*|alert|banner|breadcrumbs?|captcha|comments?|complementary|consent|contentinfo|cookies?|dialog|disclaimer|"
    r"disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|paywall|popup|promo.*|"
    r"replies|reply|respond|signup|sponsor.*|subscribe|teasers?")
# furniture unless other words give the name another meaning,
DOUBTFUL_NAMES = re.compile(r"form|overlay|recommend.*|related|search|share|sharing|sidebar|skip|social|tags|toolbar|topbar|widgets?")
FILLERS = frozenset("area articles bar block bottom box buttons container icons inner item items left links list news outer panel "
                    "posts primary right secondary section site stories top wrap wrapper".split())
# the main text,
CONTENT_NAMES = frozenset("article articlebody body content entry main page post story text".split())
# and how a page is laid out, as in "with-sidebar".
LAYOUT = frozenset("has hide is no show with without".split())
# Kinds of regions.
SURE_FURNITURE, DOUBTFUL, PLAIN, CONTENT = -2, -1, 0, 1
# The head of the page, or of the content if it stands there.
HEADER = 2

# Blocks labelled by hand: region, linked blocks in a row, unlinked words in better regions,
# words and link density of the block, of the one before and of the one behind, and whether it is main text.
LABELLED = """
 1  0    0    8 0.0    6 1.0   60 0.0  1
 1  0    0   60 0.0    8 0.0   45 0.0  1
 1  0    0   45 0.1   60 0.0    3 0.0  1
 1  0    0    3 0.0   45 0.1   70 0.0  1
 1  0    0    1 0.0    2 0.0    5 0.0  1
 1  0    0   12 0.3   40 0.0   30 0.0  1
 1  0    0   25 0.0   30 0.0    9 0.3  1
 1  0    0    5 0.0    0 0.0    0 0.0  1
 1  0    0    2 0.0    9 0.0    4 1.0  1
 1  0    0    6 0.0   50 0.0    0 0.0  1
 1  0    0   70 0.0   60 0.0    0 0.0  1
 1  0    0    4 0.0    2 1.0    3 1.0  1
 1  0    0    2 0.0    4 1.0    1 0.0  1
 1  0    0    5 0.0    3 1.0    0 0.0  1
 1  0    0    1 0.0   90 0.0    1 1.0  1
 1  1    0    7 1.0   50 0.0   40 0.0  1
 1  1    0    6 1.0   30 0.0    0 0.0  1
 1  2    0    7 1.0    1 1.0    2 1.0  1
 1  2    0    2 1.0    7 1.0   60 0.0  1
 1  0    0   90 0.0   20 0.0    4 1.0  1
 1  3    0    2 1.0   60 0.0    5 1.0  0
 1  4    0    4 1.0   60 0.0    5 1.0  0
 1  4    0    5 1.0    4 1.0    7 1.0  0
 1  4    0    7 1.0    5 1.0    3 1.0  0
 1  5    0    3 1.0    7 1.0   50 0.0  0
 1  9    0    1 1.0    2 1.0    1 1.0  0
-2  5  400    1 1.0    0 0.0    1 1.0  0
-2  5    0    1 1.0    1 1.0    8 0.0  0
-2  0  400    8 0.0    1 1.0   60 0.0  0
-2  0    0   30 0.0   25 0.0   40 0.0  0
-2  0   60   40 0.0   30 0.0   12 0.0  0
-2  0    9   12 0.2   40 0.0    0 0.0  0
-2  0  150   70 0.0   60 0.0    5 0.5  0
-2  0    0    4 0.0   80 0.0    3 0.0  0
-2  0   30    9 0.0   50 0.0    0 0.0  0
-2  0    0    7 0.0    3 1.0   55 0.0  0
-2  0    0   55 0.0    7 0.0   40 0.0  0
-2  0    2   80 0.0    0 0.0    0 0.0  0
-1  0  400    7 0.0    3 1.0   55 0.0  0
-1  0   60   55 0.0    7 0.0   40 0.0  0
-1  0   90   40 0.0   55 0.0   35 0.1  0
-1  0  150    5 0.0   40 0.0   30 0.0  0
-1  0   40   80 0.0    0 0.0    0 0.0  0
-1  0   30    2 0.0   36 0.0   30 0.0  0
-1  0  300    4 0.0   45 0.0   30 0.0  0
-1  3    0    2 1.0    1 1.0    2 1.0  0
-1  1    7    1 1.0    0 0.0    8 0.0  0
-1  1    0    2 1.0    4 0.0   30 0.0  0
-1  0    0    2 0.0    0 0.0    1 0.0  0
-1  0    0    1 0.0    2 0.0    3 0.0  0
-1  0    0    7 0.0    3 1.0   55 0.0  1
-1  0    0   55 0.0    7 0.0   40 0.0  1
-1  0    0   40 0.0   55 0.0   35 0.1  1
-1  0    9    5 0.0   40 0.0   30 0.0  1
-1  0    0    2 0.0   40 0.0   30 0.0  1
-1  0    0   40 0.0    0 0.0    2 0.0  1
-1  0    0    4 0.0   25 0.0   20 0.0  1
-1  0    0   30 0.0    2 0.0    0 0.0  1
-1  0    0   80 0.0    0 0.0    0 0.0  1
 0  3    0    1 1.0    0 0.0    1 1.0  0
 0  3  400    2 1.0    1 1.0    2 1.0  0
 0  3    0    3 1.0    2 1.0   40 0.0  0
 0  1   60    6 0.8    3 1.0    4 1.0  0
 0  2    0   20 0.9    6 0.8    5 1.0  0
 0  1    0   30 0.7   20 0.9    4 0.0  0
 0  0  400    4 0.0    2 1.0    3 1.0  0
 0  0    0    6 0.0   50 0.0    0 0.0  0
 0  0   60    5 0.0    3 1.0    0 0.0  0
 0  0    0    4 0.0    4 1.0    2 1.0  0
 0  0  400    7 0.0    3 1.0   55 0.0  1
 0  0    0   55 0.0    7 0.0   40 0.0  1
 0  0   60   40 0.0   55 0.0   35 0.1  1
 0  0    0   35 0.1   40 0.0    6 0.0  1
 0  0  400    5 0.0   40 0.0   30 0.0  1
 0  0    0   40 0.0    1 1.0    2 0.0  1
 0  0    0    4 0.0   22 0.0   18 0.0  1
 0  0   60    6 0.0   70 0.0   25 0.0  1
 0  0    0    3 0.0   60 0.0    2 0.0  0
 0  0   60   25 0.0    2 0.0    3 0.0  1
 0  0    0    3 0.0   45 0.0   25 0.0  1
 0  0    0   22 0.0    5 0.0   18 0.0  1
 0  0   60   18 0.2   22 0.0    2 1.0  1
 0  0    0   80 0.0    0 0.0    0 0.0  1
"""
# Share of linked words from which a block counts as a link.
LINKED = 0.8


class Block(NamedTuple):
    text: str
    region: int
    words: int
    linked: float


def named_region(names: str) -> int:
    """The kind of region that class names, ids and roles speak of."""
    found = PLAIN
    for name in names.replace('"', " ").replace("'", " ").split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        if not LAYOUT.isdisjoint(parts):
            continue
        if any(map(FURNITURE_NAMES.fullmatch, parts)):
            return SURE_FURNITURE
        doubtful = [bool(DOUBTFUL_NAMES.fullmatch(part)) for part in parts]
        if any(doubtful):
            if found == PLAIN and all(d or part in FILLERS or part in CONTENT_NAMES for d, part in zip(doubtful, parts)):
                found = DOUBTFUL
        elif not CONTENT_NAMES.isdisjoint(parts) and "header" not in parts:
            found = CONTENT
        elif "header" in parts and found == PLAIN:
            found = HEADER
    return found


def region_of(tag: str, attributes: str, around: int) -> int:
    """The region that an element opens inside the region ``around``.

    ``main`` always holds content, ``article`` unless it stands in furniture.
    Doubtful elements are furniture inside the content; elsewhere they may be
    wrappers of the whole page.
    """
    if tag == "main":
        return CONTENT
    if tag in FURNITURE:
        return SURE_FURNITURE
    named = named_region(" ".join(NAMES.findall(attributes))) if attributes and tag not in ("body", "html") else PLAIN
    if named == SURE_FURNITURE:
        return SURE_FURNITURE
    if around == SURE_FURNITURE:
        return around
    if tag == "article":
        return CONTENT
    if tag == "header" or named == HEADER:
        return around if around == CONTENT else SURE_FURNITURE
    if tag == "form" or named == DOUBTFUL:
        return SURE_FURNITURE if around == CONTENT else DOUBTFUL
    return CONTENT if named == CONTENT else around


def text_blocks(page: str | None) -> list[Block]:
    """Blocks of text in page order, with character references decoded and white space made single."""
    page = page or ""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    parts: list[str] = []
    links: list[str] = []
    region = link = at = 0

    def close() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                words = len(text.split(" "))
                linked = len(html.unescape(" ".join(links)).split())
                blocks.append(Block(text, region, words, min(1.0, linked / words)))
            parts.clear()
            links.clear()

    def say(text: str) -> None:
        if text:
            parts.append(text)
            if link:
                links.append(text)

    unended: set[str] = set()
    while found := PART.search(page, at):
        say(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in SILENT and not found[1] and tag not in unended and not (tag == "svg" and found[3].endswith("/")):
            end = ENDS[tag].search(page, at)
            if end and end[1]:
                at = end.end()
                continue
            if tag in ENDLESS:
                at = len(page)
                break
            if not end:
                unended.add(tag)
        if tag == "a":
            link = not found[1]
        if tag in INLINE:
            if tag == "br":
                say(" ")
            continue
        close()
        if found[1]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    region = open_tags[i][1]
                    del open_tags[i:]
                    break
        elif tag not in VOID and not found[3].endswith("/"):
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and open_tags and open_tags[-1][0] == tag:
                region = open_tags.pop()[1]
            open_tags.append((tag, region))
            region = region_of(tag, found[3], region)
    say(page[at:])
    close()
    return blocks


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """One row per block, with the columns of the labelled table."""
    own = [(0, 0.0), *((b.words, b.linked) for b in blocks), (0, 0.0)]
    in_row: list[int] = []
    for (_, linked), run in groupby(blocks, lambda b: (b.region, b.linked >= LINKED)):
        n = len(list(run))
        in_row += [n if linked else 0] * n
    said = Counter()
    for b in blocks:
        said[b.region] += b.words * (1 - b.linked)
    better = {region: sum(n for other, n in said.items() if other > region) for region in said}
    return [(b.region, in_row[i], better[b.region], *own[i + 1], *own[i], *own[i + 2]) for i, b in enumerate(blocks)]


def grow(rows: np.ndarray, main: np.ndarray) -> tuple | bool:
    """A decision tree ``(feature, limit, up to the limit, above it)`` with pure leaves, split by Gini impurity."""
    if main.all() or not main.any():
        return bool(main[0])
    best = None
    for k in range(rows.shape[1]):
        values = np.unique(rows[:, k])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, k] <= limit
            impurity = sum(part.sum() * part_main.mean() * (1 - part_main.mean())
                           for part, part_main in ((low, main[low]), (~low, main[~low])))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, k, float(limit), low
    if best is None:
        return bool(main.mean() >= 0.5)
    _, k, limit, low = best
    return k, limit, grow(rows[low], main[low]), grow(rows[~low], main[~low])


@lru_cache(maxsize=4)
def trained_tree(labelled: str = LABELLED) -> tuple | bool:
    table = np.array([line.split() for line in labelled.strip().splitlines()], dtype=float)
    return grow(table[:, :-1], table[:, -1] == 1)


def is_main(tree: tuple | bool, row: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def main_text(page: str | None, labelled: str = LABELLED) -> str:
    """The page's main blocks joined by line feeds."""
    blocks, tree = text_blocks(page), trained_tree(labelled)
    return "\n".join(b.text for b, row in zip(blocks, features(blocks)) if is_main(tree, row))


def extract_text(page: Column, labelled: str = LABELLED) -> Column:
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, labelled) for p in pages], dtype=object)

    return extracted(page)


def extract_pages(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole page in ``text`` and its length in ``n_chars``.

    Null, empty and text-free pages give an empty text; repeated rows stay;
    columns with the new names are replaced.
    """
    return pages.withColumn(text, extract_text(F.col(page))).withColumn("n_chars", F.length(text).cast("long"))
