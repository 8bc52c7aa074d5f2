"""The main text of web pages, told from what surrounds it by markup and by neighbouring pages.

Pages of one site share their menus, notices and other surroundings, most of all
pages with similar addresses.  Each page is therefore compared with the nearest
one in the order of URL paths within its host: their text lines are aligned by a
longest common subsequence, and shared lines are deleted.

Two checks on the markup follow.  Surroundings that differ from page to page, such
as adverts, share no line; they are known by element and class name.  Lines inside
an ``article`` element stay even if shared: other articles may quote the same
passage, or the pages may be copies of each other.
"""

from __future__ import annotations

import re
from html import unescape
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.operators.ordered import last_before
from tidemark.runtime import ship_package

#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template title iframe object svg canvas audio video select textarea".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a line; all others do.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp
                      small span strike strong sub sup time tt u var wbr""".split())
#: Elements around the article.
AROUND = frozenset("nav header footer aside form menu dialog button fieldset".split())
#: Words in the class, id or role of elements around the article.
AROUND_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer header login masthead menu nav navbar navigation newsletter notice
    notices pager pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
#: Words that turn the others into a description of the layout, as in "no-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
#: Surroundings in which an article element is a comment or a teaser.
NESTED_WORDS = frozenset("comment comments disqus related".split())

TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*)|/)")
TAG_END = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
NAMES = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

OUTSIDE, MAIN, ARTICLE, SURROUNDING, NESTED = range(5)


def _kind(name: str, attributes: str, inside: int) -> int:
    """What a new element holds, if it is not just more of what it lies in."""
    if inside == NESTED or (inside == SURROUNDING and name not in ("article", "main")):
        return inside
    if name in ("article", "main"):
        return ARTICLE if name == "article" or inside == ARTICLE else MAIN
    if name in AROUND and not (name == "header" and inside == ARTICLE):
        return NESTED
    for key, *values in NAMES.findall(attributes) if attributes and name not in ("html", "body") else ():
        value = "".join(values)
        if key.lower() == "hidden":
            return NESTED
        if key.lower() == "itemprop":
            if value == "articleBody":
                return ARTICLE
            continue
        for token in value.split():
            words = {w.lower() for w in WORD.findall(token)}
            if words & AROUND_WORDS and not words & LAYOUT_WORDS and not (inside == ARTICLE and words == {"header"}):
                return NESTED if words & NESTED_WORDS else SURROUNDING
            if key.lower() == "role" and token == "main":
                return max(MAIN, inside)
    return inside


def text_lines(html: str) -> list[tuple[str, int]]:
    """The lines of a page in order, each with the kind of element it lies in.

    Unclosed and wrongly nested elements are read the way browsers do, roughly: an
    element ends with its own end tag or with that of an element around it.
    """
    lines, pieces, regions = [], [], []
    at, inside, quotes_close = 0, OUTSIDE, True

    def end_line() -> None:
        line = " ".join(unescape("".join(pieces)).split())
        if line:
            lines.append((line, inside))
        pieces.clear()

    while True:
        tag = TAG.search(html, at)
        pieces.append(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        if tag.group() == "<!--":
            at = html.find("-->", tag.start() + 2) + 3
            if at < 3:
                break
            continue
        # After a quote that never closes, tags end at the next bracket, so that no tail is read twice.
        stop = TAG_END.match(html, tag.end()) if quotes_close else None
        quotes_close = stop is not None
        at = stop.end() if stop else html.find(">", tag.end()) + 1
        if not at:
            break
        end, name, attributes = tag.group(1), (tag.group(2) or "").lower(), html[tag.end():at - 1]
        if not name:
            continue
        if name not in INLINE:
            end_line()
        elif name == "br":
            pieces.append(" ")
        if name in UNSEEN:
            if not end:
                close = re.compile(f"</{name}[^>]*>?", re.I).search(html, at)
                if not close:
                    break
                at = close.end()
            continue
        if end:
            depth = next((d for d in reversed(range(len(regions))) if regions[d][0] == name), None)
            if depth is not None:
                regions[depth][1] -= 1
                if not regions[depth][1]:
                    end_line()
                    inside = regions[depth][2]
                    del regions[depth:]
        elif name not in VOID:
            if regions and regions[-1][0] == "p" and name not in INLINE:
                inside = regions.pop()[2]
            kind = _kind(name, attributes, inside)
            if kind != inside:
                end_line()
                regions.append([name, 1, inside])
                inside = kind
            elif regions and regions[-1][0] == name:
                regions[-1][1] += 1
    end_line()
    return lines


def aligned(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence of two lists.

    Each row of the table of lengths is one integer whose zero bits are the places
    where the length grows.  Where the rows would take too much memory, the first
    list is halved and the second is cut where the halves match best.
    """
    same = set(a) & set(b)
    a, b = ([(i, x) for i, x in enumerate(side) if x in same] for side in (a, b))

    def rows(left: list, right: list, keep: bool) -> list[int]:
        places, full = {}, (1 << len(right)) - 1
        for j, (_, x) in enumerate(right):
            places[x] = places.get(x, 0) | 1 << j
        row, kept = full, []
        for _, x in left:
            met = row & places.get(x, 0)
            row = ((row + met) | (row - met)) & full
            if keep:
                kept.append(row)
        return kept if keep else [row]

    def lengths(left: list, right: list) -> np.ndarray:
        row = rows(left, right, False)[0].to_bytes(len(right) // 8 + 1, "little")
        return np.append(0, np.cumsum(np.unpackbits(np.frombuffer(row, np.uint8), bitorder="little")[:len(right)] == 0))

    def align(left: list, right: list) -> list[tuple[int, int]]:
        if len(left) > 1 and len(left) * len(right) > 1 << 29:
            half = len(left) // 2
            cut = int((lengths(left[:half], right) + lengths(left[half:][::-1], right[::-1])[::-1]).argmax())
            return align(left[:half], right[:cut]) + align(left[half:], right[cut:])
        table, i, j, pairs = rows(left, right, True), len(left), len(right), []
        while i and j:
            if table[i - 1] >> (j - 1) & 1:
                j -= 1
                continue
            i -= 1
            if not i or table[i - 1] >> (j - 1) & 1:
                j -= 1
                pairs.append((left[i][0], right[j][0]))
        return pairs[::-1]

    return align(a, b)


def main_text(lines: list[tuple[str, int]], shared=(), copied: float = 0.9) -> str:
    """Join the lines of the article, without those ``shared`` with a neighbouring page.

    Without an article element, shared lines go, unless they make up more than
    ``copied`` of the text: such pages are copies of each other.
    """
    body = max((kind for _, kind in lines if kind < SURROUNDING), default=OUTSIDE)
    own = [(i, line) for i, (line, kind) in enumerate(lines) if kind == body]
    if body != ARTICLE and len(shared):
        shared = set(shared)
        left = [(i, line) for i, line in own if i not in shared]
        if sum(len(line) for _, line in left) >= (1 - copied) * sum(len(line) for _, line in own):
            own = left
    return "\n".join(line for _, line in own)


def _line_digests(pages: pa.Array) -> pa.Array:
    rows = []
    for page in pages:
        lines = text_lines(page.as_py() or "")
        rows.append({"lines": [xxhash.xxh64_intdigest(line) - (1 << 63) for line, _ in lines],
                     "marked": any(kind == ARTICLE for _, kind in lines)})
    return pa.array(rows, pa.struct([("lines", pa.list_(pa.int64())), ("marked", pa.bool_())]))


def _shared(path: pa.Array, lines: pa.Array, other_path: pa.Array, other_lines: pa.Array) -> pa.Array:
    rows = []
    for p, a, q, b in zip(*(column.to_pylist() for column in (path, lines, other_path, other_lines))):
        pairs = aligned(a, b)
        rows.append({"near": len(commonprefix([p, q])), "own": [i for i, _ in pairs], "other": [j for _, j in pairs]})
    places = pa.list_(pa.int32())
    return pa.array(rows, pa.struct([("near", pa.int32()), ("own", places), ("other", places)]))


def _texts(pages: pa.Array, shared: pa.Array) -> pa.Array:
    return pa.array([main_text(text_lines(page.as_py() or ""), places.as_py() or ())
                     for page, places in zip(pages, shared)], pa.string())


def extract_text(spark: SparkSession, pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each in ``text``: its blocks, one a line.

    Character references are decoded, and white space inside a block becomes one
    space.  Null and empty pages, and pages with nothing but surroundings, get an
    empty text.  Equal pages of a host count as one when neighbours are sought, so
    they get equal texts; pages without a host have no neighbours.  A column
    ``text`` in ``pages`` is replaced.

    Only line digests are sorted, dealt into ranges of host and path, so a huge site
    is spread over many tasks.  What pages share is joined only to pages that it can
    change, those without an article element.
    """
    ship_package(spark)
    site = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)[^/?#]*([^?#]*)"
    host = F.lower(F.regexp_extract(url_col, site, 1))
    digest = F.sha2(F.col(html_col).cast("binary"), 256)
    read = F.arrow_udf(_line_digests, "lines array<bigint>, marked boolean").asNondeterministic()(F.col(html_col))
    known = pages.filter(F.length(host) > 0).select(
        host.alias("host"), digest.alias("page"), F.regexp_extract(url_col, site, 2).alias("path"), read.alias("read"))
    known = known.groupBy("host", "page").agg(F.min(F.struct("path", "read.lines", "read.marked")).alias("p"))
    known = known.select("host", "p.path", "page", "p.lines", "p.marked").filter(F.size("lines") > 0)
    neighbours = last_before(known, ["host", "path", "page"],
                             F.struct("host", "page", "path", "lines", "marked"), "other")
    compare = F.arrow_udf(_shared, "near int, own array<int>, other array<int>").asNondeterministic()
    pairs = neighbours.filter(F.col("host") == F.col("other.host")).select(
        "host", "page", "marked", "other",
        compare("path", "lines", "other.path", "other.lines").alias("s"))
    sides = F.explode(F.array(
        F.struct("page", "marked", "s.near", F.col("s.own").alias("shared")),
        F.struct("other.page", "other.marked", "s.near", F.col("s.other").alias("shared"))))
    nearest = (pairs.select("host", sides.alias("side")).filter(~F.col("side.marked"))
               .groupBy("host", F.col("side.page").alias("page"))
               .agg(F.max(F.struct("side.near", "side.shared")).alias("n"))
               .filter(F.size("n.shared") > 0)
               .select(F.col("host").alias("__host"), F.col("page").alias("__page"), F.col("n.shared").alias("__shared")))
    nearest = stored(spark, nearest, "shared-lines")
    kept = [F.col(f"`{c}`") for c in pages.columns if c != "text"]
    matched = pages.join(nearest, (host == F.col("__host")) & (digest == F.col("__page")), "left")
    text = F.arrow_udf(_texts, "string").asNondeterministic()(F.col(html_col), F.col("__shared"))
    return matched.select(*kept, text.alias("text"))
