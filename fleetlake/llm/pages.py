"""Extract the main text of web pages.

Pages of one host are ordered by URL path, and each is paired with the neighbour whose path agrees
with its own the longest. The text lines of both are aligned by their longest common subsequence;
lines that both have are the site's frame and are deleted. Markup that names its purpose helps: an
article's own lines are never taken for the frame, since two articles may quote the same passage,
and elements for navigation, adverts, forms and the like never count as text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import map_texts, pieces

#: Comments, hidden elements and tags. A quote delimits a value only right after the equals sign.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
_FRAME = frozenset(
    "head nav header footer aside form button select menu dialog iframe object svg".split()
)
_MAIN = frozenset(("article", "main"))
_WHOLE_PAGE = frozenset(("html", "body"))
_NAMES = re.compile(
    r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE
)
_PURPOSES = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|disqus|footer|header|login|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related"
    r"|repl(?:y|ies)|search|share|sidebar|social|sponsored|subscribe|toolbar|widget)"
)
#: Whole names of classes, ids and roles that tell the purpose of a part outside the text. Words for
#: place and shape may stand around the purpose: ``site-header`` is a header, ``no-sidebar`` no sidebar.
_PURPOSE = re.compile(
    r"(?:(?:article|blog|bottom|desktop|div|entry|global|left|main|mobile|page|post|primary|right"
    rf"|secondary|site|sticky|top) )*{_PURPOSES}(?: (?:{_PURPOSES}|area|bar|block|body|bottom|box|buttons?"
    r"|container|form|icons?|inner|items?|left|links?|list|panel|posts|right|section|slot|text|thread"
    r"|top|unit|wrap|wrapper))*"
)


@lru_cache(10_000)
def _has_purpose(attributes: str) -> bool:
    """Whether a class, id or role names a purpose outside the text."""
    names = " ".join(map("".join, _NAMES.findall(attributes))).lower().split()
    return any(_PURPOSE.fullmatch(" ".join(re.findall(r"[^\W\d_]+", name))) for name in names)


def _is_frame(name: str, attributes: str) -> bool:
    """Whether an element is set apart from the text. Of articles only comments are."""
    if name == "article":
        return "comment" in attributes.lower() and _has_purpose(attributes)
    if name in _MAIN or name in _WHOLE_PAGE or name in _VOID:
        return False
    return name in _FRAME or bool(attributes) and _has_purpose(attributes)


def _around(tokens: list[re.Match], wanted: str) -> set[int]:
    """Where the elements begin that are set apart and hold a ``wanted`` element."""
    opened = defaultdict(list)
    found, seen = set(), 0

    def close(name: str) -> None:
        start, before = opened[name].pop()
        if start is not None and seen > before:
            found.add(start)

    for token in tokens:
        name = (token[3] or "").lower()
        if not name or name in _VOID:
            continue
        if token[2]:
            if opened[name]:
                close(name)
            continue
        frame = _is_frame(name, token[4])
        seen += name == wanted and not frame
        opened[name].append((token.start() if frame and name not in _MAIN else None, seen))
    for name, left in opened.items():
        while left:
            close(name)
    return found


def page_lines(page: str) -> list[tuple[str, bool, bool]]:
    """The text blocks of a page in order: text, whether it is in an article or main element, and
    whether it is in a part that markup sets apart from the text.

    A part that holds the main element is never set apart. Nor is one that holds an article, if no
    article lies elsewhere and those in such parts have more text than the rest of the page: teasers
    in a sidebar stay out, and an article keeps its place whatever its surroundings are called."""
    tokens = list(_TOKEN.finditer(page))
    names = {(token[3] or "").lower() for token in tokens}
    kept = _around(tokens, "main") if "main" in names else set()
    lines = _lines(page, tokens, kept)
    if "article" in names and not any(main and not frame for _, main, frame in lines):
        if around := _around(tokens, "article"):
            opened = _lines(page, tokens, kept | around)
            inside = sum(len(text) for text, main, frame in opened if main and not frame)
            if inside > sum(len(text) for text, _, frame in lines if not frame):
                return opened
    return lines


def _lines(page: str, tokens: list[re.Match], kept: set[int]) -> list[tuple[str, bool, bool]]:
    """The text blocks if the elements that begin at ``kept`` are not set apart."""
    out: list[tuple[str, bool, bool]] = []
    block: list[str] = []
    open_main, frame, nested, at = 0, "", 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            out.append((text, open_main > 0, bool(frame)))
        block.clear()

    for token in tokens:
        block.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in _INLINE and not (token[4] and _has_purpose(token[4])):
            if not frame or name != frame:
                continue
        ends = bool(token[2])
        if name not in _INLINE:
            close()
        if frame:
            if name == frame:
                nested += -1 if ends else 1
                if not nested:
                    close()
                    frame = ""
        elif not ends and token.start() not in kept and _is_frame(name, token[4]):
            close()
            frame, nested = name, 1
            continue
        if name in _MAIN and not frame:
            open_main = max(open_main + (-1 if ends else 1), 0)
    block.append(page[at:])
    close()
    return out


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both lists."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    tops: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(tops, j)
            chain = (i, chains[k - 1] if k else None)
            tops[k : k + 1], chains[k : k + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(lines: list[tuple[str, bool, bool]], other: list[tuple[str, bool, bool]]) -> str:
    """The lines that are not shared with the paired page, or belong to the article."""
    texts = [x[0] for x in lines]
    shared = common_lines(texts, [x[0] for x in other])
    if len(shared) == len(lines):  # a copy of the page says nothing about the frame
        shared = set()
    has_main = any(main and not frame for _, main, frame in lines)
    return " ".join(
        text
        for i, (text, main, frame) in enumerate(lines)
        if not frame and (main if has_main else i not in shared)
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url`` and ``text`` (the main text) of every page.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space. Null and empty pages, and those without an article, give an empty text.
    Pages without a URL, or alone on their host, have no pair: only their markup decides. So it is
    for pages whose pair is an exact copy. Pages are spread by ranges of host and path, so a large
    site is shared by many tasks; a page at the edge of a range is paired within it.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://[^/?#]*([^?#]*)", 1)
    keys = ["host", "path", "page_id"]
    ordered = pages.select("page_id", "url", host.alias("host"), path.alias("path"), "html")
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
    kind = pages.schema["page_id"].dataType.simpleString()
    kind_url = pages.schema["url"].dataType.simpleString()
    return map_texts(ordered, _extract, f"page_id {kind}, url {kind_url}, text string")


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page waits for the next one, to choose the nearer of its two neighbours."""
    last = None  # the page before the waiting one
    waiting = None
    for batch in pieces(batches, "html"):
        done = []
        for page_id, url, host, path, page in zip(*(c.to_pylist() for c in batch.columns)):
            new = (page_id, url, host, path, page_lines(page or ""))
            if waiting:
                done.append(_row(waiting, last, new))
            last, waiting = waiting, new
        yield _batch(done, batch)
    if waiting:
        yield _batch([_row(waiting, last, None)], batch)


def _row(page: tuple, before: tuple | None, after: tuple | None) -> tuple:
    near = [x for x in (before, after) if x and x[2] and x[2] == page[2]]
    pair = max(near, key=lambda x: len(commonprefix([x[3], page[3]])), default=None)
    return page[0], page[1], main_text(page[4], pair[4] if pair else [])


def _batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    kinds = [like.schema.field("page_id").type, like.schema.field("url").type, pa.string()]
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), kind) for c, kind in zip(columns, kinds)], ["page_id", "url", "text"]
    )


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page its main text and the number of its characters."""
    return extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))
