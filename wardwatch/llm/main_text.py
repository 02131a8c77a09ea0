"""The main text of web pages, by a vote of the pages of each host.

Every page proposes the containers that hold its running text, named by a general path of
tags and classes. The pages of a host vote, weighted by how much of a page's text a container
holds, and the winning path is extracted from all of them. A page that has no such container
uses its own best one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.common import arrow_rows, quoted, stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|button|title)\b"
    r"[^>]*+(?:>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|</?[a-z][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=>\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("html body main article section div td center".split())
ARTICLES = frozenset(("main", "article"))
# Elements whose text is never part of an article.
ASIDE = frozenset("nav aside footer form menu head dialog".split())
# Reader comments, by the words of a class, id or role.
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
# Words that name other things beside the article. Themes also use them for wrappers around it.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs"
    " consent cookie cookies footer legal masthead menu modal nav navbar navigation newsletter"
    " notice notices pagination popup promo promoted promotion related share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
# A name with one of these tells what the page has elsewhere, as in "has-sidebar".
SETTING_WORDS = frozenset("has have with without no not enabled disabled open closed on off".split())
# An opening tag ends an open element of the same group.
CLOSES = {"p": ("p",), "li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
CLOSES |= {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
# How much of a container's text counts for the container around it.
PASSED_UP = 0.9
# A page votes for this many of its containers; the winner of a host is among the best of most.
PROPOSALS = 3
# A part that is named like an aside is the article after all if the text outside it is no more
# than this share of its own.
LEFT_OUTSIDE = 0.1


@dataclass
class Container:
    path: str
    parent: int
    article: bool
    pieces: list[str] = field(default_factory=list)
    weight: float = 0.0


def _general(tag: str, names: str) -> str:
    """Tag and classes, without the numbers that differ from page to page."""
    words = sorted({re.sub(r"\d+", "#", w) for w in names.lower().split()})
    return ".".join([tag, *words])


@dataclass
class Doubt:
    """A part of the page that is named like something beside the article."""

    around: int
    size: int = 0
    article: bool = False


def _named_words(attributes: list[tuple[str, ...]]) -> set[str]:
    """The words in the names of an element, without those that only tell a setting."""
    words: set[str] = set()
    for kind, *values in attributes:
        if kind.lower() in ("class", "id", "role"):
            for name in "".join(values).lower().split():
                parts = set(re.split(r"[^a-z]+", name))
                if not parts & SETTING_WORDS:
                    words |= parts
    return words


def _is_hidden(attributes: list[tuple[str, ...]]) -> bool:
    for kind, *values in attributes:
        kind, value = kind.lower(), "".join(values)
        if kind == "hidden" or (kind == "aria-hidden" and value.lower() == "true"):
            return True
        if kind == "style" and _UNSEEN.search(value):
            return True
    return False


def _dropped(doubts: list[Doubt], total: int) -> list[bool]:
    """Which doubtful parts are left out, each with all that is in it."""
    for doubt in doubts[:0:-1]:
        doubts[doubt.around].size += doubt.size
        doubts[doubt.around].article |= doubt.article
    dropped = [False]
    for doubt in doubts[1:]:
        wrapper = doubt.article or total - doubt.size <= LEFT_OUTSIDE * doubt.size
        dropped.append(dropped[doubt.around] or not wrapper)
    return dropped


def containers(page: str) -> tuple[list[Container], list[tuple[int, str]]]:
    """The containers of a page, and its text pieces in order with the container of each.

    Pieces keep character references. Block tags and line breaks become spaces, inline tags
    nothing. Text outside articles (menus, footers, adverts, comments and so on) is left out.
    A part that is only named like such a thing stays if it holds the page's main element or
    nearly all text.
    """
    found = [Container("", -1, False)]
    doubts = [Doubt(0)]
    read: list[tuple[int, str, int, bool]] = []
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    at = 0

    def text(piece: str) -> None:
        _, place, aside, link, doubt = stack[-1]
        if piece and not aside:
            read.append((place, piece, doubt, link))
            if not piece.isspace():
                doubts[doubt].size += len(piece)

    for match in _MARKUP.finditer(page):
        text(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag not in INLINE:
            if tag or match["raw"]:
                text(" ")
        if not tag:
            continue
        if match["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if stack[depth][0] in CONTAINERS and tag not in CONTAINERS:
                    break
            continue
        if tag in VOID:
            continue
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in CLOSES.get(tag, ()):
                del stack[depth:]
                break
            if stack[depth][0] in CONTAINERS or stack[depth][0] in ("ul", "ol", "table", "dl"):
                break
        attributes = _ATTRIBUTE.findall(match["attributes"]) if match["attributes"] else []
        _, place, aside, link, doubt = stack[-1]
        inside = found[place].article
        if tag == "main" and not aside:
            doubts[doubt].article = True
        aside = aside or tag in ASIDE or (tag == "header" and not inside) or _is_hidden(attributes)
        # The page's own article is never beside itself; one within it can be a comment.
        if attributes and not aside and tag not in ("html", "body", "main") and (inside or tag != "article"):
            words = _named_words(attributes)
            aside = bool(words & COMMENT_WORDS)
            if words & ASIDE_WORDS:
                doubts.append(Doubt(doubt))
                doubt = len(doubts) - 1
        if tag in CONTAINERS and not aside:
            classes = " ".join("".join(v) for kind, *v in attributes if kind.lower() == "class")
            path = f"{found[place].path}/{_general(tag, classes)}"
            found.append(Container(path, place, inside or tag in ARTICLES))
            place = len(found) - 1
        stack.append((tag, place, aside, link or tag == "a", doubt))
    text(page[at:])

    total = sum(doubt.size for doubt in doubts)
    dropped, pieces = _dropped(doubts, total), []
    for place, piece, doubt, link in read:
        if not dropped[doubt]:
            pieces.append((place, piece))
            if not piece.isspace():
                found[place].weight += -len(piece) if link else len(piece)
    return found, pieces


def proposals(found: list[Container]) -> dict[str, float]:
    """The paths that hold most text, each with its share of the best one.

    Inside an article the whole article is proposed; elsewhere a container counts with most
    of what the containers in it hold.
    """
    weights = [c.weight for c in found]
    totals: dict[str, float] = {}
    for i in range(len(found) - 1, 0, -1):
        one = found[i]
        around = found[one.parent]
        if around.article:
            weights[one.parent] += weights[i]
            continue
        totals[one.path] = totals.get(one.path, 0.0) + weights[i]
        weights[one.parent] += PASSED_UP * max(0.0, weights[i])
    totals[""] = weights[0]
    best = sorted(((w, p) for p, w in totals.items() if w > 0), key=lambda x: (-x[0], x[1]))[:PROPOSALS]
    return {path: weight / best[0][0] for weight, path in best}


def extract(page: str, path: str | None) -> str:
    """The text of the containers with this path, or else of the page's best container."""
    found, pieces = containers(page)
    if path is None or all(c.path != path for c in found):
        path = next(iter(proposals(found)), "")
    chosen = [False] * len(found)
    for i, one in enumerate(found):
        chosen[i] = one.path == path or (one.parent >= 0 and chosen[one.parent])
    return " ".join(html.unescape("".join(t for i, t in pieces if chosen[i])).split())


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, paths, shares = [], [], []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for path, share in proposals(containers(page)[0]).items():
                hosts.append(host)
                paths.append(path)
                shares.append(share)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(shares, pa.float64())],
            ["host", "path", "share"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, urls, pages, paths = (batch.column(i) for i in range(4))
        texts = [extract(p or "", w) for p, w in zip(pages.to_pylist(), paths.to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [ids, urls, pa.array(texts, pa.string()), paths, pa.array([len(t) for t in texts], pa.int64())],
            ["id", "url", "text", "path", "n_chars"],
        )


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """The main text of every page: ``id_column``, ``url_column``, ``text``, ``n_chars``, ``path``.

    ``text`` has its character references decoded and single spaces for white space; it is
    empty for null, empty and textless pages. ``n_chars`` counts code points. ``path`` is the
    container the host agreed on, null where no page of the host has text.
    """
    rows = pages.select(
        quoted(id_column).alias("id"),
        quoted(url_column).cast("string").alias("url"),
        quoted(html_column).alias("html"),
        host_of(quoted(url_column)).alias("host"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    with arrow_rows(pages.sparkSession, 1000):
        votes = stored(
            rows.filter("html is not null")
            .select("host", "html")
            .mapInArrow(_propose, "host string, path string, share double")
            .groupBy("host", "path")
            .agg(F.sum("share").alias("votes")),
            "container-votes",
        )
    winners = stored(
        votes.groupBy("host").agg(
            F.max_by("path", F.struct(F.round("votes", 6), F.col("path"))).alias("path")
        ),
        "host-paths",
    )
    return (
        rows.join(winners, "host", "left")
        .select("id", "url", "html", "path")
        .mapInArrow(_extract, f"id {kind}, url string, text string, path string, n_chars long")
        .select(
            F.col("id").alias(id_column), F.col("url").alias(url_column), "text", "n_chars", "path"
        )
    )
