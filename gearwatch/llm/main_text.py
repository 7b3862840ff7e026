"""The main text of web pages, from the element paths that a host's pages agree on.

Pages of one host share a layout, so what holds the article on most of them holds it on
the short or broken ones too.  Each page first votes for the element that holds most of
its text, by the tags and classes that lead to it.  A second pass then takes the text
from the elements at the paths that won on the page's host.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from gearwatch.session import new_run_dir, read_input

#: A page's vote goes to the innermost element with at least this share of its text.
MOST_TEXT = 0.75
#: Paths with at least this share of a host's votes are tried, the most frequent first.
LEAST_VOTES = 0.05

#: Comments, tags with their attributes, and other markup.  A tag that never ends takes the rest of the page.
MARKUP = re.compile(
    r"<!--(?:.*?--\s*>|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"?|'[^']*+'?)?)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
#: Elements that can hold an article; an open paragraph or list item outside them isn't closed by one inside.
HOLDERS = {"html", "body", "main", "article", "section", "div", "td", "center", "blockquote"}
SCOPES = HOLDERS | {"ul", "ol", "dl", "table", "nav", "aside", "header", "footer", "form"}
ENDED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements, and parts of class names, ids and roles, that mark what isn't part of an article.
ASIDE_TAGS = RAW | {"head", "nav", "footer", "aside", "form", "noscript", "template", "select", "button", "svg", "dialog", "object", "canvas"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
               "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}


class Page:
    """A page's elements, each with its path and parent, and its blocks of text."""

    def __init__(self, html: str):
        self.parents, self.tags, self.paths, self.aside = [-1], [""], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []
        self.open, self.count = [0], Counter()
        self.pieces, self.owner, self.linked = [], 0, 0
        at, size = 0, len(html)
        while at < size:
            tag = MARKUP.search(html, at)
            self._text(html[at:tag.start() if tag else size])
            if tag is None:
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if tag[1]:
                self._end(name)
            elif name in INLINE and name in VOID:
                self.pieces.append(" " if name == "br" else "")
            else:
                self._start(name, tag[3])
                if name in RAW:
                    end = re.compile(f"</{name}", re.I).search(html, at)
                    at = end.start() if end else size
        self._finish_block()

    def _text(self, text: str) -> None:
        if text:
            if not self.pieces:
                self.owner = self.open[-1]
            self.pieces.append(text)
            if self.count["a"]:
                self.linked += len(text)

    def _finish_block(self) -> None:
        if self.pieces:
            text = " ".join(unescape("".join(self.pieces)).split())
            if text:
                self.blocks.append((self.owner, text, max(0, len(text) - self.linked)))
        self.pieces, self.linked = [], 0

    def _close(self, depth: int) -> None:
        """Close the elements from this place of the open ones on."""
        self.count.subtract(self.tags[e] for e in self.open[depth:])
        del self.open[depth:]

    def _innermost(self, names: set, within: set) -> int:
        """The place of the innermost open element with one of the names, not looking out of ``within``; 0 if none."""
        if any(self.count[n] for n in names):
            for depth in range(len(self.open) - 1, 0, -1):
                tag = self.tags[self.open[depth]]
                if tag in names:
                    return depth
                if tag in within:
                    break
        return 0

    def _start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self._finish_block()
            ended = self._innermost(ENDED_BY_NEXT.get(name, {"p"}), SCOPES)
            if ended:
                self._close(ended)
        parent = self.open[-1]
        named = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMES.finditer(attributes)] if "=" in attributes else []
        classes = sorted(c for kind, value in named if kind == "class" for c in value.split() if not any(map(str.isdigit, c)))
        self.parents.append(parent)
        self.tags.append(name)
        self.paths.append(xxhash.xxh3_64_intdigest(" ".join([name, *classes]), self.paths[parent]) if name not in INLINE else self.paths[parent])
        self.aside.append(self.aside[parent] or self._is_aside(name, named))
        if name not in VOID:
            self.open.append(len(self.tags) - 1)
            self.count[name] += 1

    def _is_aside(self, name: str, named: list) -> bool:
        if name in ASIDE_TAGS:
            return True
        if name in ("html", "body", "main") or (name == "article" and not self.count["article"]):
            return False
        inside = self.count["article"] or self.count["main"]
        parts = {p.lower() for _, value in named for p in NAME_PARTS.findall(value)}
        return not parts.isdisjoint(ASIDE_NAMES) or (not inside and (name == "header" or "header" in parts))

    def _end(self, name: str) -> None:
        if name not in INLINE:
            self._finish_block()
        if self.count[name]:
            depth = self._innermost({name}, SCOPES if name in INLINE else set())
            if depth:
                self._close(depth)

    def favourite(self) -> int | None:
        """The path of the innermost element with most of the page's own text, or of the article around it."""
        sizes = [0] * len(self.tags)
        for owner, _, size in self.blocks:
            if not self.aside[owner]:
                sizes[owner] += size
        for e in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[e]] += sizes[e]
        if not sizes[0]:
            return None
        best = max((e for e, size in enumerate(sizes) if size >= MOST_TEXT * sizes[0] and self.tags[e] in HOLDERS), default=0)
        around = best
        while around and self.tags[around] != "article":
            around = self.parents[around]
        return self.paths[around or best]

    def text(self, paths: list[int]) -> str:
        """The blocks inside the elements at the first of the paths that the page has; else at its favourite path."""
        own = set(self.paths)
        path = next((p for p in paths if p in own), None)
        if path is None:
            path = self.favourite()
        inside = [False] * len(self.tags)
        for e in range(len(inside)):
            inside[e] = self.paths[e] == path or (e > 0 and inside[self.parents[e]])
        return "\n".join(text for owner, text, _ in self.blocks if inside[owner] and not self.aside[owner])


def votes(batches):
    """How many of a batch's pages favour each path of their host."""
    for batch in batches:
        found = Counter()
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            path = Page(html or "").favourite()
            if path is not None:
                found[host, path - (1 << 63)] += 1
        yield pa.RecordBatch.from_pylist([{"host": h, "path": p, "votes": n} for (h, p), n in found.items()],
                                         pa.schema([("host", pa.string()), ("path", pa.int64()), ("votes", pa.int64())]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text`` and its length ``n_chars``; ``url`` tells the host.

    The text is the article without menus, page headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments: one line per block, with single blanks inside.  Pages without a host
    are taken as one host's.  A null or empty page, or one without text, gives an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    counted = pages.select(host.alias("host"), "html").mapInArrow(votes, "host string, path long, votes long").groupBy("host", "path").agg(
        F.sum("votes").alias("votes"))
    # A path needs a share of the votes, so a host has few of them, however many pages it has.
    totals = counted.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    winners = counted.join(totals, "host").where(F.col("votes") >= LEAST_VOTES * F.col("all_votes")).groupBy(F.col("host").alias("_host")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))["path"].alias("_paths"))
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    # As a written table their size is known: Spark sends it to every task if it is small, and only else deals out the pages by host.
    folder = new_run_dir(pages.sparkSession, "host-paths")
    winners.write.parquet(folder)
    winners = pages.sparkSession.read.parquet(folder)
    matched = pages.select(*kept, F.col("html").alias("_html"), host.alias("_host")).join(winners, "_host", "left").select(*kept, "_html", "_paths")
    schema = T.StructType([*matched.schema.fields[:len(kept)], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches):
        for batch in batches:
            texts = [Page(html or "").text([p + (1 << 63) for p in paths or []])
                     for html, paths in zip(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(texts, type=to_arrow_type(T.StringType())),
                                              pa.array([len(t) for t in texts], type=pa.int64())], names=[f.name for f in schema])

    return matched.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_input(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
