"""Main text of web pages by wrappers inferred for each host.

Pages of a host come from few templates.  A wrapper is a regular expression
over page tokens without alternatives: tags, text slots, repeated groups and
optional groups.  It is inferred by aligning sample pages one after another;
where they differ, the tokens become optional, and neighbouring equal runs
become a repeated group.  All pages are then aligned with it and their texts
counted by slot.  A text that most pages with a slot have there belongs to the
template, and so do links alone.

A page is aligned with its host's wrapper, and its article is what remains
without template slots and without regions that are marked as menus, headers,
footers, sidebars, notices, adverts, forms or comments.  Article elements are
one more sign: text outside them goes if one of them outweighs it, and those
that only point to other pages go if the rest of the page outweighs them.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_library
from rivulet.sources.tables import read_table

#: Pages of each host that its wrapper is inferred from, as an expected number.
SAMPLE = 24
#: Longest run of tokens that is looked for as a repeated group.
LONGEST_GROUP = 8
#: Largest table of hosts that is sent to every task.
SENT_BYTES = 32 << 20
#: Distinct pages that must have a text in a slot before it counts as fixed.
LEAST_PAGES = 4

# every alternative runs to its end or to the end of the page, and never goes
# back, so that broken markup takes no longer than other markup
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|select|svg|iframe)\b[^>]*+(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Tags inside a block.
INLINE = set("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strong "
             "strike sub sup time tt u var wbr".split())
#: Tags without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never part of an article.
OUTSIDE = set("head nav footer aside form button menu dialog".split())
#: Words in class, id or role that mark a region as no part of an article.
#: Inside an article, a name marks only if all its words are of these.
MARKED = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
             "disqus footer form masthead menu nav navbar navigation newsletter notice popup promo related replies search share "
             "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those of them whose regions often hold article elements of their own.
BESIDE = set("ad ads advert adverts advertisement comment comments disqus promo related replies sponsor sponsored".split())


class _Element(NamedTuple):
    """An open element: its innermost region that may be no part of the
    article, its article element (0: none), and whether it is in a heading."""
    name: str
    region: int
    article: int
    heading: bool


def tokens(html: str) -> tuple[list[str], list[str], list[int]]:
    """Block tags and text slots of a page, and for each slot its text and its
    article element.  A slot is ``#marked`` in a marked region, ``#article`` in
    an article element, ``#link`` if all of it is linked, and else ``#text``.
    So is a linked heading that no other text stands before.
    Article elements count from 1, and 0 is none; the number of a teaser, whose
    heading is a link and which is not alone on its page, is negative.

    A region whose mark a layout may carry as well, such as ``has-sidebar`` or
    a form around the page, marks nothing if it holds the article and most of
    the page's text."""
    keys: list[str] = []
    texts: list[str] = []
    slots: list[tuple[int, _Element, bool]] = []  # place in keys, element, whether not all is linked
    # regions in page order, 0 being the page: the one around, what must be in
    # it to lift its mark, and what is in it
    around, needs, holds = [0], [0], [0]
    root = _Element("", 0, 0, False)
    stack = [root]
    opened: Counter[str] = Counter()
    skipped: Counter[str] | None = None  # elements open in an inline element that is left out
    held: list[str] = []
    at, link, plain, number = 0, False, False, 0

    def flush() -> None:
        nonlocal plain
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            slots.append((len(keys), stack[-1], plain))
            keys.append("#text")
            texts.append(text)
        plain = False

    def add(piece: str) -> None:
        nonlocal plain
        if piece and skipped is None:
            held.append(unescape(piece) if "&" in piece else piece)
            plain = plain or not link and not piece.isspace()

    for m in _TOKEN.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        name = m["name"]
        if name is None:
            continue
        name, close = name.lower(), bool(m["close"])
        if skipped is not None:
            if not close:
                skipped[name] += name not in VOID
                continue
            inside = skipped[name] > 0
            skipped[name] -= inside
            if inside and skipped.total():
                continue
            skipped = None
            if inside:
                continue
        top = stack[-1]
        if name in INLINE:
            if name == "a":
                link = not close
            elif name == "br":
                held.append(" ")
            if not close and name not in VOID and _mark(name, m["rest"], top.article > 0):
                skipped, link = Counter([name]), False
            continue
        flush()
        if close:
            keys.append(f"</{name}>")
            while opened[name]:
                opened[stack[-1].name] -= 1
                if stack.pop().name == name:
                    break
            continue
        keys.append(f"<{name}>")
        if name in VOID:
            continue
        if name == "p" == top.name:
            opened["p"] -= 1
            stack.pop()
            top = stack[-1]
        region, article = top.region, top.article
        if name in ("article", "main", "h1"):
            holds[region] = max(holds[region], 1 if name == "article" else 2)
        need = _mark(name, m["rest"], article > 0)
        if need:
            around.append(region)
            needs.append(need)
            holds.append(0)
            region = len(around) - 1
        if name in ("article", "main"):
            number += 1
            article = number
        stack.append(_Element(name, region, article, top.heading or name in HEADINGS))
        opened[name] += 1
    add(html[at:])
    flush()

    marked = _marked_regions(around, needs, holds, [(e.region, len(t)) for (_, e, free), t in zip(slots, texts, strict=True) if free])
    teasers, begun = set(), False
    for place, element, free in slots:
        if marked[element.region]:
            keys[place] = "#marked"
        elif element.article:
            keys[place] = "#article"
            if element.heading and not free:
                teasers.add(element.article)
        elif not free and (begun or not element.heading):
            keys[place] = "#link"
        begun = begun or free and not marked[element.region]
    articles = [e.article for _, e, _ in slots]
    if len({a for a, (_, e, _) in zip(articles, slots, strict=True) if a and not marked[e.region]}) < 2:
        teasers.clear()
    return keys, texts, [-a if a in teasers else a for a in articles]


def _marked_regions(around: list[int], needs: list[int], holds: list[int], texts: list[tuple[int, int]]) -> list[bool]:
    """Which regions are no part of the article, given region and length of
    each text.  Regions come after those around them."""
    last = range(len(around) - 1, 0, -1)
    for r in last:
        holds[around[r]] = max(holds[around[r]], holds[r])
    firm = [False] * len(around)
    for r in range(1, len(around)):
        firm[r] = firm[around[r]] or holds[r] < needs[r]
    sizes = [0] * len(around)
    for r, n in texts:
        sizes[r] += 0 if firm[r] else n
    for r in last:
        sizes[around[r]] += sizes[r]
    marked = [False] * len(around)
    for r in range(1, len(around)):
        marked[r] = marked[around[r]] or firm[r] or 2 * sizes[r] <= sizes[0]
    return marked


def _mark(name: str, rest: str, inside: bool) -> int:
    """Whether an element is no part of an article: 0 if it may be one, 1 or 2
    if it is none unless it holds an article element or the page's main
    heading, 3 if it is none at all.  A header is, ``inside`` an article.
    Ids of headings and sections are often made from their titles, so they say
    nothing about a heading, nor about a section inside an article."""
    if name == "form":
        return 1
    if name in OUTSIDE or name == "header" and not inside:
        return 3
    need = 0
    if not rest or name in ("html", "body", "article", "main"):
        return need
    for kind, value in _MARKS.findall(rest):
        own_id = kind.lower() == "id"
        if own_id and (name in HEADINGS or name == "section" and inside):
            continue
        enough = all if inside or own_id and name == "section" else any
        for mark in value.strip("\"'").lower().split():
            found = re.findall("[a-z]+", mark)
            if found and enough(w in MARKED for w in found):
                need = max(need, 1 if BESIDE.isdisjoint(found) else 2)
    return need


@lru_cache(4096)
def grouped(keys: tuple[str, ...]) -> tuple[tuple[str, ...], tuple[int, ...]]:
    """``keys`` with neighbouring equal runs made one repeated group, and for
    each key the place that it has in the result."""
    out: list[str] = []
    places: list[int] = []
    k = 0
    while k < len(keys):
        for size in range(1, LONGEST_GROUP + 1):
            run = keys[k:k + size]
            if keys[k + size:k + 2 * size] == run and any(x[0] == "#" for x in run):
                first = len(out)
                out += run
                while keys[k:k + size] == run:
                    places += range(first, first + size)
                    k += size
                break
        else:
            places.append(len(out))
            out.append(keys[k])
            k += 1
    return tuple(out), tuple(places)


def align(wrapper: list[str], page: tuple[str, ...]) -> list[tuple[str, int, int, int, int]]:
    return SequenceMatcher(None, wrapper, page, autojunk=False).get_opcodes()


def infer(pages: Iterable[str]) -> dict[str, list]:
    """A wrapper: its ``keys``, and on how many pages each was (fewer than all:
    optional)."""
    keys: list[str] = []
    seen: list[int] = []
    for html in pages:
        page = grouped(tuple(tokens(html)[0]))[0]
        new: tuple[list, list] = ([], [])
        for kind, a, b, c, d in align(keys, page):
            new[0].extend(keys[a:b])
            new[1].extend(n + (kind == "equal") for n in seen[a:b])
            if kind != "equal":
                new[0].extend(page[c:d])
                new[1].extend([1] * (d - c))
        keys, seen = new
    return {"keys": keys, "seen": seen}


def _number(*parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


@lru_cache(1024)
def _loaded(wrapper: str) -> list[str]:
    return json.loads(wrapper)["keys"]


@lru_cache(8192)
def free_slots(wrapper: str | None, keys: tuple[str, ...]) -> tuple[int | None, ...]:
    """For each text slot of a page its number, or null if it is marked or a
    link.  Slots that the wrapper lacks are told apart by the tokens around."""
    page, places = grouped(keys)
    names = [_number(page[max(k - 4, 0):k + 3]) for k in range(len(page))]
    for kind, a, b, c, _ in align(_loaded(wrapper), page) if wrapper else ():
        if kind == "equal":
            names[c:c + b - a] = range(a, b)
    return tuple(None if k in ("#marked", "#link") else names[p] for p, k in zip(places, keys, strict=True) if k[0] == "#")


def slot_texts(html: str, wrapper: str | None) -> tuple[int, int, set[tuple[int, int]]]:
    """A number for all free text of a page, which copies share, one for its
    title and main headings, which near copies share too, and the pairs of slot
    and text in it.  Text 0 stands for any."""
    keys, texts, _ = tokens(html)
    free = [(slot, text) for slot, text in zip(free_slots(wrapper, tuple(keys)), texts, strict=True) if slot is not None]
    before = [keys[k - 1] if k else "" for k, key in enumerate(keys) if key[0] == "#"]
    lower = html.lower()
    start = lower.find("<title")
    title = lower[start:lower.find("</title", start)] if start >= 0 else ""
    return (_number(*(t for _, t in free)), _number(title, *(t for t, b in zip(texts, before, strict=True) if b == "<h1>")),
            {(s, _number(t)) for s, t in free} | {(s, 0) for s, _ in free})


def extract(html: str | None, wrapper: str | None, fixed: Mapping[tuple[int, int], bool] | None = None) -> str:
    """The article of a page, a line for each block, without the ``fixed``
    pairs of slot and text.  Those that are not sure stay if they outweigh the
    rest of the page: it is a near copy of others then."""
    keys, texts, articles = tokens(html or "")
    slots = free_slots(wrapper, tuple(keys))
    found = [(t, a, fixed.get((slot, _number(t))) if fixed else None) for t, a, slot in zip(texts, articles, slots, strict=True) if slot is not None]
    unsure, rest = (sum(len(t) for t, _, sure in found if sure is kind) for kind in (False, None))
    free = [(t, a) for t, a, sure in found if sure is None or sure is False and unsure > rest]
    sizes = {0: 0}
    for text, article in free:
        sizes[article] = sizes.get(article, 0) + len(text)
    teasers = {a for a in sizes if a < 0}
    longest = max((n for a, n in sizes.items() if a > 0), default=0)
    left_out = {0} if longest >= sizes[0] else set()
    if max((sizes[a] for a in teasers), default=0) < sum(n for a, n in sizes.items() if a >= 0):
        left_out |= teasers
    return "\n".join(t for t, a in free if a not in left_out)


def _sent_if_small(table: DataFrame, size: Column) -> DataFrame:
    """``table``, marked to be sent to every task if its measured size allows,
    so that pages need not be shuffled."""
    total = table.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(table) if total <= SENT_BYTES else table


def fixed_texts(pages: DataFrame) -> DataFrame:
    """For each ``host`` the pairs of slot and text that belong to its template:
    those on most of the distinct pages that have the slot.  They are ``sure``
    if the pages have different titles or main headings.  ``pages`` has
    ``host``, ``html`` and ``wrapper``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, slot, text, page, head) for host, html, wrapper in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for page, head, pairs in [slot_texts(html, wrapper)] for slot, text in pairs]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] + [pa.int64()] * 4, strict=True)],
                                             ["host", "slot", "text", "page", "head"])

    counts = (pages.select("host", "html", "wrapper").mapInArrow(run, "host string, slot long, text long, page long, head long")
              .groupBy("host", "slot", "text", "page").agg(F.min("head").alias("low"), F.max("head").alias("high"))
              .groupBy("host", "slot", "text").agg(F.count("*").alias("count"), (F.min("low") < F.max("high")).alias("sure"))
              .where(F.col("count") >= LEAST_PAGES).checkpoint())
    slots = counts.where("text = 0").select("host", "slot", F.col("count").alias("pages"))
    return (counts.where("text <> 0").join(slots, ["host", "slot"]).where("2 * count > pages")
            .groupBy("host").agg(F.collect_list(F.struct("slot", "text", "sure")).alias("fixed")).checkpoint())


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``
    (``page_id``, ``url``, ``html``).  A null html gives an empty text; pages
    without a host share a wrapper."""
    ship_library(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", "^[^/]*//([^/?#]+)", 1)), F.lit("")).alias("host"))
    share = pages.groupBy("host").agg((F.lit(1_000_000 * SAMPLE) / F.count("*")).alias("share")).checkpoint()
    drawn = (pages.where("html is not null").withColumn("draw", F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)))
             .join(_sent_if_small(share, F.length("host") + 8), "host").where("draw < share").select("host", "draw", "html"))

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        found = infer(frame.sort_values(["draw", "html"])["html"])
        return pd.DataFrame({"host": frame["host"].iloc[:1], "wrapper": [json.dumps(found)]})

    wrappers = drawn.groupBy("host").applyInPandas(learn, "host string, wrapper string").checkpoint()
    wrappers = _sent_if_small(wrappers, F.length("host") + F.length("wrapper"))
    fixed = fixed_texts(pages.where("html is not null").join(wrappers, "host"))
    fixed = _sent_if_small(fixed, F.length("host") + 17 * F.size("fixed"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, wrapper, pairs in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True):
                texts.append(extract(html, wrapper, {(p["slot"], p["text"]): p["sure"] for p in pairs or ()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.join(wrappers, "host", "left").join(fixed, "host", "left").select("page_id", "url", "html", "wrapper", "fixed")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all ``pages``."""
    return main_text(read_table(spark, base, "pages"))
