"""Main text of web pages, by paths that the pages of a host agree on.

Every page is cut into containers, named by the tags and classes leading to them with
numbers removed.  Each page votes for the container that holds its article; the votes are
counted per host, and the pages are extracted again with their host's winning path.  A
page that would lose text by it is laid out differently and uses its own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import map_slices, stored
from rivulet.session import read_export

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?/][^>]*>""", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Tags that end a block of text without holding others.
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote figcaption caption hr address".split())
#: Tags that group blocks.
_CONTAINERS = frozenset("html body main article section div table tbody thead ul ol dl figure center td "
                        "nav header footer aside form menu dialog head button".split())
_NOT_TEXT = frozenset("nav header footer aside menu dialog head button".split())
#: Tags that hold the page or its article, whatever their classes mention.
_ALWAYS_TEXT = frozenset("html body main article".split())
_SIDE = (r"(?:ads?|ads?[_-](?:container|wrapper)|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|"
         r"header|footer|comments?|respond|replies|cookies?|consent|notice|popup|modal|subscribe|newsletter|share|"
         r"sharing|social|related|recommended|widget|pagination|pager|toolbar|login|search|skip)")
#: Whole names of side parts, such as "sidebar" or "share-buttons", but not "has-sidebar" or "comments-open".
_NOT_TEXT_NAMES = re.compile(
    rf"(?<!\S){_SIDE}(?:[_-]+(?:{_SIDE}|\d+|area|articles?|bar|box|buttons?|form|icons?|links?|list|posts?|section|"
    r"signup|slot|unit))*(?!\S)", re.IGNORECASE)

#: Elements that only a form around a whole page or article holds.
_PAGE_PARTS = frozenset("main article h1".split())

#: Share of a text that counts as nearly all of it.
NEARLY_ALL = 0.9


@dataclass
class _Open:
    """An open container: its tag, path, whether its text counts, and the number of the form it is in."""

    tag: str
    path: str
    text: bool
    form: int = 0


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(container path, text) of every block outside menus, notices and the like, in page order.

    The header of an article belongs to it.  Forms are left out, unless one is wrapped around the
    page: then it holds the article or title, or three or more sentences and most of the text.
    """
    blocks: list[tuple[str, str, int]] = []
    stack = [_Open("", "", True)]
    pieces: list[str] = []
    forms, around = 0, {0}

    def finish() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text and stack[-1].text:
                blocks.append((stack[-1].path, text, stack[-1].form))
            pieces.clear()

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(page[at:found.start()])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _PAGE_PARTS and stack[-1].text:
            around.add(stack[-1].form)
        if tag in _CONTAINERS:
            finish()
            if not found[2]:
                outer = stack[-1]
                names = " ".join(a or b or c for a, b, c in _NAMED.findall(found[4])) if "=" in found[4] else ""
                name = re.sub(r"\d+", "", ".".join([tag, *names.lower().split()]))
                own_header = tag == "header" and any(x.tag in ("article", "main") for x in stack)
                text = outer.text and (tag in _ALWAYS_TEXT or own_header or not (
                    tag in _NOT_TEXT or names and _NOT_TEXT_NAMES.search(names)))
                forms += tag == "form"
                stack.append(_Open(tag, f"{outer.path}/{name}", text, forms if tag == "form" else outer.form))
            elif any(tag == x.tag for x in stack[1:]):
                while stack.pop().tag != tag:
                    pass
        elif tag in _BLOCKS:
            finish()
        elif tag in ("br", "td", "th", "img"):
            pieces.append(" ")
    pieces.append(page[at:])
    finish()
    if forms:
        long = [(form, len(text)) for _, text, form in blocks if len(text) >= 25]
        for form in {form for form, _ in long} - around:
            own = [n for f, n in long if f == form]
            if len(own) >= 3 and 2 * sum(own) > sum(n for _, n in long):
                around.add(form)
    return [(path, text) for path, text, form in blocks if form in around]


def _weight(text: str) -> float:
    return len(text) if len(text) >= 25 else len(text) / 4


def _covered(blocks: list[tuple[str, str]], path: str) -> float:
    return sum(_weight(text) for own, text in blocks if own == path or own.startswith(path + "/"))


def best_path(blocks: list[tuple[str, str]]) -> tuple[str | None, int]:
    """The container that holds the article as a whole, and how much text it has.

    That is the page's main or article element where it holds most of the text.  Otherwise
    the search goes inwards as long as a container has no text of its own and one
    inside it holds nearly all of the text, so neither titles nor sections are lost.
    None stands for the whole page.
    """
    direct: dict[str, float] = defaultdict(float)
    for path, text in blocks:
        direct[path] += _weight(text)
    total: dict[str, float] = defaultdict(float)
    inner: dict[str, set[str]] = defaultdict(set)
    for path, weight in direct.items():
        total[path] += weight
        while path:
            outer = path.rpartition("/")[0]
            total[outer] += weight
            inner[outer].add(path)
            path = outer

    best = ""
    for tag in ("main", "article"):
        named = [p for p in total if p.startswith(best + "/") and _tag(p) == tag
                 and not any(_tag(part) == tag for part in p.split("/")[:-1])]
        top = max(named, key=lambda p: (total[p], p), default=None)
        if not top or total[top] < total[best] / 2 or total[top] < 0.75 * sum(total[p] for p in named):
            continue
        if not (best and best in direct and total[top] >= NEARLY_ALL * total[best]):  # a title beside the article
            best = top
    whole = total[best]
    while _tag(best) != "article" and inner[best] and best not in direct:
        top = max(inner[best], key=lambda p: (total[p], p))
        if total[top] < NEARLY_ALL * whole:
            break
        best = top
    return best or None, int(total[best])


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def inside(blocks: list[tuple[str, str]], path: str) -> str:
    return "\n".join(text for own, text in blocks if own == path or own.startswith(path + "/"))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path with most votes on each host."""
    def begin():
        def work(batch):
            best = [best_path(page_blocks(page)) for page in batch.column(1).to_pylist()]
            return {"host": batch.column(0), "path": [b[0] for b in best], "weight": [b[1] for b in best]}
        return work

    votes = map_slices(pages.where("html IS NOT NULL").select(host_of(F.col("url")).alias("host"), "html"),
                       begin, "host string, path string, weight long")
    counted = votes.where("path IS NOT NULL AND host != ''").groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("votes"), F.sum("weight").alias("weight"))
    return counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "weight", "path")).alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by newlines.  Null and empty pages, and pages without an article,
    give an empty text.  A page without a host is judged alone.  Repeated rows each get
    their text; other columns are ignored.
    """
    def begin():
        def work(batch):
            texts = []
            for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                blocks = page_blocks(page or "")
                own, weight = best_path(blocks)
                if not path or _covered(blocks, path) < NEARLY_ALL * weight:
                    path = own
                texts.append(inside(blocks, path) if path else "\n".join(t for _, t in blocks))
            return {"page_id": batch.column(0), "url": batch.column(1), "text": texts,
                    "n_chars": [len(t) for t in texts]}
        return work

    paths = stored(host_paths(pages), "host-paths").withColumnRenamed("host", "of_host")
    rows = (pages.select("page_id", "url", "html")
                 .join(paths, host_of(F.col("url")) == F.col("of_host"), "left")
                 .select("page_id", "url", "html", "path"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    return map_slices(rows, begin, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    return extract_text(read_export(spark, tables_dir, "pages"))
