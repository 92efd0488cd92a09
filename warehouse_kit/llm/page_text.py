"""Main text of web pages, found by the agreement of a host's pages.

Pages of a host share their layout.  Each page scores its containers by the text that stands in them
and names the best one by a generalised path of tags and classes.  The path with most votes on a host
is then used for all its pages, so a page with little text or a long notice follows the others.
The best container may be only the largest part of an article, so each page widens it to the whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import small_side, stored
from warehouse_kit.session import ship_package
from warehouse_kit.tables import read_table

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?|["'])*)>?""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)

#: Elements whose content is no text of the page; it ends at the closing tag whatever stands inside.
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object", "select", "math"}
#: Elements that never belong to the article.
_APART = {"head", "nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "fieldset"}
_CONTAINERS = {
    "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "th", "ul", "ol", "li", "dl", "dd", "dt",
    "figure", "figcaption", "blockquote", "details", "center", *_APART,
}
_BLOCKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "hr", "address", "summary", "caption", "html"}
#: Elements of running text.
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre"}
#: Words in a class, id or role that mark menus, adverts, reader comments and the like wherever they stand.
_MARKS = set(
    "ads advert advertisement adverts banner breadcrumb breadcrumbs comments cookies disqus footer login masthead modal "
    "nav navbar navigation newsletter pagination popup sidebar signup sponsor sponsored subscribe toolbar widget".split()
)
#: Words that articles use as well.  They only count where all other words of the name are of this list or the
#: next one: ``share-buttons`` is marked, ``share-price`` is not.
_AMBIGUOUS_MARKS = set(
    "ad comment consent cookie header menu notice notices promo promotion related replies reply share sharing social".split()
)
_NEUTRAL = set(
    "area articles bar block body bottom box button buttons container content fixed form global icons inner item items left "
    "link links list main media message overlay page panel policy posts right section site slot stories sticky top unit wrap "
    "wrapper".split()
)
#: Containers of the article itself.  Their names often tell what else the page has, so marks do not count.
_CONTENT = {"body", "main", "article"}
#: Words before a mark that only tell what stands beside the element, as in ``has-sidebar``.
_LAYOUT = {"has", "with", "without", "no"}
#: Elements whose closing tag may be missing: the next one of their kind ends them, within the same list or table.
_ROWS, _CELLS = {"tr", "td", "th"}, {"td", "th"}
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": (_ROWS, {"table"}), "td": (_CELLS, {"table", "tr"}), "th": (_CELLS, {"table", "tr"}), "tbody": ({"tbody", *_ROWS}, {"table"}),
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")


def _marked(names: str) -> bool:
    """Whether a class, id or role marks an element that does not belong to the article."""
    for name in names.split():
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        parts = parts[:next((k for k, part in enumerate(parts) if part in _LAYOUT), len(parts))]
        if not _MARKS.isdisjoint(parts):
            return True
        if not _AMBIGUOUS_MARKS.isdisjoint(parts) and _AMBIGUOUS_MARKS.union(_NEUTRAL).issuperset(parts):
            return True
    return False


def _described(tag: str, attributes: str) -> tuple[str, bool]:
    """Generalised name of an element (its tag and first class without numbers), and whether it stands apart."""
    first, apart = "", tag in _APART
    if attributes:
        for name, *values in _ATTRIBUTE.findall(attributes):
            value, name = "".join(values), name.lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                apart = True
            elif name != "aria-hidden" and tag not in _CONTENT:
                apart = apart or _marked(value)
            if name == "class" and value.split():
                first = "." + _DIGITS.sub("#", value.split()[0])
    return tag + first, apart


def page_blocks(page: str | None) -> list[tuple[str, str, str]]:
    """``(path, text, element)`` of each block of text outside menus, adverts and the like, in page order.

    A path names the containers around the block; ``element`` is its paragraph or heading tag, or empty.  Character references are decoded and white
    space inside a block is one space.
    """
    page = page or ""
    stack: list[tuple[str, str, bool]] = []  # tag, path, apart
    blocks: list[tuple[str, str, str]] = []
    held: list[str] = []
    element = ""
    dropped = False  # the open paragraph or heading is an advert or a notice
    at = 0

    def flush():
        if dropped:
            held.clear()
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            if text:
                blocks.append((stack[-1][1] if stack else "", text, element))

    while True:
        m = _MARKUP.search(page, at)
        if m is None or m.start() > at:
            if not (stack and stack[-1][2]):
                held.append(page[at:m.start() if m else len(page)])
        if m is None:
            flush()
            return blocks
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in _RAW:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            held.append(" ") if held else None
        if tag not in _BLOCKS:
            continue
        flush()
        element = tag if tag in _PROSE and not m[1] else ""
        dropped = tag not in _CONTAINERS and not m[1] and _described(tag, m[3])[1]
        if tag not in _CONTAINERS:
            continue
        if m[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        else:
            name, apart = _described(tag, m[3])
            if tag == "header" and any(t in ("article", "main") for t, _, _ in stack):
                apart = False  # the article's own heading
            if tag == "body":
                stack.clear()
            ended, around = _ENDED_BY.get(tag, ((), ()))
            depth = len(stack)
            while ended and depth and stack[depth - 1][0] not in around:
                depth -= 1
                if stack[depth][0] in ended:
                    del stack[depth:]
            above = stack[-1] if stack else ("", "", False)
            stack.append((tag, f"{above[1]}/{name}", apart or above[2]))


def best_container(blocks: list[tuple[str, str, str]]) -> str:
    """Path of the container with most text, counting a block fully for its own and less for each outer one."""
    scores: Counter[str] = Counter()
    for path, text, _ in blocks:
        weight = float(len(text))
        while path:
            scores[path] += weight
            weight *= 0.7
            path = path.rpartition("/")[0]
    return max(scores, key=lambda path: (scores[path], path), default="")


def whole_article(blocks: list[tuple[str, str, str]], path: str) -> str:
    """Path of the article that the container ``path`` is a part of.

    That is the outermost ``main`` or ``article`` around it.  Without one, it is the outermost container
    in which paragraphs or headings stand directly beside the part, or a main heading in a box of its own.
    """
    steps = path.split("/")
    for n, step in enumerate(steps, 1):
        if step.partition(".")[0] in ("main", "article"):
            return "/".join(steps[:n])
    widest = len(steps)
    for own, element in {(own, element) for own, _, element in blocks if element}:
        others = own.split("/")
        shared = next((n for n, (a, b) in enumerate(zip(steps, others)) if a != b), min(len(steps), len(others)))
        boxed = element == "h1" and shared > 1 and steps[shared - 1].partition(".")[0] != "body"
        if shared == len(others) or boxed:
            widest = min(widest, shared)
    return "/".join(steps[:widest])


def text_inside(blocks: list[tuple[str, str, str]], path: str | None) -> str:
    """Blocks of the article around ``path``, one per line; around the page's own best container if it has no such path."""
    inside = lambda path: [text for own, text, _ in blocks if own == path or own.startswith(f"{path}/")]
    if not path or not inside(path):
        path = best_container(blocks)
    return "\n".join(inside(whole_article(blocks, path)))


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the container path that most pages of a host vote for; ties go to the smaller path."""
    ship_package(pages.sparkSession)

    def vote(batches):
        for batch in batches:
            paths = [best_container(page_blocks(page.as_py())) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(vote, "host string, path string")
    counted = votes.where("path <> ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), F.col("path"))).alias("path"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page (``page_id, url, html``); a null or empty page has the text ''."""
    ship_package(pages.sparkSession)
    paths = small_side(stored(host_paths(pages), "page-paths"))

    def extract(batches):
        for batch in batches:
            texts = [
                text_inside(page_blocks(page.as_py()), path.as_py())
                for page, path in zip(batch.column("html"), batch.column("path"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    found = pages.select(F.col("page_id").cast("long"), "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")
    return found.select("page_id", "url", "html", "path").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length in code points."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
