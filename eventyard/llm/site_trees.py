"""Main text of web pages by what their site repeats.

All pages of a host are laid over each other to one style tree, whose nodes are
element paths such as ``div.page>ul.menu``. A node is important if it varies from
page to page: in presentation, by the entropy of its sequences of child elements, and
in content, by how few pages share each text below it. Branches of low importance are
the site's template and are removed from every page.

A host with few pages says little about itself, so what elements mean counts first:
navigation, footers, sidebars and forms, and elements named as adverts, notices,
menus or comments, are never main text. Where a page marks its article or main part,
only text inside it is taken, and importance decides only about boxes within.

Null html gives an empty text; a null or odd url counts as a host of its own. Broken
markup is read as browsers do: unclosed elements end with their parent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.llm.stages import stored

MIN_PAGES = 10
MIN_IMPORTANCE = 0.3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe|object|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that start a new line of text; all others run on in it.
BLOCKS = frozenset(
    "html head body article main section div nav header footer aside form fieldset menu ul ol li dl dt dd p h1 h2 h3 h4 h5 h6 "
    "blockquote pre table thead tbody tfoot tr td th caption figure figcaption address details summary dialog hr hgroup search".split())
#: Blocks that hold running text and are never judged on their own inside an article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr tbody thead table ul ol dl figure figcaption".split())
NOT_TEXT = frozenset("head nav footer aside form menu dialog search".split())
NOT_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer comment comments reply replies disqus share sharing "
    "social related newsletter subscribe signup login search pagination pager toolbar widget contentinfo complementary".split())
#: Words that say where or how a box stands, not what it is about.
LAYOUT_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons center col column container content global group header inner item items "
    "js layer left line links list main outer page panel post posts primary right row secondary section site slot small sticky text top unit "
    "wrap wrapper".split())
#: An opening element ends these open ones first.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


def text_blocks(html: str) -> tuple[list[tuple[tuple[str, ...], str]], list[tuple[tuple[str, ...], str]]]:
    """Blocks of text as (path of elements, text), and elements as (path, child tags)."""
    path: list[str] = []
    children: list[list[str]] = [[]]
    texts: list[tuple[tuple[str, ...], str]] = []
    elements: list[tuple[tuple[str, ...], str]] = []
    run: list[str] = []

    def end_block() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            if text:
                texts.append((tuple(path), text))
            run.clear()

    def close(depth: int) -> None:
        while len(path) > depth:
            elements.append((tuple(path), " ".join(children.pop())))
            path.pop()

    def open_tag(tag: str) -> int:
        """Depth of the innermost open element of this kind, -1 if there is none."""
        return next((k for k in range(len(path) - 1, -1, -1) if path[k].partition(".")[0] == tag), -1)

    at = 0
    for found in _TOKEN.finditer(html):
        run.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            run.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if found[2]:
            if (depth := open_tag(tag)) >= 0:
                close(depth)
            continue
        if tag == "hr":
            continue
        if path and path[-1].partition(".")[0] == "p":
            close(len(path) - 1)
        if tag in _ENDS:
            box = max(map(open_tag, ("ul", "ol", "dl", "table")))
            ended = [k for k in range(box + 1, len(path)) if path[k].partition(".")[0] in _ENDS[tag]]
            if ended:
                close(ended[0])
        names = sorted({n for m in _NAMED.findall(found[4]) for n in re.sub(r"\d+", "", "".join(m).lower()).split()})
        children[-1].append(tag)
        path.append(".".join([tag, *names]))
        children.append([])
    run.append(html[at:])
    end_block()
    close(0)
    return texts, elements


def _named_as_template(name: str) -> bool:
    """True for ``menu`` and ``site-menu-box``, but not for ``social-policy``, which names a subject."""
    parts = [part for part in re.split(r"[-_:]+", name) if part]
    return any(part in NOT_TEXT_NAMES for part in parts) and all(part in NOT_TEXT_NAMES or part in LAYOUT_NAMES for part in parts)


def _never_text(name: str) -> bool:
    tag, *names = name.split(".")
    return tag in NOT_TEXT or any(map(_named_as_template, names))


def main_text(html: str, template: frozenset[str]) -> str:
    """The page's main text, without the site's ``template`` branches (joined paths)."""
    texts, _ = text_blocks(html)
    kept = []
    for path, text in texts:
        inside = next((k for k, name in enumerate(path) if name.partition(".")[0] in ("article", "main")), -1)
        # An article's own header holds its headline.
        headed = any(name.partition(".")[0] == "header" for name in (path if inside < 0 else path[:inside]))
        if not any(map(_never_text, path)) and not headed:
            kept.append((inside >= 0, path, text, len(text)))
    if any(inside for inside, *_ in kept):
        kept = [block for block in kept if block[0]]
    whole = sum(size for *_, size in kept)
    below = Counter()
    for _, path, _, size in kept:
        for k in range(1, len(path) + 1):
            below[">".join(path[:k])] += size

    def in_template(inside: bool, path: tuple[str, ...]) -> bool:
        for k in range(1, len(path) + 1):
            branch, tag = ">".join(path[:k]), path[k - 1].partition(".")[0]
            # A branch with most of the page's text is no template, however alike the pages are.
            if branch in template and 2 * below[branch] < whole and not (inside and (tag in PROSE or tag in ("article", "main"))):
                return True
        return False

    return "\n".join(text for inside, path, text, _ in kept if not in_template(inside, path))


def host(url: str | Column = "url") -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def template_branches(pages: DataFrame) -> DataFrame:
    """``host, template``: per host the element paths of low importance.

    ``pages`` has ``host`` and ``html``. Tasks count equal nodes of their pages before
    anything is shuffled, so a host with most of the pages is spread like any other.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for name, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                texts, elements = text_blocks(html or "")
                own = {(">".join(path), False, tags) for path, tags in elements}
                own |= {(">".join(path[:k]), True, text) for path, text in texts for k in range(1, len(path) + 1)}
                seen.update((name, path, content, xxhash.xxh64_intdigest(value) >> 1) for path, content, value in own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in seen], t) for i, t in enumerate((pa.string(), pa.string(), pa.bool_(), pa.int64()))]
                + [pa.array(seen.values(), pa.int64())], ["host", "path", "content", "value", "pages"])

    counted = pages.mapInArrow(nodes, "host string, path string, content boolean, value long, pages long").groupBy(
        "host", "path", "content", "value").agg(F.sum("pages").cast("double").alias("n"))
    mass = lambda content, value: F.sum(F.when(F.col("content") == content, value).otherwise(0.0))
    n, log_n = F.col("n"), F.col("n") * F.log("n")
    sums = counted.groupBy("host", "path").agg(
        mass(False, n).alias("pages"), mass(False, log_n).alias("same_style"), mass(True, n).alias("texts"), mass(True, log_n).alias("same_text"),
        F.count(F.when(~F.col("content"), 1)).alias("styles"))
    # Entropy of child sequences over pages, and one less the mean entropy of a text's pages; both from 0 to 1.
    top = F.log(F.greatest("pages", F.lit(2.0)))
    style = (F.log("pages") - F.col("same_style") / F.col("pages")) / top
    content = 1 - F.col("same_text") / F.greatest("texts", F.lit(1.0)) / top
    importance = F.when(F.col("styles") > 1, (style + content) / 2).otherwise(content)
    return sums.where((F.col("pages") >= MIN_PAGES) & (F.col("texts") > 0)).where(importance < MIN_IMPORTANCE).groupBy("host").agg(
        F.collect_list("path").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``url`` and ``html``) with ``text``, the main text, in place of ``html``."""
    pages = pages.drop("text", "template").withColumn("__host", host())
    templates = stored(template_branches(pages.select(F.col("__host").alias("host"), "html")), "site-templates")
    joined = pages.join(templates, F.col("__host") == F.col("host"), "left").select(
        *(pages[c] for c in pages.columns if c != "__host"), "template")
    kept = [field for field in joined.schema.fields if field.name not in ("html", "template")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", frozenset(template or ())) for html, template in
                     zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())], schema.names)

    return joined.mapInArrow(extract, schema)
