"""Main text of web pages by site style trees.

All pages of a host are laid over one another: an element is known by the tags and
names that lead to it, and all elements with the same way form one node of the host's
style tree.  A node has two kinds of importance, both entropies over the pages that have
it: how much the layout of its children varies, and how much its texts do.  On each page
the importance of the texts is added up from the innermost elements outwards, and a
branch that says little for its length is removed whole, unless it holds most of what
the page has to say.

A node seen on few pages counts as important until more pages show otherwise, copies of
a page count once, and all importance is relative to the host's best node, so hosts with
few pages or with pages that are all alike keep their articles.  Markup that names its
purpose, such as navigation, forms or comments, is removed on every page.

Pages are parsed twice.  The first time only hashes leave a task; the second time the
text is written, so whole texts are never stored in between.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.sources.store import materialize

# A branch is removed below this share of the host's highest importance.
LEAST_IMPORTANCE = 0.25
# Every node starts as if this many pages with texts and layouts of their own had it.
PRIOR_PAGES = 2
# Share of an element's importance that comes from the layout of its children.
LAYOUT_SHARE = 0.2
# Pages handed on at once.
_STEP = 200

# Elements whose content is never text for readers; it may look like markup.
_RAW = "script|style|noscript|template|iframe|textarea|title|svg|select|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*+(?:(?<=/)>|>.*?(?:</(?P=raw)\s*+>|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements that hold a whole page or its main text, whatever they are named after.
_WHOLE = frozenset("html body main article".split())
_VOID = frozenset("area base col embed hr img input link meta param source track".split())
_CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
_SERVICE_TAGS = frozenset("nav footer aside button menu dialog head".split())
# Headings and paragraphs are named after what they say: <h2 id="related-work">.
_NAMED_BY_CONTENT = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Words in class, id and role names that tell what an element is for.
_SERVICE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored banner promo popup modal overlay cookie cookies consent "
    "notice notices alert nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget footer masthead comment comments "
    "disqus replies respond related recommended share sharing social newsletter subscribe signup login search pagination".split()
)


def _chain(number: int, value: int) -> int:
    """The next 63-bit number of a chain of hashes."""
    return ((number ^ value) * 0x9E3779B97F4A7C15 + (number >> 29)) & 0x7FFFFFFFFFFFFFFF


def _text_hash(text: str) -> int:
    data = text.encode("utf-8", "surrogatepass")
    return _chain(zlib.crc32(data) << 31 ^ zlib.adler32(data), len(data))


class _Element:
    __slots__ = ("tag", "node", "parent", "service", "suspect", "main", "in_article", "layout")

    def __init__(self, tag: str, node: int, parent: int, service: bool, suspect: bool, main: bool, in_article: bool) -> None:
        self.tag = tag
        # Number of its node in the host's style tree.
        self.node = node
        # Place of the element around it; the outermost is its own.
        self.parent = parent
        # Whether it is known to be no part of the main text.
        self.service = service
        # Whether its name says so.
        self.suspect = suspect
        # Whether it is or lies in an article, a main element or a main heading.
        self.main = main
        self.in_article = in_article
        self.layout = 0


def page_elements(source: str, site: int = 0) -> tuple[list[_Element], list[tuple[int, str]]]:
    """A page's elements, outer before inner, and its blocks of text in page order, each
    with the place of the element that holds it.  Text has its character references
    decoded and its white space turned into single spaces.
    """
    elements = [_Element("", site & 0x7FFFFFFFFFFFFFFF, 0, False, False, False, False)]
    blocks: list[tuple[int, str]] = []
    opened = [0]
    open_tags: dict[str, int] = {"": 1}
    pieces: list[str] = []

    def finish() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((opened[-1], text))

    def close() -> str:
        tag = elements[opened.pop()].tag
        open_tags[tag] -= 1
        return tag

    at = 0
    for found in _TOKEN.finditer(source):
        pieces.append(source[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in _INLINE:
            continue
        finish()
        if found["end"]:
            if open_tags.get(tag):
                while close() != tag:
                    pass
            continue
        if tag in _VOID:
            continue
        last = elements[opened[-1]].tag
        if last in _CLOSED_BY_NEXT.get(tag, ()) or last == "p":
            close()
        names = sorted({w for m in _NAMES.findall(found["attributes"]) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w})
        parent = elements[opened[-1]]
        telling = tag not in _WHOLE and tag not in _NAMED_BY_CONTENT and not _SERVICE_NAMES.isdisjoint(names)
        node = _chain(parent.node, _text_hash(".".join([tag, *names])))
        parent.layout = _chain(parent.layout, node)
        element = _Element(
            tag,
            node,
            opened[-1],
            parent.service or tag in _SERVICE_TAGS or (tag == "header" and not parent.in_article),
            # Some sites wrap the whole page in a form.
            telling or tag == "form",
            parent.main or tag in ("article", "main", "h1"),
            parent.in_article or tag in ("article", "main"),
        )
        opened.append(len(elements))
        open_tags[tag] = open_tags.get(tag, 0) + 1
        elements.append(element)
    pieces.append(source[at:])
    finish()
    _judge_names(elements, blocks)
    return elements, blocks


def _judge_names(elements: list[_Element], blocks: list[tuple[int, str]]) -> None:
    """Mark elements whose names say that they are no part of the main text.

    The name of an element that holds most of the page's text counts for nothing, as in
    ``<div class="has-sidebar">``, unless an article or main heading stands outside it,
    as beside a long list of comments.
    """
    held, held_main = [0] * len(elements), [0] * len(elements)
    for place, text in blocks:
        if not elements[place].service:
            held[place] += len(text)
            held_main[place] += elements[place].main
    for place in range(len(elements) - 1, 0, -1):
        held[elements[place].parent] += held[place]
        held_main[elements[place].parent] += held_main[place]
    for place, element in enumerate(elements):
        holds_page = 2 * held[place] > held[0] and held_main[place] == held_main[0]
        element.service |= elements[element.parent].service or (element.suspect and not holds_page)


def page_blocks(source: str) -> list[tuple[int, bool, str]]:
    """(node, service, text) of each block of text in page order; ``service`` tells
    whether markup alone shows that it is no part of the main text."""
    elements, blocks = page_elements(source)
    return [(elements[place].node, elements[place].service, text) for place, text in blocks]


def main_text(source: str, site: int = 0, importance: dict[int, tuple[float, float]] | None = None) -> str:
    """The blocks of a page's main text, joined by line breaks.

    ``importance`` has that of the layouts and of the texts of the host's nodes; nodes
    that it lacks are important.
    """
    elements, blocks = page_elements(source, site)
    blocks = [block for block in blocks if not elements[block[0]].service]
    if importance:
        gone = _unimportant(elements, blocks, importance)
        blocks = [block for block in blocks if not gone[block[0]]]
    return "\n".join(text for _, text in blocks)


def _unimportant(
    elements: list[_Element], blocks: list[tuple[int, str]], importance: dict[int, tuple[float, float]]
) -> list[bool]:
    """Which elements lie in a branch that is removed."""
    size, worth = [0] * len(elements), [0.0] * len(elements)
    for place, text in blocks:
        size[place] += len(text)
        worth[place] += len(text) * importance.get(elements[place].node, (1.0, 1.0))[1]
    for place in range(len(elements) - 1, 0, -1):
        size[elements[place].parent] += size[place]
        worth[elements[place].parent] += worth[place]
    gone = [False] * len(elements)
    for place, element in enumerate(elements):
        if gone[element.parent]:
            gone[place] = True
        elif size[place] and element.tag and element.tag not in _WHOLE:
            score = worth[place] / size[place]
            if element.layout:
                score += LAYOUT_SHARE * (importance.get(element.node, (1.0, 1.0))[0] - score)
            gone[place] = score < LEAST_IMPORTANCE and 2 * worth[place] <= worth[0]
    return gone


_SEEN = "row BIGINT, site BIGINT, copy BIGINT, nodes ARRAY<BIGINT>, layouts ARRAY<BIGINT>, text_nodes ARRAY<BIGINT>, texts ARRAY<BIGINT>"


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the layouts and texts of each page's nodes."""
    numbers = pa.list_(pa.int64())
    for batch in batches:
        for at in range(0, batch.num_rows, _STEP):
            part = batch.slice(at, _STEP)
            columns: tuple[list, ...] = ([], [], [], [], [])
            for site, source in zip(part.column(1).to_pylist(), part.column(2)):
                elements, blocks = page_elements(source.as_py() or "", site)
                layouts: dict[int, int] = {}
                texts = {(elements[place].node, _text_hash(text)): None for place, text in blocks if not elements[place].service}
                for element in elements:
                    if not element.service:
                        layouts[element.node] = _chain(layouts.get(element.node, 0), element.layout)
                copy = 0
                for _, text_hash in texts:
                    copy = _chain(copy, text_hash)
                for column, value in zip(columns, (copy, [*layouts], [*layouts.values()], [n for n, _ in texts], [t for _, t in texts])):
                    column.append(value)
            arrays = [pa.array(columns[0], pa.int64()), *(pa.array(c, numbers) for c in columns[1:])]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], *arrays], names=["row", "site", "copy", "nodes", "layouts", "text_nodes", "texts"]
            )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _STEP):
            part = batch.slice(at, _STEP)
            texts = []
            for site, source, scores in zip(part.column(2).to_pylist(), part.column(3), part.column(4)):
                importance = {s["node"]: (s["layout"], s["text"]) for s in scores.as_py() or ()}
                texts.append(main_text(source.as_py() or "", site, importance))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def node_importance(seen: DataFrame) -> DataFrame:
    """(site, node, layout, text): importance of each style-tree node's layouts and texts.

    With a node on n pages, the entropy of a value shared by k of them is 1 - log(k) / log(n),
    averaged over all values; so it is 1 if all pages differ and 0 if all agree.
    """

    def values(nodes: str, of_nodes: str, is_text: bool) -> Column:
        return F.zip_with(nodes, of_nodes, lambda n, v: F.struct(n.alias("node"), F.lit(is_text).alias("is_text"), v.alias("value")))

    shared = (
        seen.dropDuplicates(["site", "copy"])
        .select("site", F.explode(F.concat(values("nodes", "layouts", False), values("text_nodes", "texts", True))).alias("at"))
        .groupBy("site", "at.node", "at.is_text", "at.value")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    summed = shared.groupBy("site", "node").agg(
        *(
            F.sum(F.when(F.col("is_text") == is_text, value)).alias(name)
            for name, is_text, value in [
                ("pages", False, F.col("k")),
                ("layout_logs", False, F.col("k") * F.log("k")),
                ("uses", True, F.col("k")),
                ("text_logs", True, F.col("k") * F.log("k")),
            ]
        )
    )

    def importance(logs: str, uses: str) -> Column:
        agreed = F.coalesce(F.col(logs) / F.col(uses) / F.log(F.greatest("pages", F.lit(2))), F.lit(0.0))
        return 1 - F.least(agreed, F.lit(1.0)) * F.col("pages") / (F.col("pages") + PRIOR_PAGES)

    return summed.select("site", "node", importance("layout_logs", "pages").alias("layout"), importance("text_logs", "uses").alias("text"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Blocks are joined in page order by one line break.  A page without main text, null
    html included, gets an empty text.  Pages without a url count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    # Rows are told apart by a number of their own, as page_id may be null or repeat.
    numbered = pages.select("page_id", "url", "html", F.xxhash64(host).alias("site")).withColumn(
        "row", F.xxhash64("page_id", "url", F.xxhash64("html"))
    )
    seen = materialize(numbered.select("row", "site", "html").mapInArrow(_observe, _SEEN), "page-nodes")
    scored = materialize(node_importance(seen), "node-importance")
    # Only hosts with a node that says little have anything to remove.
    sites = scored.groupBy("site").agg(F.max("text").alias("best"), F.min("text").alias("least"))
    telling = scored.join(sites.where(F.col("least") < LEAST_IMPORTANCE * F.col("best")), "site").select(
        "node", (F.col("layout") / F.col("best")).cast("float").alias("layout"), (F.col("text") / F.col("best")).cast("float").alias("text")
    )
    wanted = materialize(
        seen.select("row", F.explode("nodes").alias("node"))
        .join(telling, "node")
        .groupBy("row")
        .agg(F.collect_list(F.struct("node", "layout", "text")).alias("scores"), F.min("text").alias("least"))
        .where(F.col("least") < LEAST_IMPORTANCE)
        .select("row", "scores"),
        "page-importance",
    )
    return (
        numbered.join(wanted, "row", "left")
        .select("page_id", "url", "site", "html", "scores")
        .mapInArrow(_extract, "page_id BIGINT, url STRING, text STRING")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def page_texts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The main text of every landed page."""
    return extract_main_text(read_table(spark, landed_dir, "pages"))
