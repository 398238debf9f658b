"""Main text of web pages, with a site style tree for each host.

Pages of one host are merged into one tree: elements with the same path of tags and
classes become one node. A node is important when its presentation (the tags
below it) or its content differs from page to page; parts that all pages repeat
alike are boilerplate. Importance is measured by entropy over the host's pages, and a
branch is as important as its most important node. Branches of low importance, and those that the page itself
declares as navigation, adverts, forms, comments and the like, are left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.texts import slices
from tracklake.session import prepare
from tracklake.sources.warehouse import snapshot

LEAST_IMPORTANCE = 0.2
LEAST_PAGES = 5
#: Share of a declared article that must be left after its repeated branches went; with less, the page is a copy of others.
LEAST_LEFT = 0.1
_DEEPEST = 40

#: Elements without content, elements whose content is no markup, and elements inside a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr script style noscript template iframe".split()
)
#: Elements, and words in class, id or role, that never belong to an article.
NOISE = frozenset("head nav footer aside button select script style noscript template iframe textarea svg menu dialog".split())
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs masthead footer sidebar aside complementary widget related recommended share sharing "
    "social cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login comment comments "
    "disqus respond replies reply pagination pager toolbar search copyright contentinfo skip".split()
)
#: Words that may stand beside a noise word in one class, id or role: "site-footer" is noise, "no-sidebar" is not.
BOX_WORDS = frozenset(
    "area articles bar block body bottom box btn button component container entry fixed form global group header icon icons "
    "inner item items left link links list main message outer page panel post posts primary right secondary section site "
    "sticky text title to top wrap wrapper".split()
)
CONTENT = frozenset(["article", "main"])
_HEADER = frozenset(["header"])
#: Words that make a header an article's own: "post-header" holds its title, "site-header" the site's name.
_ARTICLE_PARTS = frozenset("post posts entry articles item title text".split())
#: Form fields that a reader fills in or presses, and how many words of text each may have before the form counts as a page's wrapper.
_FIELDS = frozenset("input select textarea button".split())
_FIELD_WORDS = 20
_CLOSES_ITSELF = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
_HOLDS_PARAGRAPHS = frozenset("html body div section article main td th li dd blockquote figure header footer aside nav form".split())
#: Comments, tags and declarations. Quotes only hold a ``>`` after an equals sign, and a tag without an end takes the rest of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*>""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_TELLING = frozenset("class id role itemprop hidden".split())
_RAW_END = {t: re.compile(f"</{t}(?=[\\s/>])", re.I) for t in RAW}


@dataclass
class Element:
    tag: str
    path: tuple[int, ...]
    noise: bool
    content: bool
    repeated: bool = False
    #: Inside an article, not only a main part.
    article: bool = False
    #: The form that this element is or stands in, and what a form holds: fields, and words outside of noise.
    form: Element | None = None
    fields: int = 0
    text_words: int = 0
    #: Noise by its words, and around a declared article: both may describe a page's outer wrapper.
    doubtful: bool = False
    wraps: bool = False
    shape: list[str] = field(default_factory=list)


def _names_noise(values: str, more: frozenset[str]) -> bool:
    """Whether a class, id or role among ``values`` consists of noise words, alone or with words for boxes."""
    for name in values.split():
        words = set(re.findall(r"[^\W\d_]+", name))
        if words & more and words & _ARTICLE_PARTS and not words & NOISE_WORDS:
            continue
        if name == "hidden" or words & (NOISE_WORDS | more) and words <= NOISE_WORDS | BOX_WORDS | more:
            return True
    return False


def _open(tag: str, attributes: str, parent: Element, low: frozenset[int], wrapper: bool) -> Element:
    """The element of a start tag, with its node in the tree and what it declares about itself.

    Words never make noise of the page's root, its main part or an article that isn't inside another one, nor of a ``wrapper``.
    """
    found = _ATTRIBUTE.findall(attributes) if attributes else ()
    values = " ".join((v or k).strip("\"'").lower() for k, v in found if k.lower() in _TELLING)
    words = re.findall(r"[a-z]+", values)
    declared = tag in CONTENT or "articlebody" in words
    content = parent.content or declared
    doubtful = False
    if words and tag not in ("html", "body", "main") and not (declared and not parent.article):
        doubtful = _names_noise(values, frozenset() if parent.content else _HEADER)
    noise = parent.noise or tag in NOISE or tag == "header" and not parent.content or doubtful and not wrapper
    path = parent.path
    if len(path) < _DEEPEST:
        label = f"{path[-1] if path else 0}/{tag}.{'.'.join(words)}"
        path = (*path, xxhash.xxh64_intdigest(label.encode()) >> 1)
    article = parent.article or declared and tag != "main"
    element = Element(tag, path, noise, content, parent.repeated or path[-1] in low, article, parent.form, doubtful=doubtful)
    if tag == "form":
        element.form = element
    elif tag in _FIELDS and element.form and "hidden" not in attributes.lower():
        element.form.fields += 1
    return element


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    owner: Element


def read_page(source: str, low: frozenset[int] = frozenset()) -> tuple[list[Block], list[Element]]:
    """Text blocks and elements of a page in their order; elements at and below paths in ``low`` are marked as repeated.

    If no article is left, elements with noise words that hold one count as its wrappers, not as noise. A form is noise if
    it holds little text for its fields; one around a whole page isn't.
    """
    blocks, elements = _read(source, low, frozenset())
    wrappers = frozenset(k for k, e in enumerate(elements) if e.doubtful and e.wraps)
    if wrappers and not any(b.owner.article and not b.owner.noise for b in blocks):
        return _read(source, low, wrappers)
    return blocks, elements


def _read(source: str, low: frozenset[int], wrappers: frozenset[int]) -> tuple[list[Block], list[Element]]:
    root = Element("", (), False, False)
    stack, blocks, elements = [root], [], []
    pieces: list[str] = []
    owner = root

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            blocks.append(Block(text, owner))
            if owner.form and not owner.noise:
                owner.form.text_words += len(text.split())
        pieces.clear()

    def add(text: str) -> None:
        nonlocal owner
        if text:
            if stack[-1].noise != owner.noise or not pieces:
                end_block()
                owner = stack[-1]
            pieces.append(text)

    def close(tag: str, within: frozenset[str] | tuple[str, ...]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag == tag:
                del stack[k:]
                return
            if stack[k].tag in within:
                return

    at = 0
    while found := _MARKUP.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            end_block()
        elif tag in ("br", "img"):
            add(" ")
        if found[1]:
            close(tag, ())
            continue
        if tag not in INLINE:
            close("p", _HOLDS_PARAGRAPHS)
        if tag in _CLOSES_ITSELF:
            close(tag, _CLOSES_ITSELF[tag])
        if tag in VOID:
            if tag == "input":
                _open(tag, found[3], stack[-1], low, False)
            continue
        element = _open(tag, found[3], stack[-1], low, len(elements) in wrappers)
        if (element.content and not stack[-1].content or element.article and not stack[-1].article) and not element.doubtful:
            for outer in stack:
                outer.wraps = True
        if tag not in stack[-1].shape[-1:]:
            stack[-1].shape.append(tag)
        elements.append(element)
        if tag in RAW:
            end = _RAW_END[tag].search(source, at)
            at = end.start() if end else len(source)
        stack.append(element)
    add(source[at:])
    end_block()
    for element in elements:
        form = element.form
        if form and not form.wraps and form.text_words < _FIELD_WORDS * form.fields:
            element.noise = True
    return blocks, elements


def _declared(blocks: list[Block]) -> list[Block]:
    """What the page doesn't declare as noise. If it marks an article or main part, only what is inside."""
    kept = [b for b in blocks if not b.owner.noise]
    return [b for b in kept if b.owner.content] or kept


def main_text(source: str | None, low: frozenset[int] = frozenset()) -> str:
    """The page's article without branches in ``low``, blocks joined by an empty line.

    An article or main part of which hardly anything would be left stays whole, and so does a page that is repeated from its root on.
    """
    blocks, elements = read_page(source or "", low)
    declared = _declared(blocks)
    kept = [b for b in declared if not b.owner.repeated]
    if declared and declared[0].owner.content:
        whole = sum(len(b.text) for b in kept) < LEAST_LEFT * sum(len(b.text) for b in declared)
    else:
        whole = elements and elements[0].tag in ("html", "body") and elements[0].repeated
    return "\n\n".join(b.text for b in (declared if whole else kept))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page's nodes: for each path its presentation (kind 0) and its texts (kind 1), as hashes."""
    for batch in batches:
        for part in slices(batch, "html"):
            rows = set()
            for host, source in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                blocks, elements = read_page(source)
                page = xxhash.xxh64_intdigest("\n".join(b.text for b in _declared(blocks)).encode()) >> 1
                shapes: dict[tuple[int, ...], list[str]] = {}
                for e in elements:
                    shapes.setdefault(e.path, []).extend(e.shape)
                rows.update((host, p, 0, xxhash.xxh64_intdigest(" ".join(s)) >> 1, page) for p, s in shapes.items())
                rows.update((host, b.owner.path, 1, xxhash.xxh64_intdigest(b.text.encode()) >> 1, page) for b in blocks if b.owner.path)
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.string(), pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["host", "path", "kind", "value", "page"]
            )


def site_style_tree(pages: DataFrame) -> DataFrame:
    """(host, node, pages, importance) of every node of every host's merged tree.

    With m pages that have the node, presentation is worth the entropy, to the base m,
    of its variants, and content 1 less the mean entropy of its texts over the
    pages. The node gets the larger, and a branch the largest of the node and all below
    it. Pages with the same text, apart from what they declare as noise, count once: copies of
    a page often differ in scripts, attributes or adverts.
    """
    raw = pages.filter("host <> '' and html is not null").select("host", "html").mapInArrow(
        _nodes, "host string, path array<long>, kind int, value long, page long"
    )
    values = raw.distinct().groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
    n, shape, text = F.col("n").cast("double"), F.col("kind") == 0, F.col("kind") == 1
    nodes = values.groupBy("host", "path").agg(
        F.sum(F.when(shape, n)).alias("m"),
        F.sum(F.when(shape, n * F.log(n))).alias("shapes"),
        F.avg(F.when(text, F.log(n))).alias("texts"),
    )
    size = F.log("m")
    presentation = (size - F.col("shapes") / F.col("m")) / size
    content = F.coalesce(1 - F.col("texts") / size, F.lit(0.0))
    own = F.when(F.col("m") > 1, F.greatest(presentation, content)).otherwise(1.0)
    own_node = F.col("at") == F.size("path") - 1
    return (
        nodes.filter("m is not null")
        .select("m", "path", "host", own.alias("own"), F.posexplode("path").alias("at", "node"))
        .groupBy("host", "node")
        .agg(F.max(F.when(own_node, F.col("m"))).alias("pages"), F.max("own").alias("importance"))
    )


def extract(spark: SparkSession, pages: DataFrame, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages(page_id, url, html)``, from its whole html.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by an empty line. A null or empty html gives an
    empty text. Branches are judged on hosts with at least ``LEAST_PAGES`` different pages
    that have them, also inside a declared article; pages without a host are only cleaned of what they
    declare. Other columns are not read.
    """
    prepare(spark)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), F.col("html").cast("string"))
    tree = site_style_tree(pages).filter((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < least_importance))
    low = snapshot(spark, tree.groupBy("host").agg(F.collect_set("node").alias("low")), "low-branches")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                rows = zip(part.column("html").to_pylist(), part.column("low").to_pylist())
                texts = [main_text(source, frozenset(branches or ())) for source, branches in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
                )

    found = pages.join(low, "host", "left").select("page_id", "url", "html", "low")
    return found.mapInArrow(work, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long")
    )
