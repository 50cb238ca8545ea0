"""HTML extraction: main text as flat blocks, classified by a small decision tree.

A page is cut into blocks of text at every tag that isn't inline markup. A decision tree
looks at the words and link density of a block and of the blocks before and after it, and
at the kind of region the block stands in, and says whether it belongs to the main text.
The tree is trained on the small labelled table below.

Null and empty pages give an empty text. White space inside a block becomes one space,
character references are decoded, and the chosen blocks are joined in page order by line
breaks. Nothing else is dropped or cut, however long the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.llm.text import read_corpus
from lodgeline.session import ship_package

FEATURES = ("region", "words", "links", "words_before", "links_before", "words_after", "links_after")

# Labelled blocks: the features in order, then 1 for main text. ``region`` is 1 inside an
# article or main element, -1 inside menus, footers, adverts, forms, comments and the like,
# else 0; ``links`` are percentages of words inside links.
LABELLED_BLOCKS = [
    (1, 9, 0, 12, 0, 80, 0, 1), (1, 80, 0, 9, 0, 60, 2, 1), (1, 1, 0, 70, 0, 45, 0, 1), (1, 45, 4, 1, 0, 14, 20, 1),
    (1, 120, 1, 40, 0, 0, 0, 1), (1, 3, 0, 0, 0, 30, 0, 1), (1, 6, 40, 50, 0, 35, 0, 1), (1, 14, 0, 60, 3, 9, 0, 1),
    (1, 2, 0, 30, 0, 1, 100, 1), (1, 1, 0, 0, 0, 2, 100, 1), (1, 3, 0, 1, 100, 1, 100, 1), (1, 1, 0, 9, 0, 1, 60, 1),
    (1, 2, 100, 30, 0, 40, 0, 1), (1, 25, 30, 20, 0, 20, 0, 1), (1, 5, 0, 1, 100, 6, 0, 1), (1, 60, 0, 1, 100, 8, 0, 1),
    (-1, 1, 100, 0, 0, 1, 100, 0), (-1, 1, 100, 1, 100, 12, 0, 0), (-1, 12, 0, 1, 100, 9, 0, 0),
    (-1, 20, 0, 70, 0, 0, 0, 0), (-1, 8, 0, 50, 0, 3, 0, 0), (-1, 45, 0, 12, 0, 50, 0, 0), (-1, 90, 2, 60, 0, 75, 0, 0),
    (-1, 6, 50, 9, 0, 2, 100, 0), (-1, 3, 0, 1, 0, 1, 0, 0), (-1, 30, 0, 45, 0, 25, 0, 0),
    (0, 40, 0, 8, 0, 55, 0, 1), (0, 75, 3, 40, 0, 1, 100, 1), (0, 25, 0, 30, 0, 50, 0, 1), (0, 18, 10, 45, 0, 60, 0, 1),
    (0, 8, 0, 2, 100, 40, 0, 1), (0, 5, 0, 60, 0, 45, 0, 1), (0, 12, 0, 35, 0, 30, 2, 1), (0, 22, 0, 0, 0, 0, 0, 1),
    (0, 7, 0, 0, 0, 28, 0, 1), (0, 55, 0, 0, 0, 0, 0, 1), (0, 4, 0, 18, 0, 22, 0, 1), (0, 30, 20, 0, 0, 3, 0, 1),
    (0, 1, 100, 0, 0, 1, 100, 0), (0, 2, 100, 1, 100, 2, 100, 0), (0, 3, 100, 2, 100, 25, 0, 0), (0, 6, 80, 40, 0, 5, 90, 0),
    (0, 12, 90, 3, 100, 10, 70, 0), (0, 4, 60, 50, 0, 1, 100, 0), (0, 15, 70, 8, 0, 2, 100, 0), (0, 9, 100, 60, 0, 0, 0, 0),
    (0, 2, 0, 1, 100, 1, 100, 0), (0, 3, 0, 2, 100, 3, 100, 0),
]

# Elements that are part of the running text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "math q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
APART = frozenset("aside button dialog fieldset footer form head menu nav noscript select textarea".split())
# Names that start so (no-sidebar, has-comments) tell what a page has, not what the element is.
STATES = ("has", "is", "no", "with", "without")
# Words in a class, id or role that name a region apart from the main text.
APART_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice popup promo promotion
    related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
MAIN_NAMES = frozenset(("main", "article"))

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>"
    r"|<(script|style|template|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _names(attributes: str) -> set[str]:
    """Words in the classes, id and role of an element."""
    parts = [re.split("[_-]+", name) for found in NAMES.findall(attributes) for name in "".join(found).lower().split()]
    return {word for part in parts if part[0] not in STATES for word in part}


def region_of(tag: str, attributes: str, region: int = 0, around: str = "") -> int | None:
    """Kind of region that an element opens inside ``region``, or None when it opens none.

    ``around`` is the element that opened ``region``. Nothing set apart holds main text again,
    unless a form is wrapped around the whole page. A header belongs to the article it stands in.
    """
    if region < 0 and around != "form":
        return None
    if tag in MAIN:
        return -1 if _names(attributes) & APART_NAMES else 1
    if tag in APART or tag == "header" and region < 1:
        return -1
    if "=" in attributes and tag not in ("html", "body"):
        names = _names(attributes)
        if names & APART_NAMES:
            return -1
        if names & MAIN_NAMES:
            return 1
    return None


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """Blocks of a page in order: text, region, words, percentage of words inside links.

    Text that an inline element sets apart is a block of its own; the text around it stays together.
    """
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[tuple[str, bool, int]] = []
    # Open elements as [names, region it opened], those that opened one, and where each name stands.
    # Elements that aren't inline also go by the name "#block".
    open_tags: list[list] = []
    openers: list[list] = []
    places: defaultdict[str, list[int]] = defaultdict(list)
    region = in_link = at = 0

    def end_block() -> None:
        for apart in dict.fromkeys(kind < 0 for *_, kind in parts):
            chosen = [part for part in parts if (part[2] < 0) == apart]
            text = " ".join(unescape("".join(part for part, *_ in chosen)).split())
            if text:
                n_words = text.count(" ") + 1
                linked = sum(len(part.split()) for part, link, _ in chosen if link)
                blocks.append((text, max(kind for *_, kind in chosen), n_words, min(100, 100 * linked // n_words)))
        parts.clear()

    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            parts.append((html[at:mark.start()], in_link > 0, region))
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "br":
            parts.append((" ", False, region))
        elif tag == "a":
            in_link = 0 if mark[2] else 1
        elif tag and tag not in INLINE or mark[1]:
            end_block()
        if not tag or tag in VOID:
            continue
        inline, before = tag in INLINE, region
        if not mark[2]:
            element = [(tag,) if inline else (tag, "#block"), region_of(tag, mark[4], region, openers[-1][0][0] if openers else "")]
            for name in element[0]:
                places[name].append(len(open_tags))
            open_tags.append(element)
            if element[1] is not None:
                openers.append(element)
                region = element[1]
        elif places[tag]:
            place = places[tag][-1]
            if inline and places["#block"] and places["#block"][-1] > place:
                # Blocks left open inside an inline element outlast it.
                places[tag].pop()
                open_tags[place][:] = (), None
            else:
                # Other elements left open inside this one end with it.
                while len(open_tags) > place:
                    element = open_tags.pop()
                    for name in element[0]:
                        places[name].pop()
                    element[1] = None
            while openers and openers[-1][1] is None:
                openers.pop()
            region = openers[-1][1] if openers else 0
            if not inline:
                in_link = 0
        if inline and (region < 0) != (before < 0):
            # Words on both sides of text set apart stay separate.
            parts += [(" ", False, before), (" ", False, region)]
    if at < len(html):
        parts.append((html[at:], in_link > 0, region))
    end_block()
    return blocks


def train_tree(spark: SparkSession) -> tuple:
    """Decision tree of the labelled table, as nested ``(feature, threshold, below, above)`` or a class."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in LABELLED_BLOCKS], [*FEATURES, "label"])
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table.coalesce(1))
    model = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=1, seed=7).fit(vectors)

    def plain(node) -> tuple | bool:
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        return (node.split().featureIndex(), node.split().threshold(), plain(node.leftChild()), plain(node.rightChild()))

    return plain(model._java_obj.rootNode())


def main_text(html: str | None, tree: tuple) -> str:
    """Blocks of a page that the tree takes for main text, joined by line breaks."""
    blocks = text_blocks(html or "")
    around = [(0, 0), *[block[2:] for block in blocks], (0, 0)]
    chosen = []
    for i, (text, region, n_words, links) in enumerate(blocks):
        features, node = (region, n_words, links, *around[i], *around[i + 2]), tree
        while not isinstance(node, bool):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            chosen.append(text)
    return "\n".join(chosen)


def extractor(tree: tuple):
    """Column function from a page's HTML to its main text."""
    @F.arrow_udf(T.StringType())
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), tree) for page in html], pa.string())

    return extract


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    ship_package(spark)
    extract = extractor(train_tree(spark))
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
