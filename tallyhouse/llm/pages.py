"""The main text of web pages, from a style tree of each site.

The pages of a host are merged into one tree of styles: a branch is the chain
of elements, with their classes, that leads to a block of text.  A branch's
importance is the entropy of what its pages show there, mostly of the text and
a little of the number of blocks: a menu says the same on every page, an article
does not.  Unimportant branches are removed from each page.

Markup that says what it is outweighs the counting.  Elements such as `nav` and
`footer`, and classes such as `ad`, never enter the tree.  In the tree of pages
with an `article` or `main` element, branches inside it have full importance
and the others none; in that of the other pages, entropy decides.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.urls import url_host
from tallyhouse.operators.joins import join_small
from tallyhouse.sources.sinks import store_once

# Branches of less importance are removed, and what the number of blocks weighs in it.
LEAST, SHAPE_WEIGHT = 0.4, 0.1
# Up to so many pages with removed blocks are sent to every task; more are joined by a shuffle.
REMOVED_ROWS = 100_000

# Elements whose content is never running text of the page.
FURNITURE = set("head nav header footer aside form menu dialog template noscript iframe object svg button select".split())
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp"}
MAIN = {"article", "main"}
# Parts of class names, ids and roles that mark furniture.
MARKS = set("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo
    related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# A class that starts so tells what a page has elsewhere.
ABOUT_PAGE = {"has", "with", "no", "is", "without"}
BLOCKS = FURNITURE | MAIN | set("""html body address blockquote center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup hr li ol p pre section summary table tbody td tfoot th thead tr ul caption legend""".split())
# An open element that the next one of its kind closes.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_STAGED = "row long, page_id long, url string, site string, page long, blocks array<struct<branch:string,declared:boolean,text:string>>"


def _style(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's style, which is its name and classes, and whether it marks furniture."""
    found = {name.lower(): (a or b or c).lower().split() for name, a, b, c in _NAMES.findall(attributes)} if attributes else {}
    marked = tag in FURNITURE
    if not marked and tag not in ("html", "body", "main"):
        for name in (n for names in found.values() for n in names):
            parts = re.split(r"[-_]+", name)
            marked |= parts[0] not in ABOUT_PAGE and (parts[0] in MARKS or parts[-1] in MARKS)
    return ".".join([tag, *sorted(found.get("class", []))]), marked


def page_blocks(page: str) -> Iterator[tuple[str, bool, str]]:
    """The blocks of text outside furniture, in order: branch, whether it is declared main text, and text.

    White space in a block is one space.  Open elements are closed as browsers
    do where the markup leaves them open.
    """
    # For each open block element: tag, branch, whether it is furniture, whether it is main text.
    path = [("", "", False, False)]
    words: list[str] = []
    at = 0

    def block():
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        return (path[-1][1], path[-1][3], text) if text else None

    while True:
        found = _MARKUP.search(page, at)
        if not path[-1][2]:
            words.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag == "br":
            words.append(" ")
        elif tag in RAW and not found["end"]:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in BLOCKS:
            if done := block():
                yield done
            if found["end"]:
                depth = next((k for k in range(len(path) - 1, 0, -1) if path[k][0] == tag), None)
                if depth:
                    del path[depth:]
            elif tag != "hr":
                if tag in CLOSED_BY_NEXT and path[-1][0] == tag:
                    path.pop()
                _, branch, furniture, main = path[-1]
                style, marked = _style(tag, found["attributes"])
                path.append((tag, f"{branch}/{style}", furniture or marked, not marked and (main or tag in MAIN)))
    if done := block():
        yield done


def _stage(batches):
    """The blocks of every page, numbered pages, and a digest by which equal pages are known."""
    task, row = TaskContext.get().partitionId() << 33, 0
    kind = pa.list_(pa.struct([("branch", pa.string()), ("declared", pa.bool_()), ("text", pa.string())]))
    for batch in batches:
        pages, digests = [], []
        for page in batch.column(3).to_pylist():
            blocks = list(page_blocks(page or ""))
            declares = any(main for _, main, _ in blocks)
            pages.append([{"branch": branch, "declared": main if declares else None, "text": text} for branch, main, text in blocks])
            digests.append(int.from_bytes(blake2b((page or "").encode(), digest_size=8).digest(), "little", signed=True))
        yield pa.RecordBatch.from_arrays([
            pa.array(range(task + row, task + row + len(pages)), pa.int64()), *batch.columns[:3], pa.array(digests, pa.int64()),
            pa.array(pages, kind)], ["row", "page_id", "url", "site", "page", "blocks"])
        row += len(pages)


def branch_importance(blocks: DataFrame) -> DataFrame:
    """(site, branch, declared, importance) from blocks of text: site, page, branch, declared, text.

    `declared` tells whether a block is in what its page declares as main text,
    and is null on pages that declare none; it parts the branches of the two
    kinds of pages and outweighs entropy.  Entropies are relative to the largest
    that so many pages can have.  Equal pages count once, and a branch on a
    single page has importance 1.
    """
    style = ["site", "branch", "declared"]
    shown = blocks.groupBy(*style, "page").agg(
        F.count("*").alias("shape"), F.sum(F.xxhash64("text").cast("decimal(20,0)")).alias("text"))

    def entropy(column):
        return shown.groupBy(*style, column).agg(F.count("*").alias("n")).groupBy(*style).agg(
            F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeated")).select(
            *style, F.when(F.col("pages") == 1, 1.0).otherwise(
                1 - F.col("repeated") / (F.col("pages") * F.log("pages"))).alias("entropy"), F.lit(column).alias("of"))

    weight = F.when(F.col("of") == "text", 1 - SHAPE_WEIGHT).otherwise(SHAPE_WEIGHT)
    return entropy("text").unionByName(entropy("shape")).groupBy(*style).agg(F.sum(weight * F.col("entropy")).alias("entropy")).select(
        *style, F.coalesce(F.col("declared").cast("double"), "entropy").alias("importance"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of every page, its blocks joined by line ends.

    pages: page_id, url, html; further columns are ignored.  A null or empty page
    has an empty text.  Pages with a null or unusual address form one site.
    Repeated rows each give a row.
    """
    staged = store_once(pages.select(F.col("page_id").cast("long"), "url", url_host(F.col("url")).alias("site"), "html").mapInArrow(
        _stage, _STAGED), "page-blocks")
    blocks = staged.select("row", "site", "page", F.posexplode("blocks").alias("nth", "block")).select(
        "row", "site", "page", "nth", "block.*")
    unimportant = branch_importance(blocks).where(F.col("importance") < LEAST).select(
        "site", "branch", F.col("declared").alias("_declared"))
    # Only the places of removed blocks are joined to the pages, so texts stay where they are while these are few.
    removed = join_small(blocks.select("row", "site", "nth", "branch", "declared"), unimportant, ["site", "branch"]).where(
        F.col("declared").eqNullSafe(F.col("_declared"))).groupBy("row").agg(F.collect_list("nth").alias("removed"))
    kept = F.filter("blocks", lambda block, nth: ~F.coalesce(F.array_contains("removed", nth), F.lit(False)))
    return join_small(staged, removed, "row", "left", limit=REMOVED_ROWS).select(
        "page_id", "url", F.array_join(F.transform(kept, lambda block: block["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of the pages of a source folder, with its length in characters."""
    return main_text(spark.read.parquet(f"{source_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
