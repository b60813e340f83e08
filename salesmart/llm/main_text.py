"""Main text of web pages by wrapper induction.

Pages of one host are made from templates, and pages of one template have the
same large blocks: their layout. The pages of a layout are compared two by two:
their trees are matched node by node, and texts that are equal at matching
places are constant. What is constant on nearly all pages belongs to the
template and is left out, the slots that vary are content. A page's main text
is the content in the lowest element around all of it, without menus, adverts and the like.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import tree_match
from salesmart.llm.host_reputation import url_parts
from salesmart.llm.page_tree import Block, Place, blocks, parse
from salesmart.llm.stored import BROADCAST_BYTES
from salesmart.operators.joins import skew_join
from salesmart.session import materialize

#: Text that is constant on this share of the distinct pages with one template belongs to the template.
NEARLY_ALL = 0.9
#: Distinct pages it takes to tell a template from chance.
LEAST_PAGES = 5
#: The same for one of several texts of a kind, such as a paragraph among others, which may just be a common phrase.
LEAST_PAGES_AMONG_OTHERS = 20
#: About so many pages of a template are compared in one go, each with the one before.
COMPARED = 100
#: The names of a page's large blocks.
LAYOUT = r"(?i)<((?:body|main|article|section|div)\s[^>]*?\b(?:class|id)\s*=\s*(?:\"[^\">]*|'[^'>]*|[^\s\"'>]+))"
#: Elements that can be around a whole article.
AROUND = frozenset("html body main article section div td center".split())


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b("\n".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _key(block: Block) -> int:
    """For a text at its place; never negative."""
    return abs(_hash(block.place.path, block.text)) >> 1


def _outline(page: list[Block]) -> list[tuple[int, int, int]]:
    """A page's elements and texts in order: (depth, label, key of a text).

    The key is inverted, and so negative, if the page has several texts at such a place.
    """
    among = Counter(block.place.path for block in page)
    nodes: list[tuple[int, int, int]] = []
    open_: list[Place] = []
    for block in page:
        way, place = [], block.place
        while place and (place.depth >= len(open_) or open_[place.depth] is not place):
            way.append(place)
            place = place.above
        del open_[block.place.depth + 1 - len(way) :]
        open_ += reversed(way)
        nodes += [(place.depth, place.path, 0) for place in reversed(way)]
        nodes.append((block.place.depth + 1, tree_match.TEXT, ~_key(block) if among[block.place.path] > 1 else _key(block)))
    return nodes


def _lowest_around(content: list[Block]) -> Place | None:
    """The lowest element that holds all blocks but mere links, or all of them if there is nothing else."""
    around = None
    for block in [b for b in content if not b.links] or content:
        place = block.place
        while around and place is not around:
            if place.depth >= around.depth:
                place = place.above
            else:
                around = around.above
        around = place
    while around and around.tag not in AROUND and around.above:
        around = around.above
    return around


def _within(place: Place | None, around: Place) -> bool:
    while place and place.depth > around.depth:
        place = place.above
    return place is around


def extract(html: str, template: frozenset[int]) -> str:
    """The main text of a page, given the keys of its template's constant texts.

    If ``article`` or ``main`` elements hold at least half of the content, only they are read.
    """
    content = [b for b in blocks(parse(html)) if not template or _key(b) not in template]
    articles = [b for b in content if b.place.article]
    if articles and 2 * sum(len(b.text) for b in articles) >= sum(len(b.text) for b in content):
        content = articles
    around = _lowest_around(content)
    return "\n".join(b.text for b in content if _within(b.place, around)) if around else ""


def _layout(html: Column) -> Column:
    """The names of a page's large blocks, each once; numbers in them don't count."""
    names = F.transform(F.regexp_extract_all(html, F.lit(LAYOUT), F.lit(1)), lambda n: F.regexp_replace(n, "[0-9]+", "0"))
    return F.array_sort(F.array_distinct(names))


def _constant_texts(pages: pd.DataFrame) -> pd.DataFrame:
    """How many of some pages of a template have a text in common, at a matching place, with the page before."""
    keys = [np.where(t < 0, ~t, t) for t in pages["texts"]]
    built = [tree_match.build(*nodes) for nodes in zip(pages["depths"], pages["labels"], keys)]
    found: Counter[int] = Counter()
    others: set[int] = set()
    for i, (tree, texts) in enumerate(built):
        equal = tree_match.equal_texts(tree, built[i - 1][0])
        own = pages["texts"].iat[i][pages["labels"].iat[i] == tree_match.TEXT]
        constant = {int(key) for key, text in zip(own, texts) if id(text) in equal}
        others.update(~key for key in constant if key < 0)
        found.update({key if key >= 0 else ~key for key in constant})
    table = pd.DataFrame({"group": pages["group"].iat[0], "key": list(found), "pages": list(found.values())}).astype("int64")
    return table.assign(among=[key in others for key in found])


def _templates(pages: DataFrame) -> DataFrame:
    """Keys of the constant texts of each ``group``: a layout of a host, or its rarer layouts together.

    Pages with equal texts count once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_outline(blocks(parse(html))) for html in batch.column("html").to_pylist()]
            names = pa.array([_hash(*[key for *_, key in nodes]) for nodes in found], pa.int64())
            lists = [pa.array([[node[i] for node in nodes] for nodes in found], pa.list_(kind)) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("layout"), names, *lists], names=["host", "layout", "page", "depths", "labels", "texts"]
            )

    outlines = pages.where("html is not null").mapInArrow(
        read, "host long, layout long, page long, depths array<int>, labels array<long>, texts array<long>"
    )
    outlines = materialize(outlines.where("size(texts) > 0").dropDuplicates(["host", "layout", "page"]))
    layouts = outlines.groupBy("host", "layout").agg(F.count("*").alias("pages"))
    group = F.when(F.col("pages") >= LEAST_PAGES, F.col("layout")).otherwise(F.col("host")).alias("group")
    groups = materialize(layouts.select("layout", group, "pages"))
    sizes = groups.groupBy("group").agg(F.sum("pages").alias("all")).where(F.col("all") >= LEAST_PAGES)
    groups = materialize(groups.join(sizes, "group").select("group", F.col("layout").alias("of"), "all"))
    few = groups.count() * 24 <= BROADCAST_BYTES
    grouped = skew_join(outlines, groups, "layout", "of", "inner", null_safe=False, other_is_small=few)
    part = F.pmod(F.xxhash64("page"), F.ceil(F.col("all") / COMPARED)).alias("part")
    compared = grouped.select("group", part, "depths", "labels", "texts").groupBy("group", "part")
    counts = compared.applyInPandas(_constant_texts, "group long, key long, pages long, among boolean")
    counts = counts.groupBy("group", "key").agg(F.sum("pages").alias("pages"), F.max("among").alias("among"))
    counts = counts.where(~F.col("among") | (F.col("pages") >= LEAST_PAGES_AMONG_OTHERS))
    common = counts.join(groups.select("group", "all").distinct(), "group").where(F.col("pages") >= NEARLY_ALL * F.col("all"))
    return materialize(common.groupBy("group").agg(F.collect_list("key").alias("template")))


def main_texts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, the main text of column ``html``; a null page or one without text gives an empty string.

    Pages without a host in their URL count as one host's. Rows stay as they
    are, repeated ones too; a column already named ``text`` is replaced.
    """
    host, _ = url_parts(F.col(url))
    own = [c for c in pages.columns if c != "text"]
    groups = F.xxhash64(host).alias("host"), F.xxhash64(host, _layout(F.col(html))).alias("layout")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col(html).alias("html"), *groups)
    templates = _templates(rows.select("html", "host", "layout"))
    size = templates.agg(F.sum(F.size("template") * 8 + 40)).first()[0] or 0
    for group in ("host", "layout"):
        some = templates.select(F.col("group").alias(f"_{group}"), F.col("template").alias(f"of_{group}"))
        rows = skew_join(rows, some, group, f"_{group}", "left", null_safe=False, other_is_small=size <= BROADCAST_BYTES)
    rows = rows.select("row", "html", F.coalesce("of_layout", "of_host", F.array().cast("array<long>")).alias("template"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
            texts = [extract(page, frozenset(template)) if page else "" for page, template in both]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string"
    return rows.mapInArrow(read, schema).select("row.*", "text")
